"""Cluster current undergraduates into segments for advising."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, stddev_pop, when

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import lookup
from termwise.models.registry import feature_vector
from termwise.operators.history import drop_null_keys
from termwise.sources.records import Records
from termwise.sources.workspace import materialize

FEATURE_COLUMNS = ("billed_hours", "credits", "gpa", "term_count")


def student_segments(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    num_segments: int = 6,
) -> DataFrame:
    """Cluster current undergraduates by course load, credits, GPA and terms enrolled.

    Runs k-means on the four features, each scaled to unit variance. Segments are numbered from 1
    in order of mean credits, so segment numbers are roughly comparable across runs.
    """
    students = materialize(
        _build_student_features(Records(spark, source, config)), "student-measures"
    )
    stddevs = students.select(
        *(stddev_pop(name).alias(name) for name in FEATURE_COLUMNS)
    ).first()
    if not any(stddevs):
        return students.withColumn("segment", lit(1))

    scaled = {
        name: col(name).cast("double") / (stddevs[name] or 1.0)
        for name in FEATURE_COLUMNS
    }
    features_df = students.withColumn("features", feature_vector(scaled))
    model = KMeans(k=num_segments, maxIter=100, seed=0).fit(features_df)

    mean_credits = [
        center[FEATURE_COLUMNS.index("credits")] for center in model.clusterCenters()
    ]
    sorted_clusters = sorted(range(len(mean_credits)), key=mean_credits.__getitem__)
    segment = lookup(
        col("prediction"), {cluster: n for n, cluster in enumerate(sorted_clusters, 1)}
    )
    return model.transform(features_df).select(
        *students.columns, segment.cast("int").alias("segment")
    )


def _build_student_features(records: Records) -> DataFrame:
    """Compute features for current undergraduates, dropping students with any missing value."""
    term = col("term_code")
    current_term = records.calendar.current_code
    is_current = (term == current_term) & (col("level_code") == codes.UNDERGRADUATE)
    enrolled = (
        drop_null_keys(records.enrollments())
        .where(term <= current_term)
        .groupBy("pidm")
        .agg(
            F.max(when(is_current, col("hours"))).alias("billed_hours"),
            count_distinct(term).cast("int").alias("term_count"),
        )
    )
    standings = (
        records.standings(level_code=codes.UNDERGRADUATE)
        .groupBy("pidm")
        .agg(F.max("credits").alias("credits"), F.max("gpa").alias("gpa"))
    )
    return enrolled.join(standings, "pidm").select("pidm", *FEATURE_COLUMNS).dropna()
