"""Entity resolution for students recorded under more than one person key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr

from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.text import comparable, short_zip
from termwise.operators.components import connected_components
from termwise.operators.enrollment import known_students
from termwise.sources.records import Records
from termwise.sources.workspace import materialize


def duplicate_student_clusters(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Cluster person keys that are transitively linked by email or by name and ZIP.

    The cluster ID is its minimum person key. Unmatched students form singleton clusters.
    """
    records = Records(spark, source, config)
    components = connected_components(_build_identity_edges(records.students())).toDF(
        "pidm", "component"
    )
    clusters = components.groupBy("component").agg(
        F.min("pidm").alias("cluster_id"), count("*").alias("cluster_size")
    )
    cluster_members = components.join(
        materialize(clusters, "student-clusters"), "component"
    )
    return (
        known_students(records)
        .join(cluster_members, "pidm", "left")
        .selectExpr(
            "pidm",
            "coalesce(cluster_id, pidm) as cluster_id",
            "coalesce(cluster_size, 1) as cluster_size",
        )
    )


def _build_identity_edges(students: DataFrame) -> DataFrame:
    """Link each student to the minimum `pidm` sharing a match key, avoiding all-pairs edges."""
    normalized = students.select(
        "pidm",
        comparable("email").alias("email"),
        comparable("first").alias("first"),
        comparable("last").alias("last"),
        short_zip(comparable("zip")).alias("zip"),
    )
    email_key = expr("if(contains(email, '@'), array(email), null)")
    name_zip_key = expr(
        "if(first != '' and last != '' and zip != '', array(first, last, zip), null)"
    )
    match_keys = normalized.select(
        "pidm", explode(array(email_key, name_zip_key)).alias("detail")
    ).dropna()
    shared_keys = (
        match_keys.groupBy("detail")
        .agg(F.min("pidm").alias("lowest"), F.max("pidm").alias("highest"))
        .where("lowest < highest")
    )
    edges = match_keys.join(materialize(shared_keys, "shared-details"), "detail")
    return edges.where("pidm != lowest").select("pidm", "lowest")
