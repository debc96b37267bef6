"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling student keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.text import course_name
from termwise.operators.history import drop_null_keys
from termwise.sources.calendar import TermList
from termwise.sources.records import Records
from termwise.sources.store import StoredTable
from termwise.sources.workspace import new_scratch_dir

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
HEADCOUNT_PRECISION = 14
# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# A frequent-items sketch tracking n items has a count error below SKETCH_ERROR / n of its input
# rows. Spark limits n to MAX_TRACKED_ITEMS.
SKETCH_ERROR, MAX_TRACKED_ITEMS = 3, 1_000_000
# Frequent-items sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def _student_sketch() -> Column:
    return hll_sketch_agg("pidm", HEADCOUNT_PRECISION).alias("sketch")


def _merged_headcount() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("students")


def approx_course_headcounts(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Estimate distinct student counts per course, per subject and overall, across all terms."""
    registrations = Records(spark, source, config).registrations(
        status=codes.REGISTERED
    )
    course_keys = ["subject", "course_number"]
    by_course = registrations.dropna(subset=["pidm", *course_keys]).groupBy(
        *course_keys
    )
    return (
        by_course.agg(_student_sketch()).rollup(*course_keys).agg(_merged_headcount())
    )


def approx_rolling_year_headcount(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct student counts per campus over the twelve months ending with each term.

    Writes one sketch per campus and term to `output`, then computes the result from those alone.
    """
    records = Records(spark, source, config)
    terms = records.calendar.all
    enrollments = drop_null_keys(records.enrollments(term_code=terms.codes))
    sketch_table = StoredTable(
        spark, output or new_scratch_dir(spark, "campus-sketches")
    )
    sketch_table.publish(
        enrollments.groupBy("campus", "term_code").agg(_student_sketch())
    )
    return rolling_year_headcounts(sketch_table.read(), terms)


def rolling_year_headcounts(sketches: DataFrame, terms: TermList) -> DataFrame:
    """Merge stored sketches into a rolling one-year headcount per campus and term."""
    term = col("term_code")
    window_ends = F.filter(
        terms.code_array,
        lambda end: (term <= end) & (term > end - codes.TERM_CODE_YEAR_OFFSET),
    )
    windowed_sketches = sketches.select(
        "campus", "sketch", explode(window_ends).alias("term_code")
    )
    return windowed_sketches.groupBy("campus", "term_code").agg(_merged_headcount())


def approx_credit_quantiles(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of cumulative credits per term and level."""
    group_keys = ["term_code", "level_code"]
    snapshots = (
        Records(spark, source, config)
        .snapshots()
        .dropna(subset=[*group_keys, "credits"])
    )
    quantiles = percentile_approx(
        "credits", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return snapshots.groupBy(*group_keys).agg(
        count("*").alias("snapshots"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_heavy_registration_keys(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    share: float = 0.003,
) -> DataFrame:
    """Find heavy hitters: students and courses with a disproportionate share of registrations.

    Such students are usually placeholder accounts. A single pass builds a frequent-items sketch per
    key type, sized to keep the frequency error below `share` / 6. Keys at or above 7/6 of `share`
    are therefore always reported, and keys below 5/6 never are. Raises ValueError if `share` is too
    small for this guarantee or exceeds 1.
    """
    min_share = 6 * SKETCH_ERROR / MAX_TRACKED_ITEMS
    if not min_share <= share <= 1:
        raise ValueError(f"share must be from {min_share} to 1, not {share}")
    sketch_size = math.ceil(6 * SKETCH_ERROR / share)
    items = (
        Records(spark, source, config)
        .registrations()
        .select(
            col("pidm").cast("string").alias("student"), course_name().alias("course")
        )
    )
    sketch = expr(f"approx_top_k_accumulate(item, {sketch_size})")
    combine_sql = f"approx_top_k_combine(sketch, {sketch_size})"
    top_k = expr(f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / share)})")
    return (
        items.unpivot([], items.columns, "kind", "item")
        .groupBy("kind", spark_partition_id() % MERGE_GROUPS)
        .agg(count("*").alias("total"), sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("total").alias("total"), top_k.alias("heaviest"))
        .select("kind", "total", inline("heaviest"))
        .where(isnotnull("item") & (col("count") >= col("total") * share))
        .selectExpr("kind", "item", "count as registrations")
    )
