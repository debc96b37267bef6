"""Streaming jobs for credit snapshots, graduation applications and degree awards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    lit,
    struct,
    try_subtract,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.operators.history import drop_null_keys
from termwise.operators.relational import union_by_name
from termwise.sources.partitioned import student_bucket_expr
from termwise.sources.records import Records
from termwise.sources.workspace import new_scratch_dir
from termwise.streaming.live import LiveTable, upsert_stream


def stream_credit_thresholds(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Record the first term each undergraduate meets each class-year or degree credit threshold."""
    records = Records(spark, source, config)
    snapshots = records.stream("gpa_term_table", level_code=codes.UNDERGRADUATE)
    thresholds = [
        *(int(band.low) for band in config.credit_bands[1:]),
        config.degree_credits,
    ]
    output = output or new_scratch_dir(spark, "credit-thresholds")
    return live_thresholds(snapshots, thresholds, output).catch_up()


def live_thresholds(
    snapshots: DataFrame, thresholds: Sequence[int], output: str
) -> LiveTable:
    """Track the earliest qualifying term and its maximum credits per student and threshold."""
    earliest = F.min(
        struct("term_code", (-col("credits")).alias("most_first"), "credits")
    )
    milestones = (
        drop_null_keys(snapshots)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .where("credits >= threshold")
        .groupBy("pidm", "threshold")
        .agg(
            earliest["term_code"].alias("term_code"),
            earliest["credits"].alias("credits"),
        )
    )
    return upsert_stream(
        milestones, output, ["pidm", "threshold"], student_bucket_expr()
    )


def stream_open_applications(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Match graduation applications to awards as both arrive, and track open applications."""
    records = Records(spark, source, config)
    applications = records.stream("degree_apps")
    awards = records.stream("graduation_table")
    output = output or new_scratch_dir(spark, "application-status")
    return live_applications(applications, awards, output).catch_up()


def live_applications(
    applications: DataFrame, awards: DataFrame, output: str
) -> LiveTable:
    """Match each application to the earliest award, if any, in the year starting at its term.

    A stream-stream outer join would emit an open application only after the watermark had passed
    it. Instead, the state holds each student's sets of application and award terms, and their
    applications are rematched whenever a row arrives on either stream.
    """
    events = union_by_name(
        drop_null_keys(applications).selectExpr("pidm", "term_code as applied"),
        drop_null_keys(awards).selectExpr("pidm", "term_code as awarded"),
    )
    applied_term = col("applied_term")
    awarded_term = array_min(
        F.filter(
            "awards",
            lambda term: try_subtract(term, applied_term).between(
                0, codes.TERM_CODE_YEAR_OFFSET
            ),
        )
    )
    status = case_when(
        [
            (awarded_term == applied_term, "on_time"),
            (awarded_term > applied_term, "delayed"),
        ],
        "open",
    )
    application_statuses = (
        events.groupBy("pidm")
        .agg(
            collect_set("applied").alias("applied"),
            collect_set("awarded").alias("awards"),
        )
        .withColumn("applied_term", explode("applied"))
        .select(
            "pidm",
            applied_term,
            awarded_term.alias("awarded_term"),
            status.alias("status"),
        )
    )
    return upsert_stream(
        application_statuses, output, ["pidm", "applied_term"], "applied_term"
    )
