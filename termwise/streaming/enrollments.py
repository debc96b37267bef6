"""Streaming jobs for enrollments and the enrollment change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import zero_if_null
from termwise.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    merge_seed_with_applied_changes,
)
from termwise.operators.enrollment import REPORT_COLUMN_ALIASES, enrollment_profiles
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.relational import latest_rows
from termwise.sources.partitioned import (
    STUDENT_BUCKETS,
    KeyedTable,
    student_bucket_expr,
)
from termwise.sources.records import Records
from termwise.sources.schemas import CREDIT_TOTAL
from termwise.sources.store import StoredTable, compute_version_stamp
from termwise.sources.workspace import new_scratch_dir
from termwise.streaming.live import LiveTable, computed_once


def stream_latest_enrollment(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Incrementally maintain a stored table of each student's latest enrollment."""
    stream_df = Records(spark, source, config).stream("enrollment_table")
    output = output or new_scratch_dir(spark, "latest-enrollment")
    return live_latest_enrollment(stream_df, output).catch_up()


def live_latest_enrollment(
    stream_df: DataFrame, output: str, num_buckets: int = STUDENT_BUCKETS
) -> LiveTable:
    """Build a live table of the distinct rows in each student's latest term.

    The number of tied rows per student is unbounded and may not fit in one state store entry, so
    the stored table holds the state. Each micro-batch is merged with its students' existing rows,
    reading only their buckets. The merge is idempotent.
    """
    spark = stream_df.sparkSession
    profiles = enrollment_profiles(stream_df).withColumnsRenamed(REPORT_COLUMN_ALIASES)
    table = KeyedTable(
        spark, f"{output}/table", ["pidm"], student_bucket_expr(num_buckets)
    )

    def merge_batch(batch: DataFrame, _: int) -> None:
        with computed_once(batch):
            combined = (
                batch.unionByName(table.rows_of(batch)) if table.exists() else batch
            )
            with computed_once(combined.distinct()) as deduplicated:
                table.upsert(
                    latest_rows(
                        deduplicated, ["pidm"], "termcode", ["pidm", "termcode"]
                    )
                )

    return LiveTable(
        spark, output, profiles.writeStream.foreachBatch(merge_batch), table.read
    )


def stream_enrollment_headcount(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Maintain headcount and billed hours per term and campus from inserts, updates and deletes."""
    output = output or new_scratch_dir(spark, "headcount")
    return live_headcount(Records(spark, source, config), output).catch_up()


def live_headcount(records: Records, output: str) -> LiveTable:
    """Build a live table of totals seeded from enrollments and updated from their change log.

    A second stored table, partitioned by term, holds each student's seats and the last applied
    change ID. Each micro-batch upserts its newer changes there and re-aggregates the affected
    terms, so it reads no other terms and is safe to replay. If the enrollment table has changed
    since the last start, the seats table is reseeded, preserving the changes already applied.
    """
    spark, calendar = records.spark, records.calendar
    seats_table = KeyedTable(spark, f"{output}/seats", STUDENT_TERM, "term_code")
    totals_table = StoredTable(spark, f"{output}/table")
    seed_label = compute_version_stamp(
        records.state("enrollment_table"), calendar.all.codes
    )
    if seats_table.last_label() != seed_label:
        enrollments = drop_null_keys(records.enrollments(term_code=calendar.all.codes))
        seed_df = enrollments.groupBy(*STUDENT_TERM, "campus").agg(
            F.max(zero_if_null("hours")).alias("billed_hours"),
            lit(None).cast("long").alias("chg_id"),
        )
        if seats_table.exists():
            seed_df = merge_seed_with_applied_changes(
                seed_df, seats_table.read(), STUDENT_TERM
            )
        seats_table.publish(seed_df, seed_label)
    if totals_table.last_label() != seed_label:
        totals_table.publish(_aggregate_headcounts(seats_table.read()), seed_label)

    def apply_changes(batch: DataFrame, _: int) -> None:
        with computed_once(
            get_latest_changes(batch, calendar, STUDENT_TERM)
        ) as latest_changes:
            if not (partitions := seats_table.partitions_of(latest_changes)):
                return
            # A delete is stored as a tombstone with null hours, which preserves its change ID.
            hours = when(col("chg_op") != codes.DELETE, zero_if_null("hours")).alias(
                "billed_hours"
            )
            newer_changes = filter_newer_changes(
                latest_changes, seats_table.read(partitions), STUDENT_TERM
            )
            seats_table.upsert(
                newer_changes.select(*STUDENT_TERM, "campus", hours, "chg_id"),
                label=seed_label,
            )
        unchanged = totals_table.read().where(
            ~seats_table.partition_number().isin(partitions)
        )
        totals_table.publish(
            unchanged.unionByName(
                _aggregate_headcounts(seats_table.read(partitions))
            ).repartition(1),
            seed_label,
        )

    changes = records.stream("enrollment_changes")
    projected = changes.select(*STUDENT_TERM, "chg_id", "chg_op", "campus", "hours")
    return LiveTable(
        spark,
        output,
        projected.writeStream.foreachBatch(apply_changes),
        totals_table.read,
    )


def _aggregate_headcounts(seats: DataFrame) -> DataFrame:
    return (
        seats.where("billed_hours is not null")
        .groupBy("term_code", "campus")
        .agg(
            count("*").alias("students"),
            F.sum("billed_hours").cast(CREDIT_TOTAL).alias("billed_hours"),
        )
    )
