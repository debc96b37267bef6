"""Streaming jobs for course registrations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    to_date,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.functions.standing import zero_if_null
from termwise.functions.text import yes_no
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.relational import union_by_name, anti_join
from termwise.session import run_concurrently
from termwise.sources.calendar import TermCalendar
from termwise.sources.partitioned import (
    PARTITION_DAYS,
    KeyedTable,
    PartitionedTable,
    date_partition_expr,
)
from termwise.sources.records import Records
from termwise.sources.workspace import new_scratch_dir
from termwise.streaming.live import LiveTable, computed_once, upsert_stream

STORED = "stored"
SESSION_GAP_MINUTES = 30


def stream_registration_ingest(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Ingest registrations exactly once, and return stored totals by outcome and term."""
    records = Records(spark, source, config)
    output = output or new_scratch_dir(spark, "registrations")
    live_table = live_registrations(
        records.stream("registration_table"), records.calendar, output
    )
    agg_exprs = [
        count("*").alias("registrations"),
        F.sum(zero_if_null("hours")).alias("credit_hours"),
    ]
    return live_table.catch_up().groupBy("outcome", "term_code").agg(*agg_exprs)


def live_registrations(
    stream_df: DataFrame,
    calendar: TermCalendar,
    output: str,
    partition_days: int = PARTITION_DAYS,
) -> LiveTable:
    """Build a live table of deduplicated registrations, each with its validation `outcome`.

    Valid rows are appended to the main table and invalid rows to a quarantine table. Duplicates can
    arrive arbitrarily late, so the state store would need a second copy of every row. Instead, each
    micro-batch is anti-joined against the tables, which also makes replays idempotent. The main
    table is partitioned by date and the quarantine by term; a batch reads only affected partitions.
    """
    spark = stream_df.sparkSession
    rejection_rules = [
        (isnull("pidm"), "null_pidm"),
        (isnull("term_code") | ~calendar.all.contains(), "bad_term"),
        (isnull("subject") | isnull("course_number"), "no_course"),
        (isnull("activity_ts"), "no_time"),
    ]
    classified = stream_df.withColumn("outcome", case_when(rejection_rules, STORED))
    main_table = PartitionedTable(
        spark, f"{output}/table", date_partition_expr("activity_ts", partition_days)
    )
    quarantine_table = PartitionedTable(spark, f"{output}/quarantine", "term_code")

    def append_new_rows(table: PartitionedTable, df: DataFrame) -> None:
        if not table.exists():
            table.publish(df)
        elif partitions := table.partitions_of(df):
            table.append(anti_join(df, table.read(partitions)))

    def ingest_batch(batch: DataFrame, _: int) -> None:
        is_valid = col("outcome") == STORED
        with computed_once(batch.distinct()) as deduplicated:
            rows_by_table = {
                main_table: deduplicated.where(is_valid),
                quarantine_table: deduplicated.where(~is_valid),
            }
            run_concurrently(
                spark,
                (partial(append_new_rows, *args) for args in rows_by_table.items()),
            )

    writer = classified.writeStream.foreachBatch(ingest_batch)
    return LiveTable(
        spark,
        output,
        writer,
        lambda: union_by_name(main_table.read(), quarantine_table.read()),
    )


def stream_course_flag(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Track the career course's report flag and latest status per student and term."""
    stream_df = Records(spark, source, config).stream(
        "registration_table",
        subject=config.career_subject,
        course_number=config.career_course_number,
    )
    return live_course_flags(
        stream_df, output or new_scratch_dir(spark, "course-flags")
    ).catch_up()


def live_course_flags(stream_df: DataFrame, output: str) -> LiveTable:
    """Build a live table of the registered flag and latest status from one course's registrations.

    Rows with a null timestamp are treated as the oldest. Timestamp ties are broken in favor of the
    lowest status.
    """
    age = expr("timestamp_ntz'1970-01-01 00:00:00' - activity_ts")
    latest = F.min(struct(age.isNull().alias("undated"), age.alias("age"), "status"))
    flags = (
        drop_null_keys(stream_df)
        .where("status is not null")
        .groupBy(*STUDENT_TERM)
        .agg(
            yes_no(bool_or(col("status") == codes.REGISTERED)).alias("car_218"),
            latest["status"].alias("last_status"),
            F.max("activity_ts").alias("last_activity"),
        )
    )
    return upsert_stream(flags, output, STUDENT_TERM, "term_code")


def stream_registration_daily(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Maintain daily registration, drop and waitlist counts per subject, including late data."""
    stream_df = Records(spark, source, config).stream("registration_table")
    return live_daily_activity(
        stream_df, output or new_scratch_dir(spark, "daily-activity")
    ).catch_up()


def live_daily_activity(stream_df: DataFrame, output: str) -> LiveTable:
    """Count activity by date and subject. State is one row per group, regardless of volume."""
    waitlisted_count = count_if(col("status") == codes.WAITLISTED)
    counts = (
        stream_df.where("activity_ts is not null")
        .groupBy(to_date("activity_ts").alias("activity_date"), "subject")
        .agg(*_activity_counts(), waitlisted_count.alias("waitlisted"))
    )
    return upsert_stream(counts, output, ["activity_date", "subject"])


def stream_registration_sessions(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each student's registration activity to help identify drop-only sessions."""
    stream_df = Records(spark, source, config).stream("registration_table")
    return live_sessions(
        stream_df, output or new_scratch_dir(spark, "sessions")
    ).catch_up()


def live_sessions(
    stream_df: DataFrame,
    output: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    partition_days: int = PARTITION_DAYS,
) -> LiveTable:
    """Build a live table of sessions that end after more than `gap_minutes` of inactivity.

    Sessions are keyed by student and day. Each micro-batch is pre-aggregated to one span per
    `gap_minutes` time bucket, then merged with the stored sessions of only the affected days; a
    late row may merge two sessions. Even for a hot key, spans per day are bounded by the number of
    buckets. On read, sessions near midnight are merged across days and the rest are returned as is.
    """
    spark = stream_df.sparkSession
    table = KeyedTable(
        spark,
        f"{output}/table",
        ["pidm", "day"],
        date_partition_expr("day", partition_days),
    )
    gap = expr(f"interval {gap_minutes:d} minutes")
    day = to_date("activity_ts")
    time_bucket = expr(
        f"(hour(activity_ts) * 60 + minute(activity_ts)) div {gap_minutes:d}"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.last_label() == str(batch_id):
            return
        bucketed = batch.groupBy(
            "pidm", day.alias("day"), time_bucket.alias("slot")
        ).agg(
            F.min("activity_ts").alias("first_activity"),
            F.max("activity_ts").alias("last_activity"),
            *_activity_counts(),
        )
        with computed_once(bucketed.drop("slot")) as spans:
            combined = (
                spans.unionByName(table.rows_of(spans)) if table.exists() else spans
            )
            table.upsert(_merge_spans(combined, table.key, gap), label=str(batch_id))

    def read_sessions() -> DataFrame:
        sessions = table.read().drop("day")
        is_near_midnight = to_date(col("first_activity") - gap) < to_date(
            col("last_activity") + gap
        )
        merged_sessions = _merge_spans(sessions.where(is_near_midnight), ["pidm"], gap)
        return sessions.where(~is_near_midnight).unionByName(merged_sessions)

    writer = stream_df.dropna(subset=["pidm", "activity_ts"]).writeStream.foreachBatch(
        merge_batch
    )
    return LiveTable(spark, output, writer, read_sessions)


def _merge_spans(spans: DataFrame, key: list[str], gap: Column) -> DataFrame:
    """Merge spans that share a key and are at most `gap` apart."""
    window = Window.partitionBy(*key).orderBy("first_activity")
    previous_end = F.max("last_activity").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("first_activity") > previous_end + gap)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(*key, "session")
        .agg(
            F.min("first_activity").alias("first_activity"),
            F.max("last_activity").alias("last_activity"),
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "registered", "dropped")
            ),
        )
        .drop("session")
    )


def _activity_counts() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(col("status") == codes.REGISTERED).alias("registered"),
        count_if(col("status").isin(*codes.DROPPED)).alias("dropped"),
    ]
