"""Jobs that keep the stored enrollment table, roster and program history up to date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.operators.changes import (
    ENROLLMENT_KEY,
    changed_students,
    get_latest_changes,
    filter_newer_changes,
    filter_to_students,
    rejection_reason,
    merge_seed_with_applied_changes,
)
from termwise.operators.history import STUDENT_TERM, drop_null_keys, versions
from termwise.operators.roster import ROSTER_TABLES, build_roster
from termwise.session import run_concurrently
from termwise.sources.calendar import TermCalendar
from termwise.sources.partitioned import KeyedTable, student_bucket_expr
from termwise.sources.records import Records
from termwise.sources.store import StoredTable, compute_version_stamp
from termwise.sources.workspace import new_scratch_dir


class EnrollmentStore:
    """A stored enrollment table with idempotent, order-independent change merges.

    Each changed key stores the log position of its last applied change, and deleted keys are kept
    as tombstones hidden from readers. A change applies only if it is newer than that position, so
    redelivered or late-arriving changes cannot overwrite newer data. The table is partitioned by
    term, and a merge reads and compacts only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows = KeyedTable(
            spark, f"{path}/enrollments", ENROLLMENT_KEY, "enr_term_code"
        )
        self.rejected = KeyedTable(spark, f"{path}/rejected_changes", ["chg_id"])

    def seed(self, enrollments_df: DataFrame, stamp: str) -> None:
        """Seed the store from `enrollments_df`, unless it was already seeded with the same `stamp`.

        If the stamp differs, the store is reseeded and previously merged changes are preserved.
        """
        metadata_defaults = [
            "bigint(null) as chg_id",
            "string(null) as chg_op",
            "0 as merge_no",
        ]
        seed_df = enrollments_df.selectExpr("*", *metadata_defaults)
        if not self.rows.exists():
            self.rows.publish(seed_df, f"{stamp}-0")
        elif self._seed_stamp() != stamp:
            reseeded_df = merge_seed_with_applied_changes(seed_df, self.rows.read())
            self.rows.publish(reseeded_df, f"{stamp}-{self.merges()}")

    def merges(self) -> int:
        """Return the number of batches merged so far."""
        return int(self.rows.last_label().rpartition("-")[2])

    def merge(self, changes_df: DataFrame, calendar: TermCalendar) -> None:
        """Apply a batch of changes, quarantining invalid ones with a rejection `reason`."""
        merge_no = self.merges() + 1

        def upsert_changes() -> None:
            existing_df = self.rows.read(self.rows.partitions_of(changes_df))
            updates_df = filter_newer_changes(
                get_latest_changes(changes_df, calendar), existing_df
            )
            updates_df = updates_df.withColumn("merge_no", lit(merge_no)).select(
                *existing_df.columns
            )
            self.rows.upsert(updates_df, label=f"{self._seed_stamp()}-{merge_no}")

        invalid_df = changes_df.withColumn("reason", rejection_reason(calendar)).dropna(
            subset="reason"
        )
        run_concurrently(
            self.spark,
            [upsert_changes, lambda: self.rejected.upsert(invalid_df.distinct())],
        )

    def students_changed_after(self, merge_no: int) -> DataFrame:
        """Return the `pidm` of each student whose enrollments changed after merge `merge_no`."""
        return changed_students(self.rows.read().where(col("merge_no") > merge_no))

    def read(self) -> DataFrame:
        active_df = self.rows.read().where(~col("chg_op").eqNullSafe(codes.DELETE))
        return active_df.drop("chg_id", "chg_op", "merge_no")

    def _seed_stamp(self) -> str:
        return self.rows.last_label().rpartition("-")[0]


def enrollment_upsert(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Merge the enrollment change log into the stored enrollment table, and return that table."""
    records = Records(spark, source, config)
    return _build_merged_store(
        records, output or new_scratch_dir(spark, "enrollments")
    ).read()


def _build_merged_store(records: Records, output: str) -> EnrollmentStore:
    store = EnrollmentStore(records.spark, output)
    store.seed(
        records.table("enrollment_table"),
        compute_version_stamp(records.state("enrollment_table")),
    )
    store.merge(records.table("enrollment_changes"), records.calendar)
    return store


def roster_incremental_refresh(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored roster, rebuilding only students with enrollment changes.

    The first run builds the roster from the current source. The roster records the last applied
    merge as a high-water mark, so an interrupted run catches up on rerun and a replay is a no-op.
    A full rebuild happens only if a source table, the report rules or the current term has changed.
    """
    records = Records(spark, source, config)
    output = output or new_scratch_dir(spark, "live-roster")
    roster = KeyedTable(spark, f"{output}/roster", ["pidm"], student_bucket_expr())
    source_states = [records.state(table) for table in ROSTER_TABLES]
    base_stamp = compute_version_stamp(
        source_states, records.calendar.current, replace(config, as_of=date.min)
    )

    def seed_roster() -> None:
        if not roster.exists():
            roster.publish(build_roster(records), f"{base_stamp}-0")

    _, store = run_concurrently(
        spark, [seed_roster, lambda: _build_merged_store(records, output)]
    )
    merged_records = records.replace(enrollment_table=store.read())
    stored_stamp, last_merge_no = roster.last_label().split("-")
    label = f"{base_stamp}-{store.merges()}"
    if stored_stamp != base_stamp:
        roster.publish(build_roster(merged_records), label)
    elif not (
        affected_df := store.students_changed_after(int(last_merge_no))
    ).isEmpty():
        roster.upsert(
            build_roster(filter_to_students(merged_records, affected_df)),
            affected_df,
            label,
        )
    return roster.read()


def program_history(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Write each student's program and campus history with validity ranges (SCD Type 2).

    Conflicting rows within a term are resolved by lowest program, then lowest campus.
    """
    enrollments_df = drop_null_keys(Records(spark, source, config).enrollments()).where(
        "program is not null"
    )
    min_enrollment = F.min(
        struct("program", isnull("campus").alias("no_campus"), "campus")
    )
    term_programs_df = enrollments_df.groupBy(*STUDENT_TERM).agg(
        min_enrollment["program"].alias("program"),
        min_enrollment["campus"].alias("campus"),
    )
    history_table = StoredTable(
        spark, output or new_scratch_dir(spark, "program-history")
    )
    history_table.publish(versions(term_programs_df, ["program", "campus"]))
    return history_table.read()
