"""Validate, deduplicate and apply the enrollment change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from termwise import codes
from termwise.functions.choices import case_when
from termwise.session import run_concurrently
from termwise.sources.calendar import TermCalendar
from termwise.sources.records import Records
from termwise.sources.schemas import stored_names
from termwise.sources.workspace import materialize

ENROLLMENT_KEY = ["enr_pidm", "enr_term_code"]

# Tables to filter when building the roster for a subset of students. The Pathways list is not
# filtered, because a null in it affects every student.
_NARROWED_TABLES = ("student_table", "enrollment_table", "gpa_table", "gpa_term_table")


def rejection_reason(calendar: TermCalendar, key: list[str] = ENROLLMENT_KEY) -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    pidm, term = key
    is_known_operation = col("chg_op").isin(codes.INSERT, codes.UPDATE, codes.DELETE)
    return case_when(
        [
            (isnull(pidm), "null_pidm"),
            (isnull(term), "null_term"),
            (~calendar.all.contains(term), "unknown_term"),
            (~is_known_operation.eqNullSafe(True), "unknown_op"),
        ]
    )


def get_latest_changes(
    changes: DataFrame, calendar: TermCalendar, key: list[str] = ENROLLMENT_KEY
) -> DataFrame:
    """Return the latest valid change for each student and term, by `chg_id`.

    Also supports streaming DataFrames, yielding the latest change seen so far.
    """
    non_key_columns = [name for name in changes.columns if name not in key]
    return (
        changes.where(rejection_reason(calendar, key).isNull())
        .groupBy(*key)
        .agg(max_by(struct(*non_key_columns), "chg_id").alias("change"))
        .select(*key, "change.*")
    )


def apply_changes(enrollments: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all existing rows for each changed key."""
    upserts = latest_changes.where(col("chg_op") != codes.DELETE).select(
        *enrollments.columns
    )
    return upserts.unionByName(
        enrollments.join(latest_changes, ENROLLMENT_KEY, "left_anti")
    )


def filter_newer_changes(
    latest_changes: DataFrame, stored: DataFrame, key: list[str] = ENROLLMENT_KEY
) -> DataFrame:
    """Keep changes that are newer than their key's stored `chg_id`, or whose key has none."""
    applied_ids = stored.where("chg_id is not null").selectExpr(
        *key, "chg_id as applied_id"
    )
    newer_changes = latest_changes.join(applied_ids, key, "left").where(
        "applied_id is null or chg_id > applied_id"
    )
    return newer_changes.drop("applied_id")


def merge_seed_with_applied_changes(
    seed: DataFrame, stored: DataFrame, key: list[str] = ENROLLMENT_KEY
) -> DataFrame:
    """Merge a new seed table with stored rows that have a `chg_id`, preferring the stored rows."""
    applied = stored.where("chg_id is not null")
    return applied.unionByName(seed.join(applied, key, "left_anti"))


def changed_students(changes: DataFrame) -> DataFrame:
    """Return the distinct `pidm` values, materialized so join planning has size statistics."""
    return materialize(
        changes.selectExpr("enr_pidm as pidm").distinct(), "changed-students"
    )


def filter_to_students(records: Records, students: DataFrame) -> Records:
    """Filter the records so that the roster contains exactly the given students' rows.

    The filtered tables are materialized, so each full table is scanned only once.
    """

    def filter_table(table: str) -> tuple[str, DataFrame]:
        pidm = stored_names(table)["pidm"]
        filtered = records.raw(table).join(students.toDF(pidm), pidm, "left_semi")
        return table, materialize(filtered, f"narrowed-{table}")

    filtered_tables = run_concurrently(
        records.spark, (partial(filter_table, table) for table in _NARROWED_TABLES)
    )
    return records.replace(**dict(filtered_tables))
