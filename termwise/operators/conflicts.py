"""Detect students with multiple matches in a lookup that should be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, inline, lit, size, struct, when

from termwise.errors import RosterConflictError
from termwise.functions.standing import is_transfer
from termwise.operators.enrollment import cohort_codes
from termwise.operators.graduation import graduation_evidence
from termwise.operators.milestones import student_milestones
from termwise.sources.records import Records


def find_lookup_conflicts(records: Records) -> DataFrame:
    """Return `pidm`, `lookup` and the `candidates` count for each ambiguous roster lookup."""
    cohort = (
        cohort_codes(records, "partnership")
        .groupBy("pidm")
        .agg(bool_or(is_transfer(records.config)).alias("transfer"))
    )
    milestone_count = when(col("transfer"), size("milestones")).cast("bigint")
    lookup_counts = array(
        struct("lookup", "candidates"),
        struct(lit("milestone").alias("lookup"), milestone_count.alias("candidates")),
    )
    return (
        cohort.join(graduation_evidence(records), "pidm", "left")
        .join(student_milestones(records), "pidm", "left")
        .select("pidm", inline(lookup_counts))
        .where("candidates > 1")
    )


def require_no_conflicts(records: Records) -> None:
    """Raise `RosterConflictError` with a few example students if any roster lookup is ambiguous."""
    examples = find_lookup_conflicts(records).orderBy("pidm", "lookup").take(5)
    if examples:
        details = ", ".join(
            f"{row.pidm} ({row.candidates} x {row.lookup})" for row in examples
        )
        raise RosterConflictError(
            f"the roster has ambiguous lookups, among them students {details}"
        )
