"""Time-series operations on student records across terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from termwise.functions.standing import zero_if_null
from termwise.operators.relational import union_by_name

STUDENT_TERM = ["pidm", "term_code"]


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null `pidm` or `term_code`."""
    return df.where("pidm is not null and term_code is not null")


def term_window(key: Sequence[str] = ("pidm",)) -> WindowSpec:
    """Return a window partitioned by `key` and ordered by term. Expects one row per key and term."""
    return Window.partitionBy(*key).orderBy("term_code")


def snapshot_sort_key() -> Column:
    """Return a sort key whose maximum is the latest snapshot, breaking ties by highest credits."""
    return struct("term_code", zero_if_null("credits").alias("credits"))


def with_opening_credits(
    events: DataFrame, snapshots: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate `events` by key and term, and as-of join the credits held at the start of the term.

    Besides `aggregates`, each row gets `snapshot_term` and `credits` from the key's latest snapshot
    strictly before that term, or nulls. Both inputs are unioned and aggregated by term, then the
    latest snapshot is forward-filled, which avoids joining each event to the full history.
    """
    closing_credits = snapshots.select(
        *key, "term_code", zero_if_null("credits").alias("_closing")
    )
    terms = (
        union_by_name(events.withColumn("_is_event", lit(True)), closing_credits)
        .dropna(subset=[*key, "term_code"])
        .groupBy(*key, "term_code")
        .agg(
            *(F.max(name).alias(name) for name in ("_is_event", "_closing")),
            *aggregates,
        )
    )
    prior_terms_window = term_window(key).rowsBetween(Window.unboundedPreceding, -1)
    snapshot_term = when(isnotnull("_closing"), col("term_code"))
    opening_columns = {
        "snapshot_term": F.max(snapshot_term).over(prior_terms_window),
        "credits": last("_closing", ignorenulls=True).over(prior_terms_window),
    }
    return (
        terms.withColumns(opening_columns)
        .where("_is_event")
        .drop("_is_event", "_closing")
    )


def term_programs(enrollments: DataFrame) -> DataFrame:
    """Return one program per student and term, choosing the lowest code if there are several."""
    in_program = drop_null_keys(enrollments).where("program is not null")
    return in_program.groupBy(*STUDENT_TERM).agg(F.min("program").alias("program"))


def versions(states: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 versions from one row per student and term.

    A new version starts when the tracked columns differ from the student's previous term.
    `valid_from` is inclusive; `valid_to` is exclusive and is the next version's first term.
    """
    state = struct(*tracked_columns)
    flagged = states.withColumn(
        "_same", equal_null(state, lag(state).over(term_window()))
    )
    return flagged.where("not _same").select(
        "pidm",
        row_number().over(term_window()).alias("version_no"),
        *tracked_columns,
        col("term_code").alias("valid_from"),
        lead("term_code").over(term_window()).alias("valid_to"),
    )
