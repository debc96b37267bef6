"""Determine each student's recorded or projected graduation term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from termwise import codes
from termwise.config import ReportConfig
from termwise.functions.choices import case_when, lookup
from termwise.functions.standing import (
    is_pathways,
    is_transfer,
    zero_if_null,
    terms_needed,
)
from termwise.functions.text import concat_null_safe
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.relational import union_by_name
from termwise.sources.records import Records

# Recorded graduation lookups in order of precedence, mapped to their label suffixes.
AWARD = "award"
APPLICATION = "application"
ON_TRACK = "on_track"
LOOKUP_SUFFIXES = {
    AWARD: codes.GRADUATE_SUFFIX,
    APPLICATION: codes.APPLICANT_SUFFIX,
    ON_TRACK: codes.ESTIMATED_SUFFIX,
}


def reporting_awards(records: Records) -> DataFrame:
    """Return all degrees awarded in a reporting term."""
    return records.awards(term_code=records.calendar.reporting.codes).select(
        "pidm", "term_desc"
    )


def open_applications(records: Records) -> DataFrame:
    """Return all applications to graduate in the current term or later."""
    is_pending = col("term_code") >= records.calendar.current_code
    return records.applications().where(is_pending).select("pidm", "term_desc")


def prior_snapshots(records: Records) -> DataFrame:
    """Return undergraduate credit snapshots before the current term, with null credits set to 0."""
    snapshots = drop_null_keys(records.snapshots(level_code=codes.UNDERGRADUATE))
    prior = snapshots.where(col("term_code") < records.calendar.current_code)
    return prior.select("pidm", "term_code", zero_if_null("credits").alias("credits"))


def current_billed_enrollments(records: Records) -> DataFrame:
    """Return the current term's enrollments with non-null billed `hours`."""
    current = records.enrollments(term_code=records.calendar.current)
    return current.where("hours is not null").select("pidm", "term_desc", "hours")


def latest_billed_snapshots(records: Records) -> DataFrame:
    """Return each billed student's latest prior snapshots, with ties, for the on-track lookup."""
    snapshots = prior_snapshots(records)
    billed = current_billed_enrollments(records).selectExpr("pidm", "true as billed")
    last_terms = (
        union_by_name(snapshots.drop("credits"), billed)
        .groupBy("pidm")
        .agg(F.max("term_code").alias("term_code"), F.max("billed").alias("billed"))
    )
    return snapshots.join(last_terms.where("billed"), STUDENT_TERM, "left_semi")


def graduation_evidence(records: Records) -> DataFrame:
    """One row per student with an award this year, a pending application or enough credits.

    `lookup` is the first of those three that has anything on the student, `candidates` its number
    of answers, and `recorded_graduation` the label: ambiguous unless there is exactly one answer.
    """
    lookup_type = col("lookup")
    precedence = array_position(lit(list(LOOKUP_SUFFIXES)), lookup_type)
    totals = (
        F.sum(when(lookup_type == name, col("answers"))) for name in LOOKUP_SUFFIXES
    )
    best_matches = (
        _count_lookup_matches(records)
        .groupBy("pidm")
        .agg(
            min_by(struct("lookup", "term_desc"), precedence).alias("best"),
            coalesce(*totals).alias("candidates"),
        )
    )
    single_match_label = concat_null_safe(
        "best.term_desc", lookup(col("best.lookup"), LOOKUP_SUFFIXES)
    )
    label = when(col("candidates") > 1, codes.AMBIGUOUS).otherwise(single_match_label)
    return best_matches.select(
        "pidm", "best.lookup", "candidates", label.alias("recorded_graduation")
    )


def _count_lookup_matches(records: Records) -> DataFrame:
    """Count matches per student, `lookup` and `term_desc` in the `answers` column.

    Awards in the same term count as one match. Each application counts separately, as does each
    pair of a current billed enrollment and a latest snapshot that together meet the degree credit
    requirement. To count these pairs without a many-to-many join, enrollments (by credits needed)
    and snapshots (by credits earned) are sorted together in descending order. A running total then
    gives the number of snapshots with enough credits.
    """
    credits_needed = records.config.degree_credits - col("hours")
    combined = union_by_name(
        reporting_awards(records).withColumn("lookup", lit(AWARD)),
        open_applications(records).withColumn("lookup", lit(APPLICATION)),
        current_billed_enrollments(records).withColumns(
            {"lookup": lit(ON_TRACK), "credits": credits_needed}
        ),
        latest_billed_snapshots(records).withColumnRenamed(
            "term_code", "snapshot_term"
        ),
    )
    credits_window = Window.partitionBy("pidm").orderBy(desc("credits"))
    student_window = credits_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    qualifying_snapshot_count = expr("sum(if(lookup is null, count, 0))").over(
        credits_window
    )
    lookup_type = col("lookup")
    row_count = col("count")
    match_count = case_when(
        [
            (lookup_type == AWARD, 1),
            (lookup_type == APPLICATION, row_count),
            (lookup_type == ON_TRACK, row_count * qualifying_snapshot_count),
        ]
    )
    return (
        combined.where("pidm is not null")
        .groupBy("pidm", "lookup", "term_desc", "snapshot_term", "credits")
        .count()
        .withColumn("last_term", F.max("snapshot_term").over(student_window))
        .where("lookup is not null or snapshot_term = last_term")
        .select("pidm", "lookup", "term_desc", match_count.alias("answers"))
        .where("answers > 0")
    )


def with_projection(df: DataFrame, records: Records) -> DataFrame:
    """Add `terms_needed`, computed from raw `credits`, and the projected graduation terms.

    `regular_term` skips summers and `any_term` includes them; both count from the current term.
    Each is null if it falls beyond the calendar, and both are null if no more terms are needed.
    """
    calendar = records.calendar
    remaining_terms = col("terms_needed")
    return df.withColumn(
        "terms_needed", terms_needed("credits", records.config)
    ).withColumns(
        {
            "regular_term": calendar.regular_ahead.description_at(remaining_terms),
            "any_term": calendar.ahead.description_at(remaining_terms),
        }
    )


def graduation_label(config: ReportConfig) -> Column:
    """Build the graduation label from `recorded_graduation`, the projection and raw `partnership`.

    A recorded graduation takes precedence over the projection. Projections exclude summers for
    Pathways students and include them for transfer students. Other students are not projected.
    """
    regular_term = col("regular_term")
    any_term = col("any_term")
    projected = case_when(
        [
            (regular_term.isNull() | any_term.isNull(), codes.NOT_PROJECTED),
            (is_pathways(), concat(regular_term, lit(codes.ESTIMATED_SUFFIX))),
            (is_transfer(config), concat(any_term, lit(codes.ESTIMATED_SUFFIX))),
        ],
        codes.MISSED,
    )
    return coalesce("recorded_graduation", projected)
