"""The student roster: 26 columns for every recently enrolled student."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termwise.functions.standing import (
    credit_band_label,
    school_year,
    shown_credits,
    shown_partnership,
)
from termwise.functions.terms import season_and_year
from termwise.functions.text import yes_no
from termwise.operators.enrollment import (
    cohort_terms,
    is_cohort_term,
    is_recent_term,
    known_cohort_terms,
    latest_terms,
    oldest_cohort_term,
    recent_profiles,
)
from termwise.operators.graduation import (
    graduation_evidence,
    graduation_label,
    with_projection,
)
from termwise.operators.history import STUDENT_TERM
from termwise.operators.milestones import student_milestones, transfer_milestone_label
from termwise.operators.pathways import memberships
from termwise.operators.students import (
    career_course_takers,
    contacts,
    undergraduate_standings,
)
from termwise.sources.records import Records
from termwise.sources.schemas import TABLES
from termwise.sources.workspace import materialize

ROSTER_TABLES = tuple(table for table in TABLES if table != "enrollment_changes")
ROSTER_COLUMNS = (
    "pidm",
    "id",
    "first",
    "last",
    "name",
    "email",
    "deg_level",
    "college",
    "program",
    "prog_desc",
    "major",
    "partnership",
    "coach",
    "credits",
    "credit_band",
    "gpa",
    "recent_enrolled",
    "graduation",
    "campus",
    "school_year",
    "transfer_ms",
    "career_advisor",
    "car_218",
    "stu_city",
    "zipcode",
    "stu_state",
)
_PASSTHROUGH_COLUMNS = ("college", "prog_desc", "major", "coach", "gpa")
_DISPLAY_COLUMN_SOURCES = {
    "deg_level": "level_code",
    "partnership": "shown_partnership",
    "credits": "shown_credits",
}


def build_roster(
    records: Records, columns: Sequence[str] = ROSTER_COLUMNS
) -> DataFrame:
    """Build the deduplicated roster with the given `columns`, which must include `pidm`.

    A student has multiple rows only if their source records conflict.
    """
    academic_df = academic_rows(records, cohort_terms(records), columns)
    return _with_contacts(academic_df, records, columns).select(*columns)


def roster_labels(records: Records, *columns: str) -> DataFrame:
    """Return `pidm` and the given academic roster columns, for reports that tolerate duplicates."""
    return academic_rows(records, known_cohort_terms(records), ["pidm", *columns])


def academic_rows(
    records: Records, cohort: DataFrame, columns: Sequence[str] = ROSTER_COLUMNS
) -> DataFrame:
    """Build roster rows without contact details or deduplication.

    `cohort` holds each student's `pidm` and latest term.
    """
    unused_columns = [name for name in _PASSTHROUGH_COLUMNS if name not in columns]
    rule_inputs = _join_rule_inputs(
        records, cohort, _dated_facts(records), unused_columns
    )
    return _select_display_columns(
        _with_dated_labels(_with_undated_labels(rule_inputs, records), records), columns
    )


def undated_roster(reports: Sequence[Records]) -> DataFrame:
    """Materialize the base roster shared by reports that differ only in as-of date and year."""
    cohort_floor = min(map(oldest_cohort_term, reports))
    base_records = reports[0].replace(
        replace(reports[0].config, cohort_floor=cohort_floor)
    )
    df = _with_undated_labels(
        _join_rule_inputs(base_records, cohort_terms(base_records)), base_records
    )
    return materialize(
        _with_contacts(df, base_records, ROSTER_COLUMNS), "undated-roster"
    )


def dated_roster(base_roster: DataFrame, records: Records) -> DataFrame:
    """Derive the result of `build_roster(records)` from an `undated_roster` covering its cohort."""
    cohort_df = base_roster.where(is_cohort_term(records))
    students = _join_lookups(latest_terms(cohort_df), _dated_facts(records))
    labelled = _with_dated_labels(cohort_df.join(students, STUDENT_TERM), records)
    return _select_display_columns(labelled, ROSTER_COLUMNS).distinct()


def _dated_facts(records: Records) -> list[DataFrame]:
    """Return the lookups that depend on the current term or reporting year, unique by student."""
    return [
        graduation_evidence(records),
        student_milestones(records),
        career_course_takers(records),
    ]


def _join_rule_inputs(
    records: Records,
    cohort: DataFrame,
    facts: Sequence[DataFrame] = (),
    unused_columns: Sequence[str] = (),
) -> DataFrame:
    """Join the labelling rule inputs for every latest enrollment and standing in the cohort.

    Histories are first reduced to one row per student, so those joins share one partitioning and
    have no hot key. Enrollment profiles are unbounded per student, so they are joined last, on
    student and term: that join has its own shuffle, whose skewed partitions Spark can split.
    """
    students = cohort.join(
        memberships(records).where(is_recent_term(records)), STUDENT_TERM, "left"
    )
    standings = undergraduate_standings(records).drop(*unused_columns).distinct()
    profiles = recent_profiles(records).drop(*unused_columns).distinct()
    return profiles.join(_join_lookups(students, [*facts, standings]), STUDENT_TERM)


def _with_undated_labels(df: DataFrame, records: Records) -> DataFrame:
    config = records.config
    level = col("level_code")
    partnership = col("partnership")
    credits = col("credits")
    display_credits = shown_credits(level, credits)
    return df.withColumns(
        {
            "shown_partnership": shown_partnership(partnership, config),
            "shown_credits": display_credits,
            "credit_band": credit_band_label(display_credits, config),
            "recent_enrolled": season_and_year(col("term_code")),
            "school_year": school_year(
                level, partnership, col("year_code"), credits, config
            ),
            "career_advisor": records.advisor_rules.advisor(),
        }
    )


def _with_dated_labels(df: DataFrame, records: Records) -> DataFrame:
    return with_projection(df, records).withColumns(
        {
            "graduation": graduation_label(records.config),
            "transfer_ms": transfer_milestone_label(records.config),
            "car_218": yes_no(col("in_career_course")),
        }
    )


def _select_display_columns(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the output columns, replacing raw values with display values.

    Must run after labelling, because the rules read the raw partnership and credits.
    """
    source_columns = {name: name for name in labelled.columns} | _DISPLAY_COLUMN_SOURCES
    return labelled.selectExpr(
        *(
            f"`{source_columns[name]}` as `{name}`"
            for name in columns
            if name in source_columns
        )
    )


def _with_contacts(
    academic_df: DataFrame, records: Records, columns: Sequence[str]
) -> DataFrame:
    """Join the requested contact columns to the academic rows.

    No rule reads contact details, so each side is deduplicated before the join, on narrower rows.
    """
    all_contacts = contacts(records.students())
    selected_contacts = all_contacts.drop(*set(all_contacts.columns) - set(columns))
    return academic_df.distinct().join(selected_contacts.distinct(), "pidm")


def _join_lookups(students: DataFrame, lookups: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, lookup: acc.join(lookup, "pidm", "left"), lookups, students
    )
