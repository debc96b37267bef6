"""Enrollment profiles and cohort membership as of each student's latest term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termwise import codes
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.relational import latest_rows, latest_values
from termwise.sources.records import Records, FilterValue

# Enrollment columns included in the report, and the report's aliases for two of them.
PROFILE_COLUMNS = (
    "pidm",
    "term_code",
    "program",
    "prog_desc",
    "major",
    "campus",
    "coach",
    "partnership",
    "level_code",
    "college",
)
REPORT_COLUMN_ALIASES = {"term_code": "termcode", "level_code": "deg_level"}


def enrollment_profiles(enrollments: DataFrame) -> DataFrame:
    return drop_null_keys(enrollments).select(*PROFILE_COLUMNS)


def latest_profiles(enrollments: DataFrame) -> DataFrame:
    """Return all profiles from each student's latest term, including ties and duplicates."""
    return latest_rows(
        enrollment_profiles(enrollments), ["pidm"], "term_code", never_null=STUDENT_TERM
    )


def latest_terms(enrollments: DataFrame) -> DataFrame:
    """Return one row per student with their `pidm` and latest `term_code`."""
    return (
        drop_null_keys(enrollments)
        .groupBy("pidm")
        .agg(F.max("term_code").alias("term_code"))
    )


def latest_codes(enrollments: DataFrame, *columns: str) -> DataFrame:
    """Return each student's latest `term_code` and the distinct values of `columns` in that term."""
    return latest_values(drop_null_keys(enrollments), ["pidm"], "term_code", columns)


def bachelor_enrollments(records: Records, **filters: FilterValue) -> DataFrame:
    """Return undergraduate enrollments toward a bachelor's degree."""
    degrees = records.config.bachelor_degrees
    return records.enrollments(
        level_code=codes.UNDERGRADUATE, degree=degrees, **filters
    )


def current_undergraduates(records: Records) -> DataFrame:
    """Return the current term's undergraduate enrollments with a non-null `pidm`."""
    current_term = records.calendar.current
    return drop_null_keys(
        records.enrollments(term_code=current_term, level_code=codes.UNDERGRADUATE)
    )


def oldest_cohort_term(records: Records) -> int:
    return min([records.config.cohort_floor, *records.calendar.reporting.codes])


def is_recent_term(records: Records) -> Column:
    """Check if `term_code` could be a cohort member's latest term. Older rows can be pruned."""
    return col("term_code") >= oldest_cohort_term(records)


def is_cohort_term(records: Records) -> Column:
    """Check if `term_code`, as a student's latest term, qualifies them for the report."""
    meets_floor = col("term_code") >= records.config.cohort_floor
    return meets_floor | records.calendar.reporting.contains()


def known_students(records: Records) -> DataFrame:
    return records.students().select("pidm").distinct()


def cohort_terms(records: Records) -> DataFrame:
    """Return `latest_terms` for the cohort, including students missing from the student table."""
    recent = records.enrollments().where(is_recent_term(records))
    return latest_terms(recent).where(is_cohort_term(records))


def known_cohort_terms(records: Records) -> DataFrame:
    """Return `latest_terms` for the students on the roster."""
    return cohort_terms(records).join(known_students(records), "pidm")


def recent_profiles(records: Records) -> DataFrame:
    """Return profiles recent enough to be a cohort member's latest."""
    return enrollment_profiles(records.enrollments().where(is_recent_term(records)))


def cohort_codes(records: Records, *columns: str) -> DataFrame:
    """Return `latest_codes` for cohort members present in the student table."""
    latest = latest_codes(
        records.enrollments().where(is_recent_term(records)), *columns
    )
    return latest.where(is_cohort_term(records)).join(known_students(records), "pidm")
