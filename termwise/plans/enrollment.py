"""Reports on the term calendar, the active cohort, and current and prior enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import shown_partnership
from termwise.functions.terms import season_and_year
from termwise.operators.enrollment import (
    REPORT_COLUMN_ALIASES,
    bachelor_enrollments,
    known_cohort_terms,
    latest_codes,
    latest_profiles,
    latest_terms,
    recent_profiles,
)
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.students import contacts
from termwise.sources.records import Records


def term_calendar(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the term calendar with this run's reporting, current and upcoming terms marked.

    The counters number the current and later terms from 1, with and without summer terms.
    """
    records = Records(spark, source, config)
    calendar = records.calendar
    return records.read("termcodes").select(
        "term_code",
        "term_desc",
        "term_fa_proc_yr",
        calendar.reporting.contains().alias("is_reporting"),
        col("term_code").eqNullSafe(calendar.current_code).alias("is_current"),
        calendar.ahead.position().alias("all_counter"),
        calendar.regular_ahead.position().alias("regular_counter"),
    )


def latest_enrollment(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's program, campus, coach and level in their latest term, keeping ties."""
    enrollments = Records(spark, source, config).enrollments()
    return latest_profiles(enrollments).withColumnsRenamed(REPORT_COLUMN_ALIASES)


def active_cohort(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return known students last enrolled in a reporting term, or in or after the cutoff term.

    There is no upper bound, so a future enrollment counts as the student's latest.
    """
    records = Records(spark, source, config)
    cohort = (
        recent_profiles(records)
        .distinct()
        .join(known_cohort_terms(records), STUDENT_TERM)
    )
    return cohort.withColumnsRenamed(REPORT_COLUMN_ALIASES)


def student_contact(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's identity and contact details, with a display name and short ZIP."""
    return contacts(Records(spark, source, config).students()).distinct()


def term_label(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Label each student's latest term with the season and year parsed from its term code."""
    latest = latest_terms(Records(spark, source, config).enrollments())
    labelled = latest.withColumn("recent_enrolled", season_and_year(col("term_code")))
    return labelled.withColumnsRenamed(REPORT_COLUMN_ALIASES)


def partnership_group(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's latest partnership and the reporting group it maps to."""
    return latest_codes(
        Records(spark, source, config).enrollments(), "partnership"
    ).select(
        "pidm",
        col("partnership").alias("raw_partnership"),
        shown_partnership(col("partnership"), config).alias("partnership"),
    )


def current_billed_hours(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the billed hours of each current-term enrollment, without student keys."""
    records = Records(spark, source, config)
    return records.enrollments(term_code=records.calendar.current).select("hours")


def first_term_past_year(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each bachelor's student's first provisional term in the year before this term."""
    records = Records(spark, source, config)
    enrollments = drop_null_keys(
        bachelor_enrollments(records, status=config.past_year_status)
    )
    past_year_enrollments = enrollments.where(_in_past_year(records))
    return past_year_enrollments.groupBy("pidm").agg(
        F.min("term_code").alias("termcode")
    )


def last_prior_term(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each degree-seeking bachelor's student's latest term before the current one."""
    records = Records(spark, source, config)
    enrollments = bachelor_enrollments(records, status=codes.DEGREE_SEEKING)
    prior_enrollments = enrollments.where(
        col("term_code") < records.calendar.current_code
    )
    return latest_terms(prior_enrollments).withColumnsRenamed(REPORT_COLUMN_ALIASES)


def second_term_students(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Flag whether each current bachelor's student is in their second term.

    The flag is true when their first term in the past year is also their latest prior term.
    """
    records = Records(spark, source, config)
    term = col("term_code")
    current_term = records.calendar.current_code
    return (
        drop_null_keys(bachelor_enrollments(records, status=codes.DEGREE_SEEKING))
        .where(term <= current_term)
        .groupBy("pidm")
        .agg(
            F.min(when(_in_past_year(records), term)).alias("first_term"),
            F.max(when(term < current_term, term)).alias("last_term"),
            bool_or(term == current_term).alias("is_current"),
        )
        .where("is_current")
        .selectExpr(
            "pidm",
            "first_term",
            "last_term",
            "(first_term = last_term) is true as is_second_term",
        )
    )


def _in_past_year(records: Records) -> Column:
    current_term = records.calendar.current_code
    return (col("term_code") >= current_term - codes.TERM_CODE_YEAR_OFFSET) & (
        col("term_code") < current_term
    )
