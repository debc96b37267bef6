"""Extracts that aggregate, deduplicate and rank rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, zeroifnull

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.operators.graduation import open_applications, reporting_awards
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.numbering import number_rows
from termwise.sources.calendar import TermList
from termwise.sources.records import Records


def registration_freshness(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return one row with the latest registration timestamp and term, or nulls for empty input."""
    return (
        Records(spark, source, config)
        .registrations()
        .agg(
            F.max("activity_ts").alias("last_activity"),
            F.max("term_code").alias("highest_term"),
        )
    )


def peak_loads(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's maximum billed hours in a single enrollment."""
    enrollments = drop_null_keys(Records(spark, source, config).enrollments())
    return enrollments.groupBy("pidm").agg(F.max("hours").alias("peak_hours"))


def entry_terms(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the term in which each student first enrolled."""
    enrollments = drop_null_keys(Records(spark, source, config).enrollments())
    return enrollments.groupBy("pidm").agg(F.min("term_code").alias("entry_term"))


def drop_counts(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count course drops and withdrawals per student and term."""
    drops = drop_null_keys(
        Records(spark, source, config).registrations(status=codes.DROPPED)
    )
    return drops.groupBy(*STUDENT_TERM).agg(count("*").alias("drops"))


def programs_tried(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the distinct (student, level, program) combinations across all enrollments."""
    enrollments = Records(spark, source, config).enrollments()
    return enrollments.select("pidm", "level_code", "program").distinct()


def commencement_list(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return this year's graduates and pending applicants, deduplicated by student and term."""
    records = Records(spark, source, config)
    return reporting_awards(records).unionByName(open_applications(records)).distinct()


def degree_audit_queue(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Number pending applications in audit order: earliest term first, then by student key."""
    records = Records(spark, source, config)
    applications = drop_null_keys(records.applications()).select(*STUDENT_TERM)
    pending = applications.where(col("term_code") >= records.calendar.current_code)
    return number_rows(pending.distinct(), ["term_code", "pidm"], "queue_no")


def drop_ranking(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Rank `drop_counts` by drops descending, breaking ties by student and then term."""
    order_by = [desc("drops"), *STUDENT_TERM]
    return number_rows(drop_counts(spark, source, config), order_by, "place")


def current_term_headcount(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return one row with the current term and its distinct student count."""
    records = Records(spark, source, config)
    calendar = records.calendar
    return records.enrollments(term_code=calendar.current).agg(
        calendar.current_code.alias("current_term"),
        count_distinct("pidm").alias("students"),
    )


def reporting_term_headcounts(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count the students enrolled in each term of the reporting year."""
    records = Records(spark, source, config)
    headcounts = _count_students_by_term(records, records.calendar.reporting)
    return headcounts.selectExpr("term_code as termcode", "students")


def bookings_ahead(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the current and future terms, numbered from 1, with their headcounts to date."""
    records = Records(spark, source, config)
    return _count_students_by_term(records, records.calendar.ahead)


def regular_bookings_ahead(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return `bookings_ahead` for regular terms only, skipping summers in the numbering."""
    records = Records(spark, source, config)
    return _count_students_by_term(records, records.calendar.regular_ahead)


def _count_students_by_term(records: Records, terms: TermList) -> DataFrame:
    enrollments = records.enrollments(term_code=terms.codes)
    counts = enrollments.groupBy("term_code").agg(
        count_distinct("pidm").alias("students")
    )
    term_details = records.read("termcodes", term_code=terms.codes)
    return term_details.join(counts, "term_code", "left").select(
        "term_desc",
        "term_code",
        "term_fa_proc_yr",
        terms.position().alias("counter"),
        zeroifnull("students").alias("students"),
    )
