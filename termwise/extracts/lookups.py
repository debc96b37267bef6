"""Extracts that combine tables using joins and subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    format_string,
    isnotnull,
    raise_error,
    when,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import terms_needed
from termwise.operators.enrollment import known_students
from termwise.operators.graduation import open_applications, prior_snapshots
from termwise.operators.history import STUDENT_TERM, drop_null_keys, snapshot_sort_key
from termwise.operators.relational import filter_not_in
from termwise.operators.students import (
    undergraduate_credits,
    undergraduate_standings,
    with_credits,
)
from termwise.sources.records import Records


def current_class_list(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the display id, program and campus of each known student enrolled this term."""
    records = Records(spark, source, config)
    enrollments = records.enrollments(term_code=records.calendar.current)
    student_ids = records.students().select("pidm", "id").distinct()
    return student_ids.join(
        enrollments.select("pidm", "program", "campus").distinct(), "pidm"
    )


def students_with_standing(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return all known students with their undergraduate credits and GPA, or nulls if missing."""
    records = Records(spark, source, config)
    return known_students(records).join(
        undergraduate_standings(records).distinct(), "pidm", "left"
    )


def enrollments_with_pathways_year(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Left join enrollments to the supplied Pathways years on student and term."""
    records = Records(spark, source, config)
    enrollments = records.enrollments().select(*STUDENT_TERM, "partnership")
    return enrollments.join(records.pathways_years(), STUDENT_TERM, "left")


def projected_aid_years(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Project each student's completion term and financial-aid year, counting summer terms."""
    records = Records(spark, source, config)
    upcoming_terms = records.calendar.ahead
    terms = records.read("termcodes", term_code=upcoming_terms.codes)
    # Safe to broadcast: the calendar's size is validated before upcoming terms are resolved.
    numbered_terms = broadcast(terms.withColumn("counter", upcoming_terms.position()))
    return (
        with_credits(known_students(records), records)
        .join(numbered_terms, terms_needed("credits", config) == col("counter"), "left")
        .select("pidm", "credits", "term_code", "term_fa_proc_yr")
    )


def alumni_emails(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the email addresses of students who hold a degree."""
    records = Records(spark, source, config)
    emails = records.students().select("pidm", "email").dropna().distinct()
    return emails.join(records.awards().select("pidm").distinct(), "pidm", "left_semi")


def current_non_members(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return this term's non-Pathways students; empty if a member id is null, as in SQL NOT IN."""
    records = Records(spark, source, config)
    current_term = records.calendar.current
    enrolled = records.enrollments(term_code=current_term).select(*STUDENT_TERM)
    members = records.members(term_code=current_term)
    return filter_not_in(enrolled, members, "pidm", per=["term_code"]).select("pidm")


def graduation_flags(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Flag whether each known student ever applied to graduate and whether they lack a degree."""
    records = Records(spark, source, config)
    applicants = records.applications().selectExpr("pidm", "true as applied").distinct()
    graduates = records.awards().selectExpr("pidm", "true as awarded").distinct()
    return (
        known_students(records)
        .join(applicants, "pidm", "left")
        .join(graduates, "pidm", "left")
        .selectExpr(
            "pidm",
            "applied is not null as has_applied",
            "awarded is null as lacks_degree",
        )
    )


def applications_met(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Flag whether each distinct application has an award for the same student and term."""
    records = Records(spark, source, config)
    awards = (
        records.table("graduation_table").select("deg_pidm", "deg_term_code").distinct()
    )
    matching_awards = awards.where(
        (col("deg_pidm") == col("pidm").outer())
        & (col("deg_term_code") == col("term_code").outer())
    )
    applications = (
        drop_null_keys(records.applications()).select(*STUDENT_TERM).distinct()
    )
    return applications.withColumn("is_met", matching_awards.exists())


def graduation_prospects(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Undergraduates who have a pending application or the credits of the top band."""
    records = Records(spark, source, config)
    students = (
        undergraduate_credits(records)
        .groupBy("pidm")
        .agg(F.max("credits").alias("credits"))
    )
    has_applied = col("pidm").isin(open_applications(records).select("pidm").distinct())
    is_senior = col("credits") >= config.credit_bands[-1].low
    return students.where(isnotnull("pidm") & (has_applied | is_senior))


def applied_terms(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    strict: bool = False,
) -> DataFrame:
    """The term of each known student's one pending application, or null without one.

    A student with several is shown as ambiguous, or with `strict` fails the query.
    """
    records = Records(spark, source, config)
    applications = open_applications(records).groupBy("pidm")
    summary = applications.agg(
        count("*").alias("count"), F.min("term_desc").alias("term_desc")
    )
    error_expr = raise_error(
        format_string("student %d has several applications", "pidm")
    )
    when_multiple = when(col("count") > 1, error_expr if strict else codes.AMBIGUOUS)
    students = known_students(records).join(summary, "pidm", "left")
    return students.select(
        "pidm", when_multiple.otherwise(col("term_desc")).alias("applied_term")
    )


def current_opening_credits(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return this term's students with their latest undergraduate snapshot from a prior term."""
    records = Records(spark, source, config)
    latest = (
        prior_snapshots(records)
        .groupBy("pidm")
        .agg(F.max(snapshot_sort_key()).alias("snapshot"))
    )
    enrolled = (
        records.enrollments(term_code=records.calendar.current)
        .select("pidm")
        .distinct()
    )
    return enrolled.join(latest, "pidm").selectExpr(
        "pidm", "snapshot.term_code as snapshot_term", "snapshot.credits"
    )


def year_on_year_returners(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return students enrolled both this term and a year ago, with billed hours for each term."""
    records = Records(spark, source, config)
    current_term = records.calendar.current_code
    loads = (
        drop_null_keys(records.enrollments())
        .groupBy(*STUDENT_TERM)
        .agg(F.max("hours").alias("hours"))
    )
    current_loads = loads.where(col("term_code") == current_term)
    prior_year_loads = loads.where(
        col("term_code") == current_term - codes.TERM_CODE_YEAR_OFFSET
    )
    return current_loads.selectExpr("pidm", "hours as hours_now").join(
        prior_year_loads.selectExpr("pidm", "hours as hours_year_ago"), "pidm"
    )
