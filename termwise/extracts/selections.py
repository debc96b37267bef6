"""Extracts that filter a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, lit

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import isin_pushdown
from termwise.functions.terms import season_digits
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.relational import latest_rows
from termwise.operators.students import career_registrations, undergraduate_standings
from termwise.sources.records import Records
from termwise.sources.schemas import stored_names

# Course loads outside this range of billed hours require advisor approval.
LEAST_HOURS, MOST_HOURS = 6, 18


def enrollment_extract(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the full, schema-validated enrollment table with empty strings converted to null."""
    return Records(spark, source, config).table("enrollment_table")


def report_year_enrollments(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return enrollments in the report's academic year, with that year added as a column."""
    records = Records(spark, source, config)
    terms = records.calendar.all.where(lambda term: term.academic_year == config.year)
    enrollments = records.enrollments(term_code=terms.codes)
    return enrollments.select(
        lit(config.year).alias("academic_year"), *STUDENT_TERM, "program"
    )


def past_overloads(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return past undergraduate enrollments above the maximum hours, from the cohort floor on."""
    records = Records(spark, source, config)
    term = col("term_code")
    return (
        records.enrollments(level_code=codes.UNDERGRADUATE)
        .where((term >= config.cohort_floor) & (term < records.calendar.current_code))
        .where(col("hours") > MOST_HOURS)
        .select(*STUDENT_TERM, "hours")
    )


def enrollments_needing_approval(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return new-student enrollments that are not degree-seeking or are below the minimum hours."""
    needs_approval = (col("status") != codes.DEGREE_SEEKING) | (
        col("hours") < LEAST_HOURS
    )
    enrollments = Records(spark, source, config).enrollments(category=codes.NEW_STUDENT)
    flagged = enrollments.where(isnotnull("pidm") & needs_approval)
    return flagged.select(*STUDENT_TERM, "status", "hours")


def transfer_enrollments(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return enrollments with a transfer partnership."""
    partnerships = config.as_written(config.transfer_partnerships)
    enrollments = Records(spark, source, config).enrollments(partnership=partnerships)
    return enrollments.select(*STUDENT_TERM, "partnership")


def non_transfer_enrollments(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return enrollments with a non-transfer partnership, excluding null or empty partnerships."""
    excluded = ["", *config.as_written(config.transfer_partnerships)]
    is_non_transfer = ~isin_pushdown(
        stored_names("enrollment_table")["partnership"], excluded
    )
    enrollments = Records(spark, source, config).read_where(
        "enrollment_table", is_non_transfer
    )
    return enrollments.select(*STUDENT_TERM, "partnership")


def sophomore_standings(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return undergraduate standings in the second credit band, bounds inclusive."""
    band = config.credit_bands[1]
    standings = undergraduate_standings(Records(spark, source, config))
    return standings.where(col("credits").between(band.low, band.high))


def incomplete_enrollments(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return enrollments that are missing a program, a coach or billed hours."""
    raw_names = stored_names("enrollment_table")
    program, coach, hours = (
        col(raw_names[name]) for name in ("program", "coach", "hours")
    )
    predicate = (
        program.isNull()
        | (program == "")
        | coach.isNull()
        | (coach == "")
        | hours.isNull()
    )
    incomplete = Records(spark, source, config).read_where(
        "enrollment_table", predicate
    )
    return incomplete.select(*STUDENT_TERM, "program", "coach", "hours")


def regular_career_registrations(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return career-course registrations whose term code indicates a regular season."""
    is_regular_season = season_digits(col("term_code")).isin(*config.regular_seasons)
    registrations = career_registrations(Records(spark, source, config))
    return registrations.where(is_regular_season).select(*STUDENT_TERM, "status")


def above_average_loads(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return current enrollments with billed hours above the term average."""
    records = Records(spark, source, config)
    enrollments = records.enrollments(term_code=records.calendar.current).select(
        "pidm", "hours"
    )
    return enrollments.where(col("hours") > enrollments.agg(avg("hours")).scalar())


def last_snapshots(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the latest credit snapshots per student and level, keeping ties."""
    snapshots = drop_null_keys(Records(spark, source, config).snapshots()).drop(
        "term_gpa"
    )
    return latest_rows(
        snapshots, ["pidm", "level_code"], "term_code", never_null=STUDENT_TERM
    )


def latest_applications(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's applications for their latest application term, keeping ties."""
    applications = drop_null_keys(Records(spark, source, config).applications())
    return latest_rows(applications, ["pidm"], "term_code", never_null=STUDENT_TERM)
