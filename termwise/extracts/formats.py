"""Row-level projections that format tables for other offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring, to_date

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.functions.standing import zero_if_null, reported_gpa, terms_needed
from termwise.functions.terms import season_digits, year_digits
from termwise.functions.text import display_name, concat_null_safe, short_zip
from termwise.operators.history import STUDENT_TERM
from termwise.operators.students import undergraduate_credits
from termwise.sources.records import Records

# Minimum billed hours for each financial-aid enrollment status.
LOAD_STATUSES = {
    "Full-time": 12,
    "Three-quarter time": 9,
    "Half-time": 6,
    "Less than half": 0,
}


def billing_lines(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the billed hours and full-time equivalent for each enrollment."""
    return (
        Records(spark, source, config)
        .enrollments()
        .select(
            col("pidm").alias("student"),
            col("term_code").alias("term"),
            col("hours").alias("billed_hours"),
            (col("hours").cast("double") / config.credits_per_term).alias(
                "full_time_equivalent"
            ),
        )
    )


def load_statuses(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each enrollment's financial-aid status, or null for missing or negative hours."""
    status = case_when(
        (col("hours") >= minimum, name) for name, minimum in LOAD_STATUSES.items()
    )
    enrollments = Records(spark, source, config).enrollments()
    return enrollments.select(*STUDENT_TERM, status.alias("load_status"))


def postal_areas(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each address's five-character ZIP and three-character mail sorting prefix."""
    return (
        Records(spark, source, config)
        .students()
        .select(
            "pidm",
            short_zip("zip").alias("zipcode"),
            substring("zip", 1, 3).alias("postal_area"),
        )
    )


def mailing_labels(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Format the name and city/state/ZIP lines for each address, leaving missing parts empty."""
    place_line = concat_null_safe("city", lit(", "), "state", lit(" "), "zip")
    return (
        Records(spark, source, config)
        .students()
        .select(
            "pidm",
            display_name("first", "last").alias("name_line"),
            place_line.alias("place_line"),
        )
    )


def membership_text_keys(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Cast Pathways membership keys to strings, for tools that lose precision on large integers."""
    members = Records(spark, source, config).members()
    return members.select(
        *(col(name).cast("string").alias(name) for name in STUDENT_TERM)
    )


def standings_with_defaults(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return all standings, filling null levels with 'Unknown' and null credits with 0."""
    level = coalesce("level_code", lit("Unknown"))
    return (
        Records(spark, source, config)
        .standings()
        .select(
            "pidm", level.alias("level_code"), zero_if_null("credits").alias("credits")
        )
    )


def term_gpas(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each term GPA truncated to two decimals, as printed on transcripts."""
    snapshots = Records(spark, source, config).snapshots()
    return snapshots.select(
        *STUDENT_TERM, reported_gpa(col("term_gpa")).alias("term_gpa")
    )


def registration_dates(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each registration's activity date and whether it precedes the as-of date."""
    day = to_date("activity_ts")
    is_past = day < to_date(lit(config.as_of.isoformat()))
    registrations = Records(spark, source, config).registrations()
    return registrations.select(
        *STUDENT_TERM, day.alias("activity_date"), is_past.alias("is_past")
    )


def terms_remaining(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the whole terms remaining at the standard load for each undergraduate snapshot."""
    snapshots = Records(spark, source, config).snapshots(level_code=codes.UNDERGRADUATE)
    return snapshots.select(
        *STUDENT_TERM, terms_needed("credits", config).alias("terms_needed")
    )


def degree_progress(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Compute undergraduate degree progress metrics, which are null if credits are unknown."""
    credits = col("credits")
    return undergraduate_credits(Records(spark, source, config)).select(
        "pidm",
        (config.degree_credits - credits).alias("credits_to_go"),
        (credits + config.credits_per_term).alias("credits_next_term"),
        (credits.cast("double") / config.degree_credits).alias("share_earned"),
    )


def enrollment_years(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Parse each enrollment's term code into an integer calendar year and season."""
    term = col("term_code")
    return (
        Records(spark, source, config)
        .enrollments()
        .select(
            *STUDENT_TERM,
            year_digits(term).try_cast("int").alias("calendar_year"),
            season_digits(term).try_cast("int").alias("season"),
        )
    )
