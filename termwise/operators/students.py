"""Student contact details, overall standings and career-course registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termwise import codes
from termwise.functions.standing import reported_gpa
from termwise.functions.text import course_name, display_name, short_zip
from termwise.operators.history import drop_null_keys
from termwise.sources.records import Records, FilterValue


def contacts(students: DataFrame) -> DataFrame:
    """Select identity and contact columns, formatted for the roster."""
    return students.select(
        "pidm",
        "id",
        "first",
        "last",
        display_name("first", "last").alias("name"),
        "email",
        col("city").alias("stu_city"),
        short_zip("zip").alias("zipcode"),
        col("state").alias("stu_state"),
    )


def undergraduate_standings(records: Records) -> DataFrame:
    """Return `pidm`, `credits` and reported `gpa` for every undergraduate standing row."""
    standings = records.standings(level_code=codes.UNDERGRADUATE)
    return standings.select("pidm", "credits", reported_gpa(col("gpa")).alias("gpa"))


def undergraduate_credits(records: Records) -> DataFrame:
    return records.standings(level_code=codes.UNDERGRADUATE).select("pidm", "credits")


def with_credits(df: DataFrame, records: Records) -> DataFrame:
    """Left join distinct undergraduate `credits`; rows fan out if a student has several values."""
    return df.join(undergraduate_credits(records).distinct(), "pidm", "left")


def career_registrations(records: Records, **filters: FilterValue) -> DataFrame:
    config = records.config
    return records.registrations(
        subject=config.career_subject,
        course_number=config.career_course_number,
        **filters,
    )


def career_course_takers(records: Records) -> DataFrame:
    """Return this term's distinct career-course registrants, flagged with `in_career_course`."""
    current_term = records.calendar.current
    registrations = career_registrations(
        records, term_code=current_term, status=codes.REGISTERED
    )
    return (
        registrations.select("pidm")
        .distinct()
        .withColumn("in_career_course", lit(True))
    )


def registered_courses(records: Records) -> DataFrame:
    """Return active registrations with a non-null student, term and `course`."""
    registrations = drop_null_keys(records.registrations(status=codes.REGISTERED))
    return registrations.withColumn("course", course_name()).dropna(
        subset=["subject", "course_number"]
    )
