"""Pathways membership, and a member's year in the program."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when

from termwise import codes
from termwise.functions.choices import element_at_or_null
from termwise.functions.terms import academic_year
from termwise.operators.history import STUDENT_TERM, drop_null_keys, term_window
from termwise.operators.relational import union_by_name
from termwise.sources.records import Records


def memberships(records: Records) -> DataFrame:
    """Return one row per member and term, with the source `year_code` if there is one."""
    members = drop_null_keys(records.members()).distinct()
    return members.join(records.pathways_years(), STUDENT_TERM, "left")


def member_tenure(records: Records) -> DataFrame:
    """Compute each member's tenure as of each calendar term in which they are a member.

    `years_since_entry` counts academic years from the student's first enrollment or membership, and
    `years_since_joining` from their first membership; both are 1-based. `terms_enrolled` and
    `terms_listed` are cumulative term counts. Later terms never affect a row.
    """
    calendar = records.calendar.all
    activity = union_by_name(
        records.enrollments().selectExpr("pidm", "term_code", "true as enrolled"),
        records.members().selectExpr("pidm", "term_code", "true as listed"),
    )
    year = coalesce(
        calendar.academic_year_at(calendar.position()), academic_year(col("term_code"))
    )
    terms = (
        drop_null_keys(activity)
        .where(calendar.contains())
        .groupBy(*STUDENT_TERM)
        .agg(F.max("enrolled").alias("enrolled"), F.max("listed").alias("listed"))
        .withColumn("year", year)
    )
    cumulative_window = term_window()

    def years_since(start_year: Column) -> Column:
        return (col("year") - F.min(start_year).over(cumulative_window) + 1).cast("int")

    tenure = terms.select(
        *STUDENT_TERM,
        "listed",
        years_since(col("year")).alias("years_since_entry"),
        years_since(when(col("listed"), col("year"))).alias("years_since_joining"),
        count("enrolled").over(cumulative_window).alias("terms_enrolled"),
        count("listed").over(cumulative_window).alias("terms_listed"),
    )
    return tenure.where("listed").drop("listed")


def year_code(year: Column) -> Column:
    """Map a 1-based program year to its code, clamping later years to the last code."""
    return element_at_or_null(
        lit(list(codes.PATHWAYS_YEARS)), least(year, lit(len(codes.PATHWAYS_YEARS)))
    )
