"""Reports on Pathways membership and year in program."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termwise.config import WINTER_2021, ReportConfig
from termwise.operators.enrollment import latest_terms
from termwise.operators.history import STUDENT_TERM
from termwise.operators.pathways import member_tenure, memberships, year_code
from termwise.operators.relational import filter_not_in
from termwise.sources.records import Records


def pathways_year(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's Pathways membership and supplied year code for their latest term."""
    records = Records(spark, source, config)
    members = memberships(records).withColumn("listed", lit(True))
    return (
        latest_terms(records.enrollments())
        .join(members, STUDENT_TERM, "left")
        .selectExpr(
            "pidm",
            "term_code as termcode",
            "listed is not null as is_member",
            "year_code",
        )
    )


def pathways_year_derivation(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Derive each member's Pathways year from their history, per calendar term of membership.

    A student is in Y1 during the academic year of their first enrollment or membership record, and
    advances every Fall, enrolled or not, up to Y7+. The result matches the `pathways_years` schema,
    so it can replace that table: `Records(..., frames={"pathways_years": derived})`.
    """
    tenure = member_tenure(Records(spark, source, config))
    return tenure.select(
        *STUDENT_TERM, year_code(col("years_since_entry")).alias("year_code")
    )


def pathways_year_disagreements(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the member terms where the derived Pathways year differs from the supplied year."""
    supplied_years = Records(spark, source, config).pathways_years()
    return (
        pathways_year_derivation(spark, source, config)
        .withColumnRenamed("year_code", "derived_year")
        .join(
            supplied_years.withColumnRenamed("year_code", "supplied_year"),
            STUDENT_TERM,
            "left",
        )
        .where("derived_year is distinct from supplied_year")
    )


def non_member_enrollments(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each term's enrolled students who are not Pathways members (SQL NOT IN semantics)."""
    records = Records(spark, source, config)
    enrolled = (
        records.enrollments().where("term_code is not null").select(*STUDENT_TERM)
    )
    return filter_not_in(enrolled, records.members(), "pidm", per=["term_code"])
