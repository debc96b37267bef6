"""Data quality checks for the roster's assumptions about its source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.functions.standing import is_pathways, zero_if_null
from termwise.operators.history import STUDENT_TERM, drop_null_keys, snapshot_sort_key
from termwise.operators.relational import repartition_by_row_count, union_by_name
from termwise.session import run_concurrently
from termwise.sources.records import Records
from termwise.sources.workspace import materialize

EXPECTED_KEYS = {
    "student_table": ["pidm"],
    "enrollment_table": ["pidm", "term_code"],
    "gpa_table": ["pidm", "level_code"],
    "gpa_term_table": ["pidm", "level_code", "term_code"],
    "hp3_table": ["pidm", "term_code"],
}


def source_key_audit(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Report unique key violations in the source tables.

    `versions` is 1 for harmless exact duplicates and higher for conflicting rows. Duplicates are
    detected from the key columns alone, and only those rows are then compared on all columns.
    """
    records = Records(spark, source, config)
    audits = (
        partial(_find_duplicate_keys, records.read(table), table)
        for table in EXPECTED_KEYS
    )
    columns = ["table_name", "pidm", "level_code", "term_code", "row_count", "versions"]
    return union_by_name(*run_concurrently(spark, audits, len(EXPECTED_KEYS))).select(
        *columns
    )


def _find_duplicate_keys(rows: DataFrame, table: str) -> DataFrame:
    key = EXPECTED_KEYS[table]
    duplicate_keys = rows.dropna(subset=key).groupBy(*key).count().where("count > 1")
    return (
        rows.join(materialize(duplicate_keys, "repeated-keys"), key, "left_semi")
        .groupBy(*rows.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .withColumn("table_name", lit(table))
    )


def credit_reconciliation(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Report students whose overall credits do not match their latest prior-term snapshot.

    The milestone uses overall credits and the graduation estimate uses the snapshot, so for these
    students the two labels can contradict each other.
    """
    records = Records(spark, source, config)
    key = ["pidm", "level_code"]
    prior_snapshots = records.snapshots().where(
        col("term_code") < records.calendar.current_code
    )
    latest_snapshot = F.max("snapshot")
    comparison = (
        union_by_name(
            records.standings().select(*key, zero_if_null("credits").alias("overall")),
            prior_snapshots.select(*key, snapshot_sort_key().alias("snapshot")),
        )
        .dropna(subset=key)
        .groupBy(*key)
        .agg(
            F.max("overall").alias("overall_credits"),
            latest_snapshot["term_code"].alias("snapshot_term"),
            latest_snapshot["credits"].alias("snapshot_credits"),
        )
    )
    difference = col("overall_credits") - col("snapshot_credits")
    finding = case_when(
        [
            (isnull("snapshot_term"), "no_snapshot"),
            (isnull("overall_credits"), "no_overall"),
            (difference != 0, "differs"),
        ]
    )
    findings = comparison.withColumns({"difference": difference, "finding": finding})
    return findings.dropna(subset="finding")


def billed_hours_reconciliation(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Report student terms where billed hours do not match total registered course hours."""
    records = Records(spark, source, config)
    bills = drop_null_keys(records.enrollments()).select(
        *STUDENT_TERM, zero_if_null("hours").alias("billed")
    )
    course_key = [*STUDENT_TERM, "subject", "course_number"]
    active_registrations = drop_null_keys(
        records.registrations(status=codes.REGISTERED)
    )
    combined = union_by_name(
        bills,
        active_registrations.select(
            *course_key, zero_if_null("hours").alias("registered")
        ),
    )
    comparison = (
        repartition_by_row_count(
            combined,
            STUDENT_TERM,
            records.row_count("enrollment_table", "registration_table"),
        )
        .groupBy(*course_key)
        .agg(F.max("billed").alias("billed"), F.max("registered").alias("registered"))
        .groupBy(*STUDENT_TERM)
        .agg(
            F.max("billed").alias("billed_hours"),
            F.sum("registered").alias("registered_hours"),
        )
    )
    billed = col("billed_hours")
    registered = col("registered_hours")
    finding = case_when(
        [
            (billed.isNull(), "not_enrolled"),
            (registered.isNull(), "no_courses"),
            (billed > registered, "overbilled"),
            (billed < registered, "underbilled"),
        ]
    )
    return comparison.withColumn("finding", finding).dropna(subset="finding")


def pathways_membership_audit(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Report student terms where the Pathways partnership, member list and year table disagree."""
    records = Records(spark, source, config)
    years = records.pathways_years(year_code=codes.PATHWAYS_YEARS)
    facts = union_by_name(
        records.enrollments().select(*STUDENT_TERM, is_pathways().alias("tagged")),
        records.members().withColumn("listed", lit(True)),
        years.selectExpr(*STUDENT_TERM, "true as has_year"),
    )
    is_tagged = bool_or("tagged")
    is_listed = count("listed") > 0
    finding = case_when(
        [
            (is_tagged & ~is_listed, "not_listed"),
            (is_listed & is_tagged.isNull(), "not_enrolled"),
            (is_listed & ~is_tagged, "not_tagged"),
            (is_listed & (count("has_year") == 0), "no_year"),
        ]
    )
    findings = (
        drop_null_keys(facts).groupBy(*STUDENT_TERM).agg(finding.alias("finding"))
    )
    return findings.dropna(subset="finding")
