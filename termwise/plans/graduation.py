"""Graduation reports: awards, applications, projections and projection backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import is_pathways, zero_if_null, terms_needed
from termwise.operators.enrollment import (
    bachelor_enrollments,
    current_undergraduates,
    known_students,
    latest_codes,
)
from termwise.operators.graduation import (
    current_billed_enrollments,
    graduation_evidence,
    graduation_label,
    open_applications,
    prior_snapshots,
    reporting_awards,
    with_projection,
)
from termwise.operators.history import (
    STUDENT_TERM,
    drop_null_keys,
    snapshot_sort_key,
    with_opening_credits,
)
from termwise.operators.numbering import number_rows
from termwise.operators.relational import (
    count_by_distinct_row,
    repeated,
    union_by_name,
    top_ranked,
)
from termwise.operators.students import undergraduate_credits, with_credits
from termwise.sources.records import Records


def pending_applications(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return graduation applications for the current term or later."""
    return open_applications(Records(spark, source, config))


def year_graduates(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count the reporting year's degrees per student and term, and add a global row number."""
    awards = reporting_awards(Records(spark, source, config))
    counts = awards.groupBy("pidm", "term_desc").agg(count("*").alias("grad_count"))
    return number_rows(
        counts, [asc_nulls_last("pidm"), asc_nulls_last("term_desc")], "counter"
    )


def on_track_completers(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return students whose latest credit snapshot plus current billed hours meet degree credits.

    Emits one row per qualifying snapshot-enrollment pair, preserving duplicates. Inputs are
    deduplicated before the join, and only qualifying pairs are expanded to their full row count.
    """
    records = Records(spark, source, config)
    pairs = (
        top_ranked(
            count_by_distinct_row(prior_snapshots(records), "snapshots"),
            ["pidm"],
            "term_code",
        )
        .join(
            count_by_distinct_row(current_billed_enrollments(records), "bills"), "pidm"
        )
        .selectExpr(
            "pidm",
            "term_code as max_term",
            "credits + hours as estimated_credits",
            "term_desc as estimated_term",
            "snapshots * bills as copies",
        )
    )
    return repeated(
        pairs.where(col("estimated_credits") >= config.degree_credits), "copies"
    )


def projected_term(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Project each student's graduation term at the standard load, with and without summers."""
    records = Records(spark, source, config)
    return with_projection(with_credits(known_students(records), records), records)


def graduation_status(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Resolve each student's graduation term by source precedence: award first, projection last."""
    records = Records(spark, source, config)
    students = with_credits(latest_codes(records.enrollments(), "partnership"), records)
    projected = with_projection(
        students.join(graduation_evidence(records), "pidm", "left"), records
    )
    label = graduation_label(config).alias("graduation")
    return projected.select("pidm", "partnership", "credits", label)


def completers_without_application(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return students on track to meet degree credits who have no open application or award."""
    records = Records(spark, source, config)
    calendar = records.calendar
    facts = union_by_name(
        prior_snapshots(records).select("pidm", snapshot_sort_key().alias("snapshot")),
        records.enrollments(term_code=calendar.current).select("pidm", "hours"),
        records.applications().selectExpr("pidm", "term_code as applied_term"),
        records.awards().selectExpr("pidm", "true as award"),
    )
    students = facts.groupBy("pidm").agg(
        (F.max("snapshot")["credits"] + F.max("hours")).alias("estimated_credits"),
        F.max("applied_term").alias("lapsed_term"),
        count("award").alias("awards"),
    )
    return (
        students.where(col("estimated_credits") >= config.degree_credits)
        .where(isnull("lapsed_term") | (col("lapsed_term") < calendar.current_code))
        .where("awards = 0")
        .drop("awards")
    )


def credit_load_scenarios(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    loads: Sequence[int] = (9, 12, 15, 18),
) -> DataFrame:
    """Count current undergraduates by projected completion term for each credit load.

    Pathways students skip summer terms. A null term means completion falls beyond the calendar.
    """
    records = Records(spark, source, config)
    students = (
        union_by_name(
            current_undergraduates(records).select(
                "pidm", is_pathways().alias("pathways")
            ),
            undergraduate_credits(records),
        )
        .groupBy("pidm")
        .agg(
            bool_or("pathways").alias("pathways"),
            zero_if_null(F.max("credits")).alias("credits"),
        )
        .where(isnotnull("pathways") & (col("credits") < config.degree_credits))
    )
    remaining_terms = terms_needed("credits", config, col("credit_load"))
    without_summers = records.calendar.regular_ahead.code_at(remaining_terms)
    with_summers = records.calendar.ahead.code_at(remaining_terms)
    completion_term = when(col("pathways"), without_summers).otherwise(with_summers)
    return (
        students.withColumn("credit_load", explode(lit(list(loads))))
        .groupBy("credit_load", completion_term.alias("term_code"))
        .agg(count("*").alias("students"))
    )


def projection_backtest(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Backtest the projection as of each enrolled term against graduates' actual award terms."""
    records = Records(spark, source, config)
    calendar = records.calendar
    terms = records.calendar.all
    enrollments = bachelor_enrollments(records, term_code=terms.codes)
    student_terms = with_opening_credits(
        union_by_name(
            enrollments.select(*STUDENT_TERM, is_pathways().alias("pathways")),
            records.awards(term_code=terms.codes).selectExpr(
                *STUDENT_TERM, "term_code as awarded"
            ),
        ),
        records.snapshots(term_code=terms.codes, level_code=codes.UNDERGRADUATE),
        ["pidm"],
        bool_or("pathways").alias("pathways"),
        F.min("awarded").alias("awarded"),
    )
    cases = (
        student_terms.withColumn(
            "award_term", F.min("awarded").over(Window.partitionBy("pidm"))
        )
        .where("pathways is not null and term_code <= award_term")
        .where(col("credits") < config.degree_credits)
    )
    later_regular_terms = (
        calendar.regular_through("award_term") - calendar.regular_through()
    )
    regular_terms = later_regular_terms + calendar.regular.contains().cast("int")
    all_terms = terms.position("award_term") - terms.position() + 1
    actual = when(col("pathways"), regular_terms).otherwise(all_terms)
    predicted = terms_needed("credits", config)
    return (
        cases.withColumns({"predicted_terms": predicted, "error": actual - predicted})
        .groupBy("pathways", "predicted_terms")
        .agg(
            count("*").alias("cases"),
            count_if(col("error") <= 0).alias("on_time"),
            avg("error").alias("mean_error"),
        )
    )


def application_conversion(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count applicants per requested term who were awarded a degree that term, later or never."""
    records = Records(spark, source, config)
    events = union_by_name(
        drop_null_keys(records.applications()).selectExpr(
            "pidm", "term_code as applied"
        ),
        drop_null_keys(records.awards()).selectExpr("pidm", "term_code as awarded"),
    )
    applicants = (
        events.groupBy("pidm")
        .agg(
            collect_set("applied").alias("applied"),
            collect_set("awarded").alias("awarded"),
        )
        .select("awarded", explode("applied").alias("term_code"))
    )
    applicant_count = count("*")
    same_term_count = count_if(array_contains("awarded", col("term_code")))
    awarded_count = count_if(array_max("awarded") >= col("term_code"))
    return applicants.groupBy("term_code").agg(
        applicant_count.alias("applicants"),
        same_term_count.alias("awarded_same_term"),
        (awarded_count - same_term_count).alias("awarded_later"),
        (applicant_count - awarded_count).alias("not_awarded"),
        (awarded_count / applicant_count).alias("conversion"),
    )
