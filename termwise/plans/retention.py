"""Longitudinal reports: headcounts, retention, stop-outs, program transitions and completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import is_new, is_pathways
from termwise.operators.history import drop_null_keys, term_window, term_programs
from termwise.operators.relational import union_by_name
from termwise.operators.students import undergraduate_credits
from termwise.sources.records import Records


def term_headcount_trend(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Compute headcount, new students and year-over-year growth per term, level and campus."""
    records = Records(spark, source, config)
    group_keys = ["term_code", "level_code", "campus"]
    counts = (
        drop_null_keys(records.enrollments(term_code=records.calendar.all.codes))
        .groupBy(*group_keys, "pidm")
        .agg(bool_or(is_new()).alias("new"))
        .groupBy(*group_keys)
        .agg(count("*").alias("students"), count_if("new").alias("new_students"))
    )
    window = term_window(["level_code", "campus"])
    prior_count = F.sum("students").over(
        window.rangeBetween(-codes.TERM_CODE_YEAR_OFFSET, -codes.TERM_CODE_YEAR_OFFSET)
    )
    return counts.withColumns(
        {
            "prior_year_students": zeroifnull(prior_count),
            "growth": (col("students") - prior_count) / prior_count,
        }
    )


def cohort_retention(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count graduated, enrolled and absent students per cohort for every term since entry."""
    records = Records(spark, source, config)
    terms = records.calendar.elapsed
    events = union_by_name(
        records.enrollments(term_code=terms.codes).selectExpr(
            "pidm", "term_code as enrolled"
        ),
        records.awards(term_code=terms.codes).selectExpr(
            "pidm", "term_code as awarded"
        ),
    )
    students = (
        events.where("pidm is not null")
        .groupBy("pidm")
        .agg(
            collect_set("enrolled").alias("terms"),
            collect_set("awarded").alias("awards"),
        )
        .where("size(terms) > 0")
        .withColumn("cohort_term", array_min("terms"))
        .withColumn("award_term", _first_term_from("awards", "cohort_term"))
    )
    terms_since_entry = F.slice(
        terms.code_array, terms.position("cohort_term"), len(terms)
    )
    has_graduated = expr("(award_term <= term_code) is true")
    is_enrolled = ~has_graduated & array_contains("terms", col("term_code"))
    return (
        students.withColumn("term_code", explode(terms_since_entry))
        .groupBy("cohort_term", "term_code")
        .agg(
            count("*").alias("cohort_size"),
            count_if(has_graduated).alias("graduated"),
            count_if(is_enrolled).alias("enrolled"),
        )
        .withColumn("absent", expr("cohort_size - graduated - enrolled"))
        .withColumn("retention", expr("(graduated + enrolled) / cohort_size"))
    )


def degree_completion_curve(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Estimate cumulative undergraduate completion rates by terms since entry and Pathways status.

    Uses the Kaplan-Meier estimator: students without a degree are right-censored at the current
    term and count as at risk only until then.
    """
    records = Records(spark, source, config)
    terms = records.calendar.elapsed
    undergraduates = records.enrollments(
        term_code=terms.codes, level_code=codes.UNDERGRADUATE
    )
    events = union_by_name(
        undergraduates.select(
            "pidm", terms.position().alias("enrolled"), "partnership"
        ),
        records.awards(term_code=terms.codes).select(
            "pidm", terms.position().alias("awarded")
        ),
    )
    entry_position = F.min("enrolled")
    pathways_entry_position = F.min(when(is_pathways(), col("enrolled")))
    students = (
        events.where("pidm is not null")
        .groupBy("pidm")
        .agg(
            entry_position.alias("entry"),
            entry_position.eqNullSafe(pathways_entry_position).alias("pathways"),
            collect_set("awarded").alias("awards"),
        )
        .where("entry is not null")
        .withColumn("award", _first_term_from("awards", "entry"))
    )
    duration = coalesce("award", lit(len(terms))) - col("entry") + 1
    duration_counts = students.groupBy("pathways", duration.alias("duration")).agg(
        count("*").alias("students"), count("award").alias("awarded")
    )
    window = Window.partitionBy("pathways").orderBy("term_count")
    return (
        duration_counts.withColumn("term_count", expr("explode(sequence(1, duration))"))
        .groupBy("pathways", "term_count")
        .agg(
            F.sum("students").alias("at_risk"),
            expr("sum(if(duration = term_count, awarded, 0))").alias("graduates"),
        )
        .withColumn(
            "completed", 1 - product(expr("1 - graduates / at_risk")).over(window)
        )
    )


def _first_term_from(terms_col: str, start_col: str) -> Column:
    return array_min(F.filter(terms_col, lambda term: term >= col(start_col)))


def stop_out_students(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return students who left without a degree, with regular terms missed and credits needed."""
    records = Records(spark, source, config)
    calendar = records.calendar
    facts = union_by_name(
        records.students().selectExpr("pidm", "true as known"),
        records.enrollments(term_code=calendar.all.codes).select("pidm", "term_code"),
        records.awards().selectExpr("pidm", "term_code as awarded"),
        undergraduate_credits(records),
    )
    students = facts.groupBy("pidm").agg(
        bool_or("known").alias("known"),
        F.max("term_code").alias("last_term"),
        F.max("awarded").alias("last_award"),
        F.max("credits").alias("credits"),
    )
    last_term = col("last_term")
    shortfall = config.degree_credits - col("credits")
    elapsed_regular_count = len(
        set(calendar.regular.codes) & set(calendar.elapsed.codes)
    )
    terms_away = elapsed_regular_count - calendar.regular_through("last_term")
    return (
        students.where("known and (last_award is null or last_award < last_term)")
        .where(last_term < calendar.current_code)
        .select(
            "pidm",
            "last_term",
            terms_away.alias("terms_away"),
            "credits",
            when(shortfall < 0, 0)
            .otherwise(shortfall)
            .cast("decimal(10,3)")
            .alias("credits_short"),
        )
    )


def enrollment_spells(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's spells of consecutive regular terms, with the gap before each spell."""
    records = Records(spark, source, config)
    regular_terms = records.calendar.regular
    enrolled = drop_null_keys(
        records.enrollments(term_code=regular_terms.codes)
    ).select("pidm", "term_code")
    # Gaps and islands: the missed-term count is constant within a spell and grows with each gap.
    missed_count = regular_terms.position() - row_number().over(term_window())
    spells = (
        enrolled.distinct()
        .withColumn("missed", missed_count)
        .groupBy("pidm", "missed")
        .agg(
            F.min("term_code").alias("first_term"),
            F.max("term_code").alias("last_term"),
            count("*").cast("int").alias("term_count"),
        )
    )
    spell_window = Window.partitionBy("pidm").orderBy("missed")
    return spells.select(
        "pidm",
        row_number().over(spell_window).alias("spell_no"),
        "first_term",
        "last_term",
        "term_count",
        (col("missed") - lag("missed").over(spell_window)).alias("gap_before"),
    )


def program_transitions(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count program changes between successive enrolled terms, by origin and destination."""
    programs = term_programs(Records(spark, source, config).enrollments())
    transitions = programs.select(
        "pidm",
        lag("program").over(term_window()).alias("from_program"),
        col("program").alias("to_program"),
    ).where("from_program != to_program")
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_program"))
    return (
        transitions.groupBy("from_program", "to_program")
        .agg(count("*").alias("moves"), count_distinct("pidm").alias("students"))
        .withColumn("share", col("moves") / total_outgoing)
    )
