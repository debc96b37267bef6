"""Predict stop-out risk and time to degree for currently enrolled students."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    when,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import zero_if_null, terms_needed
from termwise.models.registry import StoredModel, feature_vector
from termwise.models.stop_out import (
    enrollment_flags,
    build_risk_estimator,
    risk_predictors,
)
from termwise.models.time_to_degree import build_pace_estimator, pace_predictors
from termwise.operators.history import STUDENT_TERM, drop_null_keys, term_window
from termwise.operators.relational import union_by_name
from termwise.session import run_concurrently
from termwise.sources.records import Records
from termwise.sources.workspace import materialize, new_scratch_dir

# A date early enough to backtest against actual outcomes, and the report's as-of date.
STANDING_DATES = (date(2018, 2, 15), WINTER_2021.as_of)


def current_student_outlook(
    spark: SparkSession,
    source: str,
    config: ReportConfig | None = None,
    output: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Predict stop-out `risk` and `terms_left` for each current bachelor's student.

    `terms_left` includes the current term. The as-of date comes from `config`; without one, each of
    the `STANDING_DATES` is scored. Both models are trained and saved per date, and `score_only`
    reuses the saved models. They see only enrollments through the term current on that date, and
    snapshots and awards from before that term.
    """
    records = Records(spark, source, config or WINTER_2021)
    output = output or new_scratch_dir(spark, "outlook-models")
    as_of_dates = [config.as_of] if config else STANDING_DATES
    records_by_date = (
        records.replace(replace(records.config, as_of=as_of)) for as_of in as_of_dates
    )
    jobs = (
        partial(_build_outlook, as_of_records, output, score_only)
        for as_of_records in records_by_date
    )
    return union_by_name(*run_concurrently(spark, jobs))


def _build_outlook(records: Records, output: str, score_only: bool) -> DataFrame:
    config = records.config
    calendar = records.calendar
    model_dir = f"{output}/{config.as_of}"
    risk_model, pace_model = (
        StoredModel(
            records.spark, f"{model_dir}/{name}", GeneralizedLinearRegressionModel
        )
        for name in ("stop-out", "terms-to-degree")
    )
    risk_features = feature_vector(risk_predictors() | {"ungraded": isnull("term_gpa")})
    pace_features = feature_vector(_term_start_pace_predictors(config))
    examples = _build_term_start_features(records)
    if not score_only:
        examples = materialize(examples, "outlook-examples")

        def build_training_set(features: Column, label_col: str) -> DataFrame:
            label = col(label_col).cast("int").alias("label")
            return examples.dropna(subset=label_col).select(
                features.alias("features"), label
            )

        risk_model.train(
            build_risk_estimator(),
            build_training_set(risk_features, "stopped_out"),
            rule="0.5",
        )
        pace_model.train(
            build_pace_estimator(),
            build_training_set(pace_features, "actual_terms"),
            rule="rule_terms",
        )

    current_students = examples.where(col("term_code") == calendar.current_code)
    risk_scores = risk_model.score(
        current_students.withColumn("features", risk_features)
    )
    risk_scores = risk_scores.withColumnRenamed("prediction", "risk")
    return pace_model.score(risk_scores.withColumn("features", pace_features)).select(
        lit(config.as_of).alias("as_of"),
        "pidm",
        "credits",
        "risk",
        greatest("prediction", lit(1.0)).alias("terms_left"),
    )


def _build_term_start_features(records: Records) -> DataFrame:
    """Build one row per student and bachelor's term to date, with features as of term start.

    The labels `stopped_out` and `actual_terms` are null until the outcome has been observed.
    """
    calendar = records.calendar
    config = records.config
    term = col("term_code")
    flags = enrollment_flags()
    is_undergrad = col("level_code") == codes.UNDERGRADUATE
    is_bachelor = (
        is_undergrad & col("degree").isin(*config.bachelor_degrees)
    ).eqNullSafe(True)
    enrollments = records.enrollments(term_code=calendar.elapsed.codes).select(
        *STUDENT_TERM, "hours", is_bachelor.alias("bachelor"), *flags.values()
    )
    term_end_credits = when(is_undergrad, zero_if_null("credits")).alias("closing")
    snapshots = records.snapshots().select(*STUDENT_TERM, "term_gpa", term_end_credits)
    awards = records.awards().select(*STUDENT_TERM, term.alias("award"))
    facts = union_by_name(
        enrollments,
        union_by_name(snapshots, awards).where(term < calendar.current_code),
    )
    agg_exprs = [
        F.max(name).alias(name) for name in facts.columns if name not in STUDENT_TERM
    ]

    prior_terms = term_window().rowsBetween(Window.unboundedPreceding, -1)
    current_and_later_terms = term_window().rowsBetween(0, Window.unboundedFollowing)
    later_terms = term_window().rowsBetween(1, Window.unboundedFollowing)
    is_regular_enrollment = isnotnull("bachelor") & calendar.regular.contains()
    history_cols = {
        "credits": zero_if_null(last("closing", ignorenulls=True).over(prior_terms)),
        "first_term": count("closing").over(prior_terms) == 0,
        "term_gpa": last("term_gpa", ignorenulls=True).over(prior_terms),
        "mean_gpa": avg(col("term_gpa").cast("double")).over(prior_terms),
        "mean_hours": avg(col("hours").cast("double")).over(term_window()),
        "terms_attended": count("bachelor").over(term_window()),
        "award": F.min("award").over(current_and_later_terms),
        "back_in": F.min(when(is_regular_enrollment, term)).over(later_terms),
    }
    next_term = calendar.regular.code_at(calendar.regular_through() + 1)
    is_retained = (
        (col("back_in") == next_term) | (col("award") < next_term)
    ).eqNullSafe(True)
    is_observed = calendar.regular.contains() & (next_term <= calendar.current_code)
    outcome_cols = {
        "stopped_out": when(is_observed, ~is_retained),
        "actual_terms": calendar.all.position("award") - calendar.all.position() + 1,
        "rule_terms": terms_needed("credits", config),
    }
    student_terms = drop_null_keys(facts).groupBy(*STUDENT_TERM).agg(*agg_exprs)
    return (
        student_terms.withColumns(history_cols)
        .where("bachelor")
        .withColumns(outcome_cols)
    )


def _term_start_pace_predictors(config: ReportConfig) -> dict[str, Column]:
    """Return the pace predictors and their interactions with `first_term`.

    Transfer credit does not appear until the first snapshot, so first terms need separate slopes.
    """
    predictors = pace_predictors(config) | {"pathways": col("pathways").cast("int")}
    first_term = col("first_term").cast("int")
    return predictors | {
        f"first_{name}": value * first_term for name, value in predictors.items()
    }
