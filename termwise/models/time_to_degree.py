"""Predict how many more terms a bachelor's student needs to graduate."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import clamp
from termwise.functions.standing import is_pathways, terms_needed
from termwise.models.registry import StoredModel, feature_vector
from termwise.operators.enrollment import bachelor_enrollments
from termwise.operators.history import STUDENT_TERM, drop_null_keys, term_window
from termwise.operators.relational import union_by_name
from termwise.sources.records import Records
from termwise.sources.workspace import materialize, new_scratch_dir


def terms_to_degree_model(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    held_out_from: int = 202060,
    score_only: bool = False,
) -> DataFrame:
    """Estimate remaining terms to degree with both a baseline rule and a regression model.

    The baseline assumes a standard course load. The model uses the student's own load and whether
    they study in summer. It is trained on students who graduated before `held_out_from`. For the
    remaining graduates, both estimates and the actual count are returned per pre-graduation term.
    """
    examples = materialize(
        degree_examples(Records(spark, source, config)), "degree-examples"
    )
    examples = examples.withColumns(
        {
            "features": feature_vector(pace_predictors(config)),
            "label": col("actual_terms"),
        }
    )
    path = output or new_scratch_dir(spark, "terms-to-degree-model")
    model = StoredModel(spark, path, GeneralizedLinearRegressionModel)
    is_held_out = col("award_term") >= held_out_from
    if not score_only:
        model.train(
            build_pace_estimator(), examples.where(~is_held_out), rule="rule_terms"
        )
    return model.score(examples.where(is_held_out)).selectExpr(
        *STUDENT_TERM,
        "actual_terms",
        "rule_terms",
        "greatest(prediction, 1) as predicted_terms",
    )


def degree_examples(records: Records) -> DataFrame:
    """Return one row per graduate and pre-award bachelor's term with an end-of-term snapshot."""
    terms = records.calendar.all
    enrollments = bachelor_enrollments(records, term_code=terms.codes)
    snapshots = records.snapshots(term_code=terms.codes, level_code=codes.UNDERGRADUATE)
    combined = union_by_name(
        enrollments.select(*STUDENT_TERM, "hours", is_pathways().alias("pathways")),
        snapshots.select(*STUDENT_TERM, "credits"),
        records.awards(term_code=terms.codes).selectExpr(
            *STUDENT_TERM, "term_code as award_term"
        ),
    )
    return (
        drop_null_keys(combined)
        .groupBy(*STUDENT_TERM)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("hours", "pathways", "credits", "award_term")
            )
        )
        .withColumns(
            {
                "award_term": F.min("award_term").over(Window.partitionBy("pidm")),
                "mean_hours": avg(col("hours").cast("double")).over(term_window()),
            }
        )
        .where(
            "pathways is not null and credits is not null and term_code < award_term"
        )
        .withColumns(
            {
                "actual_terms": terms.position("award_term") - terms.position(),
                "rule_terms": greatest(terms_needed("credits", records.config), lit(1)),
            }
        )
    )


def pace_predictors(config: ReportConfig) -> dict[str, Column]:
    degree_credits = float(config.degree_credits)
    standard_load = float(config.credits_per_term)
    remaining_credits = degree_credits - clamp(col("credits"), 0.0, degree_credits, 0.0)
    remaining_terms = remaining_credits / clamp(
        col("mean_hours"), standard_load / 5, standard_load * 1.5, standard_load
    )
    return {
        "credits_missing": remaining_credits,
        "terms_at_own_load": remaining_terms,
        "terms_at_own_load_without_summers": remaining_terms
        * col("pathways").cast("int"),
    }


def build_pace_estimator() -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(family="gaussian", regParam=1e-3)
