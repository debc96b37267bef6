"""Predict which enrolled students will not return in the next regular term."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    lead,
    least,
    lit,
    log,
    row_number,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import clamp
from termwise.functions.standing import is_new, is_pathways
from termwise.models.registry import StoredModel, feature_vector
from termwise.operators.history import STUDENT_TERM, drop_null_keys, term_window
from termwise.operators.relational import count_by_distinct_row, union_by_name
from termwise.sources.records import Records
from termwise.sources.workspace import materialize, new_scratch_dir

# Imputed values for missing GPA and course load, and the GPA below which risk increases faster.
TYPICAL_GPA = 3.0
TYPICAL_HOURS = 12.0
LOW_GPA = 2.5
# Cap on terms attended; additional terms do not lower the risk.
SETTLED_AFTER = 12


def stop_out_risk_model(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    scored_term: int = 202090,
    score_only: bool = False,
) -> DataFrame:
    """Predict stop-out risk for each student in `scored_term`, training on earlier terms.

    Uses logistic regression so that risk scores are calibrated and can be explained to coaches.
    Duplicate examples are aggregated into weighted rows, giving the same fit with less data per
    iteration. `stopped_out` is the observed outcome according to the available records.
    """
    term = col("term_code")
    examples = stop_out_examples(Records(spark, source, config)).select(
        *STUDENT_TERM,
        col("stopped_out").cast("int").alias("label"),
        *(value.alias(name) for name, value in risk_predictors().items()),
    )
    features = feature_vector({name: col(name) for name in risk_predictors()})
    path = output or new_scratch_dir(spark, "stop-out-model")
    model = StoredModel(spark, path, GeneralizedLinearRegressionModel)
    if not score_only:
        examples = materialize(examples.where(term <= scored_term), "stop-out-examples")
        train_df = count_by_distinct_row(
            examples.where(term < scored_term).drop(*STUDENT_TERM), "copies"
        )
        train_df = materialize(train_df, "stop-out-training").withColumn(
            "features", features
        )
        model.train(build_risk_estimator().setWeightCol("copies"), train_df, rule="0.5")
    scored = model.score(
        examples.where(term == scored_term).withColumn("features", features)
    )
    return scored.selectExpr("pidm", "label = 1 as stopped_out", "prediction as risk")


def stop_out_examples(records: Records) -> DataFrame:
    """Return point-in-time features and `stopped_out` per student and regular term attended.

    A student stops out if they neither enroll in the next regular term nor graduate before it.
    """
    regular_terms = records.calendar.regular
    flags = enrollment_flags()
    enrollments = records.enrollments(term_code=regular_terms.codes)
    enrollments = enrollments.select(*STUDENT_TERM, "hours", *flags.values())
    grades = records.snapshots(term_code=regular_terms.codes).select(
        *STUDENT_TERM, "term_gpa"
    )
    awards = records.awards().select(
        "pidm",
        regular_terms.last_through().alias("term_code"),
        lit(True).alias("graduated"),
    )
    agg_columns = ["hours", "term_gpa", "graduated", *flags]
    attended = (
        drop_null_keys(union_by_name(enrollments, grades, awards))
        .groupBy(*STUDENT_TERM)
        .agg(*(F.max(name).alias(name) for name in agg_columns))
        .where("new is not null")
    )
    is_retained = lead("term_code").over(term_window()) == regular_terms.code_at(
        regular_terms.position() + 1
    )
    return attended.withColumns(
        {
            "terms_attended": row_number().over(term_window()),
            "mean_gpa": avg(col("term_gpa").cast("double")).over(term_window()),
            "stopped_out": isnull("graduated") & ~is_retained.eqNullSafe(True),
        }
    ).drop("graduated")


def enrollment_flags() -> dict[str, Column]:
    """Return the risk model's boolean enrollment features, treating nulls as false."""
    flags = {
        "new": is_new(),
        "readmitted": col("category") == codes.READMITTED,
        "non_degree": col("status") == codes.NON_DEGREE,
        "undergraduate": col("level_code") == codes.UNDERGRADUATE,
        "pathways": is_pathways(),
        "online": col("partnership").ilike("%online"),
    }
    return {name: flag.eqNullSafe(True).alias(name) for name, flag in flags.items()}


def risk_predictors() -> dict[str, Column]:
    gpa = clamp(coalesce("term_gpa", "mean_gpa"), 0.0, 4.0, TYPICAL_GPA)
    return {
        "gpa": gpa,
        "gpa_shortfall": greatest(LOW_GPA - gpa, lit(0.0)),
        "hours": clamp(col("hours"), 0.0, 20.0, TYPICAL_HOURS),
        "log_terms_attended": log(least("terms_attended", lit(SETTLED_AFTER))),
        **{name: col(name) for name in enrollment_flags()},
    }


def build_risk_estimator() -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(family="binomial", regParam=1e-3)
