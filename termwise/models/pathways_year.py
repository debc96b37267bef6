"""Predict the Pathways year as a substitute for the supplied value."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, isnotnull, lit

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.models.registry import StoredModel, feature_vector
from termwise.operators.history import STUDENT_TERM
from termwise.operators.pathways import member_tenure, year_code
from termwise.sources.records import Records
from termwise.sources.workspace import materialize, new_scratch_dir

PREDICTORS = (
    "years_since_entry",
    "years_since_joining",
    "terms_enrolled",
    "terms_listed",
)


def pathways_year_model(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    held_out_from: int = 202090,
    score_only: bool = False,
) -> DataFrame:
    """Return the predicted and known Pathways year for each member from `held_out_from` onward.

    A decision tree learns the year from enrollment and membership tenure in earlier terms. The
    predictors are small counts, so it is trained on their distinct combinations, weighted by member
    count. This gives the same tree from a training set that barely grows with the student count.
    """
    records = Records(spark, source, config)
    known_years = records.pathways_years(year_code=codes.PATHWAYS_YEARS)
    examples = member_tenure(records).join(known_years, STUDENT_TERM, "left")
    examples = materialize(
        examples.withColumnRenamed("year_code", "known_year"), "member-tenure"
    )
    features = feature_vector({name: col(name) for name in PREDICTORS})
    is_held_out = col("term_code") >= held_out_from

    year_index = array_position(lit(list(codes.PATHWAYS_YEARS)), col("known_year"))
    training_set = (
        examples.where(~is_held_out & isnotnull("known_year"))
        .groupBy(*PREDICTORS, year_index.alias("label"))
        .count()
        .withColumn("features", features)
    )
    model_dir = output or new_scratch_dir(spark, "pathways-year-model")
    model = StoredModel(spark, model_dir, DecisionTreeClassificationModel)
    estimator = DecisionTreeClassifier(
        weightCol="count", maxDepth=len(codes.PATHWAYS_YEARS), minInfoGain=0.02, seed=0
    )
    if not score_only:
        model.train(estimator, training_set, rule="years_since_entry")

    scored = model.score(examples.where(is_held_out).withColumn("features", features))
    predicted_year = year_code(col("prediction").cast("int"))
    return scored.select(
        *STUDENT_TERM, "known_year", predicted_year.alias("predicted_year")
    )
