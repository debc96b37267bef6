"""Train models, save them to a versioned folder and load them for scoring."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from termwise.errors import UntrainedWarning
from termwise.sources.store import VersionedFolder

FITTED, RULE = "fitted", "rule"


def feature_vector(predictors: Mapping[str, Column]) -> Column:
    """Build the `features` vector. Saved model coefficients follow the order of `predictors`."""
    return array_to_vector(
        array(*(value.cast("double") for value in predictors.values()))
    )


class StoredModel:
    """The latest model saved in a versioned folder. Scoring adds a `prediction` column."""

    def __init__(self, spark: SparkSession, path: str, model_class: type[Transformer]):
        self.folder = VersionedFolder(spark, path)
        self.model_class = model_class

    def train(self, estimator: Estimator, examples: DataFrame, rule: str) -> None:
        """Fit the estimator on `features` and `label`, and save the model as a new version.

        If `examples` is empty, warn and keep the previously fitted model. If there is none, save
        the SQL expression `rule` as a fallback.
        """
        message = f"there are no examples to train {self.folder.path} on"
        if not examples.isEmpty():
            self.folder.commit(estimator.fit(examples).save, FITTED)
        elif self.folder.last_label() == FITTED:
            warnings.warn(
                f"{message}; the earlier model stays", UntrainedWarning, stacklevel=2
            )
        else:
            warnings.warn(
                f"{message}; it will predict {rule}", UntrainedWarning, stacklevel=2
            )
            statement = f"SELECT *, double({rule}) AS prediction FROM __THIS__"
            self.folder.commit(SQLTransformer(statement=statement).save, RULE)

    def score(self, df: DataFrame) -> DataFrame:
        version = self.folder.published()
        transformer_class = (
            SQLTransformer if version.label == RULE else self.model_class
        )
        return transformer_class.load(version.path).transform(df)
