"""Document quality scoring with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed text statistics. Spark aggregates the moments
of all labelled documents, and each class covariance is shrunk towards the pooled covariance and a
diagonal matrix. The model stores the inverse Cholesky factors, so the log-odds are the difference
of two Gaussian log-densities that each cost one triangular matrix product.
"""

from __future__ import annotations

import string
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from termwise.llm.texts import TextBatch, EncodedWords, map_texts
from termwise.tasks import sum_arrays

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@\\^_`~",
    "markup": "<>[]{}|",
}
WORD_STATISTICS = (
    "distinct_words",
    "top_word",
    "stutters",
    "repeated_triples",
    "short_words",
)
STATISTICS = ("words", "word_length", *CHARACTER_CLASSES, *WORD_STATISTICS)

_BYTE_TO_CHARACTER_CLASS = bytes(
    next(
        (
            n
            for n, chars in enumerate(CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` feature vector over the full text.

    Sizes are log-transformed and ratios use the arcsine square root transform. All features are 0
    for a null or empty text.
    """
    return map_texts(text, _compute_statistics, "array<double>")


@dataclass(frozen=True)
class Gaussian:
    """Per-class Gaussian parameters: mean, inverse Cholesky factor and constant log term.

    `constant` combines the log prior and the log normaliser.
    """

    mean: np.ndarray
    whitener: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitener)
        return self.constant - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, statistics: Column) -> Column:
        """Return the posterior probability that a text with these statistics is good."""

        def posterior(column: pa.Array) -> pa.Array:
            features = _to_feature_matrix(column)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return arrow_udf(posterior, "double")(statistics)


def fit_quality_model(
    training_df: DataFrame, pooling: float = 0.1, ridge: float = 0.05
) -> QualityModel:
    """Fit a QDA model on the `statistics` and `label` columns (1 = good, 0 = poor).

    `pooling` is the shrinkage weight of the pooled covariance in each class covariance, and `ridge`
    is the weight of the overall variances. Rows with a null or any other label are ignored, and
    rows are not deduplicated. If either class is missing, a warning is issued and the model scores
    every text as the smoothed fraction of good examples (0.5 if there are no examples).
    """
    moments = _compute_class_moments(training_df)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        warnings.warn(
            "the quality labels lack a class, so all texts score alike", stacklevel=2
        )
        zero_mean = np.zeros(len(STATISTICS))
        identity_cov = np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian.of(zero_mean, identity_cov, prior) for prior in priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1].diagonal() + 1e-3)
    shrunk_covs = [
        (1 - ridge) * ((1 - pooling) * class_cov + pooling * pooled_cov)
        + ridge * variances
        for class_cov in covariances
    ]
    return QualityModel(*map(Gaussian.of, means, shrunk_covs, priors))


def score_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a quality `score` column between 0 and 1 that depends only on the full text.

    Null text is scored as empty, and identical texts get the same score. An existing `score` column
    is replaced and other columns are preserved. Empty input gives empty output. Does not shuffle.
    """
    return documents.withColumn("score", model.score(text_statistics(text_col)))


def _compute_class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, *statistics) over the rows of each label."""
    dim = len(STATISTICS) + 1

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        class_features = [
            features[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        return np.array([np.einsum("ij,ik->jk", x, x) for x in class_features])

    labelled_df = training_df.select("statistics", "label").where(
        col("label").isin(0, 1)
    )
    return sum_arrays(labelled_df, compute_batch_moments, (2, dim, dim))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_statistics(texts: TextBatch) -> pa.Array:
    words = texts.words(string.whitespace.encode())
    n_bytes = np.diff(texts.offsets)
    n_words = np.diff(words.offsets)
    char_classes = texts.translated(_BYTE_TO_CHARACTER_CLASS)
    positions = np.flatnonzero(char_classes != 0)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, texts.offsets))
    )
    bin_idx = text_idx * len(CHARACTER_CLASSES) + char_classes[positions] - 1
    class_counts = np.bincount(bin_idx, minlength=len(texts) * len(CHARACTER_CLASSES))
    ratios = np.column_stack(
        [
            class_counts.reshape(len(texts), -1) / np.maximum(n_bytes, 1)[:, None],
            _compute_word_counts(words) / np.maximum(n_words, 1)[:, None],
        ]
    )
    log_sizes = np.log1p([n_words, n_bytes / np.maximum(n_words, 1)]).T
    features = np.column_stack([log_sizes, np.arcsin(np.sqrt(ratios))])
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(row_offsets, features.ravel())


def _compute_word_counts(words: EncodedWords) -> np.ndarray:
    """Compute the raw counts for `WORD_STATISTICS`, with one row per text."""
    n_texts = len(words.offsets) - 1
    text_idx = np.repeat(np.arange(n_texts), np.diff(words.offsets))
    codes = words.codes.astype(np.int64)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    def is_run_start(values: np.ndarray) -> np.ndarray:
        return np.diff(values, prepend=-1) != 0

    # Pack the text index into the high bits so that sorting keeps words grouped by text.
    keys = text_idx << 32 | codes
    is_first = is_run_start(np.sort(keys))
    run_starts = np.flatnonzero(is_first)
    max_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_freq, text_idx[run_starts], np.diff(run_starts, append=len(codes))
    )

    trigrams = (codes[:-2] * 0x9E3779B1 + codes[1:-1]) * 0x85EBCA6B + codes[2:]
    trigrams = np.sort(
        (text_idx[2:] << 32 | trigrams & 0xFFFFFFFF)[text_idx[2:] == text_idx[:-2]]
    )
    n_repeats = np.bincount(trigrams[~is_run_start(trigrams)] >> 32, minlength=n_texts)
    is_short = words.ends - words.starts <= 3
    return np.column_stack(
        [
            count(is_first),
            max_freq,
            count(~is_run_start(keys)),
            n_repeats,
            count(is_short),
        ]
    )
