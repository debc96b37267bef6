"""PII detection and redaction using gradient boosting over candidate spans.

The trees are fitted once on a bounded sample and compiled into the query. Candidate generation,
scoring and redaction then use only row-level built-in functions, with no shuffle or Python UDF.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from termwise.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from termwise.llm.pii_candidates import (
    PII_KINDS,
    candidates,
    evaluate_prefilters,
    find_rule_spans,
)
from termwise.llm.pii_examples import generate_annotated_examples
from termwise.llm.spans import let, merge_overlapping, prefix_scan, replace_spans

MAX_TRAINING_CANDIDATES = 100_000
TARGET_PRECISION = 0.99
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def selected(self, candidates_col: str) -> Column:
        """Return the candidates that meet their kind's threshold, each with its `probability`."""
        log_odds = (
            f"{self.slope!r}d * ({self.trees.sql('c.features')}) + {self.intercept!r}d"
        )
        thresholds = ", ".join(
            f"'{kind}', {threshold!r}d" for kind, threshold in self.thresholds.items()
        )
        scored = f"""transform({candidates_col}, c -> named_struct(
            'kind', c.kind, 'start', c.start, 'end', c.end,
            'probability', 1 / (1 + exp(-({log_odds}))), 'by_rule', false))"""
        return expr(
            f"filter({scored}, s -> s.probability >= map({thresholds})[s.kind])"
        )


def fit_pii_model(
    annotated: DataFrame,
    target_precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiModel:
    """Fit a model on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a span. At most `max_candidates` are sampled by
    hash and collected to the driver. The trees are trained on three quarters of the texts. The
    rest are held out to calibrate the probabilities and to pick, for each kind, the lowest
    threshold of at least 0.5 that meets `target_precision`.
    """
    text = col("text")
    candidate_rows = annotated.select(
        "text", "spans", inline_outer(candidates(text, evaluate_prefilters(text)))
    )
    is_positive = expr(
        "exists(spans, s -> s.kind = kind and s.start = start and s.end = end)"
    )
    sample = (
        candidate_rows.where("kind is not null")
        .select(
            xxhash64("text", "kind", "start", "end").alias("draw"),
            "kind",
            "features",
            is_positive.eqNullSafe(True),
            xxhash64("text") % CALIBRATION_FOLDS == 0,
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if len({tuple(row[3:]) for row in sample}) < 4:
        raise ValueError(
            "fitting and calibration each need both right and wrong candidates"
        )
    _, kinds, features, labels, held_out = map(np.array, zip(*sample))

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> PiiModel:
    """Return the model fitted on the library's synthetic annotated examples."""
    return fit_pii_model(generate_annotated_examples(spark))


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `pii` column with the PII spans detected in the full text, sorted by position.

    A span has `kind`, `start` and an exclusive `end` in code points, `probability` and `by_rule`.
    Rule matches are always kept. Model spans are added if they meet their threshold and are not
    contained in another span; for identical ranges, the more probable one is kept. Null or empty
    text has no spans. Rows are processed independently, including duplicates. An existing `pii`
    column is overwritten, other columns are preserved, and empty input yields empty output.
    """
    text = col("row.text")
    prefilter_hits = col("clues")
    df = documents.select(
        struct("*").alias("row"), evaluate_prefilters(col("text")).alias("clues")
    )
    df = df.withColumns(
        {
            "ruled": find_rule_spans(text, prefilter_hits),
            "proposed": candidates(text, prefilter_hits),
        }
    )
    rule_spans = transform(
        "ruled",
        lambda span: span.withField("probability", lit(1.0)).withField(
            "by_rule", lit(True)
        ),
    )
    pii_spans = _drop_covered_spans(concat(rule_spans, model.selected("proposed")))
    return df.select(col("row").withField("pii", pii_spans).alias("row")).select(
        "row.*"
    )


def redact_pii(text_col: str = "text", spans_col: str = "pii") -> Column:
    """Replace each span or overlapping group with a tag such as [EMAIL]. Null text stays null."""

    def to_byte_offsets(span: Column) -> Column:
        return span.withField("start", 4 * span["start"]).withField(
            "end", 4 * span["end"]
        )

    def build_tag(span: Column) -> Column:
        return encode(concat(lit("["), upper(span["kind"]), lit("]")), "UTF-32")

    # UTF-32 uses four bytes per code point, so spans are located without scanning preceding text.
    spans = transform(merge_overlapping(col(spans_col)), to_byte_offsets)
    redacted_bytes = replace_spans(encode(text_col, "UTF-32"), spans, build_tag)
    redacted_text = decode(concat(lit(codecs.BOM_UTF32_BE), redacted_bytes), "UTF-32")
    return when(size(spans_col) > 0, redacted_text).otherwise(col(text_col))


def _drop_covered_spans(spans: Column) -> Column:
    """Sort spans by position and drop model spans that are contained in an earlier span."""

    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["by_rule"], -span["probability"]
        return struct(struct(*sort_key).alias("order"), span.alias("span"))

    def drop_covered(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["by_rule"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    return let(
        sort_array(transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: drop_covered(sorted_spans, max_ends),
        ),
    )


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest probability threshold of at least 0.5 that meets `target_precision`."""
    false_positive_scores = np.unique(probabilities[~labels & (probabilities >= 0.5)])
    thresholds = [0.5, *np.nextafter(false_positive_scores, 2).tolist()]
    return next(
        threshold
        for threshold in thresholds
        if labels[probabilities >= threshold].sum()
        >= target_precision * (probabilities >= threshold).sum()
    )
