"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from termwise.llm import queries
from termwise.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from termwise.llm.pii import default_model, find_pii, redact_pii
from termwise.llm.pii_examples import generate_annotated_examples
from tests.comparing import assert_rows, explain_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    with_colliding_columns,
)


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def redact_texts(spark, texts):
    result = find_pii(make_documents(spark, texts), default_model(spark))
    return [text for _, text in sorted(result.select("doc_id", redact_pii()).collect())]


def test_rule_spans_match_reference_regexes(spark):
    rng = Random(0)
    parts = [
        *"..@@+- (é😀\n",
        "1",
        "25",
        "256",
        "007",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "4111 1111",
    ]
    parts += ["4111111111111111", "+1 (312) 555-0100", "10.0.0.1"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=14)) for _ in range(2000)),
    ]
    documents = with_colliding_columns(
        make_documents(spark, texts), "pii", "proposed", "c", "s"
    )
    result = find_pii(documents, default_model(spark))
    assert result.columns == documents.columns
    for doc_id, spans in result.select("doc_id", "pii").collect():
        assert sorted(s[:3] for s in spans if s.by_rule) == sorted(
            reference_spans(texts[doc_id])
        )


def test_model_detects_pii_missed_by_rules(spark):
    cases = {
        "\ufeff😀 Write to jo.doe@mail.example.org.\x00": "\ufeff😀 Write to [EMAIL].\x00",
        "I am jo [at] example [dot] org, hello": "I am [EMAIL], hello",
        "Ring (312) 555-0142 or +44 20 7946 0958": "Ring [PHONE] or [PHONE]",
        "my phone is 3125550142": "my phone is [PHONE]",
        "from 2001:db8::8a2e:7334 and 198[.]51[.]100[.]7": "from [IP] and [IP]",
        "Amex 3782 822463 10005 on file": "Amex [CARD] on file",
        "203.0.113.41 4111111111111111": "[IP] [CARD]",
        None: None,
    }
    assert redact_texts(spark, list(cases)) == list(cases.values())


def test_hard_negatives_are_not_redacted(spark):
    texts = [
        "Order 3125550142 shipped on 2021-02-15 at 10:30:15.",
        "Apache License, Version 2.0; ISBN 978-3-16-148410-0; pages 120-135, 1914-1918.",
        "We met at home.Then pi was 3.14159265 and 1 250 000 people came.",
    ]
    assert redact_texts(spark, texts) == texts


def test_high_precision_and_recall_on_unseen_examples(spark):
    rows = find_pii(
        generate_annotated_examples(spark, 2000, seed=1), default_model(spark)
    ).collect()
    is_correct = [
        span[:3] in map(tuple, r.spans)
        for r in rows
        for span in r.pii
        if not span.by_rule
    ]
    assert np.mean(is_correct) >= 0.97
    assert np.mean([bool(row.pii) for row in rows if row.spans]) >= 0.95


def test_handles_very_long_texts_and_empty_input(spark):
    texts = ["1" * 300_000, "a" * 300_000 + " @", "a@b" + ".c" * 100_000]
    texts.append("é jo@example.org " * 20_000)
    assert redact_texts(spark, texts) == [*texts[:2], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert redact_texts(spark, []) == []


def test_compiled_sql_matches_fitted_trees(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = BoostedTrees.fit(features, labels, trees=20, depth=2)
    assert ((trees.margins(features) > 0) == labels).all()
    df = spark.createDataFrame(
        [(vector,) for vector in features.tolist()], "f array<int>"
    )
    assert np.allclose(
        np.ravel(df.selectExpr(trees.sql("f")).collect()), trees.margins(features)
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 3, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample):
    result = queries.personal_data(spark, sample)
    assert not re.search("Python|Arrow|Pandas|Exchange", explain_plan(result))
    expected = []
    for doc_id, text in read_column_by_key(
        sample, "documents", "doc_id", "text"
    ).items():
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(result.drop("spans"), expected)
