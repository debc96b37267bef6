import math
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from termwise.llm import queries
from termwise.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_prose,
    with_colliding_columns,
)

EXAMPLE_SCHEMA = "statistics array<double>, label int"


@pytest.fixture(scope="module")
def described(spark, sample):
    return queries.compute_document_statistics(
        queries.read_table(spark, sample, "documents")
    )


def test_computes_statistics_for_short_text(spark):
    documents = make_documents(
        spark, ["Go go go go, NOW 1 go go go", None, ""], partitions=1
    )
    stats_by_id = dict(documents.select("doc_id", text_statistics("text")).collect())
    ratios = {
        name: math.sin(value) ** 2 for name, value in zip(STATISTICS, stats_by_id[0])
    }
    expected = dict(
        capitals=4 / 27, digits=1 / 27, pauses=1 / 27, stops=0, distinct_words=4 / 9
    )
    expected |= dict(
        top_word=6 / 9, stutters=4 / 9, repeated_triples=1 / 9, short_words=1
    )
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert stats_by_id[1] == stats_by_id[2] == [0] * len(STATISTICS)


def test_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(0, sd, (n, len(STATISTICS))) for sd, n in [(1, 99), (1.3, 199)]
    ]
    rows = [(point.tolist(), label) for label in (0, 1) for point in classes[label]]
    examples = spark.createDataFrame(
        [*rows, (rows[0][0], None), (rows[0][0], 7)], EXAMPLE_SCHEMA
    )
    model = fit_quality_model(examples, pooling=0, ridge=0)

    def weighted_density(point, samples):
        covariance = np.cov(samples.T, bias=True)
        offset = point - samples.mean(axis=0)
        distance = offset @ np.linalg.inv(covariance) @ offset
        return (
            (len(samples) + 1)
            * np.exp(-distance / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    for point, score in examples.select(
        "statistics", model.score(col("statistics"))
    ).collect():
        poor_density, good_density = (
            weighted_density(np.array(point), samples) for samples in classes
        )
        assert score == pytest.approx(good_density / (poor_density + good_density))


def test_missing_class_warns_and_gives_constant_scores(spark):
    with pytest.warns(UserWarning, match="lack a class"):
        model = fit_quality_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    rows = score_quality(make_documents(spark, EDGE_CASE_TEXTS), model).collect()
    assert {row.score for row in rows} == {0.5}
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_edge_case_scores_depend_only_on_text(spark, sample, described):
    model = queries.train_quality_model(
        described, queries.read_table(spark, sample, "labels")
    )
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(0), 300_000), "spam " * 400] * 2
    rows = score_quality(
        with_colliding_columns(make_documents(spark, texts), "score"), model
    ).collect()
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        set(texts) - {None}
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample, described):
    labels = queries.read_table(spark, sample, "labels")
    flipped = labels.withColumn(
        "quality", expr("quality ^ int(crc32(string(doc_id)) % 5 = 0)")
    )
    models = [
        queries.train_quality_model(described, df)
        for df in (labels, flipped.union(flipped))
    ]
    assert np.allclose(*(model.good.whitener for model in models))


def test_high_per_class_recall_on_held_out_documents(spark, sample):
    labels = read_column_by_key(sample, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9
