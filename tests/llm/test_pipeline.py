import shutil
from collections import Counter

import pytest

import corpus_pipeline
from termwise.llm.queries import benchmark_contamination
from termwise.sources.workspace import materialize
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    with_colliding_columns,
)

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def test_each_stage_cleans_target_documents_and_preserves_others(spark, sample):
    texts = read_column_by_key(sample, "documents", "doc_id", "text")
    labels = read_column_by_key(sample, "labels", "doc_id", "quality")
    benchmark_text = max(
        read_column_by_key(sample, "benchmark", "item_id", "text").values(), key=len
    )
    snippet_counts = Counter(text[300:400] for text in texts.values())
    clean_docs = benchmark_contamination(spark, sample).where(
        "n_words > 800 and not contaminated"
    )
    original_id, contaminated_id, pii_id = [
        doc_id
        for (doc_id,) in rows_of(clean_docs, "doc_id")
        if labels.get(doc_id) and snippet_counts[texts[doc_id][300:400]] == 1
    ][:3]
    # Inject spam, an exact duplicate, a near duplicate, benchmark text and a fake email address.
    texts |= {
        -1: "BUY!! NOW!! " * 200,
        10**6: texts[original_id],
        10**6 + 1: f"{texts[original_id]} End.",
    }
    texts[contaminated_id] += f" {benchmark_text}"
    texts[pii_id] += " Mail jo@example.org today."

    docs = make_documents(spark, list(texts.items()))
    snapshots = [texts]
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample), name)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        snapshots.append(dict(docs.select("doc_id", "text").collect()))
    low_quality, duplicates, contaminated, pii_dropped = (
        a.keys() - b.keys() for a, b in zip(snapshots, snapshots[1:])
    )
    assert -1 in low_quality and sum(
        labels.get(doc_id, 0) for doc_id in low_quality
    ) <= 0.02 * len(labels)
    assert {10**6, 10**6 + 1} <= duplicates and original_id not in duplicates
    assert (
        contaminated_id in contaminated
        and len(contaminated) < 0.05 * len(texts)
        and not pii_dropped
    )
    assert snapshots[3].items() <= texts.items()
    assert snapshots[4][pii_id].endswith(" Mail [EMAIL] today.")
    assert len(snapshots[4].items() - texts.items()) < 0.1 * len(texts)
    assert docs.where("n_chars != length(text)").isEmpty()


@pytest.mark.filterwarnings("ignore:the quality labels lack a class")
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, sample, name):
    rows = [
        (None, None),
        (None, "no id"),
        *[(-1, "twice")] * 2,
        *((-2, t) for t in EDGE_CASE_TEXTS),
    ]
    documents = make_documents(spark, rows)
    result = STAGES[name](
        spark,
        with_colliding_columns(documents, "score", "pii", "n_hit", "length"),
        sample,
    )
    if name != "best_fit_packing":
        assert result.dtypes == documents.dtypes
    blank_count = sum(not (text or "").encode().split() for _, text in rows)
    assert result.count() == len(rows) - (
        blank_count if name == "simhash_near_dedup" else 0
    )


@pytest.mark.filterwarnings("ignore:the quality labels lack a class")
def test_empty_corpus_produces_no_sequences(spark, sample, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample}/{table}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
