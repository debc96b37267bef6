from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from termwise.llm.chunking import (
    GEAR_TABLE,
    LENGTH_MASK,
    ChunkSizes,
    containment,
    compute_corpus_containment,
    fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_colliding_columns,
)

TEXT = generate_prose(Random(1), 2000)
OTHER = generate_prose(Random(2), 2000)


def reference_fingerprint(text, sizes=ChunkSizes()):
    data = (text or "").encode()
    gear = GEAR_TABLE.tolist()
    chunks = set()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        length = end - start
        threshold = (
            2**14 // sizes.normal if length <= sizes.normal else 2**18 // sizes.normal
        )
        if (
            (length >= sizes.least and rolling_hash < threshold)
            or length == sizes.most
            or end == len(data)
        ):
            chunks.add(xxh3_64_intdigest(data[start:end]) // 2 & ~LENGTH_MASK | length)
            start, rolling_hash = end, 0
    return sorted(chunks)


def test_fingerprints_match_bytewise_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        TEXT,
        "z" * 3000,
        generate_prose(Random(3), 80_000),
        TEXT,
    ]
    rows = sorted(
        make_documents(spark, texts).select("doc_id", fingerprint("text")).collect()
    )
    assert [chunks for _, chunks in rows] == [
        reference_fingerprint(text) for text in texts
    ]


def test_containment_is_shift_resistant_and_length_weighted(spark):
    cases = [
        (TEXT, TEXT, 1, 1),
        (TEXT, f"Shifted. {TEXT[:5000]} inserted {TEXT[5000:]}", 0.95, 0.999),
        (TEXT[3000:6000], TEXT, 0.85, 1),
        (TEXT, TEXT[: len(TEXT) // 2], 0.47, 0.5),
        (TEXT, OTHER, 0, 0),
        (None, "", 1, 1),
        (None, TEXT, 0, 0),
        (TEXT, "", 0, 0),
    ]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "part string, whole string"
    )
    scores = pairs.select(
        containment(fingerprint("part"), fingerprint("whole"))
    ).collect()
    for (score,), (_, _, min_score, max_score) in zip(scores, cases, strict=True):
        assert min_score <= score <= max_score


def test_corpus_containment(spark):
    corpus = make_documents(spark, [TEXT[:7000], TEXT[6000:], TEXT[6000:], None])
    rows = [(1, TEXT), (1, TEXT), (2, OTHER), (3, TEXT + OTHER), (None, None)]
    result = compute_corpus_containment(
        with_colliding_columns(make_documents(spark, rows), "chunk"), corpus
    )
    rounded = result.select("doc_id", F.round("containment", 1)).collect()
    assert dict(rounded) == {1: 1, 2: 0, 3: 0.5, None: 0} and len(rounded) == 4
    assert (
        compute_corpus_containment(
            make_documents(spark, []), make_documents(spark, [])
        ).collect()
        == []
    )


def test_rejects_out_of_order_chunk_sizes():
    with pytest.raises(ValueError, match="must rise"):
        ChunkSizes(64, 32, 128)
