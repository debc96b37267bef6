import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwise.llm import queries
from termwise.llm.decontamination import remove_contaminated_spans, find_contamination
from termwise.llm.fm_index import FmIndex
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    run_reference_sql,
    with_colliding_columns,
)

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_contamination(text, items):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        ngram_size = min(len(item := tokenize(item)), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for i in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=150), st.lists(st.lists(SYMBOLS, min_size=1, max_size=4))
)
def test_fm_index_finds_all_occurrences(symbols, patterns):
    patterns = [pattern for pattern in patterns if set(pattern) <= set(symbols)]
    padded = np.array(
        [[0] * (4 - len(pattern)) + pattern for pattern in patterns], np.int32
    ).reshape(-1, 4)
    assert sorted(zip(*FmIndex(np.array(symbols, np.int32)).find(padded))) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 400}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = Random(2)
    words = generate_prose(rng, 30).split()
    passage = generate_prose(rng, 14)
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:18])),
        (2, passage),
        (2, passage),
    ]
    items += [(3, "two WORDS"), (None, "straße"), (4, None), (5, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(words[start:end])
            for start, end in [(0, 9), (9, 18), (0, 10), (3, 25)]
        ),
        *(f"{passage} {passage}", "_".join(words), f"x{passage}", passage, passage),
        f"{generate_prose(rng, 50_000)} {passage}",
    ]
    documents = with_colliding_columns(
        make_documents(spark, texts, partitions=1), "spans", "n_hit"
    )
    result = find_contamination(documents, make_benchmark(spark, items), **sizes)
    expected = [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_overlapping_occurrences_are_removed_as_one_span(spark):
    documents = make_documents(
        spark, ["Où? One, two three! four; é one two three.", "clean", None]
    )
    benchmark = make_benchmark(spark, [(1, "one two three four")])
    result = find_contamination(documents, benchmark, window=3)
    expected = [([(5, 25), (30, 43)], "Où? ; é ."), ([], "clean"), ([], None)]
    assert (
        result.orderBy("doc_id").select("spans", remove_contaminated_spans()).collect()
        == expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    result = find_contamination(
        make_documents(spark, ["a b", None]), make_benchmark(spark, [])
    )
    assert_rows(result.select("n_words", "n_hit", "item_ids"), [(2, 0, []), (0, 0, [])])


def test_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql(
        "benchmark_contamination", sample, "documents", "benchmark"
    )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample), expected)
