import hashlib
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwise.llm import queries
from termwise.llm.repeats import remove_repeats
from termwise.llm.suffix_sort import HASH_BASE, Suffixes
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_prose,
    with_colliding_columns,
)


def reference_repeats(texts, length):
    """Yield the removed spans and remaining bytes for each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    for data in encoded:
        is_repeated = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                is_repeated[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        yield spans.tolist(), np.frombuffer(data, np.uint8)[~is_repeated].tobytes()


def assert_matches_reference(spark, texts, length, **options):
    documents = with_colliding_columns(
        make_documents(spark, texts), "spans", "copies", "start"
    )
    rows = sorted(
        remove_repeats(documents, length, **options).collect(), key=lambda r: r.doc_id
    )
    actual = [([list(span) for span in row.spans], bytes(row.kept)) for row in rows]
    assert actual == list(reference_repeats(texts, length))


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=60),
    st.integers(1, 60),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffix_sort_handles_hash_collisions(text, group_size, base):
    """With base 1, the hash is the sum of the bytes, so all anagrams collide."""
    starts = np.arange(len(text))
    data = np.frombuffer(text.encode(), np.uint8)
    order, lcp_lengths = Suffixes(
        data, starts, len(text) - starts, starts // group_size
    ).sort(base)
    assert order.tolist() == sorted(
        starts, key=lambda start: (start // group_size, text[start:])
    )
    prefixes = [
        os.path.commonprefix([text[order[i - 1] :], text[order[i] :]]) for i in starts
    ]
    assert lcp_lengths.tolist() == [
        len(prefixes[i]) if i % group_size else -1 for i in starts
    ]


@pytest.mark.parametrize("crowd", [4096, 3])
def test_removes_repeated_passages_duplicates_and_periodic_text(spark, crowd):
    rng = Random(5)
    passage = generate_prose(rng, 90)
    inner_repeat = generate_prose(rng, 50)
    split_text = generate_prose(rng, 40)
    digits = "".join(rng.choices("0123456789", k=800))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(rng, n)} {passage[n % 5 * 9 :]} {generate_prose(rng, 40)}"
            for n in range(30)
        ),
        *(f"{sep}{digits[:199]}{sep}{digits[200:400]}{sep}" for sep in "xy"),
        *(digits[400:800], f"-{digits[400:600]}-", f"+{digits[600:800]}+"),
        *(split_text, split_text[:150], split_text[150:]),
        *(
            f"é{inner_repeat}é{generate_prose(rng, 40)}©{inner_repeat}è",
            "short copy",
            "short copy",
        ),
        *[generate_prose(rng, 60)] * 5,
        *(
            "a" * 200,
            "b" * 201,
            "c" * 100_000,
            "to " * 90 + inner_repeat[:30],
            "to " * 67,
        ),
        f"{generate_prose(rng, 12_000)} {passage}",
    ]
    assert_matches_reference(spark, texts, 200, crowd=crowd)


@pytest.mark.parametrize(("length", "crowd"), [(1, 4096), (13, 4096), (16, 20)])
def test_matches_reference_on_random_binary_alphabet_strings(spark, length, crowd):
    rng = Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    assert_matches_reference(spark, [*texts, "c"], length, crowd=crowd)


def test_handles_duplicate_and_null_ids(spark):
    a, b, c = (generate_prose(Random(seed), 80) for seed in range(3))
    result = remove_repeats(make_documents(spark, [(1, a), (1, a), (1, b), (None, c)]))
    assert_rows(
        result.selectExpr("doc_id", "string(kept)"),
        [(1, ""), (1, ""), (1, b), (None, c)],
    )
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    texts = read_column_by_key(data_dir / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), reference_repeats(texts.values(), 200)
        )
        for size in [len(text.encode())]
    ]
    assert_rows(queries.repeated_passages(spark, str(data_dir / "sf0.001")), expected)
