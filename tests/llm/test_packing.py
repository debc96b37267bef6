import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from termwise.llm import queries
from termwise.llm.packing import assemble_sequences, split_into_pieces, pack_best_fit
from termwise.llm.tokenizing import Vocabulary
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_prose,
    with_colliding_columns,
)

RANDOM = Random(3)
LENGTHS = {
    "uniform": [RANDOM.randint(1, 256) for _ in range(3000)],
    "short": [min(256, 1 + int(RANDOM.lognormvariate(3.3, 0.8))) for _ in range(3000)],
    "dust in wide gaps": [129] * 40 + [60] + [1] * 5000,
    "all equal": [85] * 1000,
}


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    assert (
        len(sequences)
        <= 1.01 * best_fit_decreasing([r.length for r in rows], capacity) + 1
    )


def expected_pieces(texts, capacity):
    tokenizer = Vocabulary.load(queries.PACKING_TOKENIZER).tokenizer()
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


@pytest.mark.parametrize("shape", LENGTHS)
def test_packing_efficiency_matches_best_fit_decreasing(spark, shape):
    pieces = spark.createDataFrame(list(enumerate(LENGTHS[shape])), "n int, length int")
    rows = pack_best_fit(pieces, 256).collect()
    assert sorted((row.n, row.length) for row in rows) == list(
        enumerate(LENGTHS[shape])
    )
    assert_well_packed(rows, 256)


def test_selects_best_fit_regardless_of_partitioning(spark):
    pieces = spark.createDataFrame([(6,), (7,), (8,), (3,), (2,)], "length int")
    packed = rows_of(pack_best_fit(pieces, 10))
    sequence_ids = {length: sequence_id for length, sequence_id, _ in packed}
    assert (sequence_ids[3], sequence_ids[2]) == (sequence_ids[7], sequence_ids[8])
    assert rows_of(pack_best_fit(pieces.coalesce(1), 10)) == packed


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (99, generate_prose(RANDOM, 3000)),
    ]
    documents = with_colliding_columns(
        make_documents(spark, texts), "ids", "length", "piece"
    )
    pieces = split_into_pieces(
        documents, Vocabulary.load(queries.PACKING_TOKENIZER), 32, end_id=2
    )
    packed = pack_best_fit(
        with_colliding_columns(pieces.selectExpr("*", "map(1, 2)"), "offset"), 32
    )
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(expected_pieces(texts, 32))
    assert_well_packed(rows, 32)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(spark.createDataFrame([(length,)], "length int"), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_best_fit(
            queries.build_document_pieces(make_documents(spark, [])), 1024
        ).collect()
        == []
    )


def test_query_packs_every_token(spark, sample):
    rows = queries.packed_pieces(spark, sample).collect()
    pieces = expected_pieces(
        read_column_by_key(sample, "documents", "doc_id", "text").items(), 1024
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert_well_packed(rows, 1024)
