"""Benchmark contamination detection in training documents, using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes their words locally, so
the corpus is never shuffled. Benchmark phrases are matched by backward search in each index,
located through its sampled suffix array, and merged into spans to remove.

The benchmark is broadcast to the tasks in blocks of a target size. If it needs more than one block,
the corpus is scanned once per block, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from termwise.llm import spans
from termwise.llm.fm_index import FmIndex
from termwise.llm.texts import (
    TextBatch,
    expand_runs,
    lengths_to_offsets,
    map_texts,
    encode_utf8,
)
from termwise.sources.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20
# All non-alphanumeric ASCII bytes.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = f"struct<n_words: long, word_spans: {_SPANS_SCHEMA}, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its phrase matches against `benchmark_df` (`item_id`, `text`).

    A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased. A phrase is an
    n-gram of `window` words from a benchmark item, or the whole item if it is shorter. Adds or
    replaces these columns: `n_words`; `n_hit`, the number of words covered by a match; `spans`, the
    merged byte ranges of the matches; and `item_ids`, the matched item IDs sorted as strings.

    Null text has no words. Each row is evaluated independently and in full, including duplicates.
    Items without words match nothing, items with a null ID count as hits but are omitted from
    `item_ids`, and duplicate IDs are listed once. Either input may be empty.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    df = documents_df.select(struct("*").alias("row"))
    for block_idx, block in enumerate(
        _broadcast_phrase_blocks(benchmark_df, window, block_bytes)
    ):
        findings = _search_block(col("row.text"), block, shard_bytes)
        if block_idx:
            df = materialize(df, "contamination")
            findings = _merge_findings(col("found"), findings)
        df = df.withColumn("found", findings)

    row = col("row").withField("n_words", col("found.n_words"))
    row = row.withField("n_hit", spans.total_length(col("found.word_spans")))
    row = row.withField("spans", col("found.spans"))
    row = row.withField("item_ids", col("found.item_ids"))
    return df.select(row.alias("row")).select("row.*")


def remove_contaminated_spans(
    text_col: str = "text", spans_col: str = "spans"
) -> Column:
    """Remove the spans detected by `find_contamination` from the text, preserving nulls."""
    cleaned_text = spans.replace_spans(encode_utf8(text_col), col(spans_col)).cast(
        "string"
    )
    return when(size(spans_col) > 0, cleaned_text).otherwise(col(text_col))


@dataclass(frozen=True)
class _PhraseIndex:
    """Distinct phrases encoded as rows of indices into `vocabulary`, left-padded with -1.

    The items containing phrase `p` are `item_ids[items[item_offsets[p]:item_offsets[p + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> _PhraseIndex:
        words = TextBatch.of(pa.array([text for _, text in items], pa.binary())).words(
            SEPARATORS
        )
        word_counts = np.diff(words.offsets)
        phrase_lengths = np.minimum(word_counts, window)
        item_idx, start_in_item = expand_runs(
            np.where(word_counts > 0, word_counts - phrase_lengths + 1, 0)
        )
        phrase_starts = words.offsets[item_idx] + start_in_item
        codes = np.full((len(item_idx), window), -1, np.int32)
        for end_offset in range(1, window + 1):
            has_word = phrase_lengths[item_idx] >= end_offset
            codes[has_word, -end_offset] = words.codes[
                (phrase_starts + phrase_lengths[item_idx] - end_offset)[has_word]
            ]
        codes, phrase_idx = np.unique(codes, axis=0, return_inverse=True)

        raw_ids = pa.array([item_id for item_id, _ in items], pa.string())
        item_ids = raw_ids.drop_null().unique().sort()
        id_codes = pc.index_in(raw_ids, item_ids).fill_null(-1).to_numpy()[item_idx]
        phrase_idx, id_codes = _distinct_pairs(
            phrase_idx.ravel()[id_codes >= 0], id_codes[id_codes >= 0]
        )
        item_offsets = lengths_to_offsets(np.bincount(phrase_idx, minlength=len(codes)))
        return cls(words.vocabulary, codes, id_codes, item_offsets, item_ids)


def _broadcast_phrase_blocks(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Collect the benchmark in blocks of about `block_bytes` and broadcast a phrase index for each."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(length("text") + 16)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        yield benchmark_df.sparkSession.sparkContext.broadcast(
            _PhraseIndex.of(block_df.collect(), window)
        )


def _search_block(text: Column, block: Broadcast, shard_bytes: int) -> Column:
    return map_texts(
        text,
        lambda shard: _search_shard(shard, block.value),
        _FINDINGS_SCHEMA,
        shard_bytes,
    )


def _merge_findings(previous: Column, current: Column) -> Column:
    return struct(
        previous["n_words"].alias("n_words"),
        spans.merge_overlapping(
            concat(previous["word_spans"], current["word_spans"])
        ).alias("word_spans"),
        spans.merge_overlapping(concat(previous["spans"], current["spans"])).alias(
            "spans"
        ),
        array_sort(array_union(previous["item_ids"], current["item_ids"])).alias(
            "item_ids"
        ),
    )


def _search_shard(shard: TextBatch, phrases: _PhraseIndex) -> pa.Array:
    words = shard.words(SEPARATORS)
    # Terminate each document with symbol 1 so that matches cannot cross document boundaries.
    fm_index = FmIndex(np.insert(words.codes + 2, words.offsets[1:], 1))
    benchmark_codes = (
        pc.index_in(words.vocabulary, phrases.vocabulary).fill_null(-1).to_numpy()
    )
    code_to_symbol = np.full(len(phrases.vocabulary) + 1, -1, np.int32)
    code_to_symbol[benchmark_codes] = np.arange(len(benchmark_codes)) + 2
    code_to_symbol[-1] = 0
    symbols = code_to_symbol[phrases.codes]
    candidates = np.flatnonzero((symbols >= 0).all(axis=1))
    candidate_idx, positions = fm_index.find(symbols[candidates])

    doc_idx = (
        np.searchsorted(words.offsets + np.arange(len(shard) + 1), positions, "right")
        - 1
    )
    phrase_lengths = np.count_nonzero(symbols[candidates], axis=1)
    span_starts, span_ends = _merge_ranges(
        positions - doc_idx, positions - doc_idx + phrase_lengths[candidate_idx]
    )
    span_doc_idx = np.searchsorted(words.offsets, span_starts, "right") - 1

    doc_idx, phrase_idx = _distinct_pairs(doc_idx, candidates[candidate_idx])
    pair_idx, item_pos = expand_runs(np.diff(phrases.item_offsets)[phrase_idx])
    id_codes = phrases.items[phrases.item_offsets[phrase_idx[pair_idx]] + item_pos]
    item_doc_idx, id_codes = _distinct_pairs(doc_idx[pair_idx], id_codes)

    def group_by_document(doc_indices: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = np.searchsorted(doc_indices, np.arange(len(shard) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values)

    def build_document_spans(doc_offsets: np.ndarray, *bounds: np.ndarray) -> pa.Array:
        relative_bounds = [
            (bound - doc_offsets[span_doc_idx]).astype(np.int32) for bound in bounds
        ]
        return group_by_document(
            span_doc_idx, pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        )

    findings = {
        "n_words": np.diff(words.offsets),
        "word_spans": build_document_spans(words.offsets, span_starts, span_ends),
        "spans": build_document_spans(
            shard.offsets, words.starts[span_starts], words.ends[span_ends - 1]
        ),
        "item_ids": group_by_document(item_doc_idx, phrases.item_ids.take(id_codes)),
    }
    return pa.record_batch(findings).to_struct_array()


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges and return their starts and ends in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
