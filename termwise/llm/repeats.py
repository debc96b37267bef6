"""Exact substring deduplication across a corpus, using a sparse suffix array.

Each window of the given length has an anchor: its minimizer, the n-gram with the smallest hash.
Identical windows have the same anchor at the same offset, so only the suffixes that start at
duplicate anchors need to be sorted.

1. Anchors are computed map-side, and one shuffle of narrow rows identifies the duplicates.
2. Each duplicate anchor's context (the bytes of all its windows) is shuffled to its bucket.
3. Each bucket is suffix-sorted forwards and backwards from the anchor. Two windows are identical
   when their longest common prefix (LCP) is long enough in both directions.
4. Skewed buckets are salted into slices that are sorted separately. The distinct contexts of the
   slices are then processed recursively, with each full window as its own anchor to spread the load.

Anchors only partition the work, and the sort is verified against the bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from termwise.llm import spans
from termwise.llm.suffix_sort import PrefixHashes, Suffixes
from termwise.llm.texts import TextBatch, iter_bounded_slices, encode_utf8
from termwise.session import borrowed_defaults
from termwise.sources.workspace import materialize
from termwise.tasks import Batches, map_batches

MIN_REPEAT_BYTES = 200
BUCKET_SKEW_THRESHOLD = 1024
STRIDE = 1 << 15
ANCHOR_BATCH_SIZE = 1 << 19
SORT_BATCH_BYTES = 1 << 19
# Delete shuffle files once a step is materialized, instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATCHES_SCHEMA = "key binary, start int, end int, origin int, text binary"


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    crowd: int = BUCKET_SKEW_THRESHOLD,
) -> DataFrame:
    """Add `spans` (the maximal runs of repeated bytes) and `kept` (the remaining bytes).

    A byte of the UTF-8 text is repeated if it is part of a `length`-byte substring that also starts
    at another position, in the same row or any other. All occurrences are removed, including the
    first. Matches never cross rows, and a span boundary can split a multi-byte character.

    Null text is treated as empty, duplicate rows count as repeats, and ids are ignored. Existing
    `spans` and `kept` columns are replaced and other columns are preserved. Empty input gives empty
    output. `crowd` is the skew threshold: no task sorts more than that many contexts per anchor.
    """
    if length < 1:
        raise ValueError("a repeat must be at least one byte long")
    texts = documents.select(encode_utf8("text").alias("text")).where(
        F.length("text") >= length
    )
    texts = texts.select(
        _hash_key(col("text")), "text", lit(1).cast("long").alias("copies")
    )
    # Pad each span by one byte so that adjacent spans overlap and are merged too.
    padded = collect_set(struct("start", (col("end") + 1).alias("end")))
    merged = transform(
        spans.merge_overlapping(padded),
        lambda span: span.withField("end", span["end"] - 1),
    )
    with borrowed_defaults(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        spans_df = _find_repeated_spans(texts, length, max(length // 4, 1), crowd)
        spans_by_text = spans_df.groupBy("key").agg(merged.alias("spans"))
        spans_by_text = materialize(spans_by_text, "repeats", documents.count())

    keyed_df = documents.select(
        struct("*").alias("row"), _hash_key(encode_utf8("text"))
    )
    row_spans = coalesce("spans", array())
    row = col("row").withField("spans", row_spans)
    row = row.withField("kept", spans.replace_spans(encode_utf8("row.text"), row_spans))
    return (
        keyed_df.join(spans_by_text, "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_key(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32)).alias("key")


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.groupBy("key").agg(
        F.first("text").alias("text"), F.sum("copies").alias("copies")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_len: int, crowd: int
) -> DataFrame:
    """Return the `key`, `start` and `end` of spans that together cover all repeated windows.

    `texts` must have `key`, `text` and `copies` columns. Anchors are `anchor_len` bytes long.
    """

    def match_buckets(batches: Batches) -> Batches:
        return (
            _find_context_matches(batch, length)
            for batch in _rebatch_by_bucket(batches)
        )

    contexts = materialize(
        _extract_anchor_contexts(texts, length, anchor_len), "contexts"
    )
    n_contexts = contexts.count()
    slice_counts = contexts.groupBy("bucket").agg(
        ceil(count("*") / crowd).alias("slices")
    )
    skewed_buckets = materialize(
        slice_counts.where("slices > 1"), "crowded", n_contexts // crowd
    )
    salted_key = xxhash64("bucket", pmod(xxhash64("key", "start"), col("slices")))
    partitioned_df = (
        contexts.join(skewed_buckets, "bucket", "left")
        .withColumns({"bucket": salted_key, "crowded": isnotnull("slices")})
        .drop("certain", "slices")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    matches = map_batches(partitioned_df, match_buckets, _MATCHES_SCHEMA)

    spans_df = contexts.where("certain > 0").selectExpr(
        "key", "start", "start + certain as end"
    )
    if not skewed_buckets.isEmpty():
        matches = materialize(matches, "matches", n_contexts)
        spans_df = spans_df.union(
            _find_cross_slice_repeats(
                matches.where("text is not null"), length, anchor_len, crowd
            )
        )
    return spans_df.union(matches.where("start < end").select("key", "start", "end"))


def _find_cross_slice_repeats(
    contexts: DataFrame, length: int, anchor_len: int, crowd: int
) -> DataFrame:
    """Find repeats across salted slices by treating each representative context as a text."""
    n_contexts = contexts.count()
    keyed_df = contexts.select(
        col("key").alias("owner"), "origin", _hash_key(col("text")), "text"
    )
    texts = materialize(
        _deduplicate_texts(keyed_df.withColumn("copies", lit(1))),
        "delegates",
        n_contexts,
    )
    if anchor_len < length:
        spans_df = _find_repeated_spans(texts, length, length, crowd).groupBy("key")
        # All windows in a context overlap, so the repeated ones form a single span.
        spans_df = spans_df.agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        spans_df = materialize(spans_df, "delegate-spans", n_contexts)
    else:
        spans_df = texts.where("copies > 1").selectExpr(
            "key", "0 as start", f"{length} as end"
        )
    return keyed_df.join(spans_df, "key").selectExpr(
        "owner", "origin + start", "origin + end"
    )


def _extract_anchor_contexts(
    texts: DataFrame, length: int, anchor_len: int
) -> DataFrame:
    """Extract each duplicate anchor's context (the bytes of all its windows) as `text`.

    `start` is the context's offset in the text identified by `key`, and `lead` is the anchor's
    offset in the context. The first `certain` bytes from `start` are already known to be repeated.
    """

    def emit_anchors(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for anchors in (
            chunk
            for batch in batches
            for chunk in _find_anchors(batch, length, anchor_len)
        ):
            buffer.append(anchors)
            if (n_buffered := n_buffered + len(anchors)) >= ANCHOR_BATCH_SIZE:
                yield _route_anchors(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _route_anchors(pa.concat_batches(buffer))

    schema = "key binary, start int, size int, lead int, certain int, route long, seen boolean"
    # Sort so that a retried task gets the same batches and therefore emits the same shuffle keys.
    duplicate_anchors = (
        map_batches(texts.sortWithinPartitions("key"), emit_anchors, schema)
        .withColumn(
            "seen", col("seen") | (count("*").over(Window.partitionBy("route")) > 1)
        )
        .where("seen")
        .groupBy("key")
        .agg(collect_set(struct("start", "size", "lead", "certain")).alias("anchors"))
    )

    def slice_contexts(text: Column) -> Column:
        return transform(
            "anchors",
            lambda a: a.withField("text", text.substr(a["start"] + 1, a["size"])),
        )

    joined_df = _deduplicate_texts(texts).join(duplicate_anchors, "key")
    contexts = joined_df.select(
        "key", "copies", inline_outer(spans.let(col("text"), slice_contexts))
    )
    return contexts.selectExpr(
        f"xxhash64(substring(text, lead + 1, {anchor_len})) as bucket",
        "key",
        "start",
        "lead",
        "if(copies > 1, greatest(size, certain), certain) as certain",
        "text",
    )


def _find_anchors(batch: pa.RecordBatch, length: int, anchor_len: int) -> Batches:
    """Yield batches with one row per run of consecutive windows that share an anchor."""
    texts = TextBatch.of(batch["text"])
    copies = batch["copies"].to_numpy()
    for offset in range(0, len(texts.data) - length + 1, STRIDE):
        data = texts.data[offset : offset + STRIDE + length - 1]
        hashes = PrefixHashes(data)
        ngram_hashes = hashes.of_all(anchor_len)
        anchor_pos = _find_minimizer_positions(ngram_hashes, length - anchor_len + 1)

        text_range = slice(
            *np.searchsorted(texts.offsets, [offset, offset + len(data)])
        )
        text_bounds = texts.offsets[text_range] - offset
        is_boundary = np.ones(len(anchor_pos) + 1, bool)
        is_boundary[1:-1] = anchor_pos[1:] != anchor_pos[:-1]
        is_boundary[
            np.concatenate([text_bounds, text_bounds - length + 1]).clip(
                0, len(anchor_pos)
            )
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        start, size = run_bounds[:-1], np.diff(run_bounds) + length - 1
        text_idx = np.searchsorted(texts.offsets, offset + start, "right") - 1
        within_text = offset + start + size <= texts.offsets[text_idx + 1]
        start, size, text_idx = (
            start[within_text],
            size[within_text],
            text_idx[within_text],
        )

        extents = _periodic_extents(data, hashes, start, size, text_idx)
        start, size, text_idx, extents = (
            arr[extents >= 0] for arr in (start, size, text_idx, extents)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "start": (offset + start - texts.offsets[text_idx]).astype(np.int32),
                "size": size.astype(np.int32),
                "lead": (anchor_pos[start] - start).astype(np.int32),
                "certain": extents.astype(np.int32),
                "route": ngram_hashes[anchor_pos[start]].view(np.int64),
                "seen": (extents > 0) | (copies[text_idx] > 1),
            }
        )


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, by its high 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32).view(np.int32)


def _periodic_extents(
    data: np.ndarray,
    hashes: PrefixHashes,
    start: np.ndarray,
    size: np.ndarray,
    text_idx: np.ndarray,
) -> np.ndarray:
    """Measure runs of consecutive identical contexts.

    The first context of a run gets the run's length in bytes, the rest get -1, and contexts outside
    a run get 0. Text with a short period has an anchor in every period, and one context can
    represent them all.
    """
    digests = hashes.of(start, size)
    is_repeat = (
        (digests[1:] == digests[:-1])
        & (size[1:] == size[:-1])
        & (text_idx[1:] == text_idx[:-1])
    )
    extents = np.zeros(len(start), np.int64)
    for first, last in np.flatnonzero(
        np.diff(is_repeat, prepend=False, append=False)
    ).reshape(-1, 2):
        run_bytes = data[start[first] : start[last] + size[last]]
        period = start[last] - start[last - 1]
        if run_bytes[period:].tobytes() == run_bytes[:-period].tobytes():
            extents[first], extents[first + 1 : last + 1] = len(run_bytes), -1
    return extents


def _route_anchors(anchors: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicate anchors within the batch, and shuffle only one row per anchor by its hash.

    The other rows use their row index as the shuffle key, so frequent anchors create no hot keys.
    """
    hashes = anchors["route"].to_numpy()
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(np.diff(hashes[order]) == 0) + 1
    shuffle_keys = hashes.copy()
    seen = anchors["seen"].to_numpy(zero_copy_only=False).copy()
    shuffle_keys[order[duplicate_idx]] = order[duplicate_idx]
    seen[order[duplicate_idx]] = seen[order[duplicate_idx - 1]] = True
    batch = anchors.drop_columns(["route", "seen"])
    return batch.append_column("route", pa.array(shuffle_keys)).append_column(
        "seen", pa.array(seen)
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup sorted contexts into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = np.unique(batch["bucket"].to_numpy(), return_index=True)[1]
        for buckets in iter_bounded_slices(
            TextBatch.of(batch["text"]).offsets[bucket_starts], SORT_BATCH_BYTES
        ):
            yield batch[bucket_starts[buckets.start] : bucket_starts[buckets.stop]]
        pending = [batch[bucket_starts[-1] :]]
    yield from pending


def _find_context_matches(contexts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the span from each context's first repeated window to its last (empty if none).

    In a slice of a skewed bucket, one representative of each distinct context also keeps its
    `text`. Other contexts with an empty span are dropped.
    """
    texts = TextBatch.of(contexts["text"])
    buckets = contexts["bucket"].to_numpy()
    bytes_before = contexts["lead"].to_numpy().astype(np.int64)
    anchor_pos = texts.offsets[:-1] + bytes_before
    bytes_after = texts.offsets[1:] - anchor_pos
    forward = Suffixes(texts.data, anchor_pos, bytes_after, buckets).sort()
    backward = Suffixes(
        texts.data[::-1].copy(), len(texts.data) - anchor_pos, bytes_before, buckets
    ).sort()

    first = np.full(len(texts), -1)
    last = np.full(len(texts), -1)
    for offset, match_idx in _find_duplicate_windows(
        forward, backward, bytes_before, bytes_after, length
    ):
        first[match_idx] = bytes_before[match_idx] - offset
        last[match_idx] = np.maximum(last[match_idx], first[match_idx])
    context_starts = contexts["start"].to_numpy()
    is_representative = _first_occurrence_mask(buckets, contexts["text"]) & np.asarray(
        contexts["crowded"]
    )
    matches = {
        "key": contexts["key"],
        "start": (context_starts + first).astype(np.int32),
        "end": (context_starts + last + length * (last >= 0)).astype(np.int32),
        "origin": context_starts,
        "text": contexts["text"].take(
            pa.array(np.arange(len(texts)), mask=~is_representative)
        ),
    }
    return pa.record_batch(matches).filter((last >= 0) | is_representative)


def _first_occurrence_mask(buckets: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return a mask that selects the first occurrence of each distinct text in each bucket."""
    keys = (
        np.searchsorted(buckets, buckets) << 32
        | texts.dictionary_encode().indices.to_numpy()
    )
    is_first = np.zeros(len(texts), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first


def _find_duplicate_windows(
    forward: tuple[np.ndarray, np.ndarray],
    backward: tuple[np.ndarray, np.ndarray],
    bytes_before: np.ndarray,
    bytes_after: np.ndarray,
    length: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each anchor offset in a window, with the contexts whose window there is a duplicate.

    Suffixes that share a prefix of a given length form a contiguous run in the suffix array. Two
    windows are identical if they are in the same run in both the forward and backward arrays.
    """
    (forward_order, forward_lcp), (backward_order, backward_lcp) = forward, backward
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)
    for offset in range(length - bytes_after.max(), bytes_before.max() + 1):
        candidates = np.flatnonzero(
            (bytes_before >= offset) & (bytes_after >= length - offset)
        )
        forward_run = np.cumsum(forward_lcp < length - offset)[forward_rank[candidates]]
        backward_run = np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        run_keys = forward_run << 32 | backward_run
        order = np.argsort(run_keys)
        duplicate_idx = np.flatnonzero(np.diff(run_keys[order]) == 0)
        yield offset, candidates[
            order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
        ]
