"""Document fingerprinting with content-defined chunking.

A rolling gear hash selects candidate chunk boundaries, so an insertion shifts only nearby
boundaries. Chunking is normalized as in FastCDC (Xia et al., 2016): a strict hash threshold applies
before the target size and a loose one after it. A fingerprint is the set of a text's chunk hashes,
and similarity is measured as containment: the fraction of one set's bytes also found in the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from termwise.llm.texts import TextBatch, map_texts, encode_utf8
from termwise.sources.workspace import materialize

# Each chunk is packed into a long: its digest in the high bits and its length in the low bits.
LENGTH_MASK = (1 << 10) - 1
GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
NORMALISATION = 4
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum (`least`), target (`normal`) and maximum (`most`) chunk sizes in bytes.

    Only the last chunk of a text can be shorter than the minimum.
    """

    least: int = 16
    normal: int = 48
    most: int = 256

    def __post_init__(self):
        if not 16 <= self.least <= self.normal <= self.most <= LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must rise from at least 16 to at most {LENGTH_MASK}"
            )


def fingerprint(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return the sorted, distinct chunk hashes of the full text (empty for null or empty text).

    The result depends only on the text, so identical texts match across rows and tables.
    """
    arrow_type = pa.list_(pa.int64())

    def fingerprint_batch(batch: TextBatch) -> pa.Array:
        return pa.array(list(_iter_chunk_sets(batch, sizes)), arrow_type)

    return map_texts(text, fingerprint_batch, "array<long>", SLICE_BYTES)


def containment(chunks: Column, reference: Column) -> Column:
    """Return the fraction of `chunks` also present in `reference`, weighted by chunk length.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    ratio = try_divide(
        _total_chunk_bytes(array_intersect(chunks, reference)),
        _total_chunk_bytes(chunks),
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return lower(array_join(transform(chunks, lambda c: lpad(F.hex(c), 16, "0")), ""))


def compute_corpus_containment(
    documents_df: DataFrame, corpus_df: DataFrame, sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Return `doc_id` and `containment`, the fraction of each document's chunk bytes in the corpus.

    Rows with the same ID and text produce one result, even if the ID is null. Null or empty text
    scores 0, and other columns are ignored. Corpus chunks are deduplicated before the join, so a
    common passage matches once per document rather than once per document pair.
    """
    corpus_chunks_df = corpus_df.select(
        explode_outer(fingerprint("text", sizes)).alias("chunk")
    ).distinct()
    corpus_chunks_df = materialize(corpus_chunks_df, "chunks").withColumn(
        "found", lit(1)
    )
    doc_chunks_df = documents_df.select(
        "doc_id",
        xxhash64(encode_utf8("text")).alias("version"),
        explode_outer(fingerprint("text", sizes)).alias("chunk"),
    )
    chunk_length = col("chunk").bitwiseAND(LENGTH_MASK)
    ratio = coalesce(F.sum(chunk_length * col("found")) / F.sum(chunk_length), lit(0.0))
    by_document = doc_chunks_df.join(corpus_chunks_df, "chunk", "left").groupBy(
        "doc_id", "version"
    )
    return by_document.agg(ratio.alias("containment")).drop("version")


def _total_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks, lit(0).cast("long"), lambda acc, c: acc + c.bitwiseAND(LENGTH_MASK)
    )


def _iter_chunk_sets(batch: TextBatch, sizes: ChunkSizes) -> Iterator[list[int]]:
    # A 16-bit gear hash depends only on the last 16 bytes, so four doubling steps compute all hashes.
    # The minimum chunk size is at least 16 bytes, so a boundary never depends on data before its chunk.
    hashes = GEAR_TABLE.take(batch.data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    find_strict_boundary = (
        (hashes < (1 << 16) // (sizes.normal * NORMALISATION)).tobytes().find
    )
    find_loose_boundary = (
        (hashes < (1 << 16) * NORMALISATION // sizes.normal).tobytes().find
    )
    data = batch.data.tobytes()
    min_size = sizes.least
    target_size = sizes.normal
    max_size = sizes.most

    for start, text_end in pairwise(batch.offsets.tolist()):
        chunks = set()
        while start < text_end:
            end = (
                find_strict_boundary(1, start + min_size - 1, start + target_size) + 1
                or find_loose_boundary(1, start + target_size, start + max_size) + 1
                or start + max_size
            )
            end = min(end, text_end)
            chunks.add(
                xxh3_64_intdigest(data[start:end]) >> 1 & ~LENGTH_MASK | end - start
            )
            start = end
        yield sorted(chunks)
