"""Near-duplicate document detection with SimHash (Charikar, 2002).

Exact duplicates share a fingerprint, so they are searched only once. `pigeonhole` finds the edges
between distinct fingerprints, and the connected components of that graph are the duplicate groups.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from xxhash import xxh64_intdigest

from termwise.llm.pigeonhole import find_hamming_edges
from termwise.llm.texts import TextBatch, map_texts, encode_utf8
from termwise.operators.components import connected_components
from termwise.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SHINGLE_SEED = 42
HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are not deduplicated. A
    text with fewer than `shingle_size` words is a single shingle. Null text or text with no words
    has fingerprint 0.
    """

    def compute_fingerprints(texts: TextBatch) -> pa.Array:
        packed = b"".join(_compute_simhash(text, shingle_size) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, and is null only if all its ids are null. Texts
    with no words all form one group. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = _fingerprint_documents(documents, shingle_size)
    groups = fingerprints.join(
        _find_component_leaders(fingerprints, max_distance), "fingerprint"
    )
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. If rows have the same id and
    text, an arbitrary one is kept.
    """
    fingerprints = _fingerprint_documents(documents, shingle_size)
    leaders = fingerprints.join(
        _find_component_leaders(fingerprints, max_distance), "fingerprint"
    ).where("rank = leader")
    leader_counts = materialize(
        leaders.groupBy("rank").count(), "kept", fingerprints.count()
    )
    ranked_df = documents.select(struct("*").alias("row"), _rank().alias("rank"))

    def filter_by_rank(ranks: DataFrame) -> DataFrame:
        # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
        return ranked_df.join(ranks.hint("shuffle_hash"), "rank", "left_semi")

    deduped_df = filter_by_rank(leader_counts.where("count = 1"))
    tied_ranks = leader_counts.where("count > 1")
    if not tied_ranks.isEmpty():
        deduped_df = deduped_df.union(
            filter_by_rank(tied_ranks).dropDuplicates(["rank"])
        )
    return deduped_df.select("row.*")


def _rank() -> Column:
    is_null_id = col("doc_id").isNull()
    text_hash = xxhash64(encode_utf8("text"))
    return struct(is_null_id.alias("unnamed"), "doc_id", text_hash.alias("version"))


def _fingerprint_documents(documents: DataFrame, shingle_size: int) -> DataFrame:
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    return materialize(
        documents.select("doc_id", _rank().alias("rank"), fingerprint), "simhash"
    )


def _find_component_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its `leader`, the minimum rank in its component."""
    n_rows = fingerprints.count()
    vertices = fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    vertices = materialize(vertices, "prints", n_rows)
    edges = materialize(
        find_hamming_edges(vertices.select("fingerprint"), max_distance),
        "links",
        n_rows,
    )
    components = connected_components(edges, edge_count=edges.count())
    assignments = vertices.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    assignments = materialize(assignments, "placed", n_rows)
    connected_df = assignments.where("component is not null")
    leaders = materialize(
        connected_df.groupBy("component").agg(F.min("rank").alias("leader")),
        "best",
        n_rows,
    )
    isolated_df = assignments.where("component is null").select("fingerprint", "rank")
    return (
        connected_df.join(leaders, "component")
        .select("fingerprint", "leader")
        .union(isolated_df)
    )


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        batch = hashes[start : start + HASH_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()
