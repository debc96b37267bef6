"""Hamming distance self-join of 64-bit fingerprints using the general pigeonhole principle.

If the bits are split into m partitions whose thresholds sum to distance - (m - 1), any two
fingerprints within the distance are within the threshold on some partition (Qin et al., 2018).
Thresholds may differ between partitions, and -1 skips a partition. They are chosen per fingerprint
by dynamic programming to minimize the estimated candidate count. Each fingerprint then probes
every bucket within its thresholds, and the resulting candidates are verified on all bits.

Statistics only affect performance. The result is exact regardless of the estimates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, expr

from termwise.llm.texts import iter_bounded_slices, expand_runs, lengths_to_offsets
from termwise.operators.components import min_reachable_nodes
from termwise.sources.workspace import materialize
from termwise.tasks import Batches, map_batches, sum_arrays

BITS = 64
SEGMENT_BITS = 16
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 32
TILE_SIZE = 1024
PAIR_BATCH_SIZE = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `distance`.

    The input must be materialized and deduplicated on `fingerprint`. Each task reduces its
    matching pairs to a spanning forest, so a dense cluster does not emit every pair. By default,
    each bit partition has about as many buckets as there are fingerprints. A skewed bucket with
    more than `tile_size` members or probes is split into tiles that are spread across tasks.
    """
    num_fingerprints = fingerprints.count()
    if partitions is None:
        partitions = round(BITS / math.log2(num_fingerprints + 2))
        partitions = min(max(partitions, 2), distance + 1)
    layout = partition_bits(fingerprints, distance, partitions)
    broadcast_layout = fingerprints.sparkSession.sparkContext.broadcast(layout)

    def index_and_probe(batches: Batches) -> Batches:
        for batch in batches:
            yield from _generate_bucket_entries(
                _to_uint64(batch["fingerprint"]), broadcast_layout.value, distance
            )

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            yield from _verify_candidates(batch["members"], batch["probes"], distance)

    schema = "bucket long, fingerprint long, is_probe boolean"
    entries = materialize(map_batches(fingerprints, index_and_probe, schema), "probes")
    return map_batches(
        _build_tiles(entries, tile_size, num_fingerprints), verify, "a long, b long"
    )


def group_correlated_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of nearly equal width.

    `correlation` is the mean product of each pair of bits, encoded as +1 and -1. Keeping
    correlated bits in the same partition leaves the other partitions selective.
    """
    affinity = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    groups = []
    for remaining in range(partitions, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                int(affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, per partition and fingerprint, with no false negatives.

    `costs[partition, threshold + 1, fingerprint]` covers thresholds from -1 to the distance. The
    values of threshold + 1 across all partitions must sum to a budget of distance + 1.
    """
    partitions, num_thresholds, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        total_costs = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in total_costs]))
        min_costs = np.array([total.min(axis=0) for total in total_costs])

    allocations = np.empty((partitions, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_thresholds - 1)
    for partition in range(partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            remaining, np.arange(num_fingerprints)
        ]
        remaining -= allocations[partition]
    allocations[0] = remaining
    return allocations - 1


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, split into segments narrow enough for exact histograms.

    `nearby[segment][d, value]` is the fraction of all fingerprints at Hamming distance `d` from
    `value` on that segment.
    """

    segments: list[np.ndarray]
    nearby: list[np.ndarray]
    population: float

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.segments).tolist()

    def flips(self, num_flips: int) -> np.ndarray:
        """Return every mask with exactly `num_flips` of this partition's bits set."""
        masks = [1 << bit for bit in self.bits]
        return np.array(
            [sum(subset) for subset in combinations(masks, num_flips)], np.uint64
        )

    def buckets(self, values: np.ndarray) -> np.ndarray:
        """Return bucket keys, setting all other bits to separate them from other partitions."""
        return values | ~np.bitwise_or.reduce(self.flips(1))

    def costs(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the probe and verification cost per threshold, assuming independent segments."""
        estimates = np.zeros((distance + 1, len(values)))
        estimates[0] = self.population
        for segment, histogram in zip(self.segments, self.nearby):
            frequencies = histogram[:, _extract_bits(values, segment)]
            estimates = np.array(
                [
                    (estimates[: d + 1] * frequencies[d::-1]).sum(axis=0)
                    for d in range(distance + 1)
                ]
            )
        estimates += [
            [PROBE_COST * math.comb(len(self.bits), d)] for d in range(distance + 1)
        ]
        return np.insert(estimates.cumsum(axis=0), 0, 0, axis=0)


def partition_bits(
    fingerprints: DataFrame, distance: int, partitions: int
) -> list[BitPartition]:
    """Compute the bit partitions and their histograms in two passes over all fingerprints."""

    def sum_bit_products(batch: pa.RecordBatch) -> np.ndarray:
        bits = (
            _to_uint64(batch["fingerprint"])[:, None]
            >> np.arange(BITS, dtype=np.uint64)
            & 1
        )
        signs = bits.astype(np.float32) * 2 - 1
        return np.einsum("ij,ik->jk", signs, signs)

    gram_matrix = sum_arrays(fingerprints, sum_bit_products, (BITS, BITS))
    population = max(gram_matrix[0, 0], 1)
    layout = [
        np.array_split(bits, math.ceil(len(bits) / SEGMENT_BITS))
        for bits in group_correlated_bits(gram_matrix / population, partitions)
    ]
    segments = [segment for partition in layout for segment in partition]

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        segment_keys = [
            _extract_bits(_to_uint64(batch["fingerprint"]), segment)
            for segment in segments
        ]
        return np.array(
            [np.bincount(keys, minlength=1 << SEGMENT_BITS) for keys in segment_keys]
        )

    histograms = sum_arrays(
        fingerprints, compute_histograms, (len(segments), 1 << SEGMENT_BITS)
    )
    tables = (
        _build_distance_histogram(counts / population, distance)
        for counts in histograms
    )
    return [
        BitPartition(partition, [next(tables) for _ in partition], population)
        for partition in layout
    ]


def _build_distance_histogram(frequencies: np.ndarray, distance: int) -> np.ndarray:
    table = np.zeros((distance + 1, len(frequencies)), np.float32)
    table[0] = frequencies
    for bit in range(SEGMENT_BITS):
        table[1:] += table[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return table


def _generate_bucket_entries(
    values: np.ndarray, layout: list[BitPartition], distance: int
) -> Batches:
    """Yield, for each fingerprint, a member row per partition and a probe row per probed bucket."""

    def build_batch(
        buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [
            buckets.view(np.int64),
            fingerprints.view(np.int64),
            np.full(len(fingerprints), is_probe),
        ]
        return pa.record_batch(columns, names=["bucket", "fingerprint", "is_probe"])

    all_thresholds = allocate_thresholds(
        np.array([partition.costs(values, distance) for partition in layout])
    )
    for partition, thresholds in zip(layout, all_thresholds):
        yield build_batch(partition.buckets(values), values, False)
        for num_flips in range(thresholds.max(initial=-1) + 1):
            masks = partition.flips(num_flips)
            probe_values = values[thresholds >= num_flips]
            for chunk in np.array_split(
                probe_values, len(probe_values) * len(masks) // PAIR_BATCH_SIZE + 1
            ):
                buckets = partition.buckets(chunk)[:, None] ^ masks
                yield build_batch(buckets.ravel(), chunk.repeat(len(masks)), True)


def _build_tiles(
    entries: DataFrame, tile_size: int, num_fingerprints: int
) -> DataFrame:
    """Split each bucket's `members` x `probes` into tiles of up to about `tile_size` per side."""
    grids = entries.groupBy("bucket").agg(
        ceil(count_if(~col("is_probe")) / tile_size).alias("height"),
        ceil(count_if("is_probe") / tile_size).alias("width"),
        (F.min("fingerprint") != F.max("fingerprint")).alias("mixed"),
    )
    grids = materialize(
        grids.where("height > 0 and width > 0 and mixed"), "buckets", num_fingerprints
    )
    row, column = (
        f"pmod(xxhash64(fingerprint), {dimension})" for dimension in ("height", "width")
    )
    tiles = f"""if(is_probe, sequence({column}, height * width - 1, width),
                             sequence({row} * width, {row} * width + width - 1))"""
    return (
        entries.join(grids, "bucket")
        .withColumn("tile", explode(expr(tiles)))
        .groupBy("bucket", "tile")
        .agg(
            expr("collect_list(fingerprint) filter (where not is_probe) as members"),
            expr("collect_list(fingerprint) filter (where is_probe) as probes"),
        )
        .select("members", "probes")
    )


def _verify_candidates(
    members: pa.Array, probes: pa.Array, distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidates in bounded chunks, yielding a spanning forest of each chunk's matches."""
    sizes = members.value_lengths().to_numpy()
    tile_idx = np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy())
    starts = lengths_to_offsets(sizes)[tile_idx]
    sizes = sizes[tile_idx]
    members = _to_uint64(members.flatten())
    probes = _to_uint64(probes.flatten())
    for chunk in iter_bounded_slices(lengths_to_offsets(sizes), PAIR_BATCH_SIZE):
        probe_idx, offsets = expand_runs(sizes[chunk])
        a = probes[chunk][probe_idx]
        b = members[starts[chunk][probe_idx] + offsets]
        # Every matching pair is found in both directions, so keep only one.
        is_match = (a < b) & (np.bitwise_count(a ^ b) <= distance)
        nodes, endpoints = np.unique(
            np.concatenate([a[is_match], b[is_match]]), return_inverse=True
        )
        edges = np.array(
            [nodes, nodes[min_reachable_nodes(len(nodes), endpoints.reshape(2, -1))]]
        )
        a, b = (endpoint[edges[0] != edges[1]].view(np.int64) for endpoint in edges)
        yield pa.record_batch({"a": a, "b": b})


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits of each value and pack them into the low bits of an integer."""
    signed = values.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))
