import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from termwise.llm import queries
from termwise.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    partition_bits,
)
from termwise.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import assert_rows, reference_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_prose,
    with_colliding_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def reference_document_components(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = {
        fp: group
        for group in reference_hamming_groups(fingerprints.values(), 3)
        for fp in group
    }
    return [
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups.get(fp, [fp])
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]


def clustered_values(rng):
    """Generate fingerprints: near-duplicate chains, a dense cluster, and many sharing 32 bits."""
    values = [rng.getrandbits(32) for _ in range(300)]
    for _ in range(40):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    center = rng.getrandbits(64)
    values += [
        center ^ sum(1 << b for b in rng.sample(range(0, 64, 3), 3)) for _ in range(150)
    ]
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize(
    ("distance", "partitions", "tile"), [(3, 2, 8), (3, 3, 1024), (4, 6, 16)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, partitions, tile):
    values = clustered_values(Random(distance + partitions))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, partitions, tile).collect()
    assert reference_components(edges) == reference_hamming_groups(values, distance)


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(3), allocation].sum(axis=0) for allocation in allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    assert np.allclose(actual_costs, min_costs)


def test_constant_bit_partition_is_never_probed(spark):
    values = np.random.default_rng(0).integers(0, 2**48, 5000)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values.tolist()], "fingerprint long"
    )
    bit_partitions = partition_bits(fingerprints_df, distance=3, partitions=4)
    assert sorted(bit_partitions[0].bits) == list(range(48, 64))
    thresholds = allocate_thresholds(
        np.array([partition.costs(values, 3) for partition in bit_partitions])
    )
    assert (thresholds[0] == -1).all()
    assert (np.sort(thresholds[1:], axis=0).T == [0, 0, 1]).all()


def test_correlated_bits_share_a_partition():
    agreement = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.8
    groups = {frozenset(group) for group in group_correlated_bits(agreement, 4)}
    assert groups == {frozenset(range(start, 64, 4)) for start in range(4)}


def test_groups_match_reference_for_edge_case_and_long_texts(spark):
    long_text = generate_prose(Random(1), 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} and a little more",
        long_text.upper(),
        "TWO\nWORDS",
    ]
    groups_df = find_near_duplicate_groups(
        with_colliding_columns(make_documents(spark, texts), "component_id")
    )
    rows = sorted(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in groups_df.collect()
    )
    assert rows == reference_document_components(dict(enumerate(texts)))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_prose(Random(seed), 200) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (7, None),
        (8, " "),
    ]
    documents_df = with_colliding_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(5, a), (5, b), (None, c), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample):
    components = reference_document_components(
        read_column_by_key(sample, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in components
    ]
    assert_rows(queries.simhash_groups(spark, sample), expected)
