"""Tests comparing the generic operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc_nulls_last

from termwise.errors import SourceError
from termwise.operators.balancing import StudentPool, compute_balanced_quotas
from termwise.operators.comparison import changed_keys
from termwise.operators.components import connected_components
from termwise.operators.numbering import number_rows
from termwise.operators.pairs import pair_counts
from termwise.operators.relational import (
    filter_not_in,
    count_by_distinct_row,
    latest_rows,
    literal_frame,
    repeated,
)
from termwise.sources.bounded import require_bounded_sets
from tests.comparing import assert_rows, reference_components, settings_of


def test_latest_rows_keeps_ties_and_duplicates(spark):
    rows = [(1, 2, "a"), (1, 2, "a"), (1, 2, "b"), (None, 1, "c")]
    df = literal_frame(
        spark, [*rows, (1, 1, "d"), (1, None, "e")], "k int, t int, v string"
    )
    assert_rows(latest_rows(df, ["k"], "t"), rows)


def test_count_and_repeat_round_trip_across_block_boundaries(spark):
    rows = [(count,) for count in (1, 2, 3, 4, 6, 7) for _ in range(count)] + [
        (None,)
    ] * 2
    counts_df = count_by_distinct_row(literal_frame(spark, rows, "value int"), "copies")
    assert_rows(repeated(counts_df, "copies", block=3), rows)


def test_filter_not_in_follows_sql_null_semantics_per_group(spark):
    candidates = itertools.product([1, 2, None], ["empty", "plain", "has null"])
    exclusions = [(1, "plain"), (1, "has null"), (None, "has null"), (2, None)]
    dfs = (
        literal_frame(spark, rows, "key int, list string")
        for rows in (candidates, exclusions)
    )
    assert_rows(
        filter_not_in(*dfs, "key", per=["list"]),
        [(1, "empty"), (2, "empty"), (None, "empty"), (2, "plain")],
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    values = [*range(-500, 500), *[7] * 500, None, 2**62]
    random.Random(0).shuffle(values)
    df = literal_frame(spark, [(value,) for value in values], "value bigint")
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, [desc_nulls_last("value")], "number")
    sorted_values = [
        *sorted((value for value in values if value is not None), reverse=True),
        None,
    ]
    assert_rows(numbered_df.select("number", "value"), enumerate(sorted_values, 1))


def test_values_swapped_between_rows_flag_key_without_changed_columns(spark):
    old = [(1, "a", "x"), (1, "b", "y"), (2, "a", None), (3, "a", "x"), (3, "a", "x")]
    new = [(1, "a", "y"), (1, "b", "x"), (2, "a", "null"), (3, "a", "x")]
    dfs = (
        literal_frame(spark, rows, "key int, one string, two string")
        for rows in (old, new)
    )
    expected = [(1, "changed", 2, 2, ""), (2, "changed", 1, 1, "two")]
    assert_rows(changed_keys(*dfs, "key"), expected)


@pytest.mark.parametrize("strip_width", [1, 3, 100])
def test_pair_counts_are_independent_of_strip_width(spark, strip_width):
    rng = random.Random(1)
    baskets = [set(rng.sample(range(30, 40), rng.randint(1, 4))) for _ in range(200)]
    baskets.append(set(range(40)))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in rows)
    cooccurrences = Counter(
        (a, b) for basket in baskets for a in basket for b in basket if a < b
    )

    df = literal_frame(spark, rows + rows[:50], "basket int, item int")
    assert_rows(
        pair_counts(df, ["basket"], "item", strip_width),
        [
            (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
            for (a, b), n in cooccurrences.items()
        ],
    )


def test_require_bounded_sets_raises_only_when_a_group_exceeds_limit(spark):
    rows = [(1, 1), (1, 1), (1, 2), (2, 3), (2, 4), (None, 5), (None, 6), (None, 7)]
    df = literal_frame(spark, rows, "basket int, item int")
    for max_size in (7, 3):
        require_bounded_sets(df, ["basket"], ["item"], max_size)
    with pytest.raises(
        SourceError, match="'basket': None.* more than 2 values of item"
    ):
        require_bounded_sets(df, ["basket"], ["item"], 2)


@pytest.mark.parametrize("edges_per_chunk", [25, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(2)
    sparse_ids = rng.sample(range(-(2**61), 2**61), 150)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(sparse_ids),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        (5000, 5000),
    ]
    edges_df = literal_frame(spark, edges + edges[:20], "a bigint, b bigint")
    labels = connected_components(edges_df, edges_per_chunk).collect()
    assert reference_components(labels) == reference_components(edges)
    assert len(labels) == len({node for edge in edges for node in edge})
    assert len({label.component for label in labels}) == len(
        reference_components(edges)
    )


@st.composite
def pools(draw):
    options = sorted(draw(st.sets(st.integers(0, 3), min_size=1, max_size=3)))
    return StudentPool(
        draw(st.sampled_from([None, *options])), options, draw(st.integers(1, 4))
    )


def plan_cost(student_pools, quotas):
    num_reassigned = sum(
        pool.size - allocation[pool.home]
        for pool, allocation in zip(student_pools, quotas, strict=True)
        if pool.home is not None
    )
    return sum(load**2 for load in sum(quotas, Counter()).values()), num_reassigned


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(pools(), max_size=4))
def test_quotas_match_brute_force_optimum(student_pools):
    quotas = compute_balanced_quotas(student_pools)
    for pool, allocation in zip(student_pools, quotas, strict=True):
        assert allocation.total() == pool.size and set(allocation) <= set(pool.options)
    candidates = (
        map(Counter, itertools.combinations_with_replacement(pool.options, pool.size))
        for pool in student_pools
    )
    min_cost = min(
        plan_cost(student_pools, plan) for plan in itertools.product(*candidates)
    )
    assert plan_cost(student_pools, quotas) == min_cost


def test_quotas_rebalance_transitively_for_billions_of_students():
    billion = 10**9
    quotas = compute_balanced_quotas(
        [StudentPool(0, [0, 1], 6 * billion), StudentPool(1, [1, 2], 3 * billion)]
    )
    assert quotas == [{0: 3 * billion, 1: 3 * billion}, {2: 3 * billion}]
