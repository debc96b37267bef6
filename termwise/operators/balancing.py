"""Assign students to eligible advisors, balancing caseloads as evenly as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, xxhash64

from termwise.functions.choices import integer_array
from termwise.operators.numbering import number_rows
from termwise.sources.bounded import collect_bounded
from termwise.sources.workspace import materialize

# Each pool is a combination of matching rules, so the pool count scales with rules, not students.
MAX_POOLS = 100_000

_LOAD_NODE = -1


class StudentPool(NamedTuple):
    """Interchangeable students sharing a `home` advisor, if any, and eligible advisor `options`."""

    home: int | None
    options: Sequence[int]
    size: int


class _Move(NamedTuple):
    origin: int
    target: int
    cost: int
    pool: int | None


def balance_caseloads(students: DataFrame) -> DataFrame:
    """Add an `assigned` advisor to rows of `pidm`, `home` and `options`. Advisor IDs are integers.

    Quotas are computed from the pool sizes. Students are then numbered by pool in deterministic
    hash order, and the row numbers are bucketed by cumulative quota.
    """
    students = materialize(students, "advisor-options")
    pool_sizes = students.groupBy("home", "options").count().orderBy("home", "options")
    pools = [
        StudentPool(*row)
        for row in collect_bounded(pool_sizes, "patterns of matching rules", MAX_POOLS)
    ]
    quotas = [
        quota
        for pool_quotas in compute_balanced_quotas(pools)
        for quota in sorted(pool_quotas.items())
    ]

    numbered_students = number_rows(
        students, ["home", "options", xxhash64("pidm")], "_place"
    )
    upper_bounds = integer_array(accumulate(count for _, count in quotas))
    quota_index = F.size(F.filter(upper_bounds, lambda bound: bound < col("_place")))
    assigned = get(integer_array(advisor for advisor, _ in quotas), quota_index)
    return numbered_students.withColumn("assigned", assigned.cast("int")).drop("_place")


def compute_balanced_quotas(pools: Sequence[StudentPool]) -> list[Counter[int]]:
    """Compute how many students from each pool to assign to each advisor.

    Minimizes the sum of squared caseloads, breaking ties by the fewest students reassigned from
    their home advisor. This minimum-cost flow problem is solved by negative cycle canceling,
    halving the batch size until it reaches one student.
    """
    quotas = [
        Counter({pool.options[0] if pool.home is None else pool.home: pool.size})
        for pool in pools
    ]
    for power in reversed(
        range(max((pool.size for pool in pools), default=0).bit_length())
    ):
        batch_size = 2**power
        while cycle := _find_negative_cycle(
            _list_candidate_moves(pools, quotas, batch_size)
        ):
            for move in cycle:
                if move.pool is not None:
                    quotas[move.pool].update(
                        {move.origin: -batch_size, move.target: batch_size}
                    )
    return [+pool_quotas for pool_quotas in quotas]


def _list_candidate_moves(
    pools: Sequence[StudentPool], quotas: list[Counter[int]], batch_size: int
) -> list[_Move]:
    """List residual graph edges for one batch: transfers between advisors and caseload changes."""
    moves, loads = [], Counter()
    for index, (pool, pool_quotas) in enumerate(zip(pools, quotas, strict=True)):
        loads.update({advisor: pool_quotas[advisor] for advisor in pool.options})
        moves += [
            _Move(origin, target, (origin == pool.home) - (target == pool.home), index)
            for origin in pool.options
            for target in pool.options
            if origin != target and pool_quotas[origin] >= batch_size
        ]
    # A cycle has at most one move per advisor, so this weight prioritizes balance over move costs.
    weight = len(loads) + 1
    for advisor, load in loads.items():
        moves.append(_Move(_LOAD_NODE, advisor, weight * (batch_size - 2 * load), None))
        moves.append(_Move(advisor, _LOAD_NODE, weight * (batch_size + 2 * load), None))
    return moves


def _find_negative_cycle(moves: list[_Move]) -> list[_Move]:
    """Find a negative-cost cycle using Bellman-Ford, or return an empty list if none exists."""
    distance = {node: 0 for move in moves for node in (move.origin, move.target)}
    predecessor: dict[int, _Move] = {}
    for _ in distance:
        relaxed_node = None
        for move in moves:
            if distance[move.origin] + move.cost < distance[move.target]:
                distance[move.target] = distance[move.origin] + move.cost
                predecessor[move.target], relaxed_node = move, move.target
        if relaxed_node is None:
            return []
    for _ in distance:
        relaxed_node = predecessor[relaxed_node].origin
    cycle = [predecessor[relaxed_node]]
    while cycle[-1].origin != relaxed_node:
        cycle.append(predecessor[cycle[-1].origin])
    return cycle
