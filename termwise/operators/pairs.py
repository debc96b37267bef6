"""Pairwise item co-occurrence counts for market basket analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, posexplode, sort_array

from termwise.sources.bounded import require_bounded_sets
from termwise.sources.workspace import materialize

STRIP_WIDTH = 32


def pair_counts(
    df: DataFrame,
    basket_key: Sequence[str],
    item_column: str,
    strip_width: int = STRIP_WIDTH,
) -> DataFrame:
    """Return the co-occurrence count (`together`) and `lift` of each pair `item_a` < `item_b`.

    To avoid a self-join, each basket is size-checked, collected into a sorted array and split into
    strips: suffixes starting every `strip_width` items. Grouping by strip collapses identical
    baskets into weighted rows and distributes a large basket across tasks. Each task partially
    aggregates the pairs from its strips, so counts are shuffled rather than individual pairs.
    Self-pairs give the number of baskets containing each item.
    """
    require_bounded_sets(df, basket_key, [item_column])
    baskets = df.groupBy(*basket_key).agg(
        sort_array(collect_set(item_column)).alias("items")
    )
    strips = (
        baskets.selectExpr(
            "items", f"explode(sequence(1, size(items), {strip_width})) as start"
        )
        .groupBy(expr("slice(items, start, size(items))").alias("items"))
        .agg(count("*").alias("weight"), expr("count_if(start = 1)").alias("opened"))
    )
    counts = materialize(
        strips.select(
            "*", posexplode(F.slice("items", 1, strip_width)).alias("at", "item_a")
        )
        .select("*", expr("explode(slice(items, at + 1, size(items)))").alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(
            F.sum("weight").alias("together"),
            expr("sum(if(at = 0, opened, 0)) as opened"),
        ),
        "pair-counts",
    )

    item_counts = counts.where("item_a = item_b")
    total_baskets = item_counts.agg(F.sum("opened")).scalar()
    lift = (
        col("together").cast("double") * total_baskets / expr("double(with_a) * with_b")
    )
    return (
        counts.where("item_a < item_b")
        .join(item_counts.selectExpr("item_a", "together as with_a"), "item_a")
        .join(item_counts.selectExpr("item_b", "together as with_b"), "item_b")
        .select("item_a", "item_b", "together", lift.alias("lift"))
    )
