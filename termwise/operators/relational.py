"""Relational operations with no direct equivalent in the DataFrame API."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwise.sources.workspace import materialize

ROWS_PER_TASK = 500_000
# A top-k sketch of this size captures every key with more than 0.03% of the rows.
MAX_TRACKED_KEYS = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union gives per-key aggregates of several tables, like an outer join of their
    aggregates, but with a single shuffle, map-side aggregation and no join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], about_rows: int
) -> DataFrame:
    """Hash-partition `rows` by `key`, targeting at most `ROWS_PER_TASK` rows per partition.

    Spark sizes partitions by compressed bytes, so a task can get millions of narrow rows, which a
    high-cardinality aggregation holds in memory. Downstream aggregations and windows whose keys
    include `key` need no further shuffle. All rows of a key, including duplicates, go to one task.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(about_rows / ROWS_PER_TASK)), *key
    )


def profile_key_skew(rows: DataFrame, key: Sequence[str]) -> tuple[int, Column]:
    """Return the row count and a predicate for hot keys, which exceed half of `ROWS_PER_TASK`.

    The predicate is never null and is the same for all rows of a key. It comes from a fixed-size
    sketch and is approximate, so it may select an execution strategy but must not affect results.
    """
    key_hash = F.hash(*key)
    sketch = call_function(
        "approx_top_k", key_hash, lit(MAX_TRACKED_KEYS), lit(MAX_TRACKED_KEYS)
    )
    hot_keys = F.filter(sketch, lambda entry: entry["count"] > ROWS_PER_TASK // 2)
    row_count, hot_key_hashes = rows.agg(count("*"), hot_keys["item"]).first()
    return row_count, key_hash.isin(hot_key_hashes) if hot_key_hashes else lit(False)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to `keys` on all columns of `keys`, using null-safe equality."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in `keys`; the complement of `semi_join`."""
    return _filter_by_keys(rows, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, never_null: Sequence[str] = ()
) -> DataFrame:
    operators = {name: "=" if name in never_null else "<=>" for name in keys.columns}
    conditions = (
        f"`{name}` {operator} `_key_{name}`" for name, operator in operators.items()
    )
    renamed = keys.toDF(*(f"_key_{name}" for name in keys.columns))
    return rows.join(renamed, expr(" and ".join(conditions)), how)


def latest_rows(
    rows: DataFrame, key: Sequence[str], order_by: str, never_null: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with the maximum `order_by` per key, including ties and duplicates.

    A ranking window would put all of a key's tied rows in one task. Here the maximum is aggregated
    map-side and joined back, so Spark can split skewed partitions. Columns in `never_null` join by
    plain equality, which lets a bucketed table be joined without a shuffle.
    """
    max_per_key = rows.groupBy(*key).agg(F.max(order_by).alias(order_by))
    return _filter_by_keys(rows, max_per_key, "left_semi", never_null)


def latest_values(
    rows: DataFrame, key: Sequence[str], order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct `value_columns` at each key's maximum `order_by`, in a single scan.

    Intended for low-cardinality code columns: the window processes one row for every combination
    of values in a key's history.
    """
    last_seen = rows.groupBy(*key, *value_columns).agg(F.max(order_by).alias(order_by))
    return top_ranked(last_seen, key, order_by)


def top_ranked(aggregated: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Like `latest_rows`, but using a ranking window. Expects only a few rows per key."""
    rank = F.rank().over(Window.partitionBy(*key).orderBy(desc(order_by)))
    return aggregated.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def count_by_distinct_row(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate `rows`, adding each row's occurrence count in column `name`."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(name))


def repeated(rows: DataFrame, name: str, block: int = 100_000) -> DataFrame:
    """Replicate each row by the count in column `name`; the inverse of `count_by_distinct_row`.

    Copies are generated in blocks that are distributed across partitions.
    """
    block_starts = expr(f"explode(sequence(0, {name} - 1, {block:d}))")
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    blocks = rows.withColumn("_start", block_starts).repartition(num_partitions)
    copies = expr(f"explode(sequence(1, least({name} - _start, {block:d})))")
    return blocks.withColumn("_copy", copies).drop(name, "_start", "_copy")


def filter_not_in(
    candidates: DataFrame, exclusions: DataFrame, key: str, per: Sequence[str]
) -> DataFrame:
    """Return the distinct candidates that satisfy SQL `key NOT IN (exclusions)` in each `per` group.

    An empty exclusion list keeps every candidate, even one with a null key. A list containing a
    null rejects every candidate. Spark's null-aware anti join always broadcasts the list; this
    instead uses one aggregation over both sides and one summary row per list.
    """
    summaries = exclusions.groupBy(*per).agg(bool_or(isnull(key)).alias("_has_unknown"))
    return (
        union_by_name(candidates, exclusions.withColumn("_listed", lit(True)))
        .groupBy(key, *per)
        .agg(count("_listed").alias("_listings"))
        .where("_listings = 0")
        .join(materialize(summaries, "list-summaries"), list(per), "left")
        .where(isnull("_has_unknown") | (~col("_has_unknown") & isnotnull(key)))
        .select(key, *per)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
