"""Diff two versions of a table with non-unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from termwise.functions.choices import lookup
from termwise.operators.relational import union_by_name
from termwise.sources.workspace import materialize

# Bit flags for which versions contain a row or value: OLD | NEW == BOTH.
OLD, NEW, BOTH = 1, 2, 3


def diff_column_values(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's values in string `columns` that occur on one `side` only, including null."""
    return (
        _union_with_side(old, new)
        .unpivot([key, "sides"], list(columns), "column_name", "value")
        .groupBy(key, "column_name", "value")
        .agg(bit_or("sides").alias("sides"))
        .where(col("sides") != BOTH)
        .withColumn("side", lookup(col("sides"), {OLD: "old", NEW: "new"}))
        .select(key, "column_name", "side", "value")
    )


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one summary row per key whose set of rows differs between the versions.

    `change_kind` is "entered", "left" or "changed". For "changed", `changed_columns` lists the
    columns whose set of values differs. Nearly every key has at most two distinct rows, which are
    compared directly. The rest are compared cell by cell to avoid collecting all of a skewed key's
    rows in one task.
    """
    columns = [name for name in old.columns if name != key]
    sides = col("sides")
    rows = (
        _union_with_side(old, new)
        .groupBy(key, *columns)
        .agg(bit_or(sides).alias("sides"))
    )
    string_casts = ", ".join(f"string(`{name}`)" for name in columns)
    rows = materialize(rows, "compared-rows").selectExpr(
        key, "sides", f"array({string_casts}) as cells"
    )

    key_summary = rows.groupBy(key).agg(
        bit_or(sides).alias("sides"),
        count_if(sides == OLD).alias("rows_removed"),
        count_if(sides == NEW).alias("rows_added"),
        zip_with(F.min("cells"), F.max("cells"), equal_null).alias("same_in_pair"),
    )
    large_groups = materialize(
        rows.groupBy(key).count().where("count > 2"), "crowded-keys"
    )
    match_flags = coalesce("same_in_all", "same_in_pair")
    changed_columns = zip_with(
        lit(columns), match_flags, lambda name, is_same: when(~is_same, name)
    )
    return (
        key_summary.where("rows_removed + rows_added > 0")
        .join(
            _compare_value_sets(rows.join(large_groups, key, "left_semi"), key),
            key,
            "left",
        )
        .select(
            key,
            lookup(sides, {OLD: "left", NEW: "entered", BOTH: "changed"}).alias(
                "change_kind"
            ),
            "rows_removed",
            "rows_added",
            when(sides == BOTH, array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
        )
    )


def _compare_value_sets(df: DataFrame, key: str) -> DataFrame:
    """Return a `same_in_all` array per key, flagging columns with equal value sets on both sides."""
    return (
        df.select(key, "sides", posexplode("cells").alias("column", "value"))
        .groupBy(key, "column", "value")
        .agg(bit_or("sides").alias("sides"))
        .groupBy(key, "column")
        .agg(bool_and(col("sides") == BOTH).alias("same"))
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("column", "same")))["same"].alias(
                "same_in_all"
            )
        )
    )


def _union_with_side(old: DataFrame, new: DataFrame) -> DataFrame:
    return union_by_name(
        old.withColumn("sides", lit(OLD)), new.withColumn("sides", lit(NEW))
    )
