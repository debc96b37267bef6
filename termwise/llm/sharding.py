"""Training shards by proportional stratified interleaving, in built-in functions only.

Each source is shuffled by a seeded hash and its rows are spread evenly over the interval from 0
to 1. Sorting all rows by that fractional rank weaves the sources together, so any stretch of the
order, and hence any shard, holds them in the corpus's own proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from termwise.operators.numbering import number_rows
from termwise.sources.workspace import materialize

ROWS_PER_BLOCK = 256


def assign_shards(
    rows: DataFrame,
    shards: int,
    stratum: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """The rows with their `shard` and their `slot` in it, both counted from 0 without gaps.

    Shard sizes differ by at most one row. The order within a stratum follows from `seed` and the
    `identity` columns, never from how the input is partitioned. Null is a stratum of its own, and
    every repeated row gets its own slot. Columns named `shard` or `slot` are replaced, others are
    kept, and an empty table stays empty.

    Both sorts are by range over three narrow columns, so a huge stratum spans many tasks.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    stored = materialize(
        rows.select(
            struct("*").alias("row"),
            struct(col(stratum).alias("name")).alias("stratum"),
            xxhash64(lit(seed), *identity).alias("draw"),
            monotonically_increasing_id().alias("serial"),
        ),
        "shard-rows",
    )
    total = max(stored.count(), 1)
    ranked = number_rows(
        stored.drop("row"), ["stratum", "draw", "serial"], "rank", total
    )
    woven = number_rows(
        _compute_fractional_ranks(ranked, seed), ["fraction", "rank"], "place", total
    )
    cut = woven.withColumn("shard", expr(f"(place - 1) * {shards} div {total}")).select(
        "serial",
        col("shard").cast("int"),
        expr(f"place - 1 - (shard * {total} + {shards - 1}) div {shards}").alias(
            "slot"
        ),
    )
    placed = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return stored.join(cut, "serial").select(placed.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Store a folder per shard, whose files in name order hold its rows in slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_fractional_ranks(ranked: DataFrame, seed: int) -> DataFrame:
    """`serial`, `rank` and `fraction`: how far through its shuffled stratum each row lies."""
    ranked = ranked.withColumn("block", expr(f"rank div {ROWS_PER_BLOCK}"))
    # A stratum's summary is repeated for each of its blocks, so that the join has no hot key.
    strata = ranked.groupBy("stratum").agg(
        F.min("rank").alias("first"),
        count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    stride = 1 << 16
    strata = strata.withColumn("low", explode(sequence("low", "high", lit(stride))))
    blocks = sequence("low", least("high", col("low") + stride - 1))
    strata = strata.withColumn("block", explode(blocks))
    # Without a phase of its own, every one-row stratum would land in the middle shard.
    phase = (pmod(xxhash64(lit(seed), "stratum"), lit(1 << 30)) + 0.5) / (1 << 30)
    fraction = (col("rank") - col("first") + phase) / col("size")
    spread = ranked.join(strata, ["stratum", "block"])
    return spread.select("serial", "rank", fraction.alias("fraction"))
