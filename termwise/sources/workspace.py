"""Shared scratch storage for intermediate tables and outputs with no explicit path."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from termwise.errors import StoreError
from termwise.session import is_single_machine

SMALL_TABLE_ROWS = 250_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_machine(spark):
        raise StoreError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termwise-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by Spark application ID."""
    app_dir = f"termwise-{spark.sparkContext.applicationId}"
    return f"{get_checkpoint_dir(spark)}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, about_rows: int | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    The result survives executor loss and gives the planner size statistics: it is broadcast when
    small, and otherwise uses a regular shuffle join in which Spark can split skewed partitions.

    `about_rows` is the estimated row count of a narrow table. A table of a few megabytes is written
    as a single file, since the overhead of one file per shuffle partition would dominate the write.
    """
    if about_rows is not None and about_rows <= SMALL_TABLE_ROWS:
        rows = rows.repartition(1)
    spark = rows.sparkSession
    path = new_scratch_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
