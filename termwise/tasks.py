"""Helpers for running this library's NumPy code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termwise.sources.files import Location
from termwise.sources.workspace import new_scratch_dir

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per SparkContext, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_scratch_dir(spark, 'library')}.zip"
    Location(spark, zip_path).write(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply `map_fn` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(map_fn, schema)


def sum_arrays(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `aggregate_fn` over all Arrow batches. The driver collects only one array of `shape`."""

    def sum_partition(batches: Batches) -> Batches:
        sums = sum(map(aggregate_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "amount": sums[indices]})

    partial_sums = map_batches(df, sum_partition, "cell long, amount double")
    indices, values = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
