"""Global row numbering without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from termwise.functions.choices import integer_array
from termwise.sources.workspace import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    about_rows: int | None = None,
) -> DataFrame:
    """Add `output_column` with consecutive 1-based row numbers, ordered by `order_by`.

    Rows are range-partitioned and numbered within each partition, then offset using the partition
    row counts. The sorted rows are materialized first, because range boundaries come from a sample
    and could change on recomputation.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(position_columns), "numbered", about_rows
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets, next_number = {}, 1
    for index, first_id, row_count in sorted(partition_stats):
        offsets[index] = next_number - first_id
        next_number += row_count
    offset_array = integer_array(
        offsets.get(index) for index in range(max(offsets, default=0) + 1)
    )
    row_number = col("_serial") + get(offset_array, col("_range"))
    return sorted_df.select(*df.columns, row_number.alias(output_column))
