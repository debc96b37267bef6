"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    substring,
)
from pyspark.sql.types import StructType

# Spark's defaults trim values, escape quotes with a backslash, auto-detect line endings and drop
# NUL characters next to quotes, all of which can alter values. An empty field represents null.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, and spreadsheets are limited to about a million rows,
# so larger outputs roll over into additional files.
ROWS_PER_FILE = 1_000_000


def write_delimited(df: DataFrame, path: str, folder_per: str) -> None:
    """Write CSV files partitioned by the `folder_per` column, keeping that column in the files.

    Each task writes its own files to each partition, so a skewed value does not bottleneck on one
    task. Folder names are the value sanitized for any file system, plus a hash suffix that prevents
    collisions between similar values.
    """
    value = coalesce(folder_per, lit(""))
    slug = substring(regexp_replace(value, "[^A-Za-z0-9]+", "_"), 1, 60)
    folder_name = concat_ws("-", slug, substring(md5(value), 1, 8))
    writer = df.withColumn("list", folder_name).write.partitionBy("list")
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **_LOSSLESS_CSV_OPTIONS).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files recursively, failing on any record that does not match the schema."""
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
        **_LOSSLESS_CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(**options).csv(path)
