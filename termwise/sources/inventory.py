"""List a table's files and validate each one against the declared schema.

Reading with an explicit schema fills missing columns with nulls, so every Parquet footer is
checked. The file listing stays in a DataFrame, and the footers are read on the executors.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from termwise.errors import SourceError
from termwise.sources import schemas
from termwise.sources.files import Location
from termwise.tasks import Batches, map_batches

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def validate_and_fingerprint(spark: SparkSession, table: str, path: str) -> tuple:
    """Validate all files and return a fingerprint of their paths, sizes and modification times."""
    first_files = tuple(islice(Location(spark, path).data_files(), 2))
    if not first_files:
        raise SourceError(f"source table {table} is missing: no data files at {path}")
    is_multi_file = len(first_files) > 1
    fingerprint = (
        compute_file_digest(_list_files(spark, path)) if is_multi_file else first_files
    )
    _check_files(spark, table, path, is_multi_file, fingerprint)
    return fingerprint


def compute_file_digest(files_df: DataFrame) -> tuple[int, int | None]:
    """Return the count and an order-independent hash of already distinct file metadata rows."""
    return tuple(files_df.agg(count("*"), bit_xor(xxhash64("*"))).first())


def schema_validation_stream(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Return an empty stream that fails the micro-batch if a new file is missing a column.

    If pyarrow cannot access the file system, the invalid file is detected at the next startup.
    """

    def validate_batches(batches: Batches) -> Batches:
        for batch in batches:
            for file in batch["path"].to_pylist():
                _check_footer(table, file)
        yield from ()

    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    new_files = reader.load(path, recursiveFileLookup=True, maxFileAge="36500d").select(
        "path"
    )
    return map_batches(new_files, validate_batches, schemas.ddl(table))


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .drop("content")
    )


@lru_cache(maxsize=256)
def _check_files(
    spark: SparkSession, table: str, path: str, several: bool, state: tuple
) -> None:
    """Validate a table's file schemas once per fingerprint (`state`).

    Files that pyarrow rejects or cannot check are rechecked with Spark's reader, which is
    authoritative.
    """

    def passes_footer_check(file: str) -> bool:
        try:
            return _check_footer(table, file)
        except SourceError:
            return False

    def find_unverified(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                [not passes_footer_check(file) for file in batch["path"].to_pylist()]
            )

    if several:
        files = map_batches(
            _list_files(spark, path).select("path"), find_unverified, "path string"
        )
        for (file,) in files.orderBy("path").toLocalIterator():
            escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file))
            schemas.check_schema(table, spark.read.parquet(escaped_path).schema, file)
    schemas.check_schema(table, spark.read.parquet(path).schema)


def _check_footer(table: str, file: str) -> bool:
    """Raise on a schema mismatch in the Parquet footer; return False if pyarrow cannot check it."""
    try:
        filesystem, file_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
        handle = filesystem.open_input_file(file_path)
    except (OSError, pa.ArrowException):
        return False
    declared = schemas.stored_names(table).values()
    try:
        with handle:
            fields = [
                field
                for field in pq.read_schema(handle)
                if field.name.lower() in declared
            ]
        schemas.check_schema(table, from_arrow_schema(pa.schema(fields)), file)
    except pa.ArrowInvalid:
        # This cannot cause silent data loss: a corrupt file fails any query that reads it.
        return True
    except PySparkTypeError:
        return False
    return True
