"""Versioned tables with atomic commits, built on plain Parquet directories.

Each write goes to a new directory and is committed by creating an empty marker of the same name:

    roster/_commits/00000002-full-9f3c1a2b-
    roster/00000002-full-9f3c1a2b-/part-00000.parquet

An interrupted write leaves a directory with no commit marker, which readers ignore. Nothing is
overwritten or deleted, so readers are also isolated from later writes; `superseded` lists the
versions that a retention policy may remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from termwise.errors import StoreError
from termwise.sources.files import Location

# Version kind for a full table snapshot.
FULL = "full"


class Version(NamedTuple):
    number: int
    kind: str
    label: str
    path: str


class VersionedFolder:
    """A directory of committed versions, independent of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(self._newest_first())

    def newest(self) -> Version | None:
        return next(self._newest_first(), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def last_label(self) -> str | None:
        """Return the latest version's label, which tells a restarted job where to resume."""
        return latest.label if (latest := self.newest()) else None

    def published(self) -> Version:
        """Return the latest version, or raise StoreError if there is none."""
        if (latest := self.newest()) is None:
            raise StoreError(f"nothing has been published at {self.path}")
        return latest

    def live(self) -> list[Version]:
        """Return the versions that make up the current snapshot."""
        return [self.published()]

    def superseded(self) -> list[Version]:
        """Return the versions that are no longer part of the current snapshot."""
        return sorted(set(self.versions()) - set(self.live()))

    def commit(
        self, write_fn: Callable[[str], None], label: str = "", kind: str = FULL
    ) -> Version:
        """Call `write_fn` with a new version directory, and commit it if the write succeeds."""
        number = latest.number + 1 if (latest := self.newest()) else 1
        name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
        version = self._version(name)
        write_fn(version.path)
        Location(self.spark, f"{self.path}/_commits/{name}").touch()
        return version

    def _newest_first(self) -> Iterator[Version]:
        markers = Location(self.spark, f"{self.path}/_commits/[0-9]*")
        return map(self._version, markers.matches_last_first())

    def _version(self, name: str) -> Version:
        number, kind, _, label = name.split("-", 3)
        return Version(int(number), kind, label, f"{self.path}/{name}")


class StoredTable(VersionedFolder):
    """A Parquet table that is fully replaced on each write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        self._schema = schema

    def publish(
        self,
        df: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> Version:
        """Replace the table with `df`. `check` receives the written data and can raise to abort."""

        def write_and_validate(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            if check:
                check(self.spark.read.parquet(path))

        version = self.commit(write_and_validate, label)
        self._schema = df.schema
        return version

    def read(self) -> DataFrame:
        version = self.published()
        if version.kind != FULL:
            raise StoreError(
                f"{self.path} must be read as a PartitionedTable or a KeyedTable"
            )
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(version.path)

    def show_as(self, name: str) -> None:
        """Atomically point a catalog view at the latest version so it can be queried with SQL."""
        view = ".".join(map(_quote_identifier, name.split(".")))
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        quoted_path = _quote_identifier(
            Location(self.spark, self.published().path).qualified()
        )
        self.spark.sql(f"{command} VIEW {view} AS SELECT * FROM parquet.{quoted_path}")


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def compute_version_stamp(*inputs: object) -> str:
    """Hash the given inputs and parameters into a deterministic version label."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def with_readback_check(df: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], None]]:
    """Return `df` with a row count observation, plus a post-write schema and row count check."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))

    def validate(stored_df: DataFrame) -> None:
        if stored_df.dtypes != df.dtypes:
            raise StoreError(
                f"wrote columns {df.dtypes} but read back {stored_df.dtypes}"
            )
        written_count = observation.get["rows"]
        read_count = stored_df.count()
        if written_count != read_count:
            raise StoreError(f"wrote {written_count} rows but read back {read_count}")

    return observed_df, validate
