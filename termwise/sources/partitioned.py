"""Partitioned tables whose incremental write cost does not grow with table history.

A write adds a layer only to the affected partitions, and a read scans only the requested ones.
A partition with too many layers is compacted into one layer without rewriting other partitions.
Each version's `_layout.json` maps every partition to the versions that contain its layers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from termwise.errors import StoreError
from termwise.operators.relational import (
    latest_rows,
    union_by_name,
    semi_join,
    anti_join,
)
from termwise.sources.files import Location
from termwise.sources.store import Version, VersionedFolder

# Version kinds: full snapshot, compacted partitions, appended rows and upserts.
ALL = "all"
FOLDED = "folded"
ADDED = "added"
CHANGES = "changes"
MAX_LAYERS = 8
# Partition IDs are taken modulo this value, which bounds the layout size regardless of the data.
MAX_PARTITIONS = 10_000
STUDENT_BUCKETS = 16
PARTITION_DAYS = 64


def student_bucket_expr(num_buckets: int = STUDENT_BUCKETS) -> str:
    """Return a partition expression that distributes students evenly across hash buckets."""
    return f"pmod(xxhash64(pidm), {num_buckets:d})"


def date_partition_expr(column: str, days: int = PARTITION_DAYS) -> str:
    """Return a partition expression that groups dates into ranges of `days` consecutive days."""
    return f"unix_date(date({column})) div {days:d}"


class PartitionedTable(VersionedFolder):
    """An appendable Parquet table, partitioned by an integer SQL expression over its columns.

    The expression is fixed by the first write. Without one, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(spark, path)
        self.partition = self._layout()["partition"] if self.exists() else partition
        self.max_layers = max_layers
        self.key: list[str] = []

    def partition_number(self) -> Column:
        return expr(
            f"pmod(coalesce(bigint({self.partition or 0}), 0), {MAX_PARTITIONS})"
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct table partition IDs for the rows in `df`."""
        return [
            part_id
            for (part_id,) in df.select(self.partition_number()).distinct().collect()
        ]

    def folders(self, partitions: Iterable[int] | None = None) -> dict[str, Version]:
        """Map each active folder of `partitions` (default: all) to the version that wrote it."""
        layers = self._layout()["layers"]
        return {
            f"{self.path}/{version_name}/_part={part_id}": self._version(version_name)
            for part_id in (layers if partitions is None else map(str, partitions))
            for version_name in layers.get(part_id, ())
        }

    def live(self) -> list[Version]:
        return sorted({*self.folders().values(), self.newest()})

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        folders = self.folders(partitions)
        if any(version.kind == CHANGES for version in folders.values()):
            raise StoreError(
                f"{self.path} has upserts, so it must be read as a KeyedTable"
            )
        return self._scan(list(folders), self._schema())

    def publish(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, df.schema, ALL, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        self._write(df, df.schema, ADDED if self.exists() else ALL, label)

    def compact(self, partitions: Sequence[int] | None = None) -> None:
        """Compact `partitions` (default: all) into one layer each, keeping the latest label."""
        df = self.read(partitions)
        kind = ALL if partitions is None else FOLDED
        self._write(df, df.schema, kind, self.last_label(), partitions or ())

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        kind: str,
        label: str,
        compacted: Sequence[int] = (),
    ) -> None:
        layers = {} if kind == ALL else self._layout()["layers"]
        for part_id in compacted:
            layers.pop(str(part_id), None)
        df = df.withColumn("_part", self.partition_number())
        if self.partition:
            df = df.hint("rebalance", "_part").sortWithinPartitions("_part", *self.key)

        def write_version(path: str) -> None:
            df.write.partitionBy("_part").parquet(path)
            for folder in Location(self.spark, f"{path}/_part=*").matches_last_first():
                layers.setdefault(folder.partition("=")[2], []).append(
                    path.rpartition("/")[2]
                )
            layout = {
                "partition": self.partition,
                "schema": schema.jsonValue(),
                "layers": layers,
            }
            Location(self.spark, f"{path}/_layout.json").write(
                json.dumps(layout).encode()
            )

        self.commit(write_version, label, kind)
        if to_compact := [
            int(part_id)
            for part_id, versions in layers.items()
            if len(versions) > self.max_layers
        ]:
            self.compact(to_compact)

    def _layout(self) -> dict:
        return json.loads(
            Location(self.spark, f"{self.published().path}/_layout.json").read()
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout()["schema"])

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*folders)
        return df if folders else df.limit(0)


class KeyedTable(PartitionedTable):
    """A partitioned table that supports upserts by key. A key may have multiple rows.

    An upsert writes only the changed keys, which are merged with older layers on read. The
    partition must be determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: str | None = None,
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(spark, path, partition, max_layers)
        self.key = list(key)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, preserving any existing rows with the same keys."""
        self.upsert(
            df.unionByName(self.rows_of(df)) if self.exists() else df, label=label
        )

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, label: str = ""
    ) -> None:
        """Replace all rows for the keys in `df`, and delete keys that appear only in `cleared`."""
        if not self.exists():
            self.publish(df, label)
            return
        changes = df.withColumn("_cleared", lit(False))
        if cleared is not None:
            changes = union_by_name(
                changes, cleared.select(*self.key, lit(True).alias("_cleared"))
            )
        changes = changes.withColumn(
            "_after", lit(self.published().number).cast("long")
        )
        self._write(changes, self._schema(), CHANGES, label)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys`, scanning only their partitions."""
        return semi_join(
            self.read(self.partitions_of(keys)), keys.select(*self.key).distinct()
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        folders = self.folders(partitions)
        deltas = [
            folder for folder, version in folders.items() if version.kind == CHANGES
        ]
        base_df = self._scan(sorted(folders.keys() - deltas), self._schema())
        if not deltas:
            return base_df
        changes = self._scan(
            deltas, self._schema().add("_cleared", "boolean").add("_after", "long")
        )
        latest_changes = changes
        if len({folders[folder] for folder in deltas}) > 1:
            latest_changes = latest_rows(changes, self.key, "_after")
        upserts_df = latest_changes.where("not _cleared").select(*base_df.columns)
        return anti_join(base_df, changes.select(*self.key).distinct()).unionByName(
            upserts_df
        )
