"""Validated, typed access to the source tables of a report run, with canonical column names."""

from __future__ import annotations

import copy
import operator
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from termwise.config import WINTER_2021, ReportConfig
from termwise.errors import SourceError
from termwise.functions.choices import LiteralValue, isin_pushdown
from termwise.sources import schemas
from termwise.sources.advisor_rules import AdvisorRules
from termwise.sources.calendar import TermCalendar
from termwise.sources.files import Location
from termwise.sources.inventory import (
    schema_validation_stream,
    validate_and_fingerprint,
    compute_file_digest,
)

CATALOG_PREFIX = "catalog:"

FilterValue = LiteralValue | Sequence[LiteralValue]


class Records:
    """Reader for source tables in a directory of `<table>.parquet` entries or `catalog:<database>`.

    `frames` overrides some or all of the tables with DataFrames that use the source column names.

    Empty strings are read as null. That conversion would block predicate pushdown for later string
    filters, so the read methods accept filters as one or more values per canonical column name:
    `records.enrollments(level_code="UG", degree=("BA", "BS"))`. A None filter matches no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        config: ReportConfig = WINTER_2021,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.config = config
        self._opened: dict[str, DataFrame] = {}
        self._frames = _cast_all_to_schema(frames or {})

    def replace(
        self, config: ReportConfig | None = None, **frames: DataFrame
    ) -> Records:
        """Return a copy with a different configuration or with some tables overridden."""
        clone = copy.copy(self)
        clone.config = config or self.config
        clone._frames = self._frames | _cast_all_to_schema(frames)
        if config or frames.keys() & {"termcodes", "advisor_rules"}:
            for cached_attr in ("calendar", "advisor_rules"):
                vars(clone).pop(cached_attr, None)
        return clone

    @cached_property
    def calendar(self) -> TermCalendar:
        return TermCalendar.read(self.read("termcodes"), self.config)

    @cached_property
    def advisor_rules(self) -> AdvisorRules:
        return AdvisorRules.read(self.read("advisor_rules"), self.config)

    def students(self, **filters: FilterValue) -> DataFrame:
        return self.read("student_table", **filters)

    def enrollments(self, **filters: FilterValue) -> DataFrame:
        return self.read("enrollment_table", **filters)

    def standings(self, **filters: FilterValue) -> DataFrame:
        """Read overall credits and GPA by student and level."""
        return self.read("gpa_table", **filters)

    def snapshots(self, **filters: FilterValue) -> DataFrame:
        """Read end-of-term cumulative credits by student and level."""
        return self.read("gpa_term_table", **filters)

    def members(self, **filters: FilterValue) -> DataFrame:
        """Read Pathways membership by term."""
        return self.read("hp3_table", **filters)

    def pathways_years(self, **filters: FilterValue) -> DataFrame:
        return self.read("pathways_years", **filters)

    def applications(self, **filters: FilterValue) -> DataFrame:
        return self.read("degree_apps", **filters)

    def awards(self, **filters: FilterValue) -> DataFrame:
        return self.read("graduation_table", **filters)

    def registrations(self, **filters: FilterValue) -> DataFrame:
        return self.read("registration_table", **filters)

    def read(self, table: str, **filters: FilterValue) -> DataFrame:
        """Read a table with canonical column names."""
        return self._prepared(table, self.raw(table), filters)

    def read_where(self, table: str, source_predicate: Column) -> DataFrame:
        """Like `read`, but filter on the source columns so the predicate can be pushed down."""
        return self._prepared(table, self.raw(table).where(source_predicate), {})

    def table(self, table: str) -> DataFrame:
        """Read a table with its source column names."""
        return _clean_columns(table, self.raw(table), rename=False)

    def raw(self, table: str) -> DataFrame:
        """Read a table as stored, without converting empty strings to null."""
        if table in self._frames:
            return self._frames[table]
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def row_count(self, *tables: str) -> int:
        """Return the total row count of the tables. For Parquet, no column data is read."""
        return reduce(
            DataFrame.union, (self.raw(table).select() for table in tables)
        ).count()

    def stream(
        self, table: str, files_per_batch: int = 1000, **filters: FilterValue
    ) -> DataFrame:
        """Stream a table's existing and newly added files, with canonical column names."""
        # By default, Spark silently skips files over a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        if self.source.startswith(CATALOG_PREFIX):
            df = _cast_to_schema(table, reader.table(self._catalog_name(table)))
        else:
            path = self._checked_path(table)
            reader = reader.schema(schemas.ddl(table))
            if Location(self.spark, path).is_folder():
                df = reader.parquet(path).unionByName(
                    schema_validation_stream(self.spark, table, path)
                )
            else:
                # A file stream requires a directory or a glob, so match a single file with a glob.
                df = reader.parquet(f"{self.source}/{{{table}.parquet}}")
        return self._prepared(table, df, filters)

    def state(self, table: str) -> object:
        """Return a fingerprint that changes with any of the table's files, for staleness checks."""
        # Treat DataFrame overrides and tables without file metadata as always changed.
        if table in self._frames:
            return uuid.uuid4()
        if not self.source.startswith(CATALOG_PREFIX):
            return validate_and_fingerprint(self.spark, table, self._path(table))
        name = self._catalog_name(table)
        self.spark.catalog.refreshTable(name)
        metadata_cols = (
            f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
        )
        try:
            return compute_file_digest(
                self.spark.table(name).select(*metadata_cols).distinct()
            )
        except AnalysisException:
            return uuid.uuid4()

    def _prepared(
        self, table: str, df: DataFrame, filters: Mapping[str, FilterValue]
    ) -> DataFrame:
        df = _clean_columns(table, _apply_filters(table, df, filters), rename=True)
        replacements = dict(self.config.partnership_spellings)
        if replacements and "partnership" in schemas.stored_names(table):
            return df.replace(replacements, subset="partnership")
        return df

    def _open(self, table: str) -> DataFrame:
        if self.source.startswith(CATALOG_PREFIX):
            return _cast_to_schema(table, self.spark.table(self._catalog_name(table)))
        return self.spark.read.schema(schemas.ddl(table)).parquet(
            self._checked_path(table)
        )

    def _catalog_name(self, table: str) -> str:
        name = f"{self.source.removeprefix(CATALOG_PREFIX)}.{table}"
        if not self.spark.catalog.tableExists(name):
            raise SourceError(
                f"source table {table} is missing: the catalog has no {name}"
            )
        return name

    def _path(self, table: str) -> str:
        return f"{self.source}/{table}.parquet"

    def _checked_path(self, table: str) -> str:
        validate_and_fingerprint(self.spark, table, self._path(table))
        return self._path(table)


def _cast_all_to_schema(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {table: _cast_to_schema(table, df) for table, df in frames.items()}


def _cast_to_schema(table: str, df: DataFrame) -> DataFrame:
    schemas.check_schema(table, df.schema)
    return df.selectExpr(
        *(
            f"cast({name} as {type_}) as {name}"
            for name, type_, _ in schemas.TABLES[table]
        )
    )


def _apply_filters(
    table: str, df: DataFrame, filters: Mapping[str, FilterValue]
) -> DataFrame:
    source_names = schemas.stored_names(table)
    predicates = [
        isin_pushdown(
            source_names[name], value if isinstance(value, (list, tuple)) else [value]
        )
        for name, value in filters.items()
    ]
    return df.where(reduce(operator.and_, predicates)) if predicates else df


def _clean_columns(table: str, df: DataFrame, rename: bool) -> DataFrame:
    columns = []
    for source_name, type_, name in schemas.TABLES[table]:
        expr = (
            f"if({source_name} = '', null, {source_name})"
            if type_ == "string"
            else source_name
        )
        columns.append(f"{expr} as `{name if rename else source_name}`")
    return df.selectExpr(*columns)
