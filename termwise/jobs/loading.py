"""Job that loads and validates the student-keyed source tables, recording each row's outcome."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit
from pyspark.sql.types import StructType

from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.operators.relational import union_by_name
from termwise.session import run_concurrently
from termwise.sources import schemas
from termwise.sources.records import Records
from termwise.sources.store import StoredTable, compute_version_stamp
from termwise.sources.workspace import materialize, new_scratch_dir

LOADED = "loaded"
STUDENT_TABLES = (
    "registration_table",
    "enrollment_table",
    "gpa_term_table",
    "student_table",
    "gpa_table",
    "hp3_table",
    "degree_apps",
    "graduation_table",
)


def source_table_load(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    redo: bool = False,
) -> DataFrame:
    """Load the source tables, quarantine rows with null or orphaned keys, and count by outcome.

    Each table is written in a single pass, partitioned by outcome, and published independently.
    Tables already loaded from the same files are skipped unless `redo` is set, so a rerun resumes
    an interrupted load without creating duplicates.
    """
    records = Records(spark, source, config)
    output = output or new_scratch_dir(spark, "source-load")
    tables = load_tables(records, output, redo)
    outcome_dfs = (
        table.read().select(
            lit(name).alias("table_name"),
            "outcome",
            col(schemas.stored_names(name)["pidm"]).alias("pidm"),
        )
        for name, table in tables.items()
    )
    count_exprs = [
        count("*").alias("row_count"),
        count_distinct("pidm").alias("students"),
    ]
    return (
        union_by_name(*outcome_dfs).groupBy("table_name", "outcome").agg(*count_exprs)
    )


def load_tables(
    records: Records, output: str, redo: bool = False
) -> dict[str, StoredTable]:
    """Load missing or stale tables (all of them with `redo`) and return every table by name."""
    tables = {
        name: _get_stored_table(records.spark, output, name) for name in STUDENT_TABLES
    }
    reference_state = records.state("student_table"), records.calendar.all.codes
    stamps = {
        name: compute_version_stamp(records.state(name), reference_state)
        for name in STUDENT_TABLES
    }

    pending = [
        name for name in tables if redo or tables[name].last_label() != stamps[name]
    ]
    if pending:
        unknown_keys_df = _find_unknown_student_keys(records, pending)

        def load_table(name: str) -> None:
            tables[name].publish(
                _with_validation_outcome(records, name, unknown_keys_df),
                stamps[name],
                ["outcome"],
            )

        run_concurrently(records.spark, (partial(load_table, name) for name in pending))
    return tables


def read_loaded(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the rows of a source table that passed validation."""
    return (
        _get_stored_table(spark, output, table_name)
        .read()
        .where(col("outcome") == LOADED)
        .drop("outcome")
    )


def read_quarantined(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the quarantined rows of a source table, with the rejection reason in `outcome`."""
    return (
        _get_stored_table(spark, output, table_name)
        .read()
        .where(col("outcome") != LOADED)
    )


def _get_stored_table(spark: SparkSession, output: str, table_name: str) -> StoredTable:
    schema = StructType.fromDDL(f"{schemas.ddl(table_name)}, outcome string")
    return StoredTable(spark, f"{output}/{table_name}", schema)


def _find_unknown_student_keys(records: Records, table_names: list[str]) -> DataFrame:
    """Return the student keys that appear in the given tables but not in the student table.

    There are far fewer unknown keys than known students, so joining against them normally lets a
    table be validated as it is scanned. A shuffle is needed only if there are too many to broadcast.
    """
    keys_df = union_by_name(
        records.students().selectExpr("pidm", "true as known"),
        *(
            records.read(name).select("pidm")
            for name in table_names
            if name != "student_table"
        ),
    )
    unknown_keys_df = (
        keys_df.groupBy("pidm")
        .agg((count("known") == 0).alias("unknown"))
        .where("unknown")
    )
    return materialize(unknown_keys_df, "unknown-students")


def _with_validation_outcome(
    records: Records, table_name: str, unknown_keys_df: DataFrame
) -> DataFrame:
    columns = schemas.stored_names(table_name)
    pidm_col = columns["pidm"]
    checks = [(isnull(pidm_col), "null_pidm"), (col("unknown"), "unknown_student")]
    if term_col := columns.get("term_code"):
        checks.append((isnull(term_col), "null_term"))
        checks.append((~records.calendar.all.contains(term_col), "unknown_term"))
    joined_df = records.table(table_name).join(
        unknown_keys_df.toDF(pidm_col, "unknown"), pidm_col, "left"
    )
    return joined_df.select(
        *columns.values(), case_when(checks, LOADED).alias("outcome")
    )
