"""Jobs that export the roster as a reporting table, dated snapshots and advisor worklists."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termwise.config import WINTER_2021, ReportConfig
from termwise.operators.conflicts import require_no_conflicts
from termwise.operators.relational import union_by_name
from termwise.operators.roster import (
    ROSTER_TABLES,
    build_roster,
    dated_roster,
    undated_roster,
)
from termwise.session import run_concurrently
from termwise.sources.delimited import read_delimited, write_delimited
from termwise.sources.files import Location
from termwise.sources.records import Records
from termwise.sources.store import (
    StoredTable,
    VersionedFolder,
    compute_version_stamp,
    with_readback_check,
)
from termwise.sources.workspace import new_scratch_dir

_log = logging.getLogger(__name__)

# Default snapshots, as (as-of date, academic year) pairs.
SNAPSHOT_DATES = (
    (date(2020, 2, 15), 2020),
    (date(2020, 10, 15), 2021),
    (date(2021, 1, 4), 2021),
    (date(2021, 2, 15), 2021),
)

WORKLIST_COLUMNS = {
    "career_advisor": "string",
    "pidm": "bigint",
    "name": "string",
    "email": "string",
    "prog_desc": "string",
    "credits": "decimal(9,3)",
    "gpa": "decimal(5,2)",
    "graduation": "string",
    "car_218": "string",
    "stu_city": "string",
    "zipcode": "string",
}


def roster_export(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    strict: bool = False,
    view: str | None = None,
) -> DataFrame:
    """Publish the roster as the reporting table, fully replacing the previous export.

    The new export goes live only after its schema and row count pass a read-back check. The catalog
    `view` is then repointed to it, so reporting tools always query the same name. With `strict`,
    nothing is published if any student's graduation or milestone is ambiguous.
    """
    table = StoredTable(spark, output or new_scratch_dir(spark, "roster"))
    publish_roster(Records(spark, source, config), table, strict)
    publish_view(table, view)
    return table.read()


def publish_roster(
    records: Records, table: StoredTable, strict: bool, label: str = ""
) -> None:
    """Build the roster and publish it as the table's latest version if it passes validation."""
    if strict:
        require_no_conflicts(records)
    roster_df, readback_check = with_readback_check(build_roster(records))
    table.publish(roster_df, label, check=readback_check)


def publish_view(table: StoredTable, view: str | None) -> str:
    """Point a view at the table's latest version, log its name and path, and return the name.

    The default name is derived from the table path, so it is stable across runs.
    """
    view = view or f"roster_{compute_version_stamp(table.path)}"
    table.show_as(view)
    _log.info("live view: %s", view)
    _log.info("live folder: %s", table.published().path)
    return view


def roster_snapshot_backfill(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    dates: Iterable[tuple[date, int]] = SNAPSHOT_DATES,
    redo: bool = False,
) -> DataFrame:
    """Write a full roster snapshot per (as-of date, year) and return the date-dependent columns.

    Each date is published independently, so an interrupted run resumes with the remaining dates.
    Rerunning a date replaces only that snapshot, and only if the source or parameters have changed
    or `redo` is set. The 23 date-independent columns are computed once and shared by all snapshots.
    """
    records = Records(spark, source, config)
    output = output or new_scratch_dir(spark, "roster-snapshots")
    requested_dates = sorted(set(dates))
    if not requested_dates or len(dict(requested_dates)) < len(requested_dates):
        raise ValueError("give at least one as-of date, and only one year for each")
    source_states = [records.state(table) for table in ROSTER_TABLES]
    configs = {
        as_of: replace(config, as_of=as_of, year=year)
        for as_of, year in requested_dates
    }
    tables = {as_of: get_snapshot_table(spark, output, as_of) for as_of in configs}

    pending = [
        records.replace(snapshot_config)
        for as_of, snapshot_config in configs.items()
        if redo
        or tables[as_of].last_label()
        != compute_version_stamp(source_states, snapshot_config)
    ]
    if pending:
        undated_df = undated_roster(pending)

        def publish_snapshot(dated_records: Records) -> None:
            stamp = compute_version_stamp(source_states, dated_records.config)
            tables[dated_records.config.as_of].publish(
                dated_roster(undated_df, dated_records), stamp
            )

        run_concurrently(
            spark,
            (partial(publish_snapshot, dated_records) for dated_records in pending),
        )

    snapshots_df = union_by_name(
        *(tables[as_of].read().withColumn("as_of", lit(as_of)) for as_of in tables)
    )
    return snapshots_df.select(
        "as_of", "pidm", "graduation", "transfer_ms", "car_218"
    ).distinct()


def get_snapshot_table(spark: SparkSession, output: str, as_of: date) -> StoredTable:
    """Return the table that stores the full roster snapshot for `as_of`."""
    return StoredTable(spark, f"{output}/{as_of.isoformat()}")


def advisor_worklist_export(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Export the roster as CSV worklists, partitioned by career advisor.

    Each run writes a full export to a new versioned directory, so no stale advisors or rows carry
    over. Share that directory rather than `output`: this job never deletes earlier exports, and
    only logs them as superseded so they can be cleaned up separately.
    """
    worklists_df = build_roster(Records(spark, source, config), list(WORKLIST_COLUMNS))
    exports = VersionedFolder(spark, output or new_scratch_dir(spark, "worklists"))
    exports.commit(
        lambda path: write_delimited(worklists_df, path, folder_per="career_advisor")
    )
    _log.info("live folder: %s", exports.published().path)
    for version in exports.superseded():
        if Location(spark, version.path).exists():
            _log.warning(
                "superseded, and still holding student details: %s", version.path
            )
    return read_worklists(spark, exports.path)


def read_worklists(spark: SparkSession, output: str) -> DataFrame:
    """Read all advisors' worklists from the latest export."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in WORKLIST_COLUMNS.items()
    )
    return read_delimited(
        spark, VersionedFolder(spark, output).published().path, schema
    )
