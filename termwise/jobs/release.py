"""End-to-end pipeline that publishes the roster from raw sources and changes to a stable view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.config import WINTER_2021, ReportConfig
from termwise.jobs.exports import publish_view, publish_roster
from termwise.jobs.loading import load_tables, read_loaded
from termwise.jobs.maintenance import EnrollmentStore
from termwise.operators.roster import ROSTER_TABLES
from termwise.session import run_concurrently
from termwise.sources.records import Records
from termwise.sources.store import StoredTable, compute_version_stamp
from termwise.sources.workspace import new_scratch_dir


def roster_release(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
    view: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the sources, publish the roster, apply the enrollment changes, and republish it.

    Both releases are exposed through the catalog `view`, whose default name is derived from
    `output`. The view is repointed only after a full roster has been written and validated, so
    readers always see the latest valid release, never a mix of versions. The view name and its path
    are logged, and the view's contents are returned. Invalid rows and changes are quarantined under
    `output`. A rerun skips releases already published from the same files.
    """
    records = Records(spark, source, config)
    output = output or new_scratch_dir(spark, "release")
    roster_table = StoredTable(spark, f"{output}/roster")
    base_stamp = compute_version_stamp(
        [records.state(table) for table in ROSTER_TABLES], config
    )
    final_stamp = (
        f"{base_stamp}-{compute_version_stamp(records.state('enrollment_changes'))}"
    )

    if roster_table.last_label() != final_stamp:
        tables = load_tables(records, f"{output}/sources")
        loaded_records = records.replace(
            **{name: read_loaded(spark, f"{output}/sources", name) for name in tables}
        )
        store = EnrollmentStore(spark, output)

        def publish_base_roster() -> None:
            if not (roster_table.last_label() or "").startswith(base_stamp):
                publish_roster(loaded_records, roster_table, strict, base_stamp)
            publish_view(roster_table, view)

        def apply_changes() -> None:
            store.seed(
                loaded_records.table("enrollment_table"),
                tables["enrollment_table"].last_label(),
            )
            store.merge(records.table("enrollment_changes"), records.calendar)

        run_concurrently(spark, [publish_base_roster, apply_changes])
        publish_roster(
            loaded_records.replace(enrollment_table=store.read()),
            roster_table,
            strict,
            final_stamp,
        )
    return spark.table(publish_view(roster_table, view))
