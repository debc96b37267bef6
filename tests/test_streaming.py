"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from termwise import Records
from termwise.catalog import all_queries
from termwise.sources.partitioned import MAX_LAYERS, PartitionedTable
from termwise.streaming.enrollments import (
    live_headcount,
    live_latest_enrollment,
    stream_enrollment_headcount,
)
from termwise.streaming.live import STATE_SETTINGS
from termwise.streaming.progress import stream_open_applications
from termwise.streaming.registrations import (
    live_daily_activity,
    live_registrations,
    live_sessions,
    stream_registration_daily,
    stream_registration_sessions,
)
from tests.building import (
    CURRENT,
    add_file,
    change,
    student_term_row,
    drop_column,
    enrollment,
    registration,
)
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.messy import generate_messy_tables

STREAMED_TABLES = {
    "stream_registration_ingest": ["registration_table"],
    "stream_course_flag": ["registration_table"],
    "stream_registration_daily": ["registration_table"],
    "stream_registration_sessions": ["registration_table"],
    "stream_latest_enrollment": ["enrollment_table"],
    "stream_enrollment_headcount": ["enrollment_changes"],
    "stream_credit_thresholds": ["gpa_term_table"],
    "stream_open_applications": ["degree_apps", "graduation_table"],
}


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_match_sql_after_restarts_and_replay(
    spark, source, output, name
):
    tables = generate_messy_tables(seed=3)
    streamed_tables = STREAMED_TABLES[name]
    source_dir = source(
        **{
            table: rows
            for table, rows in tables.items()
            if table not in streamed_tables
        }
    )
    for batch_index in range(3):
        for table in streamed_tables:
            add_file(source_dir, table, tables[table][batch_index::3])
        if batch_index == 2:
            delete_last_commit(output)
        result = all_queries()[name](spark, source_dir, output=output)
    assert_matches_sql(result, name, source_dir)


def test_late_event_merges_two_sessions(spark, source, output):
    times = ["2021-01-05 23:40", "2021-01-06 00:40", "2021-01-06 01:10:00.000001"]
    source_dir = source(registration_table=[registration(1, at=time) for time in times])
    assert stream_registration_sessions(spark, source_dir, output=output).count() == 3

    add_file(
        source_dir,
        "registration_table",
        [registration(1, status="DD", at="2021-01-06 00:10")],
    )
    first, second, third = map(datetime.fromisoformat, times)
    assert_rows(
        stream_registration_sessions(spark, source_dir, output=output),
        [(1, first, second, 3, 2, 1), (1, third, third, 1, 1, 0)],
    )


def test_award_closes_applications_regardless_of_arrival_order(spark, source, output):
    source_dir = source(
        degree_apps=[student_term_row(1, 202010)],
        graduation_table=[student_term_row(2, 202030)],
    )
    assert_rows(
        stream_open_applications(spark, source_dir, output=output),
        [(1, 202010, None, "open")],
    )

    add_file(
        source_dir,
        "degree_apps",
        [
            student_term_row(2, 202030),
            student_term_row(2, 201910),
            student_term_row(2, 202060),
        ],
    )
    add_file(source_dir, "graduation_table", [student_term_row(1, 202110)])
    assert_rows(
        stream_open_applications(spark, source_dir, output=output),
        [
            (1, 202010, 202110, "delayed"),
            (2, 202030, 202030, "on_time"),
            (2, 201910, None, "open"),
            (2, 202060, None, "open"),
        ],
    )


@pytest.mark.parametrize("stopped_table", ["/table/", "/seats/"])
def test_headcount_recovers_from_failure_at_either_commit(
    spark, source, output, stop_at_commit, stopped_table
):
    enrollments = [enrollment(1), enrollment(1, hours=3), enrollment(2, campus="WH")]
    source_dir = source(enrollment_table=enrollments)
    initial_totals = [(CURRENT, "CH", 1, 12), (CURRENT, "WH", 1, 12)]
    assert_rows(
        stream_enrollment_headcount(spark, source_dir, output=output), initial_totals
    )

    add_file(
        source_dir, "enrollment_changes", [change(1, "U", 1, campus="WH", hours=5)]
    )
    stop_at_commit(stopped_table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stream_enrollment_headcount(spark, source_dir, output=output)
    assert_rows(
        stream_enrollment_headcount(spark, source_dir, output=output),
        [(CURRENT, "WH", 2, 17)],
    )


def test_new_file_with_old_mtime_is_processed(spark, source, output):
    source_dir = source(registration_table=[registration(1)])
    stream_registration_daily(spark, source_dir, output=output)
    backdated_file = add_file(source_dir, "registration_table", [registration(2)])
    old_mtime = backdated_file.stat().st_mtime - 365 * 24 * 3600
    os.utime(backdated_file, (old_mtime, old_mtime))
    assert rows_of(
        stream_registration_daily(spark, source_dir, output=output), "row_count"
    ) == [(2,)]


def test_running_stream_processes_new_files(spark, source, output):
    source_dir = source(registration_table=[registration(1)])
    live_table = live_daily_activity(
        Records(spark, source_dir).stream("registration_table"), output
    )
    query = live_table.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(source_dir, "registration_table", [registration(2, status="WL")])
        query.processAllAvailable()
        assert rows_of(live_table.read(), "row_count", "registered", "waitlisted") == [
            (2, 1, 1)
        ]
    finally:
        query.stop()
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_running_stream_fails_on_file_with_missing_column(
    spark, source, output, tmp_path
):
    source_dir = source(registration_table=[registration(1)])
    staged_file = add_file(tmp_path, "registration_table", [registration(2)])
    valid_bytes = staged_file.read_bytes()
    drop_column(staged_file, "reg_activity_ts")
    live_table = live_daily_activity(
        Records(spark, source_dir).stream("registration_table"), output
    )
    query = live_table.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        input_file = staged_file.rename(
            Path(source_dir, "registration_table.parquet", staged_file.name)
        )
        with pytest.raises(
            StreamingQueryException, match="SourceError.*activity_ts is missing"
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    input_file.write_bytes(valid_bytes)
    assert rows_of(
        stream_registration_daily(spark, source_dir, output=output), "row_count"
    ) == [(2,)]


def test_headcount_updates_when_enrollment_table_changes(spark, source, output):
    source_dir = source(
        enrollment_table=[enrollment(1)], enrollment_changes=[change(1, "D", 1)]
    )
    assert_rows(stream_enrollment_headcount(spark, source_dir, output=output), [])
    add_file(source_dir, "enrollment_table", [enrollment(2)])
    assert_rows(
        stream_enrollment_headcount(spark, source_dir, output=output),
        [(CURRENT, "CH", 1, 12)],
    )


@pytest.fixture
def feed(spark, monkeypatch):
    """Return a runner that backfills a stream, then feeds it one small micro-batch at a time.

    Asserts that these batches scan only their own partition and the directory count stays bounded.
    """
    scanned_partitions = set()
    original_scan = PartitionedTable._scan

    def scan_spy(table, folders, schema):
        scanned_partitions.update(folder.rpartition("=")[2] for folder in folders)
        return original_scan(table, folders, schema)

    def run(live_table, stored_name, source_dir, source_table, batches):
        query = live_table.start(processingTime="50 milliseconds")
        try:
            query.processAllAvailable()
            stored_table = PartitionedTable(spark, f"{live_table.output}/{stored_name}")
            initial_dir_count = len(stored_table.folders())
            monkeypatch.setattr(PartitionedTable, "_scan", scan_spy)
            for rows in batches:
                add_file(source_dir, source_table, rows)
                query.processAllAvailable()
                assert len(stored_table.folders()) <= initial_dir_count + MAX_LAYERS
        finally:
            query.stop()
        assert (
            len(batches) >= 20
            and initial_dir_count > 2
            and len(scanned_partitions) == 1
        )
        return live_table.read()

    return run


OLD_REGISTRATIONS = [
    registration(1, at=f"{year}-05-01 09:00") for year in range(2015, 2020)
]


def test_multi_day_session_merges_late_events_over_many_batches(
    spark, source, output, feed
):
    start = datetime(2021, 1, 4, 22, 10)
    times = [start + timedelta(minutes=30 * step) for step in range(120)]
    # Each batch holds every twentieth event, so session gaps remain until the last batch arrives.
    batches = [
        [registration(1, at=str(time)) for time in times[n::20]] for n in range(20)
    ]
    source_dir = source(registration_table=OLD_REGISTRATIONS)
    live_table = live_sessions(
        Records(spark, source_dir).stream("registration_table"), output
    )
    sessions_df = feed(live_table, "table", source_dir, "registration_table", batches)
    assert_rows(
        sessions_df.where("row_count > 1"), [(1, times[0], times[-1], 120, 120, 0)]
    )
    assert_matches_sql(sessions_df, "stream_registration_sessions", source_dir)


def test_ingest_over_many_batches(spark, source, output, feed):
    source_dir = source(registration_table=OLD_REGISTRATIONS)
    records = Records(spark, source_dir)
    live_table = live_registrations(
        records.stream("registration_table"), records.calendar, output
    )
    batches = [[registration(pidm), registration(pidm // 2)] for pidm in range(20)]
    assert (
        feed(live_table, "table", source_dir, "registration_table", batches).count()
        == 25
    )
    assert len(PartitionedTable(spark, f"{output}/quarantine").versions()) == 1


def test_latest_enrollment_over_many_batches(spark, source, output, feed):
    source_dir = source(enrollment_table=[enrollment(pidm) for pidm in range(30)])
    live_table = live_latest_enrollment(
        Records(spark, source_dir).stream("enrollment_table"), output
    )
    batches = [[enrollment(7, CURRENT + n % 6, coach=f"Coach {n}")] for n in range(20)]
    latest_df = feed(live_table, "table", source_dir, "enrollment_table", batches)
    assert_matches_sql(latest_df, "stream_latest_enrollment", source_dir)


def test_headcount_over_many_batches(spark, source, output, feed):
    terms = (201990, 202010, 202090, CURRENT)
    source_dir = source(
        enrollment_table=[enrollment(n, term) for n in range(5) for term in terms]
    )
    batches = [
        [change(n * 7 % 20, "IUD"[n % 3], n % 7, campus="WH")] for n in range(20)
    ]
    live_table = live_headcount(Records(spark, source_dir), output)
    totals_df = feed(live_table, "seats", source_dir, "enrollment_changes", batches)
    assert_matches_sql(totals_df, "stream_enrollment_headcount", source_dir)
