"""Tests for batch jobs that persist output, covering reruns, failures and parameter changes."""

import csv
import random
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from termwise import WINTER_2021, Records
from termwise.errors import RosterConflictError
from termwise.jobs.exports import (
    WORKLIST_COLUMNS,
    advisor_worklist_export,
    roster_export,
    roster_snapshot_backfill,
    get_snapshot_table,
)
from termwise.jobs.facts import student_term_facts
from termwise.jobs.loading import (
    STUDENT_TABLES,
    read_loaded,
    read_quarantined,
    source_table_load,
)
from termwise.jobs.maintenance import (
    EnrollmentStore,
    enrollment_upsert,
    roster_incremental_refresh,
)
from termwise.jobs.release import roster_release
from termwise.plans.roster import roster_change_report
from termwise.sources.store import StoredTable, VersionedFolder
from tests.building import (
    CURRENT,
    Stopped,
    add_file,
    change,
    student_term_row,
    enrollment,
    registration,
    prepare_same_size_edit,
    standing,
    student,
)
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.messy import generate_messy_tables

TWO_STUDENTS = dict(
    student_table=[student(1), student(2)],
    enrollment_table=[enrollment(1), enrollment(2, 202060, level_code="GR")],
    gpa_table=[standing(1)],
)
CURRENT_TERM_CONFIG = replace(WINTER_2021, year=2030, cohort_floor=CURRENT)


def test_export_overwrites_previous_version_atomically(
    spark, source, output, stop_at_commit
):
    source_dir = source(**TWO_STUDENTS)
    roster_export(spark, source_dir, output=output)
    stop_at_commit(output)
    with pytest.raises(Stopped):
        roster_export(spark, source_dir, CURRENT_TERM_CONFIG, output)
    assert rows_of(StoredTable(spark, output).read(), "pidm") == [(1,), (2,)]
    assert rows_of(
        roster_export(spark, source_dir, CURRENT_TERM_CONFIG, output), "pidm"
    ) == [(1,)]


def test_strict_export_publishes_only_without_conflicts(spark, source, output):
    conflicting_dir = source(
        **TWO_STUDENTS, degree_apps=[student_term_row(1, 202130)] * 2
    )
    with pytest.raises(RosterConflictError):
        roster_export(spark, conflicting_dir, output=output, strict=True)
    assert not StoredTable(spark, output).exists()
    assert (
        roster_export(spark, source(**TWO_STUDENTS), output=output, strict=True).count()
        == 2
    )


def test_backfill_skips_up_to_date_snapshots_unless_forced(
    spark, source, output, stop_at_commit
):
    source_dir = source(**TWO_STUDENTS)
    fall = date(2020, 10, 15)
    winter = date(2021, 2, 15)

    def run_backfill(*dates, **options):
        return roster_snapshot_backfill(
            spark, source_dir, output=output, dates=dates, **options
        )

    def count_versions():
        return [
            len(get_snapshot_table(spark, output, day).versions())
            for day in (fall, winter)
        ]

    stop_at_commit(winter.isoformat())
    with pytest.raises(Stopped):
        run_backfill((fall, 2021), (winter, 2021))
    assert count_versions() == [1, 0]

    labels_df = (
        run_backfill((winter, 2021), (fall, 2021))
        .where("pidm = 1")
        .select("as_of", "graduation")
    )
    assert_rows(
        labels_df, [(fall, "Winter 2022 Estimated"), (winter, "Spring 2022 Estimated")]
    )
    assert count_versions() == [1, 1]
    assert len(get_snapshot_table(spark, output, fall).read().columns) == 26

    run_backfill((fall, 2021), redo=True)
    run_backfill((winter, 2022))
    assert count_versions() == [2, 2]
    with pytest.raises(ValueError, match="only one year"):
        run_backfill((fall, 2020), (fall, 2021))


def test_sql_view_reads_only_latest_committed_export(
    spark, source, output, stop_at_commit
):
    def read_view():
        return rows_of(spark.newSession().sql("SELECT pidm FROM exported_roster"))

    run_export = partial(
        roster_export, spark, source(**TWO_STUDENTS), view="exported_roster"
    )
    run_export(output=output)
    stop_at_commit(output)
    with pytest.raises(Stopped):
        run_export(CURRENT_TERM_CONFIG, output)
    assert read_view() == [(1,), (2,)]
    run_export(CURRENT_TERM_CONFIG, output)
    assert read_view() == [(1,)]


def test_failed_release_keeps_previous_version_published(
    spark, source, output, stop_at_commit
):
    def read_view():
        return rows_of(
            spark.newSession().sql("SELECT pidm, recent_enrolled FROM released_roster")
        )

    changes = [change(1, "D", 2, 202060), change(2, "X", 1)]
    source_dir = source(**TWO_STUDENTS, enrollment_changes=changes)
    add_file(source_dir, "enrollment_table", [enrollment(1, 999999)])
    run_release = partial(
        roster_release, spark, source_dir, output=output, view="released_roster"
    )
    stop_at_commit("/roster/_commits/00000002")
    with pytest.raises(Stopped):
        run_release()
    assert read_view() == [(1, "Winter 2021"), (2, "Summer 2020")]
    for _ in range(2):
        assert_matches_sql(run_release(), "roster_release", source_dir)
        assert read_view() == [(1, "Winter 2021")]
    assert len(VersionedFolder(spark, f"{output}/roster").versions()) == 2
    assert read_quarantined(spark, f"{output}/sources", "enrollment_table").count() == 1
    assert rows_of(EnrollmentStore(spark, output).rejected.read(), "reason") == [
        ("unknown_op",)
    ]


@pytest.mark.parametrize(
    "job",
    [
        partial(roster_snapshot_backfill, dates=[(WINTER_2021.as_of, 2021)]),
        roster_incremental_refresh,
        student_term_facts,
    ],
    ids=["backfill", "refresh", "facts"],
)
def test_rerun_detects_same_size_edit_to_later_file(spark, source, output, job):
    source_dir = source(**TWO_STUDENTS, registration_table=[registration(1, "ART 1")])
    later_file = add_file(source_dir, "registration_table", [registration(1)])
    apply_edit = prepare_same_size_edit(
        later_file.rename(later_file.with_name("z.parquet")), "CAR", "BAR"
    )
    assert (1, "Yes") in rows_of(
        job(spark, source_dir, output=output), "pidm", "car_218"
    )
    apply_edit()
    assert rows_of(job(spark, source_dir, output=output), "pidm", "car_218") == [
        (1, "No"),
        (2, "No"),
    ]


def test_reload_detects_same_size_edit_to_any_file(spark, source, output):
    source_dir = source()
    files = [
        add_file(source_dir, "student_table", [student(pidm)]) for pidm in range(2)
    ]
    edits = [prepare_same_size_edit(file, "Ada", "Eve") for file in files]
    source_table_load(spark, source_dir, output=output)
    for edit_count, apply_edit in enumerate(edits, 1):
        apply_edit()
        source_table_load(spark, source_dir, output=output)
        loaded_df = read_loaded(spark, output, "student_table")
        assert loaded_df.where("stu_first = 'Eve'").count() == edit_count


def test_every_worklist_on_disk_is_published_or_logged_as_superseded(
    spark, source, output, caplog
):
    def read_advisors_by_version():
        advisors = {}
        for file in Path(output).rglob("*.csv"):
            header, *rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
            assert header == list(WORKLIST_COLUMNS)
            advisors.setdefault(str(file.parents[1]), []).append(
                [row[0] for row in rows]
            )
        return {
            version_path: sorted(worklists)
            for version_path, worklists in advisors.items()
        }

    source_dir = source(**TWO_STUDENTS)
    exports = VersionedFolder(spark, output)
    advisor_worklist_export(spark, source_dir, output=output)
    assert rows_of(
        advisor_worklist_export(spark, source_dir, CURRENT_TERM_CONFIG, output), "pidm"
    ) == [(1,)]
    (previous_version,) = exports.superseded()
    assert read_advisors_by_version() == {
        previous_version.path: [["Graduate/Alumni Advisor"], ["Unassigned"]],
        exports.published().path: [["Unassigned"]],
    }
    assert f"still holding student details: {previous_version.path}" in caplog.text


def test_load_quarantines_invalid_rows_and_resumes_after_failure(
    spark, source, output, stop_at_commit
):
    keys = [(1, CURRENT), (1, CURRENT), (None, None), (9, None), (1, None), (1, 202020)]
    source_dir = source(
        student_table=[student(1)] * 2,
        enrollment_table=[enrollment(*key, campus="") for key in keys],
    )
    stop_at_commit("enrollment_table")
    with pytest.raises(Stopped):
        source_table_load(spark, source_dir, output=output)

    assert_matches_sql(
        source_table_load(spark, source_dir, output=output),
        "source_table_load",
        source_dir,
    )
    for table_name in STUDENT_TABLES:
        assert len(StoredTable(spark, f"{output}/{table_name}").versions()) == 1
    loaded_df = read_loaded(spark, output, "enrollment_table")
    assert loaded_df.dtypes == Records(spark, source_dir).raw("enrollment_table").dtypes
    assert rows_of(loaded_df, "enr_pidm", "enr_campus_code") == [(1, None), (1, None)]
    assert_rows(
        read_quarantined(spark, output, "enrollment_table").select(
            "enr_pidm", "outcome"
        ),
        [
            (None, "null_pidm"),
            (9, "unknown_student"),
            (1, "null_term"),
            (1, "unknown_term"),
        ],
    )

    add_file(source_dir, "student_table", [student(9)])
    assert_matches_sql(
        source_table_load(spark, source_dir, output=output),
        "source_table_load",
        source_dir,
    )


def test_upsert_is_independent_of_batching_and_order(spark, source, output):
    tables = generate_messy_tables(seed=2)
    changes = list(tables["enrollment_changes"])
    random.Random(0).shuffle(changes)
    for batch in (changes[::3], changes[1::3], changes[::3], changes[2::3]):
        source_dir = source(**tables | dict(enrollment_changes=batch))
        merged_df = enrollment_upsert(spark, source_dir, output=output)
    assert_matches_sql(merged_df, "enrollment_upsert", source(**tables))


def test_upsert_reloads_changed_base_table_and_keeps_applied_changes(
    spark, source, output
):
    deletes = [change(5, "D", 1)]
    initial_dir = source(
        enrollment_table=[enrollment(1), enrollment(2)], enrollment_changes=deletes
    )
    assert rows_of(
        enrollment_upsert(spark, initial_dir, output=output), "enr_pidm"
    ) == [(2,)]
    updated_dir = source(enrollment_table=[enrollment(1), enrollment(3)])
    assert rows_of(
        enrollment_upsert(spark, updated_dir, output=output), "enr_pidm"
    ) == [(3,)]


def test_late_arriving_update_does_not_restore_deleted_key(
    spark, source, output, stop_at_commit
):
    def run_upsert(*changes):
        source_dir = source(
            enrollment_table=[enrollment(1)] * 2, enrollment_changes=list(changes)
        )
        return enrollment_upsert(spark, source_dir, output=output)

    stop_at_commit("-changes-")
    with pytest.raises(Stopped):
        run_upsert(change(5, "D", 1))
    assert run_upsert(change(5, "D", 1)).isEmpty()
    assert run_upsert(change(4, "U", 1)).isEmpty()
    assert rows_of(run_upsert(change(6, "U", 1, campus="WH")), "enr_campus_code") == [
        ("WH",)
    ]


def test_rejected_changes_are_quarantined_once_with_a_reason(spark, source, output):
    invalid_changes = [
        change(1, "I", None),
        change(2, "I", 1, None),
        change(3, "U", 1, 202020),
    ]
    invalid_changes += [change(4, "i", 1), change(5, "", 1)]
    source_dir = source(
        enrollment_changes=[*invalid_changes, *invalid_changes, change(6, "I", 1)]
    )
    for _ in range(2):
        enrollment_upsert(spark, source_dir, output=output)
    assert_rows(
        EnrollmentStore(spark, output).rejected.read().select("chg_id", "reason"),
        enumerate(
            ["null_pidm", "null_term", "unknown_term", "unknown_op", "unknown_op"], 1
        ),
    )


TABLES_WITH_CHANGES = dict(
    student_table=[student(pidm) for pidm in range(1, 7)],
    enrollment_table=[
        *(enrollment(pidm) for pidm in (1, 2, 4, 5, 6)),
        enrollment(2, 202090),
        enrollment(4, 202130),
    ],
    enrollment_changes=[
        change(1, "D", 1),
        change(2, "D", 2),
        change(3, "I", 3),
        change(4, "U", 4, category="New"),
        change(5, "U", 5),
    ],
)


def test_incremental_refresh_rewrites_only_changed_students(
    spark, source, output, stop_at_commit
):
    changes = TABLES_WITH_CHANGES["enrollment_changes"]
    source_dir = source(**TABLES_WITH_CHANGES | dict(enrollment_changes=changes[2:]))
    roster_store = VersionedFolder(spark, f"{output}/roster")

    def assert_refresh_matches_sql():
        refreshed_df = roster_incremental_refresh(spark, source_dir, output=output)
        assert_matches_sql(refreshed_df, "roster_incremental_refresh", source_dir)

    assert_refresh_matches_sql()
    add_file(source_dir, "enrollment_changes", changes[:2])
    stop_at_commit("/roster/")
    with pytest.raises(Stopped):
        roster_incremental_refresh(spark, source_dir, output=output)
    assert_refresh_matches_sql()
    versions = roster_store.versions()
    assert rows_of(spark.read.parquet(versions[-1].path).select("pidm").distinct()) == [
        (1,),
        (2,),
    ]

    assert_refresh_matches_sql()
    assert roster_store.versions() == versions

    add_file(source_dir, "gpa_table", [standing(6)])
    assert_refresh_matches_sql()
    add_file(source_dir, "enrollment_table", [enrollment(6, 202130)])
    assert_refresh_matches_sql()


def test_change_report_lists_added_removed_and_changed_students(spark, source):
    assert_rows(
        roster_change_report(spark, source(**TABLES_WITH_CHANGES)),
        [
            (1, "left", 1, 0, None),
            (2, "changed", 1, 1, "recent_enrolled,transfer_ms"),
            (3, "entered", 0, 1, None),
            (4, "changed", 1, 1, "transfer_ms"),
        ],
    )
