"""Tests that query plans scale to large and skewed tables."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from termwise import WINTER_2021, Records
from termwise.extracts.selections import (
    incomplete_enrollments,
    non_transfer_enrollments,
    transfer_enrollments,
)
from termwise.functions.standing import is_transfer
from termwise.jobs.facts import student_term_facts
from termwise.operators import relational
from termwise.plans.audits import billed_hours_reconciliation
from termwise.plans.courses import course_seat_demand
from termwise.plans.enrollment import latest_enrollment
from termwise.plans.graduation import on_track_completers
from termwise.plans.roster import (
    graduation_forecast,
    roster_lookup_conflicts,
    student_roster,
)
from tests.building import (
    CURRENT,
    add_file,
    student_term_row,
    enrollment,
    registration,
    snapshot,
    standing,
    student,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    explain_plan,
    rows_of,
    settings_of,
)

# Reproduce a large cluster's join planning and adaptive execution on small tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_roster_pushes_down_filters_and_prunes_columns(spark, sample):
    plan = explain_plan(student_roster(spark, sample))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)

    (filters, columns), *extra_scans = [scan for scan in scans if "reg_pidm" in scan[1]]
    assert not extra_scans and "reg_activity_ts" not in columns
    for predicate in (
        "reg_term_code,202110",
        "reg_crse_subj_code,CAR",
        "reg_crse_status_code,RE",
    ):
        assert f"EqualTo({predicate})" in filters

    enrollment_filters = [
        filters for filters, columns in scans if "enr_pidm" in columns
    ]
    assert enrollment_filters
    assert all(
        re.search(r"\(enr_term_code,20(2060|2110)\)", pushed)
        for pushed in enrollment_filters
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (transfer_enrollments, r"\[In\(enr_partnership_type, \[Day Time"),
        (non_transfer_enrollments, r"Not\(In\(enr_partnership_type, \[,Day Time"),
        (
            incomplete_enrollments,
            r"IsNull\(enr_program_code\),EqualTo\(enr_program_code,\)",
        ),
    ],
)
@pytest.mark.parametrize("config", [WINTER_2021, WINTER_2021.corrected()])
def test_string_filters_are_pushed_down_without_changing_results(
    spark, messy, query, pushed, config
):
    result = query(spark, messy, config)
    assert re.search(f"PushedFilters: .*{pushed}", explain_plan(result))
    post_cleaning_filters = {
        transfer_enrollments: is_transfer(config),
        non_transfer_enrollments: ~is_transfer(config),
        incomplete_enrollments: "program is null or coach is null or hours is null",
    }
    expected = (
        Records(spark, messy, config).enrollments().where(post_cleaning_filters[query])
    )
    assert_rows(result, expected.select(*result.columns).collect())


def test_latest_enrollment_avoids_null_safe_join_keys(spark, sample):
    with settings_of(spark, LARGE_SCALE_SETTINGS):
        assert "coalesce(" not in explain_plan(latest_enrollment(spark, sample))


def test_graduation_forecast_prunes_unused_roster_columns(spark, sample):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", explain_plan(graduation_forecast(spark, sample)))
    )
    assert "enr_college_code" in read_schemas
    for column in (
        "enr_program_desc",
        "enr_advisor",
        "stu_email",
        "lgpa_overall_gpa",
        "reg_pidm",
    ):
        assert column not in read_schemas


@pytest.mark.parametrize("query", [latest_enrollment, student_roster])
def test_skewed_join_key_is_split_across_tasks(spark, source, query):
    source_dir = source(student_table=[student(pidm) for pidm in range(100)])
    for part in range(4):
        skewed_rows = [enrollment(0, coach=f"Coach {part}-{i}") for i in range(2000)]
        other_rows = [enrollment(pidm) for pidm in range(1 + part, 100, 4)]
        add_file(source_dir, "enrollment_table", skewed_rows + other_rows)
    with settings_of(spark, LARGE_SCALE_SETTINGS):
        result = query(spark, source_dir)
        assert len(result.collect()) == 8099
        assert "skew=true" in explain_plan(result)


def test_duplicates_are_counted_without_join_fanout(spark, source):
    duplicate_count = 30_000
    source_dir = source(
        student_table=[student(1)] * duplicate_count,
        enrollment_table=[enrollment(1)] * duplicate_count,
        gpa_table=[standing(1)] * duplicate_count,
        gpa_term_table=[snapshot(1, 202090, 175)] * duplicate_count,
        hp3_table=[student_term_row(1, CURRENT)] * duplicate_count,
        registration_table=[registration(1)] * duplicate_count,
    )
    assert rows_of(student_roster(spark, source_dir), "graduation") == [("Ambiguous",)]
    assert_rows(
        roster_lookup_conflicts(spark, source_dir),
        [(1, "on_track", duplicate_count**2)],
    )


def test_on_track_join_skips_pairs_below_degree_credits(spark, source):
    duplicate_count = 100_000
    source_dir = source(
        enrollment_table=[enrollment(1, hours=5)] * duplicate_count
        + [enrollment(1, hours=15)] * 2,
        gpa_term_table=[snapshot(1, 202090, 100)] * duplicate_count
        + [snapshot(1, 202090, 170)] * 3,
    )
    assert_rows(
        on_track_completers(spark, source_dir), [(1, 202090, 185, "Winter 2021")] * 6
    )


def max_rows_per_task(df, task_col):
    return df.groupBy(task_col.alias("task")).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("students", [200, 1000])
def test_reconciliation_parallelism_scales_with_student_count(
    spark, source, monkeypatch, students
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 200)
    pidms = range(students)
    courses = ("CAR 218", "CAR 218", " ")
    source_dir = source(
        enrollment_table=[enrollment(pidm) for pidm in pidms],
        registration_table=[
            registration(pidm, course) for pidm in pidms for course in courses
        ],
    )
    result = billed_hours_reconciliation(spark, source_dir)
    assert_rows(result, [(pidm, CURRENT, 12, 10, "overbilled") for pidm in pidms])
    assert max_rows_per_task(result, spark_partition_id()) <= 100


@pytest.mark.parametrize("students", [200, 1000])
def test_term_facts_parallelism_scales_with_student_count(
    spark, source, monkeypatch, students
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 200)
    pidms = range(students)
    courses = ("CAR 218", "CAR 218", "ART 1", "ART 2")
    source_dir = source(
        enrollment_table=[enrollment(pidm) for pidm in pidms],
        registration_table=[
            registration(pidm, course) for pidm in pidms for course in courses
        ],
        gpa_term_table=[snapshot(pidm, 202090, 30) for pidm in pidms],
    )
    expected_terms = [
        (202090, False, None, None, None, 0, "No", 30, False, False, False),
        (CURRENT, True, "BA OTHER", "CH", 12, 3, "Yes", 30, False, False, False),
    ]
    result = student_term_facts(spark, source_dir)
    assert_rows(result, [(pidm, *term) for pidm in pidms for term in expected_terms])
    assert max_rows_per_task(result, input_file_name()) <= 200


def shuffle_keys(df):
    """Return the partitioning columns of each shuffle in the query plan."""
    keys = re.findall(
        r"Arguments: (?:hash|range)partitioning\((.*)\)", explain_plan(df)
    )
    return [re.findall(r"(\w+)#", key) for key in keys]


def test_profile_key_skew_counts_rows_and_detects_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    keys = [(None,)] * 6 + [(1,)] * 6 + [(2,)] * 5 + [(3,)]
    df = relational.literal_frame(spark, keys, "key bigint")
    row_count, is_skewed = relational.profile_key_skew(df, ["key"])
    assert row_count == 18
    assert_rows(df.where(is_skewed), keys[:12])
    assert_rows(df.where(~is_skewed), keys[12:])


def test_seat_demand_shuffles_once_without_skew(spark, sample):
    result = course_seat_demand(spark, sample)
    assert shuffle_keys(result) == [["term_code", "subject", "course_number"]]


@pytest.mark.parametrize(
    ("rows_per_task", "by_day"), [(2000, False), (200, True), (20, True)]
)
def test_seat_demand_is_independent_of_skew_threshold(
    spark, source, monkeypatch, rows_per_task, by_day
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", rows_per_task)
    # Synthetic registration events with many timestamp ties, duplicates and nulls.
    choice = random.Random(1).choice
    times = [
        f"2021-01-0{day} {time}"
        for day in (4, 5, 7)
        for time in ("00:00", "09:00", "23:59")
    ]
    rows = [
        registration(
            choice([None, *range(12)]),
            choice(["CAR 218"] * 5 + ["ART 1", "ART 2", "ART "]),
            choice([CURRENT] * 9 + [None]),
            choice(["RE", "RE", "WL", "WL", "DD", "WD", "", None]),
            choice([None, *times]),
        )
        for _ in range(600)
    ]
    source_dir = source(registration_table=rows + rows[:100])
    result = course_seat_demand(spark, source_dir)
    assert any("day" in key for key in shuffle_keys(result)) == by_day
    assert_matches_sql(result, "course_seat_demand", source_dir)


def test_seat_demand_is_empty_without_registrations(spark, empty):
    assert_rows(course_seat_demand(spark, empty), [])
