"""Tests for the roster rules, using synthetic students with hand-computed expected labels."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from termwise import WINTER_2021, ReportConfig
from termwise.errors import RosterConflictError
from termwise.extracts.lookups import applied_terms
from termwise.plans.roster import roster_lookup_conflicts, student_roster
from tests.building import (
    CURRENT,
    student_term_row,
    enrollment,
    registration,
    snapshot,
    standing,
    student,
    write_source,
)
from tests.comparing import assert_rows, rows_of

FIRST = "First term"
MID = "Mid-Program"
LAST = "Graduating term"

# Each case is one student with these default records, overridden table by table.
DEFAULT_RECORDS = dict(
    student_table=[student(0)],
    enrollment_table=[enrollment(0)],
    gpa_table=[standing(0)],
)
DEFAULT_LABELS = dict(
    name="Ada Test0",
    zipcode="01234",
    partnership="Transfer",
    credit_band="90 - 134.9",
    recent_enrolled="Winter 2021",
    graduation="Spring 2022 Estimated",
    school_year="Junior",
    transfer_ms=MID,
    career_advisor="Unassigned",
    car_218="No",
)


def enrolled(*variants):
    return dict(enrollment_table=[enrollment(0, **variant) for variant in variants])


def standing_tables(credits, **overrides):
    return dict(gpa_table=[standing(0, credits, **overrides)])


def pathways_tables(year_code):
    member_rows = [student_term_row(0, CURRENT, year_code=year_code)]
    return enrolled(dict(partnership="Pathways")) | dict(
        hp3_table=member_rows, pathways_years=member_rows
    )


PATHWAYS = dict(
    partnership="Pathways", graduation="Fall 2022 Estimated", transfer_ms=None
)
FRESHMAN = dict(
    credit_band="< 45", school_year="Freshman", graduation="Spring 2023 Estimated"
)
SENIOR = dict(credit_band=">= 135", school_year="Senior")
GRADUATE = dict(credits=None, credit_band=None, transfer_ms=None)

# case name: (table overrides, overrides of DEFAULT_LABELS for each expected row)
CASES = {
    "usual": ({}, [dict(gpa=Decimal("3.14"), credits=Decimal(100))]),
    "gpa is cut, not rounded": (
        standing_tables(100, gpa="3.999999999"),
        [dict(gpa=Decimal("3.99"))],
    ),
    "new student": (
        enrolled(dict(category="New")) | standing_tables(30),
        [FRESHMAN | dict(transfer_ms=FIRST)],
    ),
    "no standing outruns the regular terms": (
        dict(gpa_table=[]),
        [FRESHMAN | dict(graduation="N/A", credits=Decimal(0), gpa=None)],
    ),
    "snapshot reaches a degree but standing does not": (
        standing_tables(160) | dict(gpa_term_table=[snapshot(0, 202090, 170)]),
        [SENIOR | dict(graduation="Winter 2021 Estimated")],
    ),
    "only the last earlier snapshot counts": (
        dict(
            gpa_term_table=[
                snapshot(0, 202060, 175),
                snapshot(0, 202090, 100),
                snapshot(0, CURRENT, 175),
            ]
        ),
        [{}],
    ),
    "degree credits in hand": (
        standing_tables(180),
        [SENIOR | dict(graduation="N/A", transfer_ms=LAST)],
    ),
    "unbilled hours never graduate": (
        standing_tables(180) | enrolled(dict(hours=None)),
        [SENIOR | dict(graduation="N/A")],
    ),
    "gap below 45": (standing_tables("44.95"), [FRESHMAN | dict(credit_band=None)]),
    "gap below 90": (
        standing_tables("89.95"),
        [dict(credit_band=None, school_year=None, graduation="Summer 2022 Estimated")],
    ),
    "pathways year": (
        pathways_tables("Y2"),
        [PATHWAYS | dict(school_year="Sophomore")],
    ),
    "late pathways year": (
        pathways_tables("Y7+"),
        [PATHWAYS | dict(school_year="Continuing Senior")],
    ),
    "pathways year needs a listing": (
        pathways_tables("Y2") | dict(hp3_table=[]),
        [PATHWAYS | dict(school_year=None)],
    ),
    "unknown pathways year with senior credits": (
        pathways_tables("UNK") | standing_tables(140),
        [PATHWAYS | SENIOR | dict(graduation="Fall 2021 Estimated")],
    ),
    "grouped as transfer but not projected": (
        enrolled(dict(partnership="Non-partnership")),
        [dict(graduation="Missed", transfer_ms=None)],
    ),
    "projected but not grouped as transfer": (
        enrolled(dict(partnership="Non-Partnership")),
        [dict(partnership="Non-Partnership")],
    ),
    "empty partnership": (
        enrolled(dict(partnership="")),
        [
            dict(
                partnership=None,
                graduation="Missed",
                school_year=None,
                transfer_ms=None,
            )
        ],
    ),
    "award outranks repeated applications": (
        dict(
            graduation_table=[student_term_row(0, 202090)] * 2,
            degree_apps=[student_term_row(0, 202130)] * 2,
        ),
        [dict(graduation="Fall 2020 Graduate")],
    ),
    "award without a description": (
        dict(graduation_table=[student_term_row(0, 202060, term_desc=None)]),
        [dict(graduation=" Graduate")],
    ),
    "spring is no reporting term": (
        dict(graduation_table=[student_term_row(0, 202130)]),
        [{}],
    ),
    "pending application": (
        dict(degree_apps=[student_term_row(0, 202130), student_term_row(0, 202090)]),
        [dict(graduation="Spring 2021 Degree Applicant")],
    ),
    "level GR": (
        enrolled(dict(level_code="GR")),
        [GRADUATE | dict(career_advisor="Graduate/Alumni Advisor")],
    ),
    "level GE": (
        enrolled(dict(level_code="GE")),
        [GRADUATE | dict(school_year="Masters")],
    ),
    "listed transfer student": (
        dict(hp3_table=[student_term_row(0, CURRENT)]),
        [dict(transfer_ms=None)],
    ),
    "term booked ahead wins": (
        enrolled({}, dict(term=202130, partnership="Pathways")),
        [PATHWAYS | dict(recent_enrolled="Spring 2021", school_year=None)],
    ),
    "term outside the calendar wins": (
        enrolled({}, dict(term=999999)),
        [dict(recent_enrolled=None)],
    ),
    "last enrolled below the floor": (enrolled(dict(term=202030)), []),
    "not a known student": (dict(student_table=[]), []),
    "exact copies": (
        {table: rows * 3 for table, rows in DEFAULT_RECORDS.items()},
        [{}],
    ),
    "two programs": (
        enrolled({}, dict(program="BS MGT")),
        [dict(program="BA OTHER"), dict(program="BS MGT", career_advisor="Business")],
    ),
    "first rule wins": (
        enrolled(dict(program="BS MGT", campus="WH")),
        [dict(career_advisor="Business")],
    ),
    "campus not excluded": (
        enrolled(dict(program="BA CJ")),
        [dict(career_advisor="Social")],
    ),
    "null campus fails an exclusion": (
        enrolled(dict(program="BA CJ", campus=None)),
        [{}],
    ),
    "rule spelled otherwise": (
        enrolled(dict(partnership="Helix Online")),
        [dict(partnership="University Online")],
    ),
    "no first name": (
        dict(student_table=[student(0, first="")]),
        [dict(name=" Test0", first=None)],
    ),
    "career course outlives a drop": (
        dict(
            registration_table=[
                registration(0),
                registration(0),
                registration(0, status="DD"),
            ]
        ),
        [dict(car_218="Yes")],
    ),
    "look-alikes of the career course": (
        dict(
            registration_table=[
                registration(0, status="WL"),
                registration(0, term=202090),
                registration(0, "CAR 0218"),
                registration(0, "car 218"),
            ]
        ),
        [{}],
    ),
    "awards in two terms": (
        dict(
            graduation_table=[student_term_row(0, 202090), student_term_row(0, CURRENT)]
        ),
        [dict(graduation="Ambiguous")],
    ),
    "identical applications": (
        dict(degree_apps=[student_term_row(0, 202130)] * 3),
        [dict(graduation="Ambiguous")],
    ),
    "repeated estimates": (
        enrolled({}, {}) | dict(gpa_term_table=[snapshot(0, 202090, 170)] * 2),
        [dict(graduation="Ambiguous")],
    ),
    "both new and continuing": (
        enrolled({}, dict(category="New")),
        [dict(transfer_ms="Ambiguous")],
    ),
}
PIDM_BY_CASE = {name: pidm for pidm, name in enumerate(CASES, 1)}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    tables = {}
    for name, (records, _) in CASES.items():
        for table, rows in (DEFAULT_RECORDS | records).items():
            tables.setdefault(table, []).extend(
                row | dict(pidm=PIDM_BY_CASE[name]) for row in rows
            )
    return write_source(tmp_path_factory.mktemp("cases"), **tables)


def rows_by_case(roster_df):
    rows = sorted(roster_df.collect(), key=lambda row: row.program)
    return {
        name: [row for row in rows if row.pidm == pidm]
        for name, pidm in PIDM_BY_CASE.items()
    }


@pytest.fixture(scope="module")
def roster(spark, cases):
    return rows_by_case(student_roster(spark, cases))


@pytest.mark.parametrize("name", CASES)
def test_roster_assigns_expected_labels(roster, name):
    expected = [DEFAULT_LABELS | labels for labels in CASES[name][1]]
    assert len(roster[name]) == len(expected)
    for row, labels in zip(roster[name], expected, strict=True):
        assert {column: row[column] for column in labels} == labels


def test_lookup_conflicts_report_ambiguous_students(spark, cases):
    assert_rows(
        roster_lookup_conflicts(spark, cases),
        [
            (PIDM_BY_CASE["awards in two terms"], "award", 2),
            (PIDM_BY_CASE["identical applications"], "application", 3),
            (PIDM_BY_CASE["repeated estimates"], "on_track", 4),
            (PIDM_BY_CASE["both new and continuing"], "milestone", 2),
        ],
    )
    with pytest.raises(RosterConflictError, match="3 x application"):
        roster_lookup_conflicts(spark, cases, strict=True)


def test_strict_lookup_raises_only_for_known_students(spark, cases, source):
    with pytest.raises(SparkRuntimeException, match="has several applications"):
        applied_terms(spark, cases, strict=True).collect()
    applications = [
        student_term_row(1, 202130),
        student_term_row(2, 202130),
        student_term_row(2, 202160),
    ]
    source_dir = source(student_table=[student(1)], degree_apps=applications)
    assert_rows(applied_terms(spark, source_dir, strict=True), [(1, "Spring 2021")])


def test_corrected_rules(spark, cases):
    roster = rows_by_case(student_roster(spark, cases, WINTER_2021.corrected()))
    assert roster["spring is no reporting term"][0].graduation == "Spring 2021 Graduate"
    assert roster["grouped as transfer but not projected"][0].transfer_ms == MID
    assert roster["projected but not grouped as transfer"][0].partnership == "Transfer"
    assert roster["rule spelled otherwise"][0].career_advisor == "Online"
    assert roster["gap below 45"][0].credit_band == "< 45"
    assert roster["gap below 90"][0].school_year == "Sophomore"
    assert roster["level GR"][0].school_year == "Masters"


def test_degree_credits_term_load_and_career_course_are_configurable(spark, cases):
    config = replace(
        WINTER_2021, degree_credits=110, credits_per_term=5, career_course_number="0218"
    )
    roster = rows_by_case(student_roster(spark, cases, config))
    assert (roster["usual"][0].graduation, roster["usual"][0].transfer_ms) == (
        "Spring 2021 Estimated",
        LAST,
    )
    assert roster["look-alikes of the career course"][0].car_218 == "Yes"


def test_cohort_includes_reporting_terms_below_minimum_term(spark, source):
    latest_terms = {1: 201960, 2: 201990, 3: 202030, 4: 202060, 5: 201930}
    source_dir = source(
        student_table=[student(pidm) for pidm in latest_terms],
        enrollment_table=[
            enrollment(3, 201990),
            *(enrollment(*item) for item in latest_terms.items()),
        ],
    )
    config = ReportConfig(year=2020, as_of=date(2020, 2, 15))
    assert rows_of(student_roster(spark, source_dir, config), "pidm") == [
        (1,),
        (2,),
        (4,),
    ]


def test_null_member_pidm_in_current_term_makes_all_milestones_null(spark, source):
    source_dir = source(**DEFAULT_RECORDS, hp3_table=[student_term_row(None, CURRENT)])
    assert rows_of(student_roster(spark, source_dir), "transfer_ms") == [(None,)]


def test_no_projection_before_first_term_starts(spark, source):
    config = replace(WINTER_2021, as_of=date(2015, 1, 1))
    roster_df = student_roster(spark, source(**DEFAULT_RECORDS), config)
    assert rows_of(roster_df, "graduation", "transfer_ms", "car_218") == [
        ("N/A", None, "No")
    ]
