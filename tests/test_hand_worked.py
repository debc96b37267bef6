"""Test reports on small synthetic datasets against manually calculated results.

Each case includes a null, a tie or duplicate, and a boundary value. The current term is Winter 2021.
"""

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest

from termwise.catalog import all_queries
from tests.building import (
    CURRENT,
    student_term_row,
    enrollment,
    registration,
    snapshot,
    standing,
    student,
)
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, source):
    return lambda name, **tables: all_queries()[name](spark, source(**tables))


def make_enrollments(pidm, *terms, **overrides):
    return [enrollment(pidm, term, **overrides) for term in terms]


def test_cohort_retention(run):
    result = run(
        "cohort_retention",
        enrollment_table=[
            *make_enrollments(1, 202060, 202060, 202090, CURRENT),
            *make_enrollments(2, 202060, CURRENT),
            *make_enrollments(3, 202020, 202090, 202130),
            *make_enrollments(4, 202130),
            *make_enrollments(None, 202030),
        ],
        # Student 1 graduates while enrolled; student 3's degree predates their entry term.
        graduation_table=[
            student_term_row(1, 202090),
            student_term_row(1, CURRENT),
            student_term_row(3, 202060),
            student_term_row(2, 202130),
        ],
    )
    assert_rows(
        result,
        [
            (202060, 202060, 2, 0, 2, 0, 1.0),
            (202060, 202090, 2, 1, 0, 1, 0.5),
            (202060, CURRENT, 2, 1, 1, 0, 1.0),
            (202090, 202090, 1, 0, 1, 0, 1.0),
            (202090, CURRENT, 1, 0, 0, 1, 0.0),
        ],
    )


def test_degree_completion_curve(run):
    result = run(
        "degree_completion_curve",
        enrollment_table=[
            *(enrollment(pidm, 202060) for pidm in (1, 1, 2, 3, None)),
            enrollment(4, 202060, level_code="GR"),
            enrollment(4, 202090, partnership=None),
            enrollment(5, CURRENT),
            enrollment(5, CURRENT, partnership="Pathways"),
        ],
        graduation_table=[
            student_term_row(1, 202090),
            student_term_row(2, CURRENT),
            student_term_row(4, 202060),
            student_term_row(5, CURRENT),
        ],
    )
    assert_rows(
        result,
        [
            (False, 1, 4, 0, 0.0),
            (False, 2, 4, 1, 0.25),
            (False, 3, 2, 1, 0.625),
            (True, 1, 1, 1, 1.0),
        ],
    )


def test_projection_backtest(run):
    result = run(
        "projection_backtest",
        enrollment_table=[
            *make_enrollments(1, 202010, 202030, 202030, 202060, 202090),
            *make_enrollments(2, 202030, partnership="Pathways"),
            *make_enrollments(2, 202030),
            *make_enrollments(3, 202030, 202060),
        ],
        gpa_term_table=[
            *(snapshot(1, 202010, credits) for credits in (100, 150)),
            snapshot(1, 202030, "164.999"),
            snapshot(1, 202060, 180),
            snapshot(2, 201990, 150),
            snapshot(3, 202010, None),
        ],
        graduation_table=[
            student_term_row(1, 202090),
            student_term_row(1, CURRENT),
            student_term_row(2, 202090),
            student_term_row(3, 202030),
        ],
    )
    assert_rows(
        result, [(False, 2, 2, 1, 0.5), (True, 2, 1, 1, 0.0), (False, 12, 1, 1, -11.0)]
    )


def test_headcount_projection(run):
    # Of program A's two students a year ago, one stayed and one moved to B. B also gained a new student.
    result = run(
        "headcount_projection",
        enrollment_table=[
            *make_enrollments(1, 202010, CURRENT, program="A"),
            *make_enrollments(1, CURRENT, program="Z"),
            *make_enrollments(2, 202010, program="A"),
            *make_enrollments(2, CURRENT, CURRENT, program="B"),
            *make_enrollments(3, 202010, program=None),
            *make_enrollments(3, 202030, CURRENT, program="B"),
            *make_enrollments(4, 202010, program="Gone"),
        ],
    )
    headcounts_a = [1, 0.5, 0.25, 0.125, 0.0625, 0.03125]
    headcounts_b = [2, 1.5, 1.25, 1.125, 1.0625, 1.03125]
    expected = [("A", *y) for y in enumerate(headcounts_a)] + [
        ("B", *y) for y in enumerate(headcounts_b)
    ]
    assert_rows(result, expected)


def test_enrollment_spells(run):
    terms = (
        201830,
        201830,
        201890,
        201960,
        202010,
        202020,
        202090,
        CURRENT,
        202130,
        None,
    )
    enrollments = [
        *make_enrollments(1, *terms),
        *make_enrollments(2, 202060),
        *make_enrollments(None, CURRENT),
    ]
    assert_rows(
        run("enrollment_spells", enrollment_table=enrollments),
        [
            (1, 1, 201830, 201890, 2, None),
            (1, 2, 202010, 202010, 1, 3),
            (1, 3, 202090, 202130, 3, 1),
        ],
    )


def test_milestone_history(run):
    result = run(
        "milestone_history",
        enrollment_table=[
            *make_enrollments(1, 202090, category="New"),
            *make_enrollments(1, 202090, CURRENT, hours=12),
            *make_enrollments(2, CURRENT, hours="11.999"),
            *make_enrollments(3, CURRENT, hours=None),
            *make_enrollments(4, 202090, CURRENT),
            *make_enrollments(5, CURRENT, status="DW"),
        ],
        gpa_term_table=[
            *(snapshot(1, 202090, credits) for credits in (20, 168)),
            snapshot(2, 202090, 168),
            snapshot(2, CURRENT, 200),
            snapshot(3, 202090, 200),
        ],
        hp3_table=[student_term_row(4, CURRENT), student_term_row(None, CURRENT)],
    )
    assert_rows(result, [(202090, 1, 0, 1), (CURRENT, 0, 1, 2)])


def test_credits_at_term_start(run):
    result = run(
        "credits_at_term_start",
        enrollment_table=[
            *make_enrollments(1, 202010, 202020, 202020, CURRENT),
            *make_enrollments(1, CURRENT, level_code="GR"),
            *make_enrollments(1, CURRENT, level_code=""),
        ],
        gpa_term_table=[
            snapshot(1, 202010, 10),
            snapshot(1, 202010, 15),
            snapshot(1, 202090, None),
        ],
    )
    assert_rows(
        result,
        [
            (1, "UG", 202010, None, None),
            (1, "UG", 202020, 202010, Decimal(15)),
            (1, "UG", CURRENT, 202090, Decimal(0)),
            (1, "GR", CURRENT, None, None),
        ],
    )


def test_program_history(run):
    result = run(
        "program_history",
        enrollment_table=[
            *make_enrollments(1, 201810, 201990, program="B", campus=None),
            *make_enrollments(1, 201890, program=None),
            *make_enrollments(1, 202010, program="a"),
            *make_enrollments(1, 202010, 202030, program="B", campus=None),
            *make_enrollments(1, 202010, program="B", campus="WH"),
        ],
    )
    assert_rows(
        result,
        [
            (1, 1, "B", None, 201810, 202010),
            (1, 2, "B", "WH", 202010, 202030),
            (1, 3, "B", None, 202030, None),
        ],
    )


def test_roster_audit_sample(run):
    # The sample size is 1 for 20 students and 2 for 21. Student 20 has both advisors.
    business_pidms = range(1, 21)
    unassigned_pidms = range(20, 41)
    result = run(
        "roster_audit_sample",
        student_table=[student(pidm) for pidm in range(1, 41)] * 2,
        enrollment_table=[
            *(
                enrollment(pidm, program="BS MGT")
                for pidm in [*business_pidms, 99, None]
            ),
            *(enrollment(pidm, program=None) for pidm in unassigned_pidms),
        ],
    )

    def sort_by_hash(pidms):
        return sorted(
            pidms, key=lambda pidm: hashlib.sha256(b"2021:%d" % pidm).hexdigest()
        )

    assert_rows(
        result,
        [
            ("Business", sort_by_hash(business_pidms)[0], 1, 20),
            ("Unassigned", sort_by_hash(unassigned_pidms)[0], 1, 21),
            ("Unassigned", sort_by_hash(unassigned_pidms)[1], 2, 21),
        ],
    )


def test_advisor_caseload(run):
    result = run(
        "advisor_caseload",
        student_table=[
            student(1),
            student(1, city="Elsewhere"),
            student(2),
            student(3),
        ],
        enrollment_table=[
            enrollment(1),
            enrollment(1, coach=None),
            enrollment(2),
            enrollment(3, program="BS MIS"),
        ],
        gpa_table=[standing(1, 135), standing(2, "134.9")],
        degree_apps=[student_term_row(2, CURRENT), student_term_row(3, 202090)],
        registration_table=[
            registration(1),
            registration(1),
            registration(3, status="DD"),
        ],
    )
    assert_rows(
        result,
        [
            ("Unassigned", "Coach 1", 2, 1, 1, 1, 1.0),
            ("Unassigned", None, 1, 1, 0, 1, 0.5),
            ("Business", "Coach 1", 1, 0, 0, 0, 1.0),
        ],
    )


def test_billed_hours_reconciliation(run):
    billed_hours = [(1, 10), (1, 4), (2, "5.001"), (3, None), (4, 3), (None, 9)]
    result = run(
        "billed_hours_reconciliation",
        enrollment_table=[
            enrollment(pidm, hours=hours) for pidm, hours in billed_hours
        ],
        registration_table=[
            registration(1, hours=5),
            registration(1, hours=2),
            registration(1, "CAR ", hours=5),
            *(registration(pidm) for pidm in (2, 2, 3)),
            registration(4, status="DD"),
            registration(5, hours=None),
        ],
    )
    assert_rows(
        result,
        [
            (2, CURRENT, Decimal("5.001"), 5, "overbilled"),
            (3, CURRENT, 0, 5, "underbilled"),
            (4, CURRENT, 3, None, "no_courses"),
            (5, CURRENT, None, 0, "not_enrolled"),
        ],
    )


def test_credit_reconciliation(run):
    result = run(
        "credit_reconciliation",
        gpa_table=[
            standing(*args) for args in [(1, 40), (1, 50), (2, None), (3, 9), (None, 9)]
        ],
        gpa_term_table=[
            *(snapshot(1, 202090, credits) for credits in (50, 45)),
            snapshot(1, 202060, 4, level_code="GR"),
            snapshot(2, 202060, 99),
            snapshot(2, 202090, "0.001"),
            snapshot(3, CURRENT, 9),
        ],
    )
    assert_rows(
        result,
        [
            (1, "GR", None, 202060, 4, None, "no_overall"),
            (2, "UG", 0, 202090, Decimal("0.001"), Decimal("-0.001"), "differs"),
            (3, "UG", 9, None, None, None, "no_snapshot"),
        ],
    )


def test_first_term_past_year(run):
    enrollments = [
        *make_enrollments(1, 201990, 202010, 202010, 202090, status="DW"),
        *make_enrollments(2, 202020, CURRENT, status="DW", degree="BS"),
        *make_enrollments(3, CURRENT, None, status="DW"),
        *make_enrollments(3, 202060),
        *make_enrollments(4, 202060, status="DW", degree=None),
        *make_enrollments(None, 202060, status="DW"),
    ]
    result = run("first_term_past_year", enrollment_table=enrollments)
    assert_rows(result, [(1, 202010), (2, 202020)])


def test_last_prior_term(run):
    enrollments = [
        *make_enrollments(1, 201510, 202090, 202090, CURRENT),
        *make_enrollments(2, 20211, None),
        *make_enrollments(2, 202090, status="ds"),
        *make_enrollments(3, CURRENT, 202130),
        *make_enrollments(None, 202090),
    ]
    assert_rows(
        run("last_prior_term", enrollment_table=enrollments), [(1, 202090), (2, 20211)]
    )


def test_second_term_students(run):
    result = run(
        "second_term_students",
        enrollment_table=[
            *make_enrollments(1, 201510, 202010, 202010, CURRENT, CURRENT),
            *make_enrollments(2, 202060, 202090, CURRENT),
            *make_enrollments(3, 201990, CURRENT),
            *make_enrollments(4, None, CURRENT, 202130),
            *make_enrollments(5, 202090),
        ],
    )
    assert_rows(
        result,
        [
            (1, 202010, 202010, True),
            (2, 202060, 202090, False),
            (3, None, 201990, False),
            (4, None, None, False),
        ],
    )


def test_career_course_outcomes(run):
    # Students 1 and 2 take the course and match peers 3 and 4. Student 5 took it earlier. Students 6
    # and 7 take it with no matching peer: 6 is in the next credit band and 7 is in another program.
    credits_by_pidm = {1: 45, 2: "89.999", 3: 50, 4: 60, 5: 50, 6: 90}
    result = run(
        "career_course_outcomes",
        enrollment_table=[
            *(enrollment(pidm, 201990) for pidm in (1, 1, 2, 3, 4, 5, 6)),
            *make_enrollments(1, 202090),
            *make_enrollments(3, 202060),
            *make_enrollments(7, 201990, program="BA CJ"),
            *make_enrollments(7, 201990, program=None),
        ],
        gpa_term_table=[
            snapshot(pidm, 201930, credits) for pidm, credits in credits_by_pidm.items()
        ],
        registration_table=[
            *(registration(pidm, term=201990) for pidm in (1, 2, 5, 6, 7)),
            registration(3, term=201990, status="DD"),
            registration(4, term=202030),
            registration(5, term=201930),
        ],
        graduation_table=[
            student_term_row(2, 201990),
            student_term_row(4, 202030),
            student_term_row(3, 201960),
        ],
    )
    assert_rows(result, [("BA OTHER", 3, 2, 1.0, 0.5), ("BA CJ", 1, 0, None, None)])


def test_course_seat_demand(run):
    events = [
        (1, "RE", "04 09:00"),
        (1, "RE", "04 09:00"),
        (2, "RE", "04 23:59"),
        (3, "WL", "04 10:00"),
        # A withdrawal and a registration share a timestamp, so occupancy never reaches three seats.
        (1, "WD", "05 00:00"),
        (3, "RE", "05 00:00"),
        # Timestamp ties are broken by status precedence: dropped > registered > waitlisted.
        (4, "RE", "05 08:00"),
        (4, "DD", "05 08:00"),
        (2, "WL", "06 08:00"),
        (5, "RE", "06 09:00"),
        (5, "WL", "06 09:00"),
        (5, "DD", "06 10:00"),
    ]
    rows = [
        registration(pidm, status=status, at=f"2021-01-{day_time}")
        for pidm, status, day_time in events
    ]
    rows += [
        registration(6, at=None),
        registration(None),
        registration(1, "ART 1", status="WL"),
    ]
    assert_rows(
        run("course_seat_demand", registration_table=rows),
        [
            (CURRENT, "CAR", "218", 2, datetime(2021, 1, 4, 23, 59), 1, 2, 1),
            (CURRENT, "ART", "1", 0, None, 0, 1, 0),
        ],
    )


def test_student_term_facts(run):
    result = run(
        "student_term_facts",
        enrollment_table=[
            enrollment(1, 202090, hours=None, program="A"),
            enrollment(1, 202090, hours=9, program=None),
            enrollment(1, 202090, hours=9, program="B", campus=""),
            enrollment(1, 202090, hours=9, program="B", campus="WH"),
        ],
        registration_table=[
            *(
                registration(1, course, 202090)
                for course in ("CAR 218", "CAR 218", "ART 1", "ART ")
            ),
            registration(1, term=202060, status="DD"),
        ],
        gpa_term_table=[
            *(snapshot(1, 202090, credits) for credits in (None, 30)),
            snapshot(1, 202095, 99),
            snapshot(2, 202090, 8, level_code="GR"),
        ],
        hp3_table=[student_term_row(1, 202090), student_term_row(None, 202090)],
        degree_apps=[student_term_row(1, CURRENT)] * 2,
        graduation_table=[student_term_row(1, CURRENT)],
    )
    assert_rows(
        result,
        [
            (1, 202060, False, None, None, None, 0, "No", None, False, False, False),
            (1, 202090, True, "B", "WH", 9, 2, "Yes", 30, True, False, False),
            (1, CURRENT, False, None, None, None, 0, "No", 30, False, True, True),
            (2, 202090, False, None, None, None, 0, "No", None, False, False, False),
        ],
    )
