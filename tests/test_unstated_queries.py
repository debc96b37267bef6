"""Check estimates, Markov chains and assignments with no SQL equivalent against brute force."""

import itertools
import math
import string
from collections import Counter, defaultdict

import pytest

from termwise import Records, plain_sql
from termwise.operators.roster import build_roster
from termwise.plans.advisors import advisor_load_balancing
from termwise.plans.estimates import (
    QUANTILES,
    approx_course_headcounts,
    approx_credit_quantiles,
    approx_heavy_registration_keys,
    approx_rolling_year_headcount,
)
from termwise.plans.forecasts import graduation_odds
from termwise.plans.identity import duplicate_student_clusters
from termwise.plans.pathways import pathways_year_derivation
from tests.building import CURRENT, student_term_row, enrollment, snapshot, student
from tests.comparing import assert_rows, connect_duckdb, reference_components, rows_of


@pytest.fixture(params=["large", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def assert_close_counts(df, exact_rows):
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    estimates = df.collect()
    assert Counter(row[:-1] for row in estimates) == Counter(exact_counts.keys())
    for *key, estimate in estimates:
        assert abs(estimate - exact_counts[tuple(key)]) <= max(
            2, 0.05 * exact_counts[tuple(key)]
        )


def test_course_headcounts(spark, folder):
    sql = f"""
        SELECT subject, course_number, count(DISTINCT pidm)
        FROM ({plain_sql.load_statement("registrations")})
        WHERE status = 'RE' AND pidm IS NOT NULL AND subject || course_number IS NOT NULL
        GROUP BY ROLLUP (subject, course_number)"""
    assert_close_counts(
        approx_course_headcounts(spark, folder), run_duckdb_query(folder, sql)
    )


def test_rolling_year_headcounts(spark, folder):
    sql = f"""
        SELECT campus, t.term_code, count(DISTINCT pidm)
        FROM ({plain_sql.load_statement("enrollments")}) AS e
        JOIN termcodes AS t ON t.term_code - e.term_code BETWEEN 0 AND 99
        WHERE pidm IS NOT NULL AND e.term_code IN (SELECT term_code FROM termcodes)
        GROUP BY ALL"""
    assert_close_counts(
        approx_rolling_year_headcount(spark, folder), run_duckdb_query(folder, sql)
    )


def test_credit_quantiles(spark, folder):
    credits_by_group = defaultdict(list)
    for _, level, term, credits in run_duckdb_query(
        folder, plain_sql.load_statement("snapshots")
    ):
        if None not in (term, level, credits):
            credits_by_group[term, level].append(credits)
    rows = approx_credit_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(credits_by_group.keys())
    for row in rows:
        values = credits_by_group[row[:2]]
        assert row.snapshots == len(values)
        assert row.p25 <= row.p50 <= row.p75 <= row.p90
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= row[name] for value in values) / len(values)
                >= quantile - 0.01
            )


def test_heavy_registration_keys(spark, folder):
    key_exprs = "pidm::VARCHAR, subject || ' ' || course_number"
    rows = run_duckdb_query(
        folder, f"SELECT {key_exprs} FROM ({plain_sql.load_statement('registrations')})"
    )
    exact = Counter(
        pair for row in rows for pair in zip(("student", "course"), row, strict=True)
    )
    estimates = {
        row[:2]: row[2]
        for row in approx_heavy_registration_keys(spark, folder).collect()
    }
    heavy_hitters = {
        key for key, count in exact.items() if key[1] and count >= 0.004 * len(rows)
    }
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] is not None and exact[key] >= 0.002 * len(rows)
        assert abs(estimate - exact[key]) <= 0.001 * len(rows)


def test_small_heavy_hitter_share_meets_error_bound_or_raises(spark, large):
    sql = "SELECT reg_pidm::VARCHAR, count(*) FROM registration_table GROUP BY 1"
    exact = dict(run_duckdb_query(large, sql))
    threshold = 0.0001 * sum(exact.values())
    result_df = approx_heavy_registration_keys(spark, large, share=0.0001).where(
        "kind = 'student'"
    )
    estimates = dict(result_df.select("item", "registrations").collect())
    heavy_hitters = {
        pidm for pidm, count in exact.items() if pidm and count >= threshold * 7 / 6
    }
    assert len(heavy_hitters) > 1 and heavy_hitters <= estimates.keys()
    assert all(
        abs(estimate - exact[pidm]) <= threshold / 6
        for pidm, estimate in estimates.items()
    )
    with pytest.raises(ValueError, match="share must be from"):
        approx_heavy_registration_keys(spark, large, share=1e-6)


def test_duplicate_students(spark, folder):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    edges = []
    columns = "stu_pidm, stu_email, stu_first, stu_last, stu_zip"
    for pidm, *fields in run_duckdb_query(
        folder, f"SELECT {columns} FROM student_table"
    ):
        normalized = ((text or "").strip(" ").translate(ascii_lower) for text in fields)
        email, first_name, last_name, zip_code = normalized
        edges.append((pidm, email if "@" in email else pidm))
        if first_name and last_name and zip_code:
            edges.append((pidm, (first_name, last_name, zip_code[:5])))
    clusters = [
        [node for node in component if isinstance(node, int)]
        for component in reference_components(edges)
    ]
    assert max(map(len, clusters)) > 2
    expected = [
        (pidm, min(cluster), len(cluster)) for cluster in clusters for pidm in cluster
    ]
    assert_rows(duplicate_student_clusters(spark, folder), expected)


def test_graduation_odds(spark, folder):
    histories = run_duckdb_query(
        folder,
        f"""SELECT list(credits ORDER BY term),
                   EXISTS (FROM graduation_table WHERE deg_pidm = pidm),
                   EXISTS (FROM enrollment_table
                           WHERE enr_pidm = pidm AND enr_term_code >= {CURRENT})
            FROM (SELECT tgpa_pidm AS pidm, tgpa_term_code AS term,
                         max(tgpa_cumulative_hrs_earned) AS credits
                  FROM gpa_term_table WHERE tgpa_level_code = 'UG' GROUP BY ALL)
            WHERE pidm IS NOT NULL AND credits IS NOT NULL AND term < {CURRENT} GROUP BY pidm""",
    )
    transitions = defaultdict(Counter)
    for credit_history, graduated, enrolled in histories:
        states = [
            min(max(math.floor(credits / 15), 0), 12) for credits in credit_history
        ]
        absorbing_state = "graduated" if graduated else None if enrolled else "left"
        for state, next_state in itertools.pairwise([*states, absorbing_state]):
            transitions[state][next_state] += next_state is not None

    probs = defaultdict(float, graduated=1.0)
    for _ in range(5000):
        for state, counts in transitions.items():
            weighted_sum = sum(
                count * probs[target] for target, count in counts.items()
            )
            probs[state] = weighted_sum / max(counts.total(), 1)
    expected = [
        (state, counts.total(), probs[state]) for state, counts in transitions.items()
    ]
    assert_rows(graduation_odds(spark, folder), expected)


def test_graduation_odds_are_zero_when_graduation_is_unreachable(spark, source):
    histories = {1: [20, 20], 2: [50], 3: [170, 200], 4: [170, 50]}
    folder = source(
        gpa_term_table=[
            snapshot(pidm, term, credits)
            for pidm, credit_history in histories.items()
            for term, credits in zip((202010, 202030), credit_history, strict=False)
        ],
        enrollment_table=[enrollment(1), enrollment(2), enrollment(4)],
        graduation_table=[student_term_row(3, None)],
    )
    expected = [(1, 1, 0.0), (3, 0, 0.0), (11, 2, 0.5), (12, 1, 1.0)]
    assert_rows(graduation_odds(spark, folder), expected)


def test_advisor_load_balancing_respects_rules_and_is_optimal(spark, folder):
    all_advisors = {
        advisor
        for (advisor,) in run_duckdb_query(folder, "SELECT advisor FROM advisor_rules")
    }
    matched_advisors = dict(
        run_duckdb_query(
            folder,
            f"""SELECT pidm, list(advisor ORDER BY rule_no) FILTER (advisor IS NOT NULL)
                FROM ({plain_sql.load_statement("rule_matches")})
                SEMI JOIN ({plain_sql.load_statement("active_cohort")}) USING (pidm) GROUP BY pidm""",
        )
    )
    rows = advisor_load_balancing(spark, folder).collect()
    assert sorted(row.pidm for row in rows) == sorted(matched_advisors)

    loads = Counter(row.career_advisor for row in rows)
    reachable = defaultdict(set)
    for pidm, routed, assigned, action in rows:
        assert assigned in (matched_advisors[pidm] or all_advisors)
        assert routed == (matched_advisors[pidm] or ["Unassigned"])[0]
        action_if_matched = "kept" if routed == assigned else "moved"
        assert action == (action_if_matched if matched_advisors[pidm] else "placed")
        reachable[assigned].update(matched_advisors[pidm] or all_advisors)
    for intermediate, advisor in itertools.product(all_advisors, all_advisors):
        if intermediate in reachable[advisor]:
            reachable[advisor] |= reachable[intermediate]
    assert all(loads[a] <= loads[b] + 1 for a in all_advisors for b in reachable[a])


def test_derived_pathways_years_mostly_match_supplied_years(spark, large):
    supplied_df = (
        Records(spark, large)
        .pathways_years()
        .withColumnRenamed("year_code", "supplied")
    )
    joined_df = pathways_year_derivation(spark, large).join(
        supplied_df, ["pidm", "term_code"]
    )
    assert joined_df.where("year_code = supplied").count() > 0.9 * joined_df.count()


def test_build_roster_accepts_derived_pathways_years(spark, source):
    folder = source(
        student_table=[student(1)],
        enrollment_table=[enrollment(1, 201960), enrollment(1, partnership="Pathways")],
        hp3_table=[student_term_row(1, CURRENT)],
    )
    records = Records(spark, folder).replace(
        pathways_years=pathways_year_derivation(spark, folder)
    )
    assert rows_of(build_roster(records), "school_year") == [("Junior",)]
