"""Tests for model output rows, accuracy on held-out data and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from termwise import WINTER_2021, Records, ReportConfig, plain_sql
from termwise.codes import PATHWAYS_YEARS
from termwise.errors import UntrainedWarning
from termwise.models.outlook import STANDING_DATES, current_student_outlook
from termwise.models.pathways_year import pathways_year_model
from termwise.models.recommendations import course_recommendations
from termwise.models.segments import FEATURE_COLUMNS, student_segments
from termwise.models.stop_out import stop_out_risk_model
from termwise.models.time_to_degree import terms_to_degree_model
from termwise.operators.enrollment import bachelor_enrollments
from termwise.sources.store import VersionedFolder
from tests.building import (
    CURRENT,
    student_term_row,
    enrollment,
    registration,
    snapshot,
    standing,
)
from tests.comparing import assert_rows, connect_duckdb, rows_of
from tests.messy import generate_messy_tables


@pytest.fixture(params=["sample", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    concordant_pairs = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return concordant_pairs / (num_positives * (~labels).sum())


def test_stop_out_risk_is_calibrated_and_beats_gpa_baseline(spark, folder, output):
    gpa_pdf = (
        connect_duckdb(folder).sql(plain_sql.load_statement("stop_out_outcomes")).df()
    )
    scored_pdf = (
        stop_out_risk_model(spark, folder, output=output).toPandas().merge(gpa_pdf)
    )
    assert scored_pdf.risk.between(0, 1).all()
    assert abs(scored_pdf.risk.mean() - scored_pdf.stopped_out.mean()) <= 0.04
    baseline_auc = area_under_roc(scored_pdf.stopped_out, -scored_pdf.term_gpa)
    assert (
        area_under_roc(scored_pdf.stopped_out, scored_pdf.risk) >= baseline_auc + 0.02
    )
    assert VersionedFolder(spark, output).exists()


def test_saved_model_scores_new_data(spark, sample, source, output):
    terms_to_degree_model(spark, sample, output=output)
    source_dir = source(
        enrollment_table=[
            enrollment(1, 202090, hours=15),
            enrollment(2, 202090, hours=5),
        ],
        gpa_term_table=[snapshot(1, 202090, 120), snapshot(2, 202090, 120)],
        graduation_table=[student_term_row(1, CURRENT), student_term_row(2, CURRENT)],
    )
    scored_df = terms_to_degree_model(spark, source_dir, output=output, score_only=True)
    predictions = dict(rows_of(scored_df, "pidm", "predicted_terms"))
    assert predictions[2] > predictions[1] + 2
    assert len(VersionedFolder(spark, output).versions()) == 1


def test_empty_training_set_warns_and_keeps_fitted_model(spark, sample, source, output):
    no_history_dir = source(enrollment_table=[enrollment(1, 202090)])
    with pytest.warns(UntrainedWarning, match="will predict 0.5"):
        assert (
            stop_out_risk_model(spark, no_history_dir, output=output).first().risk
            == 0.5
        )
    stop_out_risk_model(spark, sample, output=output)
    with pytest.warns(UntrainedWarning, match="the earlier model stays"):
        assert (
            stop_out_risk_model(spark, no_history_dir, output=output).first().risk < 0.5
        )


def test_outlook_backtest_meets_accuracy_thresholds(spark, large):
    outlook_pdf = (
        current_student_outlook(spark, large).toPandas().astype({"credits": float})
    )
    outcomes_pdf = (
        connect_duckdb(large).sql(plain_sql.load_statement("winter_2018_outcomes")).df()
    )
    assert tuple(sorted(set(outlook_pdf.as_of))) == STANDING_DATES
    for _, group in outlook_pdf.groupby("as_of"):
        assert (
            group.pidm.is_unique
            and group.risk.between(0, 1).all()
            and (group.terms_left >= 1).all()
        )
        assert abs(group.risk.mean() - outcomes_pdf.stopped_out.mean()) <= 0.04
        assert group.terms_left.corr(group.credits) < 0

    backtest_pdf = outlook_pdf[outlook_pdf.as_of == STANDING_DATES[0]]
    scored_pdf = backtest_pdf.merge(outcomes_pdf, on=["pidm", "credits"])
    assert len(scored_pdf) == len(backtest_pdf) == len(outcomes_pdf)
    assert area_under_roc(scored_pdf.stopped_out, scored_pdf.risk) >= 0.61
    baseline_terms = np.ceil((180 - scored_pdf.credits) / 15).clip(lower=1)
    baseline_mae = (baseline_terms - scored_pdf.actual_terms).abs().mean()
    assert (
        scored_pdf.terms_left - scored_pdf.actual_terms
    ).abs().mean() <= 0.7 * baseline_mae


def test_outlook_does_not_leak_future_data(spark, sample, tmp_path, output):
    as_of_filters = {
        "termcodes": "true",
        "enrollment_table": "enr_term_code <= 201810",
        "gpa_term_table": "tgpa_term_code < 201810",
        "graduation_table": "deg_term_code < 201810",
    }
    for table, predicate in as_of_filters.items():
        df = Records(spark, sample).raw(table)
        df.where(predicate).write.parquet(f"{tmp_path}/{table}.parquet")
    config = ReportConfig(as_of=STANDING_DATES[0])
    expected = current_student_outlook(spark, str(tmp_path), config).collect()
    assert_rows(current_student_outlook(spark, sample, config, output), expected)
    assert_rows(
        current_student_outlook(spark, sample, config, output, score_only=True),
        expected,
    )
    for model_name in ("stop-out", "terms-to-degree"):
        assert (
            len(VersionedFolder(spark, f"{output}/2018-02-15/{model_name}").versions())
            == 1
        )


def test_outlook_scores_every_student_in_messy_data(spark, messy):
    rows = current_student_outlook(spark, messy, WINTER_2021).collect()
    enrolled_df = bachelor_enrollments(Records(spark, messy), term_code=CURRENT).select(
        "pidm"
    )
    assert_rows(enrolled_df.dropna().distinct(), [(row.pidm,) for row in rows])
    assert all(0 <= row.risk <= 1 <= row.terms_left for row in rows)


def test_terms_to_degree_beats_rule_based_baseline(spark, folder):
    scored_pdf = terms_to_degree_model(spark, folder).toPandas()
    baseline_mae = (scored_pdf.rule_terms - scored_pdf.actual_terms).abs().mean()
    assert (
        scored_pdf.predicted_terms - scored_pdf.actual_terms
    ).abs().mean() <= 0.7 * baseline_mae


def test_pathways_year_beats_majority_class_baseline(spark, folder):
    scored_pdf = pathways_year_model(spark, folder).toPandas()
    assert scored_pdf.predicted_year.isin(PATHWAYS_YEARS).all()
    labeled_pdf = scored_pdf.dropna()
    baseline_error_rate = 1 - labeled_pdf.known_year.value_counts(normalize=True).max()
    assert (
        labeled_pdf.predicted_year != labeled_pdf.known_year
    ).mean() <= baseline_error_rate / 2


def test_segments_are_compact_and_ordered_by_credits(spark, folder):
    students_pdf = student_segments(spark, folder).toPandas()
    features = students_pdf[list(FEATURE_COLUMNS)].astype(float)
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(students_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert centroids.credits.iloc[0] < centroids.credits.iloc[-1]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) + 1 == students_pdf.segment).mean() >= 0.95
    within_cluster_sq_distances = sq_distances[
        np.arange(len(students_pdf)), students_pdf.segment - 1
    ]
    assert (
        within_cluster_sq_distances.sum()
        <= 0.47 * (scaled_features**2).to_numpy().sum()
    )


def validate_and_count_hits(spark, source_dir):
    """Validate the recommendations and return hit counts for the model and popularity baseline."""
    connection = connect_duckdb(source_dir)
    past_courses = defaultdict(set)
    current_courses = defaultdict(set)
    for pidm, term, course in connection.sql(f"""
        SELECT pidm, term_code, subject || ' ' || course_number AS course
        FROM ({plain_sql.load_statement("registrations")})
        WHERE status = 'RE' AND pidm IS NOT NULL AND term_code <= {CURRENT} AND course IS NOT NULL
    """).fetchall():
        (current_courses if term == CURRENT else past_courses)[pidm].add(course)
    enrolled = connection.sql(f"FROM enrollment_table WHERE enr_term_code = {CURRENT}")
    expected_pidms = {
        pidm for (pidm,) in enrolled.select("enr_pidm").fetchall()
    } & past_courses.keys()
    popularity = Counter(
        course for courses in past_courses.values() for course in courses
    )
    ranked_courses = sorted(
        popularity, key=lambda course: (-popularity[course], course)
    )

    recommendations = defaultdict(dict)
    for pidm, rank, course in course_recommendations(spark, source_dir).collect():
        recommendations[pidm][course] = rank
    assert recommendations.keys() == expected_pidms
    model_hits = baseline_hits = 0
    for pidm, courses in recommendations.items():
        eligible = [
            course for course in ranked_courses if course not in past_courses[pidm]
        ]
        assert sorted(courses.values()) == [1, 2, 3, 4, 5][: len(eligible)]
        assert courses.keys() <= set(eligible)
        model_hits += not current_courses[pidm].isdisjoint(courses)
        baseline_hits += not current_courses[pidm].isdisjoint(eligible[:5])
    return model_hits, baseline_hits


def test_recommendations_exclude_past_courses_and_beat_popularity_baseline(
    spark, folder
):
    model_hits, baseline_hits = validate_and_count_hits(spark, folder)
    assert model_hits >= 1.5 * baseline_hits


def test_recommendations_exclude_past_courses_in_messy_data(spark, messy):
    validate_and_count_hits(spark, messy)


def test_recommendations_fall_back_to_popularity_and_allow_short_lists(spark, source):
    history = [
        *(registration(pidm, "ART 101", 202030) for pidm in (1, 2, 5)),
        *(registration(pidm, "ENG 101", 202030) for pidm in (3, 4, 5)),
        registration(1, "ART 205", 202090),
        registration(5, "ART 205", 202030),
        registration(1, "MAT 300", CURRENT),
        registration(1, "SCI 100", 202090, status="DD"),
        registration(None, "HIS 100", 202090),
    ]
    enrollments = [enrollment(pidm) for pidm in (2, 2, 5, 6)]
    source_dir = source(registration_table=history, enrollment_table=enrollments)
    assert_rows(
        course_recommendations(spark, source_dir),
        [(2, 1, "ART 205"), (2, 2, "ENG 101")],
    )


def test_stop_out_risk_does_not_leak_future_data(spark, source):
    tables = generate_messy_tables(seed=1)
    historical_tables = {
        table: [row for row in tables[table] if (row["term_code"] or 0) <= cutoff_term]
        for table, cutoff_term in dict(
            enrollment_table=202090, gpa_term_table=202090, graduation_table=202060
        ).items()
    }
    with_future, without_future = (
        dict(rows_of(stop_out_risk_model(spark, source(**dataset)), "pidm", "risk"))
        for dataset in (tables, tables | historical_tables)
    )
    assert with_future == pytest.approx(without_future)


def test_pathways_year_does_not_leak_held_out_labels(spark, source):
    tables = generate_messy_tables(seed=1)
    training_labels = [
        row for row in tables["pathways_years"] if row["term_code"] < 202090
    ]
    with_holdout, without_holdout = (
        rows_of(pathways_year_model(spark, source(**dataset)).drop("known_year"))
        for dataset in (tables, tables | dict(pathways_years=training_labels))
    )
    assert with_holdout == without_holdout


@pytest.mark.filterwarnings("ignore::termwise.errors.UntrainedWarning")
def test_models_fall_back_to_baselines_without_training_data(spark, source):
    source_dir = source(
        enrollment_table=[enrollment(1, 202090), enrollment(1)],
        gpa_table=[standing(1)],
        gpa_term_table=[snapshot(1, 202090, 140)],
        graduation_table=[student_term_row(1, CURRENT)],
        hp3_table=[student_term_row(1, CURRENT)],
    )
    assert_rows(stop_out_risk_model(spark, source_dir), [(1, False, 0.5)])
    assert_rows(terms_to_degree_model(spark, source_dir), [(1, 202090, 1, 3, 3.0)])
    assert_rows(pathways_year_model(spark, source_dir), [(1, CURRENT, None, "Y1")])
    assert rows_of(student_segments(spark, source_dir), "pidm", "segment") == [(1, 1)]


def test_models_train_on_single_example(spark, source):
    source_dir = source(
        enrollment_table=[enrollment(1, 202090), enrollment(2, 201910)],
        gpa_term_table=[snapshot(1, 202090, 140), snapshot(2, 201910, 170)],
        graduation_table=[student_term_row(1, CURRENT), student_term_row(2, 201960)],
        hp3_table=[student_term_row(1, CURRENT), student_term_row(2, 201910)],
        pathways_years=[student_term_row(2, 201910, year_code="Y4")],
    )
    assert stop_out_risk_model(spark, source_dir).first().risk > 0.5
    assert terms_to_degree_model(
        spark, source_dir
    ).first().predicted_terms == pytest.approx(2)
    assert pathways_year_model(spark, source_dir).first().predicted_year == "Y4"
