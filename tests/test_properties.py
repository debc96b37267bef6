"""Tests for invariants and column expression edge cases."""

import itertools
import random
from decimal import ROUND_DOWN, Decimal

import pytest
from pyspark.sql.functions import col, equal_null

from termwise import WINTER_2021
from termwise.catalog import all_queries
from termwise.functions.choices import lookup
from termwise.functions.standing import credit_band_label, reported_gpa
from termwise.functions.terms import season_and_year
from termwise.functions.text import comparable, short_zip
from termwise.operators.relational import literal_frame
from termwise.plans.graduation import projected_term
from tests.building import add_file, calendar, standing, student
from tests.comparing import assert_matches_sql, assert_rows, settings_of
from tests.messy import generate_messy_tables


def assert_maps(spark, column_fn, data_type, expected):
    df = literal_frame(spark, [(value,) for value in expected], f"value {data_type}")
    assert_rows(df.select("value", column_fn(col("value"))), expected.items())


def test_gpa_is_truncated_toward_zero(spark):
    rng = random.Random(0)
    gpas = [
        Decimal(rng.randrange(-4 * 10**9, 4 * 10**9)).scaleb(-9) for _ in range(500)
    ]
    truncated = {
        gpa: gpa.quantize(Decimal("0.01"), ROUND_DOWN)
        for gpa in [*gpas, Decimal("2.3")]
    }
    assert_maps(spark, reported_gpa, "decimal(12,9)", truncated | {None: None})


def test_term_labels_are_derived_from_term_code_digits(spark):
    labels = {202110: "Winter 2021", 199990: "Fall 1999", 2021307: "Spring 2021"}
    null_labels = dict.fromkeys([202095, 20211, -202110, None])
    assert_maps(spark, season_and_year, "bigint", labels | null_labels)


def test_zip_codes_are_truncated_by_code_point(spark):
    expected = {
        "00501-1234": "00501",
        "9": "9",
        "\U0001d49c23456": "\U0001d49c2345",
        None: None,
    }
    assert_maps(spark, short_zip, "string", expected)


def test_normalization_only_lowercases_ascii_and_trims_spaces(spark):
    expected = {" Ann  LEE ": "ann  lee", "ZOË": "zoË", "İI": "İi", "\tA ": "\ta "}
    assert_maps(spark, comparable, "string", expected)


def test_lookup_handles_special_characters_in_literals(spark):
    # Synthetic values that would fail to parse or be altered if interpolated into SQL unescaped.
    texts = [
        "",
        "O'Hare",
        'say "hi"',
        "back\\slash\\",
        "${system:user.name}",
        "\0\n",
        "\U0001f393",
    ]
    reversed_texts = {text: text[::-1] for text in texts}
    assert_maps(
        spark, lambda key: lookup(key, reversed_texts), "string", reversed_texts
    )


def test_corrected_credit_bands_only_fill_gaps(spark):
    credits = (col("id") / 1000).cast("decimal(9,3)")
    bands = [
        credit_band_label(credits, config)
        for config in (WINTER_2021, WINTER_2021.corrected())
    ]
    diff_df = spark.range(200_000).where(~equal_null(*bands)).groupBy(*bands).count()
    assert_rows(
        diff_df, [(None, "< 45", 99), (None, "45 - 89.9", 99), (None, "90 - 134.9", 99)]
    )


def test_extra_credits_and_summer_terms_never_delay_projected_term(spark, source):
    credit_totals = [Decimal(tenths) / 10 for tenths in range(150, 1800)]
    source_dir = source(
        student_table=[student(pidm) for pidm in range(len(credit_totals))],
        gpa_table=[
            standing(pidm, credits) for pidm, credits in enumerate(credit_totals)
        ],
    )
    term_codes = {term["term_desc"]: term["term_code"] for term in calendar()}
    rows = projected_term(spark, source_dir).orderBy("credits").collect()
    assert len(rows) == len(credit_totals)
    assert all(term_codes[row.any_term] <= term_codes[row.regular_term] for row in rows)
    for prev_row, next_row in itertools.pairwise(rows):
        assert term_codes[next_row.any_term] <= term_codes[prev_row.any_term]
        assert term_codes[next_row.regular_term] <= term_codes[prev_row.regular_term]


@pytest.mark.parametrize("name", ["student_roster", "year_graduates"])
def test_results_are_independent_of_row_order_file_layout_and_partitioning(
    spark, messy, source, name
):
    source_dir = source(termcodes=[], advisor_rules=[])
    for table, rows in generate_messy_tables(seed=1).items():
        for file_index in range(3):
            add_file(source_dir, table, rows[file_index::3][::-1])
    # Duplicate membership or registration rows must not change the result either.
    for table in ("hp3_table", "registration_table"):
        add_file(source_dir, table, generate_messy_tables(seed=1)[table])
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_of(spark, conf_overrides):
        assert_matches_sql(all_queries()[name](spark, source_dir), name, messy)
