"""Tests that each query with a reference SQL statement returns exactly the same result."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from termwise import plain_sql
from termwise.catalog import all_queries
from termwise.sources.workspace import materialize
from tests.comparing import assert_matches_sql, explain_plan

QUERIES_WITH_SQL = [name for name in all_queries() if plain_sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if name not in QUERIES_WITH_SQL]
# Queries with reference SQL that write or count intermediate results, so may fail on empty input.
STAGED_QUERIES = [
    "roster_export",
    "roster_release",
    "student_term_facts",
    "advisor_worklist_export",
    "source_table_load",
    "year_graduates",
    "course_pairs",
    "stream_registration_ingest",
    "stream_registration_sessions",
    "stream_enrollment_headcount",
]

# Matches joins without a join key, row-at-a-time Python UDFs and unpartitioned ordered windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\(\S+ (ASC|DESC)"


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT row_number() OVER (ORDER BY id) FROM range(9)",
        "SELECT * FROM range(9) AS a JOIN range(9) AS b ON a.id < b.id",
    ],
)
def test_detects_unscalable_plans(spark, sql):
    assert re.search(UNSCALABLE_PLAN_PATTERN, explain_plan(spark.sql(sql)))


def check_query(spark, name, folder):
    result_df = all_queries()[name](spark, folder)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, explain_plan(result_df))
    assert_matches_sql(result_df, name, folder)


@pytest.fixture(scope="module")
def written_plans_checked():
    """Patch Parquet and CSV writes so intermediate DataFrames get the same plan check as results."""

    def add_plan_check(write_method):
        def check_and_write(writer, *args, **kwargs):
            assert not re.search(UNSCALABLE_PLAN_PATTERN, explain_plan(writer._df))
            write_method(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for fmt in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter, fmt, add_plan_check(getattr(DataFrameWriter, fmt))
            )
        yield


def test_detects_unscalable_plans_on_write(spark, written_plans_checked):
    with pytest.raises(AssertionError):
        materialize(
            spark.sql("SELECT row_number() OVER (ORDER BY id) AS n FROM range(9)"),
            "test",
        )


@pytest.fixture(scope="module")
def checks(request, spark, written_plans_checked):
    """Run the selected checks concurrently, since a small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            check_query, spark, name, request.getfixturevalue(dataset)
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.filterwarnings("ignore::termwise.errors.UntrainedWarning")
@pytest.mark.parametrize("name", STAGED_QUERIES + QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert all_queries()[name](spark, empty).collect() == []
