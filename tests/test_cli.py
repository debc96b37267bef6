"""Tests for the command-line interface."""

import pytest

from termwise.catalog import all_queries
from termwise.cli import main
from termwise.errors import UntrainedWarning
from termwise.sources.store import StoredTable
from tests.building import student_term_row, enrollment, student
from tests.comparing import rows_of

TABLES = dict(
    student_table=[student(1)],
    enrollment_table=[enrollment(1), enrollment(1, 202090, hours=3)],
    degree_apps=[student_term_row(1, 202130)] * 2,
)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_run_writes_result_for_as_of_date(spark, source, output):
    args = ["--input", source(**TABLES), "--output", output, "--as-of", "2020-11-01"]
    assert main(["run", "current_billed_hours", *args]) == 0
    assert rows_of(StoredTable(spark, output).read()) == [(3,)]


def test_snapshot_option_accepts_date_and_year(spark, source, output, capsys):
    args = [
        "--input",
        source(**TABLES),
        "--output",
        output,
        "--snapshot",
        "2022-01-05:2022",
    ]
    assert main(["run", "roster_snapshot_backfill", *args]) == 0
    assert "2022-01-05" in capsys.readouterr().out


def test_export_prints_published_view_and_path(spark, source, output, capsys):
    args = ["--input", source(**TABLES), "--output", output, "--view", "printed"]
    assert main(["run", "roster_export", *args, "--show", "0"]) == 0
    published_path = StoredTable(spark, output).published().path
    assert (
        capsys.readouterr().out
        == f"live view: printed\nlive folder: {published_path}\n"
    )


def test_scored_term_option_selects_term(spark, source, capsys):
    input_dir = source(
        enrollment_table=[enrollment(777, 201990), enrollment(888, 202090)]
    )
    with pytest.warns(UntrainedWarning):
        main(
            [
                "run",
                "stop_out_risk_model",
                "--input",
                input_dir,
                "--scored-term",
                "201990",
            ]
        )
    stdout = capsys.readouterr().out
    assert "777" in stdout and "888" not in stdout


def test_failures_are_reported_without_a_traceback(
    spark, source, output, tmp_path, capsys
):
    args = ["--input", source(**TABLES), "--output", output, "--as-of", "2021-02-15"]
    assert main(["run", "roster_export", *args, "--strict"]) == 1
    assert "ambiguous lookups" in capsys.readouterr().err
    assert main(["run", "term_label", "--input", str(tmp_path)]) == 1
    assert "enrollment_table is missing" in capsys.readouterr().err


@pytest.mark.parametrize("arguments", [["no_such_query"], ["term_label", "--strict"]])
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--input", "anywhere"])
