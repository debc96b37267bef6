"""Tests for source table reads, the term calendar and the report configuration."""

import tempfile
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termwise import WINTER_2021, Records, ReportConfig
from termwise.errors import SourceError, StoreError
from termwise.plans.enrollment import current_billed_hours
from termwise.sources.advisor_rules import MAX_RULES
from termwise.sources.calendar import Term, TermCalendar
from termwise.sources.workspace import materialize, get_checkpoint_dir
from termwise.streaming.enrollments import stream_latest_enrollment
from tests.building import (
    add_file,
    calendar,
    drop_column,
    enrollment,
    prepare_same_size_edit,
    student,
)
from tests.comparing import assert_rows, rows_of


def make_calendar(config=WINTER_2021, **overrides):
    terms = (
        Term(
            row["term_code"], row["term_desc"], row["academic_year"], row["start_date"]
        )
        for row in calendar()
    )
    return TermCalendar(terms, replace(config, **overrides))


def test_reporting_terms_include_prior_summer_and_exclude_spring_by_default():
    assert make_calendar().reporting.codes == [202060, 202090, 202110]
    assert make_calendar(WINTER_2021.corrected()).reporting.codes == [
        202060,
        202090,
        202110,
        202130,
    ]


@pytest.mark.parametrize(
    ("as_of", "current"),
    [(date(2021, 1, 1), 202090), (date(2021, 1, 2), 202110), (date(2015, 1, 1), None)],
)
def test_term_becomes_current_on_its_second_day(as_of, current):
    assert make_calendar(as_of=as_of).current == current


def test_upcoming_regular_terms_start_in_fall_during_summer():
    summer_calendar = make_calendar(as_of=date(2021, 7, 15))
    assert summer_calendar.ahead.codes[:2] == [202160, 202190]
    assert summer_calendar.regular_ahead.codes[:2] == [202190, 202210]


def test_as_of_date_defaults_to_today():
    before = date.today()
    assert before <= ReportConfig().as_of <= date.today()


@pytest.mark.parametrize(
    "changes",
    [dict(credits_per_term=0), dict(credit_bands=WINTER_2021.credit_bands[::-1])],
)
def test_invalid_config_is_rejected(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        ReportConfig(**changes)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="source table student_table is missing"):
        Records(spark, tmp_path).students()


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(pa.table({"hp3_pidm": ["7"]}), tmp_path / "hp3_table.parquet")
    expected_error = (
        "column hp3_pidm is string, expected bigint; column hp3_term_code is missing"
    )
    with pytest.raises(SourceError, match=expected_error):
        Records(spark, tmp_path).members()
    with pytest.raises(SourceError, match=expected_error):
        Records(spark, tmp_path).stream("hp3_table")


def test_overwritten_table_is_revalidated(spark, tmp_path):
    path = tmp_path / "hp3_table.parquet"
    pq.write_table(pa.table({"hp3_pidm": [1], "hp3_term_code": [202110]}), path)
    Records(spark, tmp_path).members()
    pq.write_table(pa.table({"hp3_pidm": [1]}), path)
    with pytest.raises(SourceError, match="hp3_term_code is missing"):
        Records(spark, tmp_path).members()


@pytest.mark.parametrize("faulty", range(3))
def test_schema_error_identifies_file_with_missing_column(spark, source, faulty):
    source_dir = source()
    files = sorted(
        add_file(source_dir, "enrollment_table", [enrollment(pidm)])
        for pidm in range(3)
    )
    assert Records(spark, source_dir).enrollments().count() == 3
    drop_column(files[faulty], "enr_term_code")
    expected_error = f"{files[faulty].name}: column enr_term_code is missing"
    for open_table in (Records.read, Records.stream):
        with pytest.raises(SourceError, match=expected_error):
            open_table(Records(spark, source_dir), "enrollment_table")


def test_schema_error_identifies_partition_file_with_type_mismatch(spark, tmp_path):
    for name, pidms in [
        ("hp3_term_code=202090/a", [1]),
        ("hp3_term_code=202110/b [1] 5%", ["2"]),
    ]:
        file = tmp_path / "hp3_table.parquet" / name
        file.parent.mkdir(parents=True)
        pq.write_table(pa.table({"hp3_pidm": pidms}), file)
    with pytest.raises(
        SourceError, match="/b.*: column hp3_pidm is string, expected bigint$"
    ):
        Records(spark, tmp_path).members()


def test_catalog_table_state_changes_when_file_is_modified(spark, source):
    source_dir = source()
    apply_edit = prepare_same_size_edit(
        add_file(source_dir, "student_table", [student(1)]), "Ada", "Eve"
    )
    spark.sql("CREATE DATABASE corrections")
    spark.catalog.createTable(
        "corrections.student_table", f"{source_dir}/student_table.parquet"
    )
    get_state = partial(Records(spark, "catalog:corrections").state, "student_table")
    initial_state = get_state()
    assert get_state() == initial_state
    apply_edit()
    assert get_state() != initial_state


def test_narrower_numeric_types_and_extra_columns_are_accepted(spark, tmp_path):
    columns = {
        "note": ["x"],
        "hp3_term_code": pa.array([202110], pa.int32()),
        "hp3_pidm": [1],
    }
    pq.write_table(pa.table(columns), tmp_path / "hp3_table.parquet")
    members_df = Records(spark, tmp_path).members()
    assert members_df.dtypes == [("pidm", "bigint"), ("term_code", "bigint")]
    assert_rows(members_df, [(1, 202110)])


def test_empty_strings_become_null_and_whitespace_is_preserved(spark, source):
    source_dir = source(student_table=[student(1, first="", last=" ")])
    assert rows_of(Records(spark, source_dir).students(), "first", "last") == [
        (None, " ")
    ]


def test_partition_pruning_reads_only_current_term(spark, source, tmp_path):
    source_dir = source(
        enrollment_table=[enrollment(1), enrollment(1, 202090, hours=3)]
    )
    records = Records(spark, source_dir)
    records.raw("termcodes").write.parquet(f"{tmp_path}/termcodes.parquet")
    writer = records.raw("enrollment_table").write.partitionBy("enr_term_code")
    writer.parquet(f"{tmp_path}/enrollment_table.parquet")
    # Put a corrupt file in another term's partition so the query fails unless it is pruned.
    corrupt_partition = tmp_path / "enrollment_table.parquet" / "enr_term_code=202130"
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.parquet").write_text("not parquet")
    assert_rows(current_billed_hours(spark, str(tmp_path)), [(12,)])


def test_reads_tables_from_catalog(spark, source):
    records = Records(spark, source(enrollment_table=[enrollment(1, hours=7)]))
    spark.sql("CREATE DATABASE registrar")
    for table in ("termcodes", "enrollment_table"):
        records.raw(table).write.format("orc").saveAsTable(f"registrar.{table}")
    assert_rows(current_billed_hours(spark, "catalog:registrar"), [(7,)])
    assert rows_of(stream_latest_enrollment(spark, "catalog:registrar"), "pidm") == [
        (1,)
    ]
    with pytest.raises(SourceError, match="the catalog has no registrar.student_table"):
        Records(spark, "catalog:registrar").students()


def test_dataframe_can_replace_source_table(spark, source):
    members_df = spark.sql("SELECT 5 AS hp3_pidm, 202110 AS hp3_term_code")
    assert_rows(
        Records(spark, source()).replace(hp3_table=members_df).members(), [(5, 202110)]
    )
    members_df.createOrReplaceGlobalTempView("hp3_table")
    assert_rows(Records(spark, "catalog:global_temp").members(), [(5, 202110)])


def test_advisor_rules_exceeding_limit_are_rejected(spark, source):
    rules = [dict(rule_no=number, advisor="A") for number in range(MAX_RULES + 1)]
    records = Records(spark, source(advisor_rules=rules))
    with pytest.raises(SourceError, match=f"more than {MAX_RULES} advisor rules"):
        records.advisor_rules.advisor()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize(("about_rows", "files"), [(None, 5), (10, 1), (10**6, 5)])
def test_materialize_merges_partitions_only_for_small_row_estimate(
    spark, about_rows, files
):
    assert (
        len(materialize(spark.range(0, 10, 1, 5), "numbers", about_rows).inputFiles())
        == files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "k8s://https://example"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("master", ["local[2]", "local-cluster[2,1,512]"])
def test_local_master_falls_back_to_temp_checkpoint_dir(master, tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        Path(get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))).parent
        == tmp_path
    )
