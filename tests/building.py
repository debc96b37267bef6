"""Builders for small test source directories. All people, addresses and records are synthetic."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termwise.sources.schemas import TABLES

CURRENT = 202110
SEASON_STARTS = {
    10: ("Winter", 1),
    30: ("Spring", 4),
    60: ("Summer", 7),
    90: ("Fall", 10),
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,3)": pa.decimal128(9, 3),
    "decimal(12,9)": pa.decimal128(12, 9),
    "array<string>": pa.list_(pa.string()),
}

RULES = [
    dict(
        rule_no=1,
        advisor="Graduate/Alumni Advisor",
        level_in=["GR"],
        campus_not_in=["TA"],
    ),
    dict(rule_no=2, advisor="Business", program_in=["BS MGT", "BS MIS"]),
    dict(
        rule_no=3,
        advisor="Online",
        partnership_in=["Helix online", "University Online"],
    ),
    dict(rule_no=4, advisor="Suburbs", campus_in=["WH"], level_not_in=["GR"]),
    dict(rule_no=5, advisor="Social", program_in=["BA CJ"], campus_not_in=["WH", "TA"]),
]


class Stopped(Exception):
    """Simulates a job being killed."""


def term_description(term):
    is_valid = term is not None and term % 100 in SEASON_STARTS
    return f"{SEASON_STARTS[term % 100][0]} {term // 100}" if is_valid else None


def calendar(first=201510, last=202430):
    """Build calendar rows with four terms a year, each starting on the first day of its quarter."""
    return [
        dict(
            term_code=code,
            term_desc=term_description(code),
            academic_year=code // 100 + (code % 100 == 90),
            start_date=date(code // 100, SEASON_STARTS[code % 100][1], 1),
            term_fa_proc_yr=str(code // 100),
        )
        for code in range(first, last + 1)
        if code % 100 in SEASON_STARTS
    ]


def student(pidm, **overrides):
    defaults = dict(
        id=f"N{pidm}", first="Ada", last=f"Test{pidm}", email=f"s{pidm}@campus.example"
    )
    return (
        dict(pidm=pidm, city="Springfield", zip="01234-5678", state="IL", **defaults)
        | overrides
    )


def enrollment(pidm, term=CURRENT, **overrides):
    defaults = dict(
        category="Continuing",
        hours=12,
        status="DS",
        level_code="UG",
        degree="BA",
        program="BA OTHER",
        prog_desc="Other Studies",
        major="Other",
        campus="CH",
        coach="Coach 1",
        partnership="Day Time",
        college="AS",
    )
    return student_term_row(pidm, term) | defaults | overrides


def standing(pidm, credits=100, gpa="3.149", level_code="UG"):
    return dict(pidm=pidm, credits=credits, gpa=gpa, level_code=level_code)


def snapshot(pidm, term, credits, level_code="UG", term_gpa=3):
    return student_term_row(pidm, term) | dict(
        credits=credits, level_code=level_code, term_gpa=term_gpa
    )


def student_term_row(pidm, term, **overrides):
    """Build a base row for any table with student and term columns."""
    return dict(pidm=pidm, term_code=term, term_desc=term_description(term)) | overrides


def registration(
    pidm,
    course="CAR 218",
    term=CURRENT,
    status="RE",
    at="2021-01-05 09:00",
    **overrides,
):
    subject, number = course.split(" ")
    defaults = dict(subject=subject, course_number=number, status=status, hours=5)
    return (
        student_term_row(
            pidm, term, activity_ts=at and datetime.fromisoformat(at), **defaults
        )
        | overrides
    )


def change(change_id, operation, pidm, term=CURRENT, **overrides):
    row = (
        dict(pidm=pidm, term_code=term)
        if operation == "D"
        else enrollment(pidm, term, **overrides)
    )
    return row | dict(chg_id=change_id, chg_op=operation, chg_ts=datetime(2021, 2, 20))


def add_file(source_dir, table, rows):
    """Append a Parquet file to a table. Rows are keyed by column alias; omitted columns are null."""
    columns = {}
    for source_name, data_type, alias in TABLES[table]:
        values = [row.get(alias) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[source_name] = pa.array(values, ARROW_TYPES[data_type])
    path = Path(source_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), path / "_arriving")
    return (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


def prepare_same_size_edit(file, old, new):
    """Rewrite a file uncompressed and return a function that replaces a string value in place."""
    pq.write_table(pq.read_table(file), file, compression="none")
    return lambda: file.write_bytes(
        file.read_bytes().replace(old.encode(), new.encode())
    )


def drop_column(file, column):
    pq.write_table(pq.read_table(file).drop_columns(column), file)


def write_source(source_dir, **tables):
    """Write all source tables. Omitted tables are empty, except for the default calendar and rules."""
    tables = dict(termcodes=calendar(), advisor_rules=RULES) | tables
    for table in TABLES:
        add_file(source_dir, table, tables.pop(table, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(source_dir)
