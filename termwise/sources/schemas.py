"""Declared schemas of the source tables.

Source column names have a table-specific prefix. Each column also has a canonical name that is
consistent across tables, so DataFrames can be joined and unioned by name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import StructType

from termwise.errors import SourceError

CREDITS = "decimal(9,3)"
CREDIT_TOTAL = "decimal(19,3)"
GPA = "decimal(12,9)"
CODE_LIST = "array<string>"


class Field(NamedTuple):
    stored_name: str
    type: str
    name: str


_ENROLLMENT_FIELDS = (
    Field("enr_pidm", "bigint", "pidm"),
    Field("enr_term_code", "bigint", "term_code"),
    Field("enr_term_desc", "string", "term_desc"),
    Field("enr_category_code", "string", "category"),
    Field("enr_hours_bill", CREDITS, "hours"),
    Field("enr_nds_code", "string", "status"),
    Field("enr_level_code", "string", "level_code"),
    Field("enr_degree_code", "string", "degree"),
    Field("enr_program_code", "string", "program"),
    Field("enr_program_desc", "string", "prog_desc"),
    Field("enr_major_desc", "string", "major"),
    Field("enr_campus_code", "string", "campus"),
    Field("enr_advisor", "string", "coach"),
    Field("enr_partnership_type", "string", "partnership"),
    Field("enr_college_code", "string", "college"),
)

TABLES: dict[str, tuple[Field, ...]] = {
    "termcodes": (
        Field("term_code", "bigint", "term_code"),
        Field("term_desc", "string", "term_desc"),
        Field("term_acyr_code", "int", "academic_year"),
        Field("term_start_date", "date", "start_date"),
        Field("term_fa_proc_yr", "string", "term_fa_proc_yr"),
    ),
    "advisor_rules": (
        Field("rule_no", "bigint", "rule_no"),
        Field("advisor", "string", "advisor"),
        Field("level_in", CODE_LIST, "level_in"),
        Field("level_not_in", CODE_LIST, "level_not_in"),
        Field("partnership_in", CODE_LIST, "partnership_in"),
        Field("partnership_not_in", CODE_LIST, "partnership_not_in"),
        Field("campus_in", CODE_LIST, "campus_in"),
        Field("campus_not_in", CODE_LIST, "campus_not_in"),
        Field("program_in", CODE_LIST, "program_in"),
    ),
    "student_table": (
        Field("stu_pidm", "bigint", "pidm"),
        Field("stu_id", "string", "id"),
        Field("stu_first", "string", "first"),
        Field("stu_last", "string", "last"),
        Field("stu_email", "string", "email"),
        Field("stu_city", "string", "city"),
        Field("stu_zip", "string", "zip"),
        Field("stu_state", "string", "state"),
    ),
    "enrollment_table": _ENROLLMENT_FIELDS,
    "enrollment_changes": (
        Field("chg_id", "bigint", "chg_id"),
        Field("chg_op", "string", "chg_op"),
        Field("chg_ts", "timestamp_ntz", "chg_ts"),
        *_ENROLLMENT_FIELDS,
    ),
    "gpa_table": (
        Field("lgpa_pidm", "bigint", "pidm"),
        Field("lgpa_level_code", "string", "level_code"),
        Field("lgpa_overall_earned", CREDITS, "credits"),
        Field("lgpa_overall_gpa", GPA, "gpa"),
    ),
    "gpa_term_table": (
        Field("tgpa_pidm", "bigint", "pidm"),
        Field("tgpa_level_code", "string", "level_code"),
        Field("tgpa_term_code", "bigint", "term_code"),
        Field("tgpa_cumulative_hrs_earned", CREDITS, "credits"),
        Field("tgpa_term_gpa", GPA, "term_gpa"),
    ),
    "hp3_table": (
        Field("hp3_pidm", "bigint", "pidm"),
        Field("hp3_term_code", "bigint", "term_code"),
    ),
    "pathways_years": (
        Field("pidm", "bigint", "pidm"),
        Field("term_code", "bigint", "term_code"),
        Field("year_code", "string", "year_code"),
    ),
    "degree_apps": (
        Field("dap_pidm", "bigint", "pidm"),
        Field("dap_term_code", "bigint", "term_code"),
        Field("dap_term_desc", "string", "term_desc"),
    ),
    "graduation_table": (
        Field("deg_pidm", "bigint", "pidm"),
        Field("deg_term_code", "bigint", "term_code"),
        Field("deg_term_desc", "string", "term_desc"),
    ),
    "registration_table": (
        Field("reg_pidm", "bigint", "pidm"),
        Field("reg_term_code", "bigint", "term_code"),
        Field("reg_crse_subj_code", "string", "subject"),
        Field("reg_crse_numb", "string", "course_number"),
        Field("reg_crse_status_code", "string", "status"),
        Field("reg_credit_hrs", CREDITS, "hours"),
        Field("reg_activity_ts", "timestamp_ntz", "activity_ts"),
    ),
}

# Source types that can be read losslessly as the declared type. For example, partition discovery
# infers a term code partition column as int.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}


def ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string, using source column names."""
    return ", ".join(f"{field.stored_name} {field.type}" for field in TABLES[table])


def stored_names(table: str) -> dict[str, str]:
    """Map a table's canonical column names to its source column names."""
    return {field.name: field.stored_name for field in TABLES[table]}


def check_schema(table: str, actual_schema: StructType, file: str = "") -> None:
    """Raise a SourceError listing all missing or mistyped columns. Extra columns are allowed.

    When validating a single `file`, partition columns that appear in its path are skipped.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for column, expected_type, _ in TABLES[table]:
        if f"/{column}=" in file.lower():
            continue
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] not in (
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"column {column} is {actual_types[column]}, expected {expected_type}"
            )
    if errors:
        location = f"{table}, file {file}" if file else table
        raise SourceError(f"source table {location}: {'; '.join(errors)}")
