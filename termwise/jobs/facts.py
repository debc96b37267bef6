"""Job that builds the student-term fact table for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, last, when

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import zero_if_null
from termwise.functions.text import yes_no
from termwise.operators.history import STUDENT_TERM, drop_null_keys, term_window
from termwise.operators.relational import repartition_by_row_count, union_by_name
from termwise.sources.records import Records
from termwise.sources.store import StoredTable
from termwise.sources.workspace import new_scratch_dir

SOURCE_TABLES = (
    "enrollment_table",
    "registration_table",
    "gpa_term_table",
    "hp3_table",
    "degree_apps",
    "graduation_table",
)


def student_term_facts(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    output: str | None = None,
) -> DataFrame:
    """Write each student's enrollment, courses, credits, membership, application and award by term.

    The table has one row per student and calendar term found in any source table. If a term has
    multiple enrollments, the one with the most hours is used, with ties broken by program and campus
    (ascending, nulls last). `credits` is forward-filled from the latest undergraduate snapshot.
    Each run fully replaces the table.
    """
    table = StoredTable(spark, output or new_scratch_dir(spark, "student-terms"))
    table.publish(_build_term_facts(Records(spark, source, config)))
    return table.read()


def _build_term_facts(records: Records) -> DataFrame:
    terms = records.calendar.all.codes
    enrollment_sort_key = """struct(hours is null, -hours, program is null, program, campus is null, campus,
                           hours) as enrollment"""
    term_end_credits = when(
        col("level_code") == codes.UNDERGRADUATE, zero_if_null("credits")
    )
    flag_sources = {
        "pathways_member": records.members(term_code=terms),
        "applied": records.applications(term_code=terms),
        "graduated": records.awards(term_code=terms),
    }
    facts_df = union_by_name(
        records.enrollments(term_code=terms).selectExpr(
            *STUDENT_TERM, enrollment_sort_key
        ),
        records.snapshots(term_code=terms).select(
            *STUDENT_TERM, term_end_credits.alias("closing")
        ),
        _select_registered_courses(records),
        *(
            df.selectExpr(*STUDENT_TERM, f"true as {flag}")
            for flag, df in flag_sources.items()
        ),
    )
    config = records.config
    subject = col("subject")
    course_number = col("course_number")
    is_career_course = (subject == config.career_subject) & (
        course_number == config.career_course_number
    )
    source_row_count = records.row_count(*SOURCE_TABLES)
    student_term_df = (
        repartition_by_row_count(
            drop_null_keys(facts_df), STUDENT_TERM, source_row_count
        )
        .distinct()
        .groupBy(*STUDENT_TERM)
        .agg(
            F.min("enrollment").alias("enrollment"),
            F.max("closing").alias("closing"),
            count(subject).alias("courses"),
            F.max(is_career_course).alias("in_career_course"),
            *((count(flag) > 0).alias(flag) for flag in flag_sources),
        )
    )
    return repartition_by_row_count(student_term_df, ["pidm"], source_row_count).select(
        *STUDENT_TERM,
        isnotnull("enrollment").alias("enrolled"),
        "enrollment.program",
        "enrollment.campus",
        col("enrollment.hours").alias("billed_hours"),
        "courses",
        yes_no(col("in_career_course")).alias("car_218"),
        last("closing", ignorenulls=True).over(term_window()).alias("credits"),
        *flag_sources,
    )


def _select_registered_courses(records: Records) -> DataFrame:
    """Select each registration's student, term and course.

    The course columns are null unless the registration is active and both are populated.
    """
    subject = col("subject")
    course_number = col("course_number")
    is_active = (
        (col("status") == codes.REGISTERED)
        & subject.isNotNull()
        & course_number.isNotNull()
    )
    return records.registrations(term_code=records.calendar.all.codes).select(
        *STUDENT_TERM,
        when(is_active, subject).alias("subject"),
        when(is_active, course_number).alias("course_number"),
    )
