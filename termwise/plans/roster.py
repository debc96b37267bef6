"""The student roster and the reports that summarize or compare rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnull,
    left,
    length,
    struct,
    try_divide,
    when,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.operators.changes import (
    apply_changes,
    changed_students,
    get_latest_changes,
    filter_to_students,
)
from termwise.operators.comparison import changed_keys, diff_column_values
from termwise.operators.conflicts import find_lookup_conflicts, require_no_conflicts
from termwise.operators.enrollment import cohort_terms, is_cohort_term
from termwise.operators.history import STUDENT_TERM, drop_null_keys
from termwise.operators.relational import union_by_name
from termwise.operators.roster import academic_rows, build_roster, roster_labels
from termwise.operators.students import contacts
from termwise.sources.records import Records
from termwise.sources.workspace import materialize

# Roster label columns that depend on the configured rules.
RULE_LABELS = (
    "partnership",
    "credit_band",
    "graduation",
    "school_year",
    "transfer_ms",
    "career_advisor",
)
# Maps each forecast count column to its graduation label suffix, strongest evidence first.
COMPLETION_KINDS = {
    "graduates": codes.GRADUATE_SUFFIX,
    "applicants": codes.APPLICANT_SUFFIX,
    "estimated": codes.ESTIMATED_SUFFIX,
}


def student_roster(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each recently enrolled student's program, standing, graduation, advisor and contacts.

    `config` provides the year, the cohort's lower bound and the as-of date, which is today if the
    config was created without one. Advisor rules are read from the source's `advisor_rules` table.
    """
    return build_roster(Records(spark, source, config))


def roster_exclusions(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return people in the student or enrollment table who are not on the roster, with a reason."""
    records = Records(spark, source, config)
    people = union_by_name(
        records.students().selectExpr("pidm", "true as known"),
        drop_null_keys(records.enrollments()).select(*STUDENT_TERM),
    )
    reasons = [
        (isnull("known"), "unknown_student"),
        (isnull("term_code"), "never_enrolled"),
        (~is_cohort_term(records), "not_recently_enrolled"),
    ]
    return (
        people.groupBy("pidm")
        .agg(bool_or("known").alias("known"), F.max("term_code").alias("term_code"))
        .select(
            "pidm",
            col("term_code").alias("last_term"),
            case_when(reasons).alias("reason"),
        )
        .dropna(subset="reason")
    )


def roster_lookup_conflicts(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    strict: bool = False,
) -> DataFrame:
    """Return students whose duplicate records make their graduation or milestone ambiguous.

    If `strict` is set, raise `RosterConflictError` on any conflict instead.
    """
    records = Records(spark, source, config)
    if strict:
        require_no_conflicts(records)
    return find_lookup_conflicts(records)


def roster_change_report(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return students added, removed or updated on the roster by pending enrollment changes.

    Only students with a change can differ, so both rosters are built for those students only.
    Contact details are identical on both sides and only multiply row counts by the address count.
    """
    records = Records(spark, source, config)
    latest_changes = get_latest_changes(
        records.table("enrollment_changes"), records.calendar
    )
    before = filter_to_students(records, changed_students(latest_changes))
    updated_enrollments = apply_changes(before.raw("enrollment_table"), latest_changes)
    after = before.replace(
        enrollment_table=materialize(updated_enrollments, "changed-enrollments")
    )
    old_df, new_df = (
        academic_rows(side, cohort_terms(side)) for side in (before, after)
    )
    address_counts = contacts(before.students()).distinct().groupBy("pidm").count()
    return (
        changed_keys(old_df, new_df, "pidm")
        .join(address_counts, "pidm")
        .withColumns(
            {name: expr(f"{name} * count") for name in ("rows_removed", "rows_added")}
        )
        .drop("count")
    )


def roster_rule_fix_impact(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    proposed: ReportConfig | None = None,
) -> DataFrame:
    """Return the labels that students would lose (old) and gain (new) under corrected rules.

    `proposed` is the report config to compare against and defaults to `config.corrected()`.
    """
    records = Records(spark, source, config)
    old = roster_labels(records, *RULE_LABELS)
    new = roster_labels(records.replace(proposed or config.corrected()), *RULE_LABELS)
    return diff_column_values(old, new, "pidm", RULE_LABELS).withColumnRenamed(
        "value", "label"
    )


def roster_headcount_cube(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return distinct headcount and mean GPA, cubed by college, partnership and class year.

    `rolled_up` is the grouping ID, which distinguishes a rolled-up dimension from a null value.
    Its bit values are 4 for college, 2 for partnership and 1 for class year.
    """
    dimensions = ["college", "partnership", "school_year"]
    measures = {
        "roster_rows": count("*"),
        "students": count_distinct("pidm"),
        "mean_gpa": try_divide(F.sum("gpa").cast("double"), count("gpa")),
    }
    return (
        student_roster(spark, source, config)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def graduation_forecast(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count expected undergraduate completions per college and term, by strength of evidence.

    Each student is counted once per college, in their earliest completion term and under the
    strongest evidence for that term.
    """
    records = Records(spark, source, config)
    label = col("graduation")
    suffix_checks = [
        (label.endswith(suffix), suffix) for suffix in COMPLETION_KINDS.values()
    ]
    kind = case_when(
        (matches, priority) for priority, (matches, _) in enumerate(suffix_checks)
    )
    suffix_length = case_when(
        (matches, len(suffix)) for matches, suffix in suffix_checks
    )
    term = records.calendar.all.code_named(left(label, length(label) - suffix_length))
    completion = when(
        term.isNotNull(), struct(term.alias("term_code"), kind.alias("kind"))
    )

    students = (
        roster_labels(records, "deg_level", "college", "graduation")
        .where(col("deg_level") == codes.UNDERGRADUATE)
        .groupBy("college", "pidm")
        .agg(F.min(completion).alias("completion"))
        .where("completion is not null")
        .select("college", "completion.*")
    )
    counts = (
        count_if(col("kind") == n).alias(name)
        for n, name in enumerate(COMPLETION_KINDS)
    )
    cumulative_window = Window.partitionBy("college").orderBy("term_code")
    return (
        students.groupBy("college", "term_code")
        .agg(*counts, count("*").alias("cumulative"))
        .withColumn("cumulative", F.sum("cumulative").over(cumulative_window))
    )
