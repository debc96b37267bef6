"""Career advisor routing, caseload and audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    row_number,
    sha2,
    substring,
    when,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import case_when
from termwise.operators.balancing import balance_caseloads
from termwise.operators.enrollment import (
    REPORT_COLUMN_ALIASES,
    cohort_codes,
    latest_codes,
)
from termwise.operators.roster import roster_labels
from termwise.sources.advisor_rules import ROUTING_COLUMNS
from termwise.sources.records import Records


def advisor_routing(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Assign each student a career advisor by the first rule matching their latest enrollment."""
    records = Records(spark, source, config)
    rules = records.advisor_rules
    routed = latest_codes(records.enrollments(), *ROUTING_COLUMNS).select(
        "pidm",
        *ROUTING_COLUMNS,
        rules.winning_rule().alias("rule_no"),
        rules.advisor().alias("career_advisor"),
    )
    return routed.withColumnsRenamed(REPORT_COLUMN_ALIASES)


def advisor_rule_coverage(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count the students each routing rule matches, split into first and shadowed matches."""
    records = Records(spark, source, config)
    matching_rules = posexplode(records.advisor_rules.matching_rules()).alias(
        "place", "rule_no"
    )
    counts = (
        latest_codes(records.enrollments(), *ROUTING_COLUMNS)
        .select("pidm", matching_rules)
        .groupBy("pidm", "rule_no")
        .agg(F.min("place").alias("place"))
        .groupBy("rule_no")
        .agg(count("*").alias("matched"), expr("count_if(place = 0)").alias("won"))
    )
    return (
        records.read("advisor_rules")
        .select("rule_no", "advisor")
        .join(counts, "rule_no", "left")
        .fillna(0, ["matched", "won"])
        .withColumn("shadowed", expr("matched - won"))
    )


def advisor_rule_gaps(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count roster students for each combination of routing values that no rule matches."""
    records = Records(spark, source, config)
    return (
        cohort_codes(records, *ROUTING_COLUMNS)
        .groupBy(*ROUTING_COLUMNS)
        .agg(count("*").alias("students"))
        .where(records.advisor_rules.winning_rule().isNull())
        .withColumnsRenamed(REPORT_COLUMN_ALIASES)
    )


def advisor_caseload(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count students, seniors, graduation applicants and career-course takers by advisor and coach."""
    records = Records(spark, source, config)
    metrics = {
        "seniors": col("school_year").isin(*codes.SENIOR_CLASS_YEARS),
        "applicants": col("graduation").endswith(codes.APPLICANT_SUFFIX),
        "in_career_course": col("car_218") == codes.YES,
    }
    by_coach = (
        roster_labels(
            records, "career_advisor", "coach", "school_year", "graduation", "car_218"
        )
        .groupBy("career_advisor", "coach", "pidm")
        .agg(*(bool_or(condition).alias(name) for name, condition in metrics.items()))
        .groupBy("career_advisor", "coach")
        .agg(
            count("*").alias("students"),
            *(count_if(name).alias(name) for name in metrics),
        )
    )
    # Safe to broadcast: one row per advisor, and the advisor rule count is checked on read.
    caseloads = broadcast(_advised_students(records).groupBy("career_advisor").count())
    joined = by_coach.join(caseloads, "career_advisor")
    return joined.withColumn("caseload_share", expr("students / count")).drop("count")


def roster_audit_sample(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    one_in: int = 20,
) -> DataFrame:
    """Return a deterministic sample, stratified by advisor, for manual review of roster labels.

    Students are sampled in order of a hash of the year and their `pidm`. Hashes are uniform, so
    their prefixes split even the largest caseload into evenly sized, ordered buckets. Cumulative
    counts give each bucket its offset, and only buckets that overlap the sample are sorted.
    """
    digest = sha2(concat(lit(f"{config.year}:"), col("pidm").cast("string")), 256)
    students = _advised_students(Records(spark, source, config)).withColumns(
        {"digest": digest, "bucket": substring(digest, 1, 3)}
    )
    bucket_key = ["career_advisor", "bucket"]
    advisor_window = Window.partitionBy("career_advisor")
    sample_size = ceil(col("caseload") / one_in)
    sampled_buckets = (
        students.groupBy(*bucket_key)
        .count()
        .select(
            *bucket_key,
            (
                F.sum("count").over(advisor_window.orderBy("bucket")) - col("count")
            ).alias("offset"),
            F.sum("count").over(advisor_window).alias("caseload"),
        )
        .where(col("offset") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_key).orderBy("digest", "pidm")
    )
    draw_no = col("offset") + rank_in_bucket
    # Safe to broadcast: at most 4096 buckets per advisor, and the advisor rule count is bounded.
    return (
        students.join(broadcast(sampled_buckets), bucket_key)
        .select("career_advisor", "pidm", draw_no.alias("draw_no"), "caseload")
        .where(col("draw_no") <= sample_size)
    )


def _advised_students(records: Records) -> DataFrame:
    """Return the distinct (`career_advisor`, `pidm`) pairs on the roster."""
    advisor = records.advisor_rules.advisor().alias("career_advisor")
    return cohort_codes(records, *ROUTING_COLUMNS).select(advisor, "pidm").distinct()


def advisor_load_balancing(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Assign one advisor to every roster student, balancing caseloads as far as the rules allow.

    A student is eligible for any advisor with a matching rule, or for all advisors if no rule
    matches. Reassignments are limited to the minimum needed for that balance. `routed_advisor`
    comes from the first matching rule, and `action` is "kept", "moved" or "placed".
    """
    records = Records(spark, source, config)
    rules = records.advisor_rules.rules
    advisors = records.advisor_rules.advisors or [codes.UNASSIGNED]
    rule_matches = [
        (bool_or(rule.matches), advisors.index(rule.advisor)) for rule in rules
    ]
    matching_advisors = array(
        *(when(matched, index) for matched, index in rule_matches)
    )
    students = (
        cohort_codes(records, *ROUTING_COLUMNS)
        .groupBy("pidm")
        .agg(
            case_when(rule_matches).cast("int").alias("home"),
            matching_advisors.alias("matching"),
        )
    )
    eligible_advisors = when(isnull("home"), lit(list(range(len(advisors))))).otherwise(
        expr("sort_array(array_distinct(array_compact(cast(matching as array<int>))))")
    )
    advisor_names = lit(advisors)
    routed_index = col("home")
    assigned_index = col("assigned")
    action = case_when(
        [(routed_index.isNull(), "placed"), (routed_index == assigned_index, "kept")],
        "moved",
    )
    return balance_caseloads(
        students.select("pidm", "home", eligible_advisors.alias("options"))
    ).select(
        "pidm",
        coalesce(get(advisor_names, routed_index), lit(codes.UNASSIGNED)).alias(
            "routed_advisor"
        ),
        get(advisor_names, assigned_index).alias("career_advisor"),
        action.alias("action"),
    )
