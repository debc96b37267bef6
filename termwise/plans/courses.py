"""Course registration reports, including career course metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    to_date,
    try_divide,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.choices import lookup
from termwise.functions.text import yes_no
from termwise.operators.enrollment import current_undergraduates, known_students
from termwise.operators.history import (
    STUDENT_TERM,
    drop_null_keys,
    with_opening_credits,
)
from termwise.operators.pairs import pair_counts
from termwise.operators.relational import union_by_name
from termwise.operators.seats import seat_demand
from termwise.operators.students import (
    career_course_takers,
    career_registrations,
    registered_courses,
    undergraduate_credits,
)
from termwise.sources.records import Records

OFFERING = ["term_code", "subject", "course_number"]
# Width of the credit buckets used to match students with peers.
MATCHING_CREDITS = 45


def course_flag(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Flag whether each student is registered for the career course in the current term."""
    records = Records(spark, source, config)
    students = known_students(records).join(
        career_course_takers(records), "pidm", "left"
    )
    return students.select("pidm", yes_no(col("in_career_course")).alias("car_218"))


def career_course_outreach(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    min_credits: int = 90,
) -> DataFrame:
    """Return current upper-level undergraduates who were never registered for the career course.

    `attempts` counts the terms in which they dropped the course or remained waitlisted.
    """
    records = Records(spark, source, config)
    is_registered = (col("status") == codes.REGISTERED).alias("registered")
    facts = union_by_name(
        current_undergraduates(records).selectExpr("pidm", "true as enrolled"),
        undergraduate_credits(records).where(col("credits") >= min_credits),
        career_registrations(records).select(*STUDENT_TERM, is_registered),
    )
    students = facts.groupBy("pidm").agg(
        F.max("credits").alias("credits"),
        count_distinct("term_code").alias("attempts"),
        F.max("term_code").alias("last_attempt_term"),
        expr("count(enrolled) > 0 and count_if(registered) = 0").alias("to_contact"),
    )
    return students.where("to_contact and credits is not null").drop("to_contact")


def career_course_uptake(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Compute career course headcount and cumulative uptake rate per term and program."""
    records = Records(spark, source, config)
    takers = (
        drop_null_keys(career_registrations(records, status=codes.REGISTERED))
        .groupBy("pidm")
        .agg(collect_set("term_code").alias("course_terms"))
    )
    enrolled = (
        drop_null_keys(records.enrollments())
        .select(*STUDENT_TERM, "program")
        .distinct()
    )
    return (
        enrolled.join(takers, "pidm", "left")
        .groupBy("term_code", "program")
        .agg(
            count("*").alias("students"),
            expr("count_if(array_contains(course_terms, term_code))").alias("taking"),
            expr("count_if(array_min(course_terms) <= term_code)").alias("taken"),
        )
        .withColumn("uptake", expr("taken / students"))
    )


def career_course_outcomes(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    last_term: int = 202010,
) -> DataFrame:
    """Compare the persistence rates of career course takers and matched peers per program.

    Peers are undergraduates in the same term, program and opening-credit bucket who had not yet
    taken the course. Persistence means graduating or enrolling at least a year later, so
    `last_term` should be a year in the past. To avoid a pairwise join, each matched group is
    aggregated once and its peer rate is weighted by its number of takers.
    """
    records = Records(spark, source, config)
    terms = records.calendar.all.codes
    term = col("term_code")
    registrations = career_registrations(
        records, term_code=terms, status=codes.REGISTERED
    )
    prior_year_term = term - codes.TERM_CODE_YEAR_OFFSET
    students = (
        union_by_name(
            registrations.select("pidm", term.alias("taken")),
            records.enrollments(term_code=terms).select(
                "pidm", prior_year_term.alias("reach")
            ),
            records.awards(term_code=terms).select("pidm", term.alias("reach")),
        )
        .groupBy("pidm")
        .agg(
            F.min("taken").alias("first_taken"),
            F.max("reach").alias("persists_through"),
        )
    )
    enrollments = records.enrollments(term_code=terms, level_code=codes.UNDERGRADUATE)
    student_terms = with_opening_credits(
        enrollments.where(term <= last_term).select(*STUDENT_TERM, "program"),
        records.snapshots(level_code=codes.UNDERGRADUATE).where(term < last_term),
        ["pidm"],
        collect_set("program").alias("programs"),
    )
    is_taker = expr("first_taken = term_code")
    is_peer = expr("nvl(first_taken > term_code, true)")
    has_persisted = term <= col("persists_through")
    group_stats = (
        student_terms.join(students, "pidm")
        .withColumn("program", explode("programs"))
        .groupBy("program", "term_code", floor(col("credits") / MATCHING_CREDITS))
        .agg(
            count_if(is_taker).alias("takers"),
            count_if(is_taker & has_persisted).alias("persisting"),
            try_divide(count_if(is_peer & has_persisted), count_if(is_peer)).alias(
                "peers_rate"
            ),
        )
    )
    matched_sql = "sum(nvl2(peers_rate, takers, 0))"
    return (
        group_stats.where("takers > 0")
        .groupBy("program")
        .agg(
            F.sum("takers").alias("takers"),
            expr(f"{matched_sql} as matched"),
            expr(
                f"try_divide(sum(nvl2(peers_rate, persisting, 0)), {matched_sql}) as taker_rate"
            ),
            expr(f"try_divide(sum(takers * peers_rate), {matched_sql}) as peer_rate"),
        )
    )


def course_seat_demand(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Compute peak and final seat counts and waitlist conversions per course and term.

    Add, drop and waitlist events are replayed in timestamp order. A student's latest event sets
    their state, with ties broken by the lowest status. Events with the same timestamp are applied
    together.
    """
    statuses = (codes.REGISTERED, codes.WAITLISTED, *codes.DROPPED)
    event_keys = [*OFFERING, "pidm", "activity_ts"]
    events = (
        Records(spark, source, config)
        .registrations(status=statuses)
        .dropna(subset=event_keys)
    )
    # Encode statuses as ordinals because integers, unlike strings, aggregate without a sort.
    ordinals = {status: index for index, status in enumerate(sorted(statuses))}
    states = events.select(*event_keys, lookup(col("status"), ordinals).alias("state"))
    return seat_demand(
        states, OFFERING, ordinals[codes.REGISTERED], ordinals[codes.WAITLISTED]
    )


def registration_timing(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count each term's registrations by the term that was current on the activity date.

    Lead time is the number of days from the activity to the start of the registered term. Rows are
    pre-aggregated by day, so the calendar lookup runs per day rather than per registration.
    """
    records = Records(spark, source, config)
    terms = records.calendar.all
    daily_counts = (
        records.registrations(term_code=terms.codes)
        .where("activity_ts is not null")
        .groupBy("term_code", to_date("activity_ts").alias("day"))
        .count()
    )
    lead_days = datediff(terms.start_date_at(terms.position()), "day")
    activity_term = records.calendar.current_on(col("day"))
    return daily_counts.groupBy("term_code", activity_term.alias("activity_term")).agg(
        F.sum("count").alias("registrations"),
        (F.sum(lead_days * col("count")) / F.sum("count")).alias("mean_lead_days"),
    )


def course_pairs(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count course pairs that students take in the same term, to help avoid schedule conflicts."""
    courses = registered_courses(Records(spark, source, config))
    pairs = pair_counts(courses, STUDENT_TERM, "course")
    return pairs.withColumnsRenamed({"item_a": "course_a", "item_b": "course_b"})
