"""Reports on credits, GPA, class year and program milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    rank,
    struct,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.functions.standing import (
    credit_band_label,
    is_new,
    zero_if_null,
    school_year,
    shown_credits,
)
from termwise.operators.enrollment import (
    bachelor_enrollments,
    current_undergraduates,
    known_students,
    latest_codes,
)
from termwise.operators.history import STUDENT_TERM, with_opening_credits
from termwise.operators.milestones import student_milestones, transfer_milestone_label
from termwise.operators.pathways import memberships
from termwise.operators.relational import union_by_name
from termwise.operators.students import undergraduate_standings, with_credits
from termwise.sources.records import Records


def level_standing(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return undergraduate credits earned and GPA truncated to two decimal places."""
    return undergraduate_standings(Records(spark, source, config))


def credit_band(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the credits and credit band of students last enrolled as undergraduates."""
    records = Records(spark, source, config)
    credits = shown_credits(col("level_code"), col("credits"))
    return (
        with_credits(latest_codes(records.enrollments(), "level_code"), records)
        .select("pidm", col("level_code").alias("deg_level"), credits.alias("credits"))
        .distinct()
        .withColumn("credit_band", credit_band_label(col("credits"), config))
    )


def class_year(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Derive class standing (Freshman to Masters) from level, Pathways year or credits."""
    records = Records(spark, source, config)
    latest = latest_codes(records.enrollments(), "level_code", "partnership")
    df = with_credits(latest, records).join(memberships(records), STUDENT_TERM, "left")
    year = school_year(df.level_code, df.partnership, df.year_code, df.credits, config)
    level = df.level_code.alias("deg_level")
    return df.select("pidm", level, "partnership", "credits", year.alias("school_year"))


def credits_at_term_start(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return each student's credits at the start of each enrolled term, for that term's level."""
    records = Records(spark, source, config)
    key_cols = ["pidm", "level_code"]
    enrollments = records.enrollments().select(*key_cols, "term_code")
    return with_opening_credits(enrollments, records.snapshots(), key_cols)


def program_milestone(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Label current non-Pathways bachelor's students as first term, mid-program or graduating."""
    milestones = _known_milestones(Records(spark, source, config))
    return milestones.select("pidm", explode("milestones").alias("milestone"))


def transfer_milestone(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Return the program milestone of students last enrolled under a transfer partnership."""
    records = Records(spark, source, config)
    return (
        latest_codes(records.enrollments(), "partnership")
        .join(_known_milestones(records), "pidm", "left")
        .select(
            "pidm", "partnership", transfer_milestone_label(config).alias("transfer_ms")
        )
    )


def _known_milestones(records: Records) -> DataFrame:
    return student_milestones(records).join(known_students(records), "pidm")


def milestone_history(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Count students at each milestone per term, using their credits at the start of that term."""
    records = Records(spark, source, config)
    term_codes = records.calendar.all.codes
    enrollments = bachelor_enrollments(
        records, term_code=term_codes, status=codes.DEGREE_SEEKING
    )
    student_terms = with_opening_credits(
        union_by_name(
            enrollments.select(*STUDENT_TERM, is_new().alias("new"), "hours"),
            records.members().withColumn("member", lit(True)),
        ),
        records.snapshots(level_code=codes.UNDERGRADUATE),
        ["pidm"],
        bool_or("new").alias("new"),
        F.max("hours").alias("hours"),
        bool_or("member").alias("member"),
    )
    returning = ~col("new")
    graduating = (
        zero_if_null("credits") + col("hours") >= config.degree_credits
    ).eqNullSafe(True)
    return (
        student_terms.where("new is not null and member is null")
        .groupBy("term_code")
        .agg(
            count_if("new").alias("first_term"),
            count_if(returning & graduating).alias("graduating"),
            count_if(returning & ~graduating).alias("mid_program"),
        )
    )


def program_gpa_leaders(
    spark: SparkSession,
    source: str,
    config: ReportConfig = WINTER_2021,
    top_n: int = 10,
) -> DataFrame:
    """Return the top N current undergraduates per program by GPA, then credits, including ties.

    Spark pushes the rank limit below the shuffle, so only each task's top rows per program are
    shuffled for the final ranking.
    """
    records = Records(spark, source, config)
    standing = struct(zero_if_null("credits").alias("credits"), "gpa")
    standings = (
        undergraduate_standings(records)
        .where("gpa is not null")
        .groupBy("pidm")
        .agg(F.max(standing).alias("standing"))
    )
    enrolled = (
        current_undergraduates(records).select("program", "pidm").dropna().distinct()
    )
    rank_window = Window.partitionBy("program").orderBy(desc("gpa"), desc("credits"))
    return (
        enrolled.join(standings, "pidm")
        .select("program", "pidm", "standing.gpa", "standing.credits")
        .withColumn("place", rank().over(rank_window))
        .where(col("place") <= top_n)
    )
