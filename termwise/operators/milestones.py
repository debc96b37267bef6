"""Program milestones for current bachelor's students who are not in Pathways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    expr,
    get,
    isnull,
    size,
    when,
)

from termwise import codes
from termwise.config import ReportConfig
from termwise.functions.standing import is_new, is_transfer, zero_if_null
from termwise.operators.enrollment import bachelor_enrollments
from termwise.operators.relational import union_by_name
from termwise.operators.students import undergraduate_credits
from termwise.sources.records import Records


def student_milestones(records: Records) -> DataFrame:
    """Return a `milestones` array for each eligible degree-seeking student.

    Students missing from the student table are included. Each combination of a current enrollment
    and a standing yields a milestone, so conflicting rows can give a student several. Min/max
    aggregates avoid the many-to-many join: some combination meets the degree requirement if max
    hours plus max credits does, and some falls short if min hours plus min credits does.

    As with SQL `NOT IN`, a null `pidm` in this term's Pathways member list excludes every student.
    """
    current_term = records.calendar.current
    enrollments = bachelor_enrollments(
        records, term_code=current_term, status=codes.DEGREE_SEEKING
    )
    members = records.members(term_code=current_term)
    is_returning = ~is_new()
    facts = union_by_name(
        enrollments.select(
            "pidm",
            is_new().alias("new"),
            when(is_returning, col("hours")).alias("hours"),
            (is_returning & isnull("hours")).alias("unbilled"),
        ),
        undergraduate_credits(records).select(
            "pidm", zero_if_null("credits").alias("credits")
        ),
        members.selectExpr("pidm", "true as member"),
    )

    degree_credits = records.config.degree_credits
    max_credits = F.max("hours") + zero_if_null(F.max("credits"))
    min_credits = F.min("hours") + zero_if_null(F.min("credits"))
    milestones = array(
        when(bool_or("new"), codes.FIRST_TERM),
        when(max_credits >= degree_credits, codes.GRADUATING_TERM),
        when(bool_or("unbilled") | (min_credits < degree_credits), codes.MID_PROGRAM),
    )
    qualifies = expr("count(new) > 0 and count(member) = 0")
    return (
        facts.groupBy("pidm")
        .agg(milestones.alias("milestones"), qualifies.alias("qualifies"))
        .where(col("qualifies") & ~members.where("pidm is null").exists())
        .select("pidm", array_compact("milestones").alias("milestones"))
    )


def transfer_milestone_label(config: ReportConfig) -> Column:
    """Derive the label from `milestones` and raw `partnership`; null for non-transfer partnerships."""
    label = when(size("milestones") > 1, codes.AMBIGUOUS).otherwise(
        get("milestones", 0)
    )
    return when(is_transfer(config), label)
