"""Graduation and headcount forecasts based on observed student transition rates."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    when,
)

from termwise import codes
from termwise.config import WINTER_2021, ReportConfig
from termwise.operators.history import STUDENT_TERM, drop_null_keys, term_window
from termwise.operators.relational import literal_frame, union_by_name
from termwise.sources.records import Records
from termwise.sources.workspace import materialize

# Absorbing states of the Markov chain, negative to avoid colliding with credit steps.
_GRADUATED, _LEFT = -1, -2


def graduation_odds(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021
) -> DataFrame:
    """Compute the probability of eventually graduating from each credit step.

    A step is one standard term's credits. Transitions between consecutive snapshots form a Markov
    chain whose absorbing states are graduating and leaving. Spark counts the transitions; the chain
    has one state per step regardless of the number of students, and is solved exactly on the driver.
    """
    transitions = _step_moves(Records(spark, source, config))
    probabilities = _absorption_probabilities(
        transitions.groupBy("step", "next_step").count().collect()
    )
    return literal_frame(
        spark, probabilities, "credit_step int, moves bigint, graduation_chance double"
    )


def _step_moves(records: Records) -> DataFrame:
    """Return each snapshot's `step` and `next_step`, which is null if the outcome is censored."""
    config = records.config
    current_term = records.calendar.current_code
    snapshots = drop_null_keys(records.snapshots(level_code=codes.UNDERGRADUATE))
    max_step = config.degree_credits // config.credits_per_term
    step = floor(F.max("credits") / config.credits_per_term)
    observations = (
        snapshots.where((col("term_code") < current_term) & isnotnull("credits"))
        .groupBy(*STUDENT_TERM)
        .agg(greatest(least(step, lit(max_step)), lit(0)).cast("int").alias("step"))
        .withColumn("next_step", lead("step").over(term_window()))
    )
    still_enrolled = records.enrollments().where(col("term_code") >= current_term)
    outcomes = (
        union_by_name(
            records.awards().selectExpr("pidm", "true as graduated"),
            still_enrolled.selectExpr("pidm", "false as graduated"),
        )
        .groupBy("pidm")
        .agg(bool_or("graduated").alias("graduated"))
    )
    absorbing_state = when(col("graduated"), _GRADUATED).when(
        isnull("graduated"), _LEFT
    )
    transitions = observations.join(outcomes, "pidm", "left")
    return transitions.select(
        "step", coalesce("next_step", absorbing_state).alias("next_step")
    )


def _absorption_probabilities(
    transition_counts: Iterable[tuple[int, int | None, int]],
) -> list[tuple[int, int, float]]:
    """Compute (step, outgoing count, graduation probability) from (step, next step, count) rows."""
    transitions: dict[int, dict[int, int]] = {}
    for step, next_step, count in transition_counts:
        targets = transitions.setdefault(step, {})
        if next_step is not None:
            targets[next_step] = count

    # Steps that cannot reach graduation have zero probability and would make the system singular.
    visited = {_GRADUATED}
    while frontier := {
        step
        for step in transitions.keys() - visited
        if visited & transitions[step].keys()
    }:
        visited |= frontier
    steps = sorted(visited - {_GRADUATED})

    totals = {step: sum(targets.values()) for step, targets in transitions.items()}
    transient_counts = np.array(
        [transitions[a].get(b, 0) for a in steps for b in steps], dtype=float
    )
    coefficients = np.diag([totals[step] for step in steps]) - transient_counts.reshape(
        len(steps), len(steps)
    )
    grad_counts = [transitions[step].get(_GRADUATED, 0) for step in steps]
    probabilities = dict(
        zip(
            steps,
            np.linalg.solve(coefficients, grad_counts).clip(0, 1).tolist(),
            strict=True,
        )
    )
    return [
        (step, totals[step], probabilities.get(step, 0.0))
        for step in sorted(transitions)
    ]


def headcount_projection(
    spark: SparkSession, source: str, config: ReportConfig = WINTER_2021, years: int = 5
) -> DataFrame:
    """Project yearly program headcounts, assuming last year's transition rates and intake hold."""
    flows = materialize(_year_flows(Records(spark, source, config)), "program-flows")
    headcounts = [
        flows.groupBy("program").agg(
            F.sum("students").cast("double").alias("headcount")
        )
    ]
    inflow = expr("if(origin is null, students, zeroifnull(headcount) * rate)")
    for _ in range(years):
        previous_headcounts = headcounts[-1].withColumnRenamed("program", "origin")
        joined_flows = flows.join(previous_headcounts, "origin", "left")
        headcounts.append(
            joined_flows.groupBy("program").agg(F.sum(inflow).alias("headcount"))
        )
    return union_by_name(
        *(
            counts.select("program", lit(year).alias("years_ahead"), "headcount")
            for year, counts in enumerate(headcounts)
        )
    )


def _year_flows(records: Records) -> DataFrame:
    """Count current `students` by `program` and `origin`, their program a year ago.

    `origin` is null for new intake. `rate` is the count as a fraction of the origin's headcount a
    year ago.
    """
    term = col("term_code")
    current_term = records.calendar.current_code
    prior_year_term = current_term - codes.TERM_CODE_YEAR_OFFSET
    students = (
        drop_null_keys(records.enrollments())
        .where(term.isin(prior_year_term, current_term))
        .groupBy("pidm")
        .agg(
            F.min(when(term == prior_year_term, col("program"))).alias("origin"),
            F.min(when(term == current_term, col("program"))).alias("program"),
        )
    )
    rate = col("students") / F.sum("students").over(Window.partitionBy("origin"))
    flows = students.groupBy("origin", "program").agg(F.count("*").alias("students"))
    return flows.withColumn("rate", rate).where("program is not null")
