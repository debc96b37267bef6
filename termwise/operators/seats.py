"""Seat demand per course offering, computed by replaying registration state changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, lead, struct, to_date, when

from termwise.operators.relational import (
    profile_key_skew,
    repartition_by_row_count,
    union_by_name,
)


def seat_demand(
    states: DataFrame, offering_key: list[str], seated_state: int, waiting_state: int
) -> DataFrame:
    """Compute `peak_seats`, earliest `peak_time`, `final_seats` and waitlist counts per offering.

    Each row of `states` sets a `pidm`'s numeric `state` as of `activity_ts`, with ties resolved to
    the lowest state. `waitlisted` counts students who were ever in `waiting_state`, and `admitted`
    counts those of them who were later in `seated_state`.

    Each offering is normally shuffled once and replayed in one task. Offerings with too many rows
    for that (hot keys) are partitioned by day instead, which takes several shuffles.
    """
    is_seated = col("state") == seated_state
    is_waiting = col("state") == waiting_state
    row_count, is_hot_key = profile_key_skew(states, offering_key)
    # Double the estimate because a task buffers its rows twice: sorted by student and by time.
    non_skewed = repartition_by_row_count(
        states.where(~is_hot_key), offering_key, 2 * row_count
    )
    replays = (
        _replay_full_history(non_skewed, offering_key, is_seated, is_waiting),
        _replay_by_day(states.where(is_hot_key), offering_key, is_seated, is_waiting),
    )
    return union_by_name(
        *(_summarize_demand(replay, offering_key) for replay in replays)
    ).selectExpr(
        *offering_key,
        "-peak.fewer as peak_seats",
        "if(peak.fewer < 0, peak.activity_ts, null) as peak_time",
        "change as final_seats",
        "waitlisted",
        "coalesce(admitted, 0) as admitted",
    )


def _replay_full_history(
    states: DataFrame, offering_key: list[str], is_seated: Column, is_waiting: Column
) -> DataFrame:
    """Return state transitions with the running `seats` total after all changes at each timestamp."""
    event_time = col("activity_ts")
    seat_flag = is_seated.cast("int")
    student_window = Window.partitionBy(*offering_key, "pidm").orderBy(
        event_time, "state"
    )
    is_duplicate_time = event_time.eqNullSafe(lag(event_time).over(student_window))
    deduplicated = states.withColumn("outranked", is_duplicate_time).where(
        "not outranked"
    )

    is_last = lead(event_time).over(student_window).isNull()
    waitlisted_at = when(
        is_last, F.min(when(is_waiting, event_time)).over(student_window)
    )
    transitions = deduplicated.select(
        *offering_key,
        event_time,
        (seat_flag - lag(seat_flag, 1, 0).over(student_window)).alias("change"),
        waitlisted_at.isNotNull().cast("int").alias("waitlisted"),
        (F.max(when(is_seated, event_time)).over(student_window) > waitlisted_at)
        .cast("int")
        .alias("admitted"),
    )
    offering_window = Window.partitionBy(*offering_key).orderBy(event_time)
    return transitions.withColumn("seats", F.sum("change").over(offering_window))


def _replay_by_day(
    states: DataFrame, offering_key: list[str], is_seated: Column, is_waiting: Column
) -> DataFrame:
    """Return daily totals, with each day's peak `seats` and the time it was first reached.

    No window partition holds the full event history of a student or offering. Event-level windows
    are partitioned by day, and windows over the daily summaries carry state between days.
    """
    event_time = col("activity_ts")
    student_key = [*offering_key, "pidm"]
    states = states.groupBy(*student_key, event_time).agg(F.min("state").alias("state"))
    states = states.withColumns(
        {"day": to_date(event_time), "seat": is_seated.cast("int")}
    )

    intraday_window = Window.partitionBy(*student_key, "day").orderBy(event_time)
    intraday_states = states.withColumns(
        {
            "change": col("seat") - lag("seat").over(intraday_window),
            "opened": first(event_time).over(intraday_window),
            "first_seat": first("seat").over(intraday_window),
            "first_waiting": F.min(when(is_waiting, event_time)).over(intraday_window),
            "last_seated": F.max(when(is_seated, event_time)).over(intraday_window),
            "closes": lead(event_time).over(intraday_window).isNull(),
        }
    )
    cross_day_window = Window.partitionBy(*student_key).orderBy("day")
    waitlisted_at = when(
        lead("day").over(cross_day_window).isNull(),
        F.min("first_waiting").over(cross_day_window),
    )
    opening_deltas = intraday_states.where("closes").select(
        *offering_key,
        "day",
        col("opened").alias("activity_ts"),
        (col("first_seat") - lag("seat", 1, 0).over(cross_day_window)).alias("change"),
        waitlisted_at.isNotNull().cast("int").alias("waitlisted"),
        (F.max("last_seated").over(cross_day_window) > waitlisted_at)
        .cast("int")
        .alias("admitted"),
    )
    intraday_deltas = intraday_states.where("change != 0").select(
        *offering_key, "day", event_time, "change"
    )
    deltas = (
        union_by_name(opening_deltas, intraday_deltas)
        .groupBy(*offering_key, "day", event_time)
        .agg(*_sum_aggregates())
    )

    running_delta = F.sum("change").over(
        Window.partitionBy(*offering_key, "day").orderBy(event_time)
    )
    daily_totals = _summarize_demand(
        deltas.withColumn("seats", running_delta), [*offering_key, "day"]
    )
    opening_seats = F.sum("change").over(
        Window.partitionBy(*offering_key).orderBy("day")
    ) - col("change")
    return daily_totals.withColumns(
        {
            "seats": opening_seats - col("peak.fewer"),
            "activity_ts": col("peak.activity_ts"),
        }
    )


def _summarize_demand(timeline: DataFrame, key: list[str]) -> DataFrame:
    # Negate seats so the minimum struct is the highest seat count at its earliest timestamp.
    peak = F.min(struct((-col("seats")).alias("fewer"), "activity_ts")).alias("peak")
    return timeline.groupBy(*key).agg(peak, *_sum_aggregates())


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("change", "waitlisted", "admitted")]
