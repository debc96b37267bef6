"""Column expressions for credits, GPA and derived labels."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, col, expr, floor, lit, when

from termwise import codes
from termwise.config import CreditBand, ReportConfig
from termwise.functions.choices import case_when, isin_compact, lookup


def zero_if_null(amount: Column | str) -> Column:
    """Replace null credits or hours with 0, preserving the decimal type."""
    return coalesce(amount, expr("0BD"))


def reported_gpa(gpa: Column) -> Column:
    """Truncate GPA toward zero to two decimals, so that 3.999 is never shown as 4.00."""
    scale = lit(2)
    truncated = when(gpa >= 0, floor(gpa, scale)).otherwise(ceil(gpa, scale))
    return truncated.cast("decimal(5,2)")


def terms_needed(
    credits: Column | str, config: ReportConfig, load: Column | None = None
) -> Column:
    """Return whole terms to a degree at `load` credits per term; <= 0 if no credits remain."""
    remaining_credits = config.degree_credits - zero_if_null(credits)
    return ceil(
        remaining_credits / (config.credits_per_term if load is None else load)
    ).cast("int")


def is_pathways() -> Column:
    """Return whether an enrollment has the Pathways partnership; never null."""
    return col("partnership").eqNullSafe(codes.PATHWAYS)


def is_transfer(config: ReportConfig) -> Column:
    """Return whether an enrollment has a transfer partnership."""
    return isin_compact(
        col("partnership"), config.respelled(config.transfer_partnerships)
    )


def is_new() -> Column:
    """Return whether an enrollment belongs to a new student; never null."""
    return col("category").eqNullSafe(codes.NEW_STUDENT)


def shown_partnership(partnership: Column, config: ReportConfig) -> Column:
    """Map a partnership to its reporting group, leaving ungrouped partnerships unchanged."""
    group_rules = (
        (isin_compact(partnership, config.respelled(members)), group)
        for group, members in config.partnership_groups
    )
    return case_when(group_rules, partnership)


def shown_credits(level: Column, credits: Column) -> Column:
    """Return credits for undergraduates, defaulting to 0, and null for other levels."""
    return when(level == codes.UNDERGRADUATE, zero_if_null(credits))


def credit_band_label(credits: Column, config: ReportConfig) -> Column:
    """Return the matching credit band's label, or null for values below or between the bands."""
    return case_when(
        (in_band, band.label)
        for band, in_band in _build_band_conditions(credits, config)
    )


def school_year(
    level: Column,
    partnership: Column,
    pathways_year: Column,
    credits: Column,
    config: ReportConfig,
) -> Column:
    """Derive class standing from level (master's), program year (Pathways), or otherwise credits.

    Students that no other rule classifies default to senior if their credits are in the top band.
    """
    (lowest, _), *middle, (highest, in_highest) = _build_band_conditions(
        credits, config
    )
    in_lowest = credits.isNull() | (credits < config.credit_bands[1].low)
    by_credits = case_when(
        [
            (in_lowest, lowest.class_year),
            *((in_band, band.class_year) for band, in_band in middle),
        ]
    )
    by_student_type = case_when(
        [
            (level.isin(*config.masters_levels), codes.MASTERS),
            (
                partnership == codes.PATHWAYS,
                lookup(pathways_year, codes.PATHWAYS_CLASS_YEARS),
            ),
            (partnership.isNotNull(), by_credits),
        ]
    )
    return coalesce(by_student_type, when(in_highest, highest.class_year))


def _build_band_conditions(
    credits: Column, config: ReportConfig
) -> list[tuple[CreditBand, Column]]:
    """Pair each band with a condition that checks whether `credits` falls within it."""
    conditions = []
    for band, next_band in pairwise(config.credit_bands):
        within_upper = (
            credits < next_band.low if config.close_band_gaps else credits <= band.high
        )
        conditions.append((band, (credits >= band.low) & within_upper))
    highest = config.credit_bands[-1]
    return [*conditions, (highest, credits >= highest.low)]
