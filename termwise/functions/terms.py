"""Column expressions that parse term codes (YYYYTT) without a calendar lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, substring

from termwise import codes
from termwise.functions.choices import lookup

# Terms with season digits at or above this value belong to the next academic year.
ACADEMIC_YEAR_START_SEASON = 90


def year_digits(term: Column) -> Column:
    return substring(term.cast("string"), 1, 4)


def season_digits(term: Column) -> Column:
    return substring(term.cast("string"), 5, 2)


def season_and_year(term: Column) -> Column:
    """Format a term code, e.g. 202110 as 'Winter 2021'. Return null if the season is unknown."""
    return concat(
        lookup(season_digits(term), codes.SEASONS), lit(" "), year_digits(term)
    )


def academic_year(term: Column) -> Column:
    """Return a term's academic year. Year Y runs from Fall of Y-1 through Summer of Y."""
    is_next_year = term % codes.TERM_CODE_YEAR_OFFSET >= ACADEMIC_YEAR_START_SEASON
    return floor(term / codes.TERM_CODE_YEAR_OFFSET) + is_next_year.cast("int")
