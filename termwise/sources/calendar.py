"""The term calendar, resolved against a report's year and as-of date.

The calendar grows by a few rows a year regardless of the number of students. Resolving it before
building a plan turns the current term and reporting terms into literals, which enables partition
and row group pruning. It also makes every calendar lookup an expression instead of a join on a key
that is skewed toward a few terms.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    date_from_unix_date,
    lit,
    nullif,
    unix_date,
    when,
    zip_with,
)

from termwise.config import ReportConfig
from termwise.functions.choices import (
    integer_array,
    element_at_or_null,
    isin_pushdown,
    text_array,
)
from termwise.sources.bounded import collect_bounded

MAX_TERMS = 10_000
_EPOCH = date(1970, 1, 1)


class Term(NamedTuple):
    code: int
    description: str | None
    academic_year: int | None
    start_date: date | None

    def is_named(self, seasons: tuple[str, ...], academic_year: int) -> bool:
        return self.academic_year == academic_year and (
            self.description or ""
        ).startswith(seasons)


class TermList:
    """Terms sorted by code. Codes are unevenly spaced, so term offsets use list positions."""

    def __init__(self, terms: Iterable[Term]):
        self.terms = sorted(terms, key=lambda term: term.code)
        self.codes = [term.code for term in self.terms]

    def __len__(self) -> int:
        return len(self.terms)

    def where(self, predicate: Callable[[Term], bool]) -> TermList:
        return TermList(filter(predicate, self.terms))

    @cached_property
    def code_array(self) -> Column:
        return integer_array(self.codes)

    @cached_property
    def _descriptions(self) -> Column:
        return text_array(term.description for term in self.terms)

    @cached_property
    def start_days(self) -> Column:
        """The start dates as days since the Unix epoch."""
        return integer_array(
            (term.start_date - _EPOCH).days if term.start_date else None
            for term in self.terms
        )

    def contains(self, column: str = "term_code") -> Column:
        return isin_pushdown(column, self.codes)

    def position(self, column: str = "term_code") -> Column:
        """Return the term's 1-based position, or null if it is not in the list."""
        return nullif(array_position(self.code_array, col(column)), lit(0)).cast("int")

    def last_through(self, column: str = "term_code") -> Column:
        """Return the highest listed code less than or equal to `column`, or null if none exists."""
        return array_max(F.filter(self.code_array, lambda code: code <= col(column)))

    def code_at(self, position: Column) -> Column:
        return element_at_or_null(self.code_array, position)

    def code_named(self, description: Column) -> Column:
        """Return the lowest code whose description matches exactly, or null if none does."""
        return self.code_at(array_position(self._descriptions, description))

    def description_at(self, position: Column) -> Column:
        return element_at_or_null(self._descriptions, position)

    def academic_year_at(self, position: Column) -> Column:
        return element_at_or_null(
            integer_array(term.academic_year for term in self.terms), position
        ).cast("int")

    def start_date_at(self, position: Column) -> Column:
        return date_from_unix_date(
            element_at_or_null(self.start_days, position).cast("int")
        )


class TermCalendar:
    """The term lists used by the reports.

    `current` is the highest code that started strictly before the as-of date: a term becomes
    current on its second day and remains current through the following break. If no term has
    started, `current` is None, comparisons with it match no rows, and the derived lists are empty.
    """

    def __init__(self, terms: Iterable[Term], config: ReportConfig):
        self.all = TermList(terms)
        self.regular = self.all.where(
            lambda term: str(term.code)[4:6] in config.regular_seasons
        )
        self.reporting = self.all.where(
            lambda term: term.is_named(config.reporting_seasons, config.year)
            or term.is_named(config.carried_over_seasons, config.year - 1)
        )
        started = self.all.where(
            lambda term: (term.start_date or date.max) < config.as_of
        )
        self.current: int | None = max(started.codes, default=None)
        self.elapsed = self.all.where(
            lambda term: bool(started) and term.code <= self.current
        )
        self.ahead = self.all.where(
            lambda term: bool(started) and term.code >= self.current
        )
        self.regular_ahead = self.ahead.where(
            lambda term: term.code in self.regular.codes
        )

    @classmethod
    def read(cls, termcodes: DataFrame, config: ReportConfig) -> TermCalendar:
        terms_df = termcodes.select(
            "term_code", "term_desc", "academic_year", "start_date"
        )
        return cls(
            (Term(*row) for row in collect_bounded(terms_df, "terms", MAX_TERMS)),
            config,
        )

    @cached_property
    def current_code(self) -> Column:
        return lit(self.current).cast("bigint")

    def regular_through(self, column: str = "term_code") -> Column:
        """Count the regular terms up to and including the calendar term in `column`."""
        counts = (bisect_right(self.regular.codes, code) for code in self.all.codes)
        return element_at_or_null(
            integer_array(counts), self.all.position(column)
        ).cast("int")

    def current_on(self, as_of: Column) -> Column:
        """Return the current term as of a date, or null on or before the first term's start."""
        started_codes = zip_with(
            self.all.code_array,
            self.all.start_days,
            lambda code, start_day: when(start_day < unix_date(as_of), code),
        )
        return array_max(started_codes)
