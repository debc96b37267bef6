"""The ordered rules that route students to career advisors."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_compact, col, lit, when

from termwise import codes
from termwise.config import ReportConfig
from termwise.functions.choices import case_when, isin_compact
from termwise.sources.bounded import collect_bounded

MAX_RULES = 500

# Enrollment columns that rules match on, and the rule columns with their include/exclude lists.
ROUTING_COLUMNS = ("level_code", "partnership", "campus", "program")
_INCLUDE_LIST_COLUMNS = {
    "level_code": "level_in",
    "partnership": "partnership_in",
    "campus": "campus_in",
    "program": "program_in",
}
_EXCLUDE_LIST_COLUMNS = {
    "level_code": "level_not_in",
    "partnership": "partnership_not_in",
    "campus": "campus_not_in",
}


@dataclass(frozen=True)
class AdvisorRule:
    """A routing rule with required and excluded values per enrollment column."""

    number: int
    advisor: str
    required: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    excluded: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @cached_property
    def matches(self) -> Column:
        """True if all conditions hold. Nulls satisfy neither include nor exclude conditions."""
        conditions = [
            isin_compact(col(name), values) for name, values in self.required.items()
        ]
        conditions += [
            ~isin_compact(col(name), values) for name, values in self.excluded.items()
        ]
        return reduce(operator.and_, conditions) if conditions else lit(True)


class AdvisorRules:
    """Rules in order of precedence, as expressions over the `ROUTING_COLUMNS` of an enrollment."""

    def __init__(self, rules: Iterable[AdvisorRule]):
        self.rules = sorted(rules, key=lambda rule: rule.number)
        self.advisors = list(dict.fromkeys(rule.advisor for rule in self.rules))

    @classmethod
    def read(cls, rules_df: DataFrame, config: ReportConfig) -> AdvisorRules:
        return cls(
            AdvisorRule(
                row.rule_no,
                row.advisor,
                _parse_conditions(row, _INCLUDE_LIST_COLUMNS, config),
                _parse_conditions(row, _EXCLUDE_LIST_COLUMNS, config),
            )
            for row in collect_bounded(rules_df, "advisor rules", MAX_RULES)
        )

    def winning_rule(self) -> Column:
        return case_when((rule.matches, rule.number) for rule in self.rules).cast(
            "bigint"
        )

    def advisor(self) -> Column:
        return case_when(
            ((rule.matches, rule.advisor) for rule in self.rules), codes.UNASSIGNED
        )

    def matching_rules(self) -> Column:
        """Return the numbers of all matching rules in order of precedence."""
        rule_numbers = array(*(when(rule.matches, rule.number) for rule in self.rules))
        return array_compact(rule_numbers.cast("array<bigint>"))


def _parse_conditions(
    row: Row, list_columns: Mapping[str, str], config: ReportConfig
) -> dict[str, tuple[str, ...]]:
    conditions = {
        enrollment_col: tuple(value for value in row[rule_col] if value)
        for enrollment_col, rule_col in list_columns.items()
        if row[rule_col] is not None
    }
    if "partnership" in conditions:
        conditions["partnership"] = config.respelled(conditions["partnership"])
    return conditions
