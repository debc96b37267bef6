"""Conditional expressions and small static lookups.

Each list of literals is passed to Spark as a single SQL expression. One call per value would
noticeably slow down building a query plan as large as the roster's.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    expr,
    get,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)

LiteralValue = str | int | None


def case_when(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN from ordered (condition, value) pairs. Null conditions do not match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    if case_expr is None:
        return lit(otherwise)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def lookup(key: Column, mapping: Mapping[LiteralValue, LiteralValue]) -> Column:
    """Look up `key` in a small mapping, returning null if absent. Integers become bigints."""
    return try_element_at(
        expr(f"map({_to_sql_literals(chain(*mapping.items()))})"), key
    )


def isin_pushdown(column: str, values: Sequence[LiteralValue]) -> Column:
    """Build an IN predicate that can be pushed down to the scan."""
    return expr(f"`{column}` in ({_to_sql_literals(values)})" if values else "false")


def isin_compact(column: Column, values: Sequence[str]) -> Column:
    """Like `isin`, but the generated code stays small enough to compile for any list length."""
    return array_contains(text_array(values), column)


def element_at_or_null(values: Column, position: Column) -> Column:
    """Return the array element at a 1-based position, or null if out of bounds."""
    return get(values, (position - 1).cast("int"))


def integer_array(values: Iterable[int | None]) -> Column:
    return expr(f"cast(array({_to_sql_literals(values)}) as array<bigint>)")


def text_array(values: Iterable[str | None]) -> Column:
    return expr(f"cast(array({_to_sql_literals(values)}) as array<string>)")


def clamp(value: Column, low: float, high: float, default: float) -> Column:
    """Clamp `value` to [low, high], first replacing null with `default`."""
    return greatest(least(coalesce(value, lit(default)), lit(high)), lit(low))


def _to_sql_literals(values: Iterable[LiteralValue]) -> str:
    return ", ".join(map(_to_sql_literal, values))


def _to_sql_literal(value: LiteralValue) -> str:
    if isinstance(value, str):
        # Hex-encode strings to avoid quote escaping and Spark's variable substitution.
        return f"string(x'{value.encode().hex()}')"
    return "null" if value is None else f"{value:d}L"
