"""Column expressions for arrays of spans within a row, using only Spark built-in functions.

A span is a struct with a zero-based `start` and an exclusive `end`. A long text can contain very
many spans, so no function here takes quadratic time in the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of `values` with `combine`, in O(log n) doubling steps."""

    def step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - offset), x), x)
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), initial, step
        )

    return let(values, scan)


def merge_overlapping(spans: Column) -> Column:
    """Sort spans by start and merge each overlapping group by extending its first span."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when((i == 0) | (span["start"] >= get(max_ends, i - 1)), i)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first: Column, i: Column) -> Column:
                last = coalesce(get(group_starts, i + 1), size(ordered)) - 1
                return ordered[first].withField("end", max_ends[last])

            return transform(group_starts, merge_group)

        return let(
            F.filter(transform(ordered, mark_group_start), lambda i: i.isNotNull()),
            merge_groups,
        )

    return let(
        array_sort(spans, lambda a, b: signum(a["start"] - b["start"]).cast("int")),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda ends: merge(ordered, ends)
        ),
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def replace_spans(
    content: Column,
    spans: Column,
    replacement_fn: Callable[[Column], Column] = lambda span: lit(b""),
) -> Column:
    """Return the bytes of `content` with each span replaced by `replacement_fn(span)`.

    The spans must be sorted and must not overlap.
    """

    def apply_replacements(args: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            span = get(args["spans"], i)
            end = coalesce(span["start"], length(args["content"]))
            replacement = when(span.isNotNull(), replacement_fn(span)).otherwise(
                lit(b"")
            )
            return concat(
                args["content"].substr(start + 1, end - start), replacement
            ).cast("string")

        starts = concat(array(lit(0)), args["spans"]["end"])
        # Spark's binary/string casts preserve the bytes, even if a multi-byte character is split.
        return array_join(transform(starts, build_segment), "").cast("binary")

    return let(
        struct(content.alias("content"), spans.alias("spans")), apply_replacements
    )
