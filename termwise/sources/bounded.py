"""Size checks for configuration collected to the driver and sets aggregated into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from termwise.errors import SourceError

MAX_SET_ITEMS = 1_000_000


def collect_bounded(df: DataFrame, description: str, max_rows: int) -> list[Row]:
    """Collect a small DataFrame, raising `SourceError` above `max_rows` instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SourceError(f"the source has more than {max_rows} {description}")
    return rows


def require_bounded_sets(
    df: DataFrame,
    key: Sequence[str],
    item_cols: Sequence[str],
    limit: int = MAX_SET_ITEMS,
) -> None:
    """Raise `SourceError` if any `key` has too many distinct items to collect into an array.

    The global distinct count is usually within the limit, which avoids a shuffle by key.
    """
    if df.select(*item_cols).distinct().count() <= limit:
        return
    set_sizes = df.select(*key, *item_cols).distinct().groupBy(*key).count()
    if (
        oversized_key := set_sizes.where(set_sizes["count"] > limit)
        .drop("count")
        .first()
    ):
        raise SourceError(
            f"{oversized_key.asDict()} has more than {limit} values of {', '.join(item_cols)}"
        )
