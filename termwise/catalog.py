"""Registry of queries and jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "streaming", "models", "extracts")

Query = Callable[..., DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Discover the public functions in `PACKAGES` whose first parameters are `(spark, source)`."""
    queries = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"termwise.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
