"""Reference SQL implementations of the queries, runnable in DuckDB.

The statements are in the `sql` folders beside the queries. They are written for clarity rather
than scale, and the tests compare the Spark results against them. They read source tables by name
and run parameters from `settings`, and include one another through `${name}` placeholders.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Return the fully rendered SQL for the named query, using the default configuration."""
    return f"WITH settings AS {_render_subquery('default_settings')}\nSELECT * FROM {_render_subquery(name)}"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _render_subquery(name: str) -> str:
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: _render_subquery(identifier)
        for identifier in template.get_identifiers()
    }
    return f"(\n{template.substitute(subqueries)})"
