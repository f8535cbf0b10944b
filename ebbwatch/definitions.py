"""Reference DuckDB SQL queries that the tests compare job output against.

Each query is a file in a `sql` directory next to the jobs. It can reference the stored tables, and any other
query by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_load_sql_files())


def build_query(name: str) -> str:
    """Build the named query as a single statement over the stored tables, with its dependencies as CTEs."""
    deps, unvisited = {}, [name]
    while unvisited:
        current = unvisited.pop()
        deps[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[current]))
            & set(names())
        )
        unvisited += deps[current]
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]}\n)"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
