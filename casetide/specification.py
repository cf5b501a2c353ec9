"""Independent reference queries in DuckDB SQL that specify each job's expected output.

The statements are stored one per file in the ``sql`` folders next to the jobs. A statement can
select from the input tables and reference other statements by file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("casetide.plans", "casetide.streaming")


@cache
def _load_sql_bodies() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files(package) / "sql").iterdir()
    }


def _get_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", _load_sql_bodies()[name]
    )
    return sorted(_load_sql_bodies().keys() & set(referenced_tables))


def build_statement(name: str) -> str:
    """Build the statement ``name``, including its dependencies as common table expressions."""
    graph, stack = {}, [name]
    while stack:
        current = stack.pop()
        graph[current] = _get_dependencies(current)
        stack += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    ctes = [
        f"{cte} AS (\n{_load_sql_bodies()[cte]})"
        for cte in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def get_statement_names() -> set[str]:
    return set(_load_sql_bodies())
