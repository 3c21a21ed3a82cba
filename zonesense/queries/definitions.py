"""The SQL definitions of the queries, in DuckDB's dialect, over views named after the input tables."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, including those that are only intermediate steps."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_FOLDER.iterdir()
        if path.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as common table expressions."""
    defined_names, ctes = set(names()), {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in defined_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
