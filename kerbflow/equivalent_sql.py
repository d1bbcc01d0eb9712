"""DuckDB SQL reference implementations used to cross-check query results in tests.

Statements live in each subpackage's ``sql`` folder, one file per result. They reference input
tables by name and each other by file name. They favour readability over speed; no job runs them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load every SQL file in the package, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def equivalent_sql(name: str) -> str:
    """Return the self-contained reference SQL for a query."""
    return inline_dependencies(statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the SQL files that ``statement`` transitively depends on as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(statements()[name])
        pending += dependencies[name]
    if not dependencies:
        return statement
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{statements()[name]})" for name in cte_names)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _find_dependencies(statement: str) -> list[str]:
    return [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement)
        if name in statements()
    ]
