"""The DuckDB statements that restate the jobs' results, to check them by an independent route.

Each lies beside its job, as `<job>.sql`. A statement selects from the input tables by name, and
from other statements by their file names.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_check_sql(name: str) -> str:
    """The named statement, preceded by those that it builds on."""
    steps = list(TopologicalSorter(_build_dependency_graph(name)).static_order())
    definitions = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})" for step in steps
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_check_sql(name: str) -> bool:
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    used = [
        other
        for other in _TABLE_REFERENCE_PATTERN.findall(_load_statements()[name])
        if has_check_sql(other)
    ]
    graph = {name: used}
    for other in used:
        graph |= _build_dependency_graph(other)
    return graph
