"""Reference SQL definitions of the reports, in the DuckDB dialect.

Each ``<name>.sql`` file next to a job's code is a reference query, not optimized for scale. It
documents the job and allows its output to be cross-checked on a second engine. A ``-- uses: a, b``
line declares the other definitions that the query depends on.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str) -> str:
    """Build a single query that computes ``name`` from the input tables, with dependencies as CTEs."""
    paths = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        if current not in queries:
            queries[current] = paths[current].read_text(encoding="utf-8")
            dependencies[current] = re.findall(
                r"\w+", " ".join(_USES_PATTERN.findall(queries[current]))
            )
            pending += dependencies[current]
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH {}\nSELECT * FROM {}".format(",\n".join(ctes), name)
