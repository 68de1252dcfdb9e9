"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each query is stored as `<name>.sql` next to the jobs. It defines a job's expected output as directly as possible,
without regard for scalability, and the tests compare the job against it. A `-- uses: a, b` line makes other queries
available as CTEs. `${a}` inlines a query as a subquery, so its input table names resolve in the scope where it appears.
"""

import re
from functools import cache
from pathlib import Path
from textwrap import indent


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{indent(_load_sql_files()[cte_name], '    ')}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({build_query(match[1])})", query)
