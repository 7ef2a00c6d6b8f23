"""DuckDB reference queries for validating the results of the Spark jobs.

Each query is stored in the `sql` directory next to the code it validates and runs against views named
after the source tables. A `-- uses: a, b` line declares other queries that it reads as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_query_names() -> set[str]:
    """Return all query names. A query named after a job computes that job's expected result."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def build_duckdb_sql(name: str) -> str:
    """Build self-contained SQL for the named query, including its dependencies as CTEs."""
    queries: dict[str, str] = {}
    _load_query_with_dependencies(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_query_with_dependencies(name: str, queries: dict[str, str]) -> None:
    if name in queries:
        return
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _load_query_with_dependencies(dependency, queries)
    queries[name] = sql
