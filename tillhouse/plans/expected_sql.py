"""Load the DuckDB reference queries that define the expected output of each table and report.

The queries in the ``sql`` directories are written independently of the Spark code, for clarity
rather than speed, and the tests compare the two. A query can reference input tables and other SQL
files by name. SQL cannot train a model, so the queries in ``sql/over_scores`` read the stored Gold
and model tables instead.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
SQL_FILES = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
SCORE_SQL_FILES = {
    path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/over_scores/*.sql"))
}


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, so the statement reads only input tables."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in SQL_FILES and name not in ctes:
                cte_sql = SQL_FILES[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(sql)
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_expected_sql(name: str) -> str:
    """Build the self-contained reference query for a table or report."""
    return inline_dependencies(SQL_FILES[name].read_text())
