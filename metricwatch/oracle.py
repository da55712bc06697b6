"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``<query>.sql`` file beside the jobs in ``metricwatch/plans`` computes that query's
result from the raw tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
