"""Reference SQL for the reports, kept beside the operators as ``.sql`` files.

Each file states in plain SQL (DuckDB dialect, over the tables registered
as views under their own names) what one report returns. The tests run
them with DuckDB and compare the results with the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
