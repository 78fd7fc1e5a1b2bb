"""Reference SQL for DuckDB, one file per job under ``sql/``, named for what it computes.

Each file is a single query over the dataset tables registered as views under
their names (``raw_events``, ``silver_events``, ``gold_marks``, ...).  They state
the jobs' results independently of Spark and are used to check them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
