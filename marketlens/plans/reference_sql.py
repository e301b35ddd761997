"""Reference SQL (DuckDB dialect) stating what queries return, used as independent tests.

Each statement reads the tables as views named after them and computes the
query's whole result by brute force. Statements live as ``.sql`` files next to
this module, named after the query they check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
