"""DuckDB expected SQL for the jobs whose results can be stated exactly.

Each ``sql/<job>.sql`` file computes, over the input tables registered as
views under their own names, the rows the job of the same name returns.
Tests run both and compare the results as multisets. A first line
``-- compare parsed: a, b`` names JSON-text columns whose spelling (key
order, spacing, number format) may differ; compare those parsed.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


def parsed_columns(sql: str) -> list[str]:
    """JSON-text columns named by a ``-- compare parsed:`` first line."""
    first = sql.lstrip().splitlines()[0] if sql.strip() else ""
    prefix = "-- compare parsed:"
    if not first.startswith(prefix):
        return []
    return [c.strip() for c in first[len(prefix):].split(",") if c.strip()]


def exact_expected_sql() -> dict[str, str]:
    """The expected SQL whose results compare value for value."""
    return {name: sql for name, sql in expected_sql().items() if not parsed_columns(sql)}
