"""DuckDB statements that state what a query returns, over views named after the tables.

Each `sql/<query>.sql` file is written independently of the Spark code, from
the definition of the query's result; the tests run both and compare the rows
as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES: dict[str, str] = load_oracles()
