"""Access to the DuckDB statements kept beside each analysis.

Each ``<analysis>.sql`` file states, in plain SQL over the same tables, what
the analysis of that name returns; the test suite compares the two.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql") if p.parent.name != "spark_sql"}


def duckdb_statement(name: str) -> str:
    """The DuckDB statement for analysis ``name``."""
    return _index()[name].read_text()


def duckdb_statements() -> dict[str, str]:
    """Every DuckDB statement, by analysis name."""
    return {name: path.read_text() for name, path in sorted(_index().items())}
