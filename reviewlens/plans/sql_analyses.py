"""The analyses as Spark SQL over a caller-named table.

The statements live beside this module as ``spark_sql/<name>.sql`` and take
named parameters (``:table``, ``:k``, ...); ``IDENTIFIER(:table)`` lets the
caller choose the input table or view without string splicing.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions import register_functions
from reviewlens.operators.affinity import DEFAULT_BLOCK_SIZE

_DIR = Path(__file__).resolve().parent / "spark_sql"

DEFAULTS = {
    "month_product_averages": {"rounding": "floor"},
    "user_product_averages": {"rounding": "floor"},
    "top_per_month": {"k": 5},
    "top_per_user": {"k": 10},
    "user_pairs": {"min_score": 4, "min_common": 3, "block_size": DEFAULT_BLOCK_SIZE},
    "blocked_likes": {"min_score": 4, "min_common": 3, "block_size": DEFAULT_BLOCK_SIZE},
    "pairs_from_blocked_likes": {"min_common": 3},
}


@cache
def statement(name: str) -> str:
    """The SQL text of analysis ``name``."""
    return (_DIR / f"{name}.sql").read_text()


def analyses() -> list[str]:
    """Names of the SQL analyses."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def run_sql(spark: SparkSession, analysis: str, **params) -> DataFrame:
    """Run SQL analysis ``analysis`` with named parameters.

    Table parameters (``table``, ``averages``) name a table or view. The
    session's SQL functions are registered first.
    """
    register_functions(spark)
    args = {**DEFAULTS.get(analysis, {}), **params}
    return spark.sql(statement(analysis), args=args)
