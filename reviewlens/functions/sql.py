"""Named SQL functions, so SQL analyses can bucket months like the DataFrame API."""

from __future__ import annotations

from pyspark.sql import SparkSession

MONTH_FUNCTION = "review_month"

# UTC 'yyyyMM' of Unix seconds by integer day arithmetic; null in, null out.
_MONTH_BODY = """
CASE WHEN t IS NULL THEN NULL ELSE format_string('%04d%02d',
  year(date_from_unix_date(try_cast((t - pmod(t, 86400L)) div 86400L AS INT))),
  month(date_from_unix_date(try_cast((t - pmod(t, 86400L)) div 86400L AS INT)))) END
"""


def register_functions(spark: SparkSession) -> list[str]:
    """Register the session's SQL helpers and return their names.

    ``review_month(t BIGINT) -> STRING`` gives the UTC calendar month of Unix
    seconds as 'yyyyMM'. It is a SQL function, so Catalyst inlines it and it
    stays inside generated code.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {MONTH_FUNCTION}(t BIGINT) "
        f"RETURNS STRING RETURN {_MONTH_BODY}"
    )
    return [MONTH_FUNCTION]
