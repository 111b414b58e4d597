"""Catalog tables: declaring, appending to and materializing review tables.

Tables are external Parquet tables whose files live in folders this library
creates. Replacing a table re-points its name at a newly written folder, so
no run ever deletes files, and a reader of the old version is never broken.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.schema import REVIEW_COLUMNS
from reviewlens.session import scratch_path
from reviewlens.sources.lines import parse_review_lines, review_lines_as_table, typed_fields

REVIEW_DDL = (
    "id STRING, product_id STRING, user_id STRING, profile_name STRING, helpful_num INT, "
    "helpful_den INT, score INT, time BIGINT, summary STRING, text STRING"
)
LINE_TABLE_DDL = "file_name STRING, line_no BIGINT, " + ", ".join(f"{c} STRING" for c in REVIEW_COLUMNS)

#: Overwriting such a table replaces only the partitions that get rows.
REPLACES_PARTITIONS = "OPTIONS (partitionOverwriteMode 'dynamic')"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _location(spark: SparkSession, purpose: str, location: str | None) -> str:
    return location or scratch_path(spark, purpose)


def create_reviews_table(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Declare a typed review table if absent; returns its name.

    It is partitioned by ``load_id`` (the load that a row came with), so
    repeating one load replaces just that load's rows.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({REVIEW_DDL}, load_id STRING) "
        f"USING parquet {REPLACES_PARTITIONS} PARTITIONED BY (load_id) "
        f"LOCATION '{_location(spark, 'reviews-table', location)}'"
    )
    return name


def _ensure_ledger(spark: SparkSession, table: str) -> tuple[str, str]:
    """The tables of loads and of staged lines that belong to ``table``; made if absent."""
    loads, staged = f"{table}__loads", f"{table}__staged"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(loads)} (load_id STRING, state STRING) "
        f"USING parquet LOCATION '{scratch_path(spark, 'load-ledger')}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(staged)} (file_name STRING, line_no BIGINT, {REVIEW_DDL}, reason STRING, "
        f"line STRING, load_id STRING) USING parquet {REPLACES_PARTITIONS} PARTITIONED BY (load_id) "
        f"LOCATION '{scratch_path(spark, 'staged-lines')}'"
    )
    return loads, staged


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df``, replacing only the partitions it holds rows for."""
    df.write.mode("overwrite").insertInto(table)


def load_reviews(spark: SparkSession, reviews: DataFrame, table: str, load_id: str) -> DataFrame:
    """Append a typed review DataFrame to ``table`` as the load ``load_id``.

    Running it again with the same ``load_id`` replaces that load instead of
    adding it twice, also when it has no rows any more. Returns the table.
    """
    rows = reviews.select(*REVIEW_COLUMNS, F.lit(load_id).alias("load_id"))
    if rows.isEmpty():
        quoted = load_id.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION (load_id = '{quoted}')")
    else:
        overwrite_partitions(rows, table)
    return spark.table(table)


def append_landed_lines(spark: SparkSession, lines: DataFrame, table: str,
                        quarantine: str | None = None) -> DataFrame:
    """Append the valid lines not loaded before; set bad lines aside.

    A line is known by its file and number, so lines that a known file gets
    later are loaded too. The new lines are parsed once and staged as one load, which is then
    recorded. From there on, every step replaces what the same load wrote before: the
    typed rows, and the invalid lines with their reason under ``quarantine``
    (Parquet, by load). A rerun after a stop first finishes the recorded load, so every line
    is found exactly once. Returns the table.
    """
    loads, staged = _ensure_ledger(spark, table)

    def finish(load_id: str) -> None:
        rows = spark.table(staged).where(F.col("load_id") == load_id)
        overwrite_partitions(rows.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS, "load_id"), table)
        if quarantine:
            (rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", "load_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(quarantine))
        _record(spark, loads, load_id, "loaded")

    states = spark.table(loads).groupBy("load_id").agg(F.max(F.col("state") == "loaded").alias("loaded"))
    for row in states.where(~F.col("loaded")).collect():  # at most the load that was stopped
        finish(row["load_id"])
    known = spark.table(staged).join(states.select("load_id"), "load_id", "left_semi").select("file_name", "line_no")
    load_id = uuid.uuid4().hex
    pending = parse_review_lines(lines.join(known, ["file_name", "line_no"], "left_anti"))
    overwrite_partitions(pending.select(  # the raw text is kept only for rejected lines
        "file_name", "line_no", *typed_fields(), "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        F.lit(load_id).alias("load_id")), staged)
    if not spark.table(staged).where(F.col("load_id") == load_id).isEmpty():
        _record(spark, loads, load_id, "staged")
        finish(load_id)
    return spark.table(table)


def _record(spark: SparkSession, loads: str, load_id: str, state: str) -> None:
    spark.createDataFrame([(load_id, state)], "load_id string, state string").write.mode("append").insertInto(loads)


def create_landed_reviews_table(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Declare a table of typed rows from landed lines, partitioned by load, if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} (file_name STRING, line_no BIGINT, {REVIEW_DDL}, load_id STRING) "
        f"USING parquet {REPLACES_PARTITIONS} PARTITIONED BY (load_id) "
        f"LOCATION '{_location(spark, 'landed-reviews', location)}'"
    )
    return name


def create_rejects_table(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Declare a quarantine table of landed lines and reasons, partitioned by load, if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} (file_name STRING, line_no BIGINT, line STRING, reason STRING, "
        f"load_id STRING) USING parquet {REPLACES_PARTITIONS} PARTITIONED BY (load_id) "
        f"LOCATION '{_location(spark, 'line-rejects', location)}'"
    )
    return name


def append_review_files(spark: SparkSession, paths, table: str, quarantine: str | None = None) -> DataFrame:
    """Append the valid lines of landed tab-separated files to ``table`` (see :func:`append_landed_lines`)."""
    from reviewlens.sources.text import read_landed_files

    return append_landed_lines(spark, read_landed_files(spark, paths), table, quarantine)


def declare_review_text_table(spark: SparkSession, name: str, location: str) -> str:
    """Declare a ten-text-column catalog table over tab-separated files at ``location``.

    Fields are taken by position with no quoting or escaping; short lines
    get nulls and extra fields are dropped. The delimited-text reader skips
    blank lines; use :func:`declare_lines_table` to keep every line.
    """
    columns = ", ".join(f"{c} STRING" for c in REVIEW_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING csv "
        f"OPTIONS (sep '\\t', quote '', escape '', header 'false', mode 'PERMISSIVE') "
        f"LOCATION '{location}'"
    )
    return name


def declare_lines_table(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Declare a table of landed lines as ten text columns, if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({LINE_TABLE_DDL}) USING parquet "
        f"LOCATION '{_location(spark, 'lines-table', location)}'"
    )
    return name


def append_lines_table(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Append lines the table does not hold yet, by file and number, split into ten text fields.

    Rows already there are never rewritten. Returns the table.
    """
    present = spark.table(name).select("file_name", "line_no")
    new = review_lines_as_table(lines.join(present, ["file_name", "line_no"], "left_anti"))
    new.write.mode("append").insertInto(name)
    return spark.table(name)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and point table ``name`` at it.

    The previous version's catalog entry is dropped (``DROP TABLE IF
    EXISTS`` on an external table keeps its files); a managed table or a
    view of that name is never replaced. Between the two statements the name is
    briefly unknown to other sessions. Returns a scan of the table, so
    later steps read the stored rows instead of recomputing them.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table; it is left as it is")
    location = scratch_path(spark, f"table-{name.replace('.', '-')}")
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)
