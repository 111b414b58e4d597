"""Reading delimited review files and earlier jobs' key/value text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import scratch_path
from reviewlens.sources.lines import typed_reviews


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files of any size: ``file_name, split, place, line``.

    Large files are read in several splits by as many tasks. ``split`` is the byte at which a line's split begins, and
    ``place`` grows by one from line to line within it; :func:`with_line_numbers` turns them into line numbers.
    Only a newline ends a line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n")
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def with_line_numbers(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` rows of ``stored`` lines with their ``line_no`` in the whole file, from 1.

    ``stored`` must hold all lines as they were read, written to files, since ``place`` may
    differ from one reading to the next. Only one row per split is needed to number the lines.
    """
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file_name", "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).withColumn(
        "skipped", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).drop("n", "first")
    return wanted.join(splits, ["file_name", "split"]).withColumn("line_no", F.col("place") + F.col("skipped")).drop(
        "split", "place", "skipped")


def read_landed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Landed text files of any size as ``(file_name, line_no, line)``, one row per physical line.

    The lines are stored once below the checkpoint folder, in as many splits as Spark reads, and numbered from there. The
    final newline of a file ends its last line rather than starting a new one.
    """
    path = scratch_path(spark, "landed-lines")
    read_text_lines(spark, paths).write.parquet(path)
    stored = spark.read.parquet(path)
    return with_line_numbers(stored, stored).select("file_name", "line_no", "line")


def read_reviews(spark: SparkSession, paths: str | Sequence[str], on_bad: str = "fail") -> DataFrame:
    """Typed reviews from landed tab-separated files (ten fields by position).

    ``on_bad="fail"`` raises on the first line missing product, user, score or
    time, or holding an unparseable number; ``"drop"`` skips such lines. Large files are read in several splits.
    """
    return typed_reviews(read_text_lines(spark, paths), on_bad=on_bad)


def read_key_value(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """A previous job's text output as ``(key, value)``, split at the first tab.

    Lines with no tab have a null value.
    """
    lines = spark.read.text(path)
    tab = F.instr(F.col("value"), "\t")
    return lines.select(
        F.when(tab > 0, F.substring_index(F.col("value"), "\t", 1)).otherwise(F.col("value")).alias("key"),
        F.when(tab > 0, F.expr("substring(value, instr(value, '\t') + 1)")).alias("value"),
    )
