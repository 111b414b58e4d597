"""Loading the review data set's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.schema import REVIEW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data set folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``product_reviews`` table with its ten columns in order."""
    return load_table(spark, data_dir, "product_reviews").select(*REVIEW_COLUMNS)


def load_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed review lines: ``file_name, line_no, line``."""
    return load_table(spark, data_dir, "review_lines").select("file_name", "line_no", "line")


def load_liker_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved first-stage output of the similar-users job: ``file_name, line_no, line``."""
    return load_table(spark, data_dir, "liker_pair_lines").select("file_name", "line_no", "line")
