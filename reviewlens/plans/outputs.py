"""Publishing a job's result: store it once, then write text outputs from it."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import scratch_path
from reviewlens.sinks.text import write_lines

LineMaker = Callable[[DataFrame], DataFrame]


def run_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """``output_dir`` if given, else a new folder under the checkpoint root."""
    return output_dir.rstrip("/") if output_dir else scratch_path(spark, job)


def publish(spark: SparkSession, result: DataFrame, folder: str,
            text_outputs: Mapping[str, LineMaker] | None = None) -> DataFrame:
    """Write ``result`` to ``<folder>/result`` (Parquet), then each text output.

    The text outputs read the stored rows, so the analysis runs once. Returns
    a scan of the stored result, which also cuts the lineage.
    """
    path = f"{folder}/result"
    result.write.parquet(path)
    stored = spark.read.parquet(path)
    for name, make_lines in (text_outputs or {}).items():
        write_lines(make_lines(stored), f"{folder}/{name}")
    return stored
