"""Exactly-once results from ``foreachBatch``: per-batch folders plus commit markers.

A micro-batch writes each of its outputs to ``<root>/<name>/batch=<id>/attempt=<uuid>``
and then a marker to ``<root>/_commits/batch=<id>/attempt=<uuid>``. If the
query stops after the marker but before Spark records the batch, the restart
replays the same batch id with the same input and writes a second, identical
attempt. Readers keep one committed attempt per batch (the smallest id), so
nothing counts twice, no attempt's files are ever deleted, and an attempt
without a marker (cut off mid-write) is ignored.

A long-running stream compacts: :meth:`BatchLedger.compact` merges an
output's committed batches up to N into one snapshot, committed by its own
marker. Readers take the newest committed snapshot and add only the batches
after it; the superseded batch folders stay in place for a retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"
SNAPSHOT_COMMITS = "_snapshot_commits"


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


class BatchLedger:
    """Per-batch outputs under ``root``, readable as committed tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch={batch_id}/attempt={attempt}"

    def attempt(self) -> str:
        """A new attempt id for one execution of a micro-batch.

        Ids start with a letter, so partition discovery reads them as text.
        """
        return "a" + uuid.uuid4().hex

    def write(self, df: DataFrame, name: str, batch_id: int, attempt: str) -> None:
        """Write one output of a micro-batch attempt."""
        df.write.parquet(self._path(name, batch_id, attempt))

    def written(self, name: str, schema: str, batch_id: int, attempt: str) -> DataFrame:
        """What this attempt has written of an output, before its commit."""
        return self.spark.read.schema(schema).parquet(self._path(name, batch_id, attempt))

    def commit(self, batch_id: int, attempt: str) -> None:
        """Mark an attempt complete; call after all of its outputs are written."""
        self._marker(self._path(COMMITS, batch_id, attempt), batch_id)

    def _marker(self, path: str, value: int) -> None:
        marker = self.spark.createDataFrame([(value,)], T.StructType([T.StructField("id", T.LongType())]))
        marker.write.parquet(path)

    def _read_markers(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except Exception as err:
            if _missing(err):
                return None
            raise

    def _committed(self, after: int, before_batch: int | None) -> DataFrame | None:
        commits = self._read_markers(f"{self.root}/{COMMITS}")
        if commits is None:
            return None
        commits = commits.where(F.col("batch") > after)
        if before_batch is not None:
            commits = commits.where(F.col("batch") < before_batch)
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def last_batch(self) -> int | None:
        """The largest committed batch id, or None before any commit."""
        commits = self._read_markers(f"{self.root}/{COMMITS}")
        return None if commits is None else commits.agg(F.max("batch")).first()[0]

    def _snapshot(self, name: str, before_batch: int | None) -> tuple[int, str] | None:
        marks = self._read_markers(f"{self.root}/{SNAPSHOT_COMMITS}/{name}")
        if marks is None:
            return None
        if before_batch is not None:
            marks = marks.where(F.col("upto") < before_batch)
        row = marks.groupBy("upto").agg(F.min("snap").alias("snap")).orderBy(F.desc("upto")).first()
        return None if row is None else (row["upto"], row["snap"])

    def read(self, name: str, schema: str, before_batch: int | None = None) -> DataFrame:
        """Committed rows of output ``name`` (empty with ``schema`` before any).

        ``before_batch`` keeps only batches with smaller ids, which is what a
        micro-batch reads as earlier state, also when it is replayed.
        """
        empty = self.spark.createDataFrame([], schema)
        snapshot = self._snapshot(name, before_batch)
        after = -1
        parts = []
        if snapshot is not None:
            after, snap = snapshot
            parts.append(self.spark.read.schema(schema).parquet(
                f"{self.root}/{SNAPSHOTS}/{name}/upto={after}/snap={snap}"))
        committed = self._committed(after, before_batch)
        if committed is not None:
            try:
                rows = self.spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(
                    f"{self.root}/{name}")
                parts.append(rows.join(committed, ["batch", "attempt"], "left_semi").drop("batch", "attempt"))
            except Exception as err:
                if not _missing(err):
                    raise
        result = empty
        for part in parts:
            result = result.unionByName(part)
        return result

    def compact(self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                upto: int | None = None) -> int | None:
        """Merge output ``name`` through batch ``upto`` (default: the last) into a snapshot.

        ``merge`` turns the committed rows into an equivalent smaller set
        (for example summing partial counts per key). Returns the batch id the
        snapshot covers.
        """
        upto = self.last_batch() if upto is None else upto
        if upto is None:
            return None
        merged = merge(self.read(name, schema, before_batch=upto + 1))
        snap = "s" + uuid.uuid4().hex
        merged.write.parquet(f"{self.root}/{SNAPSHOTS}/{name}/upto={upto}/snap={snap}")
        self._marker(f"{self.root}/{SNAPSHOT_COMMITS}/{name}/upto={upto}/snap={snap}", upto)
        return upto
