"""Exact duplicates by a tree of merges over sorted runs of text digests.

Every stored partition of the documents is a run: one entry per distinct digest, sorted, with
the id that stays and the number of copies. In each round, runs whose numbers
differ only in their last base-16 digit merge into one: their entries come together in order, and
one pass joins neighbours that stand for the same text. A text that fills a third of the table reaches the last
round as one entry per run and never as all of its rows. Runs are cut at the same digests everywhere, so many tasks share even
the last merge. The answer then goes back the same way: first to the entries of the first runs, then to the documents of each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.words import slices
from reviewlens.session import checkpoint_root

#: Runs that merge into one in each round.
FAN_IN = 16

#: Entries with the same run, digest and length are one text.
_TEXT = ["run", "text_sha256", "n_bytes"]


def merge_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each text from sorted entries, with the id of the first one and the sum of ``group_size``.

    The last entry of a batch is held back, since the next batch may begin with the same text.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        # Columns without nulls may say so in one batch only, so both get the same schema.
        before = [] if held is None else [pa.RecordBatch.from_arrays(held.columns, batch.schema.names)]
        rows = pa.Table.from_batches([*before, pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)]).combine_chunks()
        new = np.ones(rows.num_rows, bool)
        new[1:] = ~np.logical_and.reduce([
            np.asarray(pc.equal(rows[c].slice(1), rows[c].slice(0, rows.num_rows - 1))) for c in _TEXT])
        starts = np.flatnonzero(new)
        sizes = np.add.reduceat(np.asarray(rows["group_size"]), starts)
        entries = rows.take(starts).set_column(rows.schema.get_field_index("group_size"), "group_size", pa.array(sizes)).to_batches()
        merged = pa.Table.from_batches(entries).combine_chunks().to_batches()[0]
        held = merged.slice(len(starts) - 1)
        yield merged.slice(0, len(starts) - 1)
    if held is not None:
        yield held


@F.arrow_udf(T.StringType())
def folded_sha256(text: pa.Array) -> pa.Array:
    """Column of SHA-256 digests (lowercase hex) of the UTF-8 texts with A-Z lower-cased. A null text is empty."""
    return pa.array([hashlib.sha256(t.lower()).hexdigest() for some in slices(text) for t in some], pa.string())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they differ at most in the case of A-Z; null counts as
    empty. Of equal texts, the row with the smallest or largest id stays. Rows without an
    id are dropped copies where a row with one exists, and have a null ``keep_id`` otherwise (all
    of them stay then). Rows that repeat the id that stays are all marked as kept.
    """
    column = F.col("keep_id")
    best = {"smallest": column.asc_nulls_last(), "largest": column.desc_nulls_last()}[keep]
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), folded_sha256(text_col).alias("text_sha256"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).alias("n_bytes"),
    ).withColumn("run", F.spark_partition_id()).checkpoint()
    # Entries are told apart by digest and length, so a kept id always stands for a text of the same length.
    text = _TEXT[1:]

    def merged(runs: DataFrame, run: Column) -> DataFrame:
        moved = runs.withColumn("run", run.cast("int")).select(*_TEXT, "keep_id", "group_size")
        dealt = moved.repartition("run", F.substring("text_sha256", 1, 4)).sortWithinPartitions(*_TEXT, best)
        return dealt.mapInArrow(merge_sorted, moved.schema)

    own = rows.withColumnRenamed("id", "keep_id").withColumn("group_size", F.lit(1).cast("long")).select(*_TEXT, "keep_id", "group_size")
    first = own.sortWithinPartitions(*_TEXT, best).mapInArrow(merge_sorted, own.schema)
    runs, left = first, 1 + (rows.agg(F.max("run")).first()[0] or 0)
    while left > 1:
        runs, left = merged(runs, F.floor(F.col("run") / FAN_IN)), -(-left // FAN_IN)
    answers = first.select("run", *text).join(runs.drop("run"), text)
    return rows.join(answers, ["run", *text]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
