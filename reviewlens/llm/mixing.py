"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that depends only on the
documents, gone through up to ``max_repeats`` times. A document's virtual finish time is
the number of words its source has handed out with half of it, divided by the source's weight, so a
source ends above or below its share by half a document at most.
Taking documents by finish time until the budget is used up gives every source its
share, and a source that runs dry leaves its share to the others.

Only ids, sizes and times are sorted; the texts stay where they are. What comes out is
one cut per source, and a document is taken if it stands before its source's cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root

#: A table of cuts with at most this many sources is broadcast; a larger one is joined by a shuffle.
BROADCAST_SOURCES = 50_000


def n_words(text: Column | str) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and with each row, in a total order over the whole table.

    The rows are range-partitioned and stored, so each partition adds up its own part
    behind the totals of the partitions before it.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(before), "_range")  # a row for each partition
            .withColumn(out, F.col("_before") + F.sum(value).over(within)).drop("_range", "_before"))


def shuffled_key(id_col: str, text_col: str) -> Column:
    """Place of a document in its source's queue; the same in every run."""
    return F.xxhash64(F.lit("queue"), id_col, text_col)


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """``source, source_size, weight, target`` from the size of each source.

    Sources take the weights in turn, by name, null last. The targets sum to all sizes. None exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * max_repeats
    queue = sizes.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))
    # If the k sources that fill up first are full, the others share the rest at one level of words per unit
    # of weight. The level that holds is the highest over all k.
    ahead = Window.orderBy(cap / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(ahead), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))))
    return queue.withColumn("_level", level).select(
        "source", "source_size", "weight",
        F.least(cap, F.max("_level").over(everything) * F.col("weight")).cast("double").alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: ``source, source_size, weight, target, cut``.

    ``cut`` is the last document taken: its round (from 0) and its key. It is null for a source of which nothing is taken.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col(source_col).alias("source"), shuffled_key(id_col, text_col).alias("key"),
                        n_words(text_col).alias("size")).checkpoint()
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats).checkpoint()
    by_name = F.col("source").asc_nulls_last()
    bases = targets.withColumn("base", F.sum("source_size").over(
        Window.orderBy(by_name).rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size"))
    queued = running_total(sized, [by_name, F.col("key")], "size", "up_to")
    timed = _with_source(queued, bases, "source").select(
        "source", "key", "size", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(max_repeats - 1)),
            lambda r: (r * F.col("source_size") + F.col("up_to") - F.col("base") - F.col("size") / 2) / F.col("weight"))).alias("round", "finish"))
    budget = sized.agg(F.sum("size")).first()[0] or 0
    taken = running_total(timed, [F.col("finish"), by_name, F.col("round"), F.col("key")], "size", "spent").where(
        F.col("spent") <= budget)
    cuts = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("round", "key")).alias("cut"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").checkpoint()


def _with_source(rows: DataFrame, sources: DataFrame, source_col: str) -> DataFrame:
    """Each row with its source's plan: the other columns of ``sources``."""
    key = unused_name(rows, "_source")
    renamed = sources.withColumnRenamed("source", key)
    if sources.count() <= BROADCAST_SOURCES:
        renamed = F.broadcast(renamed)
    return rows.join(renamed, rows[source_col].eqNullSafe(F.col(key))).drop(key)


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores behind it as it takes to differ from all columns, whatever their case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", out: str = "_mix") -> DataFrame:
    """``docs`` with a struct column ``out``: ``copies`` (times the mix takes the row), ``source_size`` and ``target``.

    Rows that repeat both id and text stand at one place and are taken alike. ``out`` must not be a column of ``docs``.
    """
    own = unused_name(docs, "_plan")
    joined = _with_source(docs, plan.select("source", F.struct("source_size", "target", "cut").alias(own)), source_col)
    before_cut = (shuffled_key(id_col, text_col) <= F.col(f"{own}.cut.key")).cast("int")
    return joined.withColumn(out, F.struct(
        F.when(F.col(f"{own}.source_size") == 0, F.lit(1))
        .otherwise(F.coalesce(F.col(f"{own}.cut.round") + before_cut, F.lit(0))).alias("copies"), f"{own}.source_size", f"{own}.target",
    )).drop(own)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, in no order.

    A source without any words comes back as it is. All columns stay, whatever their names.
    """
    plan = plan_mix(docs, **options)
    names = {k: v for k, v in options.items() if k.endswith("_col")}
    out = unused_name(docs, "_mix")
    taken = with_copies(docs, plan, **names, out=out).where(F.col(f"{out}.copies") > 0)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(f"{out}.copies"))).alias(unused_name(docs, "_copy"))).select(*docs.columns)
