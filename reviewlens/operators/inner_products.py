"""Each query vector's best items by inner product, without scoring every pair.

An inner product is at most the product of both lengths. So the longest items are scored first, for all
users. They leave each user with a score to beat, and only items long enough to beat it are looked
at afterwards. Items of similar length lie in packs, users with the same reach in chunks, and a chunk meets only the packs in
its reach. The result is the same as with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import scratch_path

#: Items scored for every user at first, and rows of a pack or chunk (on average).
HEAD = 4096
PACK = 2048
#: Lengths within a level differ by this factor at most; the last level holds all shorter items.
STEP = 1.1
LEVELS = 60

_FIRST = "user int, features array<float>, least double, room int, best array<struct<item: int, score: double>>"


def _length(features: str) -> Column:
    return F.sqrt(F.aggregate(F.col(features), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """All inner products, summed in a fixed order, so equal vectors always have equal scores."""
    out = np.zeros((len(users), len(items)))
    for i in range(users.shape[1]):
        out += users[:, i, None] * items[None, :, i]
    return out


def _matrix(features: pa.Array, rank: int) -> np.ndarray:
    return np.asarray(features.flatten(), float).reshape(-1, rank)


def _first_pass(head: np.ndarray, head_items: np.ndarray, k: int):
    """Best head items of each user among those not seen, and the score that other items must reach."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                s = scores(_matrix(part["features"], head.shape[1]), head)
                seen = [np.asarray(x or [], int) for x in part["seen_head"].to_pylist()]
                s[np.repeat(np.arange(len(s)), [len(x) for x in seen]), np.concatenate(seen)] = -np.inf
                best = np.argsort(-s, 1, kind="stable")[:, :k]
                top = np.take_along_axis(s, best, 1)
                least = top[:, k - 1] if best.shape[1] == k else np.full(len(s), -np.inf)
                found = top > -np.inf
                pairs = pa.StructArray.from_arrays([pa.array(head_items[best[found]], pa.int32()), pa.array(top[found])], ["item", "score"])
                ends = np.cumsum(found.sum(1), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["user"], part["features"], pa.array(least), part["room"],
                     pa.ListArray.from_arrays(np.concatenate([np.zeros(1, np.int32), ends]), pairs)],
                    ["user", "features", "least", "room", "best"])

    return find


def _meet(rank: int):
    """Items of a pack that reach the least score of a user in the chunk, the best ``room`` of them for each user."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                users, items = (pa.Table.from_struct_array(batch[side][i].values).combine_chunks() for side in ("users", "items"))
                u, p = (_matrix(t["features"].combine_chunks(), rank) for t in (users, items))
                least, room = np.asarray(users["least"]), np.asarray(users["room"])
                item = np.asarray(items["item"])
                for start in range(0, len(u), 256):
                    s = scores(u[start:start + 256], p)
                    row, col = np.nonzero(s >= least[start:start + 256, None])
                    order = np.lexsort((item[col], -s[row, col], row))
                    row, col = row[order], col[order]
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    row, col = (x[place < room[start + row]] for x in (row, col))
                    yield pa.RecordBatch.from_arrays([
                        users["user"].combine_chunks().take(pa.array(start + row)), pa.array(item[col], pa.int32()), pa.array(s[row, col])],
                        ["user", "item", "score"])

    return find


def _packed(rows: DataFrame, level: str, key: str, name: str, columns: list[str]) -> DataFrame:
    """``level, part`` and the rows of each as a list of about ``PACK``."""
    parts = rows.groupBy(level).agg(F.ceil(F.count(F.lit(1)) / PACK).cast("int").alias("parts"))
    return (rows.join(F.broadcast(parts), level)  # there are LEVELS + 1 at most
            .groupBy(level, F.pmod(F.xxhash64(key), "parts").cast("int").alias("part"))
            .agg(F.collect_list(F.struct(*columns)).alias(name)))


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int, rank: int, head: int = HEAD) -> DataFrame:
    """``user, item, score``: each user's ``k`` items with the highest inner product that ``seen`` doesn't pair with the user.

    ``users`` holds ``user, features`` and ``items`` holds ``item, features``, both with ``rank`` numbers; ids are
    integers. Of equal scores, the smaller item id wins. A user gets fewer than ``k`` items only if there are no more.
    """
    spark = users.sparkSession
    items = items.withColumn("length", _length("features"))
    longest = sorted(items.orderBy(F.desc("length"), "item").limit(head).collect(), key=lambda r: r["item"])
    if not longest:
        return spark.createDataFrame([], "user int, item int, score double")
    head_items = np.array([r["item"] for r in longest])
    places = F.broadcast(spark.createDataFrame([(r["item"], i) for i, r in enumerate(longest)], "item int, place int"))
    seen_head = seen.join(places, "item").groupBy("user").agg(F.collect_set("place").alias("seen_head"))
    rooms = seen.groupBy("user").agg((F.count(F.lit(1)) + k).cast("int").alias("room"))
    first_rows = (users.select("user", "features").join(seen_head, "user", "left").join(rooms, "user", "left")
                  .select("user", "features", "seen_head", F.coalesce("room", F.lit(k)).alias("room")))
    path = scratch_path(spark, "first-scores")
    first_rows.mapInArrow(_first_pass(np.array([r["features"] for r in longest], float), head_items, k), _FIRST).write.parquet(path)
    first = spark.read.parquet(path)

    top = min(r["length"] for r in longest)
    if top == 0:  # all other items are zero vectors, which only the ids tell apart
        top = 1.0
    others = items.join(places, "item", "left_anti").select("item", "features", F.when(F.col("length") <= top * STEP**-LEVELS, LEVELS).otherwise(
        F.floor(F.log(top / F.col("length")) / float(np.log(STEP)))).cast("int").alias("level"))
    # A rounding error must not hide a level, so the reach is a trifle longer.
    reach = F.when(F.col("least") <= 0, LEVELS).otherwise(F.least(F.lit(LEVELS), F.floor(
        F.log(_length("features") * top / F.col("least")) / float(np.log(STEP)) + 1e-6))).cast("int")
    open_users = first.select("user", "features", "least", "room", reach.alias("reach")).where("reach >= 0")
    packs = _packed(others, "level", "item", "items", ["item", "features"])
    sizes = F.broadcast(packs.groupBy("level").agg(F.max("part").alias("last")))
    chunks = _packed(open_users, "reach", "user", "users", ["user", "features", "least", "room"])
    pairs = (chunks.select("users", F.explode(F.sequence(F.lit(0), "reach")).alias("level")).join(sizes, "level")
             .select("users", "level", F.explode(F.sequence(F.lit(0), "last")).alias("part")).join(packs, ["level", "part"]))
    more = pairs.select("users", "items").mapInArrow(_meet(rank), "user int, item int, score double").join(seen, ["user", "item"], "left_anti")
    found = first.select("user", F.explode("best").alias("b")).select("user", "b.item", "b.score").unionByName(more)
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("user", "item", "score")
