"""Exact join of documents whose sets of word shingles are similar (Jaccard similarity).

**Candidates.** Each set is cut into parts by the hash of its shingles. Similar sets differ in so few
shingles that some parts must be equal, so only documents with an equal part can be similar. There
are a few more parts than that needs, which allows every document to ignore as many of its
most common parts: those filled by passages that very many documents share.

**Groups.** Documents with an equal part are first compared with one of them, the leader: the one that shares most
parts with others, which among many edited copies is the original. Those that are similar to their leaders
form groups. Only where documents of different groups still share a part is more to do. Each such group is stored in
cells of a few documents with the union of their shingles. A document of another group asks a cell only if they have one of
their rarest shingles in common, and is compared with its members only if enough of its shingles are in the union.

The result is exact: no link between different texts is lost, and none is guessed. Equal sets count as one node throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.words import SPACED, hashed_words, mix, slices, windows
from reviewlens.operators.graph import connected_components
from reviewlens.session import checkpoint_root

#: Documents in a cell of a group, about.
CELL = 32
_FILTER_BITS = 1 << 22
_COUNTERS = 1 << 20
_RECORD = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType())])


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words; of all its words if it has fewer."""
    first, hashes, _, _ = hashed_words(texts, SPACED)
    all_windows = windows(hashes, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        out.append(np.unique(all_windows[a:b - size + 1]) if b - a >= size else windows(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def node_of(shingles: np.ndarray) -> int | None:
    """A number for each different set; none for the empty one."""
    return int(mix(mix(shingles + np.uint64(1)).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64)) if len(shingles) else None


@dataclass(frozen=True)
class Similarity:
    """Sets are similar if ``percent`` * union size <= 100 * intersection size."""

    percent: int

    @cached_property
    def classes(self) -> tuple[np.ndarray, list[int], list[int]]:
        """Size classes: their lower bounds, numbers of parts, and how many parts a document may ignore.

        Smaller sets than the first bound are similar only to themselves.
        """
        t = Fraction(self.percent, 100)
        bounds, parts, spare = [-int(-t // (1 - t))], [], []
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
            smaller = bounds[-1] - 1
            differing = int((smaller + int(smaller / t)) * (1 - t) / (1 + t))
            spare.append(2 + differing // 10)
            parts.append(differing + 1 + spare[-1])
        return np.array(bounds), parts, spare

    def keys(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each size class that a similar set can be in: keys of parts, and how many of them may be ignored."""
        bounds, parts, spare = self.classes
        n = len(shingles)
        own = int(np.searchsorted(bounds, n, side="right")) - 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
        for c in range(own, -1, -1):
            # The smaller set of a pair decides on the class, so this one also looks where its smaller partners are.
            if c < own and n * self.percent > (int(bounds[c + 1]) - 1) * 100:
                break
            k = parts[c]
            cuts = np.array([(j << 64) // k for j in range(1, k)], np.uint64)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [n]])
            counts = np.diff(at)
            keys = mix((sums[at[1:]] - sums[at[:-1]]) * np.uint64(3) + counts.astype(np.uint64)
                       + mix(np.arange(k, dtype=np.uint64) + np.uint64(c << 32)))
            empty = int((counts == 0).sum())
            # Similar sets share more than ``spare`` parts. With few empty parts, these are the first to be ignored.
            yield keys[counts > 0], max(spare[c] - empty, 0)
            if empty > spare[c]:
                # Sets with few empty parts only meet this one at a filled part, so it ignores none of those.
                # Another such set that shares no filled part shares more than ``spare`` empty ones.
                yield keys[counts == 0], spare[c]

    def reachable(self, common: Column, size: Column, smallest: Column) -> Column:
        """Whether a set can be similar to one of at least ``smallest`` shingles if they have at most ``common`` in common."""
        return (common * (100 + self.percent) >= (size + smallest) * self.percent) & (common * 100 >= size * self.percent)

    def holds(self, a: Column, b: Column) -> Column:
        """Whether two array columns of distinct shingles are similar."""
        common = F.size(F.array_intersect(a, b))
        return common * 100 >= (F.size(a) + F.size(b) - common) * self.percent


def _shingle_rows(size: int, make: Callable[[int, np.ndarray], dict[str, np.ndarray] | None], schema: pa.Schema):
    """Function for mapInArrow over texts: the rows that ``make`` gives for each different set, once per task or a few times."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in slices(batch[0]):
                rows = []
                for shingles in shingle_sets(texts, size):
                    node = node_of(shingles)
                    if node is not None and node not in seen:
                        seen.add(node)
                        rows += make(node, shingles)
                if len(seen) > 200_000:
                    seen.clear()
                if rows:
                    yield pa.RecordBatch.from_arrays([
                        pa.concat_arrays([pa.array(r[i], f.type) for r in rows]) for i, f in enumerate(schema)], schema=schema)

    return scan


def _parts(texts: DataFrame, size: int, similar: Similarity) -> DataFrame:
    """``key, node, spare``: the parts of every different set that can be similar to another."""
    least = int(similar.classes[0][0])

    def rows(node: int, shingles: np.ndarray) -> list:
        if len(shingles) < least:
            return []
        return [(keys.view(np.int64), np.full(len(keys), node), np.full(len(keys), spare, np.int32))
                for keys, spare in similar.keys(shingles)]

    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("spare", pa.int32())])
    return texts.mapInArrow(_shingle_rows(size, rows, schema), "key long, node long, spare int")


def _candidates(parts: DataFrame) -> DataFrame:
    """``key, node, leader`` of the parts that several sets share, without those that a set may ignore."""
    same = Window.partitionBy("key")
    shared = parts.withColumns({
        "least": F.min("node").over(same), "most": F.max("node").over(same), "n": F.count(F.lit(1)).over(same),
    }).where("least <> most").select("key", "node", "n", "spare").distinct()
    company = F.struct(F.sum("n").over(Window.partitionBy("node")).alias("n"), "node")
    shared = shared.withColumn("company", company).withColumn("leader", F.max("company").over(same)["node"])
    # Of the parts that two similar sets share, both rank the rarest behind all that they may ignore.
    # Each size class has its own keys, so the ranks of one class are at worst too high, which keeps more.
    rank = F.row_number().over(Window.partitionBy("node", "spare").orderBy(F.desc("n"), "key"))
    return shared.withColumn("rank", rank).where("rank > spare").select("key", "node", "leader")


def _sets(texts: DataFrame, size: int, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` of at least the given nodes."""
    place = F.col("node").bitwiseAND(F.lit(_FILTER_BITS - 1))
    bits = nodes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(node & {_FILTER_BITS - 1} & 63 as int))")).alias("bits")).collect()
    table = np.zeros(_FILTER_BITS // 64, np.int64)  # half a megabyte, however many nodes there are
    for r in bits:
        table[r["word"]] = r["bits"]

    def rows(node: int, shingles: np.ndarray) -> list:
        low = node & (_FILTER_BITS - 1)
        return [([node], [shingles.view(np.int64)])] if int(table[low >> 6]) >> (low & 63) & 1 else []

    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    found = texts.mapInArrow(_shingle_rows(size, rows, schema), "node long, shingles array<long>")
    return found.join(nodes.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).checkpoint()


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """Those of the ``a, b`` pairs whose sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.distinct().join(left, "a").join(right, "b").where(similar.holds(F.col("left"), F.col("right"))).select("a", "b")


def _rarest_shingles(members: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """``node, shingle``: so many of each set's rarest shingles that two similar sets have one in common, if several sets have them.

    ``members`` has ``key, node, component``; only sets of different components with an equal key are compared.
    Shingles are counted by their last bits, in a table that has the same size for any corpus. Sets that put their
    shingles in one common order share one of the first, whatever the order, so the counts only have to be about right.
    """
    sized = members.join(sets.select("node", F.size("shingles").alias("size")), "node")
    keys = sized.groupBy("key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("size").alias("smallest")).where("lo <> hi")
    nodes = sized.join(keys, "key").groupBy("node").agg(F.first("size").alias("size"), F.min("smallest").alias("smallest"))
    # Sets that are similar have at least this many shingles in common, as none is smaller than the smallest.
    common = F.ceil(F.greatest(F.col("size") * similar.percent / 100,
                               (F.col("size") + F.col("smallest")) * similar.percent / (100 + similar.percent)) - 1e-6)
    nodes = nodes.select("node", (F.col("size") - common + 1).alias("n_rare")).checkpoint()
    compared = nodes.join(sets, "node")
    counts = compared.select(F.explode("shingles").alias("shingle")).groupBy(
        F.col("shingle").bitwiseAND(F.lit(_COUNTERS - 1)).alias("at")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    table = np.zeros(_COUNTERS, np.int64)
    table[counts["at"].to_numpy()] = counts["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def rarest(shingles: pa.Array, n_rare: pa.Array) -> pa.Array:
        out = []
        for own, n in zip(shingles, n_rare.to_pylist(), strict=True):
            own = own.values.to_numpy()
            often = shared.value[own & (_COUNTERS - 1)]
            out.append(own[np.lexsort((own, often))[:n]])
        return pa.array(out, pa.list_(pa.int64()))

    rare = compared.select("node", F.explode(rarest("shingles", "n_rare")).alias("shingle")).checkpoint()
    # Most of them are in one set only. The table can't tell, since many shingles share a counter in a large corpus.
    several = rare.groupBy("shingle").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi")
    return rare.join(several.select("shingle"), "shingle", "left_semi").select("node", "shingle")


def _across_groups(members: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """Similar pairs of sets in different groups that share a part; ``members`` has ``key, node, component``."""
    rare = _rarest_shingles(members, sets, similar).checkpoint()
    nodes = members.select("node", "component").distinct().join(rare.select("node").distinct(), "node", "left_semi")
    sizes = nodes.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("n_cells"))
    cells = nodes.join(sizes, "component").select(
        "node", "component", F.pmod(F.xxhash64("node"), F.col("n_cells")).alias("cell"),
        F.struct("n_cells", "component").alias("rank")).checkpoint()
    unions = cells.join(sets, "node").groupBy("component", "cell").agg(
        F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("union"), F.collect_list("node").alias("inside"),
        F.min(F.size("shingles")).alias("smallest"))
    placed = rare.join(cells, "node")
    doors = placed.select("shingle", F.col("component").alias("other"), "cell", F.col("rank").alias("other_rank")).distinct()
    # Members of the smaller group ask the cells of the larger one.
    asked = placed.drop("cell").join(doors, "shingle").where("rank < other_rank").select(
        "node", F.col("other").alias("component"), "cell").distinct()
    enough = similar.reachable(F.size(F.array_intersect("shingles", "union")), F.size("shingles"), F.col("smallest"))
    opened = asked.join(sets, "node").join(unions, ["component", "cell"]).where(enough).select(
        F.col("node").alias("a"), F.explode("inside").alias("b"))
    return _similar_pairs(opened, sets, similar)


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_shingles, component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two documents are linked if their sets of
    shingles of ``size`` words have a Jaccard similarity of ``percent`` / 100 or more; a shorter document
    is one shingle. ``component_id`` is the smallest id that can be reached over links. A document without
    words, null texts included, is linked with nothing. Null ids are never the smallest unless a component has no other.
    """
    checkpoint_root(docs.sparkSession)
    similar = Similarity(percent)

    @F.arrow_udf(_RECORD)
    def record(text: pa.Array) -> pa.Array:
        sets = [s for texts in slices(text) for s in shingle_sets(texts, size)]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), pa.array(map(node_of, sets), pa.int64())], ["n_shingles", "node"])

    texts = docs.select(F.col(text_col).alias("text"))
    rows = docs.select(F.col(id_col).alias("id"), record(text_col).alias("r")).select("id", "r.*").checkpoint()
    shared = _candidates(_parts(texts, size, similar)).checkpoint()
    sets = _sets(texts, size, shared.select("node"))
    links = _similar_pairs(shared.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")), sets, similar)
    links = links.checkpoint()
    groups = connected_components(links, "a", "b", partitioned=False)
    grouped = shared.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    more = _across_groups(grouped.checkpoint(), sets, similar).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b", partitioned=False)
    placed = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))
