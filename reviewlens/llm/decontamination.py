"""Benchmark passages in training documents.

The benchmark's word windows go to every task as a set of hashes. Each task hashes
the windows of its documents, looks them up, and compares the words of every hit
with those of the benchmark. Documents can then be dropped, or lose the passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.words import ALPHANUMERIC, hashed_words, slices, windows

#: Windows that one broadcast set may hold; a larger benchmark is searched for in several sets.
BLOCK_WINDOWS = 500_000

_LOW = np.uint64((1 << 20) - 1)

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("hit_bytes", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])
_ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())),
    ("hit_bytes", pa.list_(pa.list_(pa.int32()))), ("item_ids", pa.list_(pa.string()))])


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    return *hashed_words(texts, ALPHANUMERIC), b"\n".join(texts).lower()


class PassageSet:
    """Word windows of benchmark items, by length: hash -> the words and the items that hold them."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.by_length: dict[int, dict[int, list[tuple[bytes, str]]]] = defaultdict(lambda: defaultdict(list))
        first, hashes, starts, ends, joined = _words([(text or "").encode() for _, text in items])
        for i, (item, _) in enumerate(items):
            n = min(size, int(first[i + 1] - first[i]))
            if n:
                for k, h in enumerate(windows(hashes[first[i]:first[i + 1]], n).tolist(), int(first[i])):
                    self.by_length[n][h].append((b" ".join(joined[a:b] for a, b in zip(starts[k:k + n], ends[k:k + n])), item))
        self.by_length = {n: dict(table) for n, table in self.by_length.items()}
        self.keys = {n: np.sort(np.fromiter(table, np.uint64, len(table))) for n, table in self.by_length.items()}
        #: By length, whether any window's hash ends in the 20 bits: rules out most words of a text at once.
        self.low = {n: np.zeros(1 << 20, bool) for n in self.keys}
        for n, keys in self.keys.items():
            self.low[n][keys & _LOW] = True

    def scan(self, texts: list[bytes]) -> list[dict]:
        """What each text shares with the items: its hit words by position, their bytes, and the items."""
        first, hashes, starts, ends, joined = _words(texts)
        hit = np.zeros(len(hashes) + 1, np.int32)
        items: dict[int, set[str]] = defaultdict(set)
        for n, table in self.by_length.items():
            found = windows(hashes, n)
            near = np.flatnonzero(self.low[n][found & _LOW])
            near = near[np.isin(found[near], self.keys[n])]
            owner = np.searchsorted(first, near, side="right") - 1
            within = near + n <= first[owner + 1]
            for k, i in zip(near[within].tolist(), owner[within].tolist(), strict=True):
                words = b" ".join(joined[a:b] for a, b in zip(starts[k:k + n], ends[k:k + n]))
                same = [item for known, item in table[int(found[k])] if known == words]
                if same:
                    items[i].update(s for s in same if s is not None)
                    hit[k] += 1
                    hit[k + n] -= 1
        hit = np.cumsum(hit)[:-1] > 0
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        out = []
        for i in range(len(texts)):
            own = np.flatnonzero(hit[first[i]:first[i + 1]]) if i in items else np.zeros(0, np.int64)
            at = own + first[i]
            spans = np.stack([starts[at] - begins[i], ends[at] - begins[i]], 1).tolist() if len(own) else []
            out.append({"n_words": int(first[i + 1] - first[i]), "hit_words": own.tolist(), "hit_bytes": spans,
                        "item_ids": sorted(items.get(i, ()))})
        return out


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> list[list[tuple[str, str | None]]]:
    """The benchmark's items in blocks of at most ``BLOCK_WINDOWS`` words, each read from the table on its own."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // (2 * BLOCK_WINDOWS)) or 1  # a word and its gap take two characters at least
    return [[tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()] for i in range(n)]


def passage_finder(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", size: int = 10) -> Callable:
    """Column function: what each text shares with the benchmark.

    The result is a struct of ``n_words``, ``hit_words`` (positions of the words within any window of ``size``
    words that also occurs in an item), ``hit_bytes`` (their places in the UTF-8 text) and ``item_ids`` (sorted
    as strings). Words are runs of letters and digits with A-Z lower-cased. An item of fewer words is one window; an
    item without words is ignored, and one without an id marks words but is not listed. A null text has no words.
    """
    spark = benchmark.sparkSession
    shared = [spark.sparkContext.broadcast(PassageSet(b, size)) for b in _blocks(benchmark, item_col, text_col, size)]

    @F.arrow_udf(_FOUND)
    def passages(text: pa.Array) -> pa.Array:
        out = []
        for texts in slices(text):
            found = [s.value.scan(texts) for s in shared]
            for parts in zip(*found, strict=True):
                if len(parts) > 1:
                    hits = dict(sorted(x for p in parts for x in zip(p["hit_words"], p["hit_bytes"], strict=True)))
                    parts = [{"n_words": parts[0]["n_words"], "hit_words": list(hits), "hit_bytes": list(hits.values()),
                              "item_ids": sorted(set().union(*(p["item_ids"] for p in parts)))}]
                out.append(parts[0])
        return pa.array(out, _ARROW_FOUND)

    return passages


@F.arrow_udf(T.StringType())
def without_passages(text: pa.Array, hit_bytes: pa.Array) -> pa.Array:
    """Column of the texts without the given words, and without what stands between two of them in a row."""
    out = []
    for t, spans in zip(text.to_pylist(), hit_bytes.to_pylist(), strict=True):
        if t is not None and spans:
            raw, kept, at = t.encode(), [], 0
            for start, end in spans:
                between = raw[at:start]
                if at == 0 or ALPHANUMERIC[np.frombuffer(between, np.uint8)].any():
                    kept.append(between)
                at = end
            t = b"".join([*kept, raw[at:]]).decode()
        out.append(t)
    return pa.array(out, pa.string())
