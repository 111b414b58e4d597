"""Quality rules over document statistics: two fixed ones, and boosted trees for the rest.

The trees are grown on labelled documents, with statistics that may only lower the score: a document never gains by more
repeated words, repeated lines or symbols. All trees lie in flat arrays of nodes, so that a whole
batch of documents goes down all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm import text_facts
from reviewlens.llm.words import mix, slices, windows

#: Labelled documents that the trees are grown on, at most; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Words in a row that count as repeated when they occur again.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares that the trees look at, with the direction in which each may move the score (0: any).
MEASURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "stutter": -1, "capitals": 0,
            "sentence_ends": 0, "exclamations": 0, "digits": 0, "distinct_words": 0, "marks": 0}
_GROUPS = ("#*$%&|<>", ".!?", "!", "0123456789", ",;:()'\"-")


def repeated_words(found: text_facts.Pass, hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Words of each text inside runs of ``size`` words that it holds at least twice, the first time included."""
    runs = windows(hashes, size)
    text = found.text_of[:len(runs)]
    at = np.flatnonzero(text == found.text_of[size - 1:size - 1 + len(runs)])
    keys = mix(runs[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    again = at[order[same[1:] | same[:-1]]]
    steps = np.zeros(len(hashes) + size, np.int64)
    steps[again] += 1
    steps[again + size] -= 1
    covered = np.cumsum(steps)[:len(hashes)] > 0
    return np.bincount(found.text_of[covered], minlength=len(found.offsets) - 1)


def measure(texts: list[bytes], tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``MEASURES`` of some texts, one row for each text."""
    found = text_facts.run(texts, tables)
    hashes = text_facts.word_hashes(found)
    n = found.n_words
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    n_lines = np.array([len(x) for x in lines])
    dup_lines = n_lines - np.array([len(set(x)) for x in lines])
    symbols, ends, exclamations, digits, marks = (found.count_written(text_facts.SYMBOL << i) for i in range(len(_GROUPS)))
    word_chars = found.count((found.written & text_facts.CHARACTER != 0) & (found.inside == 1))
    repeat = repeated_words(found, hashes)
    pairs = (hashes[1:] == hashes[:-1]) & (found.text_of[1:] == found.text_of[:-1])
    stutter = np.bincount(found.text_of[1:][pairs], minlength=len(texts))
    words, chars = np.maximum(n, 1), np.maximum(word_chars, 1)
    shares = (np.log1p(n), word_chars / words, symbols / words, dup_lines / np.maximum(n_lines, 1), repeat / words, stutter / words,
              found.count_written(text_facts.CAPITAL) / chars, ends / words, exclamations / words, digits / chars,
              text_facts.n_distinct_words(found, hashes) / words, marks / words)
    return np.stack([n, word_chars, symbols, dup_lines, repeat], 1), np.stack(shares, 1).astype(np.float32)


_STATISTICS = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("measures", T.ArrayType(T.FloatType()))])


@F.arrow_udf(_STATISTICS)
def statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of a text's ``COUNTS`` and its ``measures``, a list in the order of ``MEASURES``. A null text has no words.

    Words are separated by ASCII white space. ``word_chars`` are the characters in them, ``n_dup_lines`` the lines with a word
    that equal an earlier line, and ``n_repeat_words`` the words in runs of eight that occur at least twice.
    """
    tables = text_facts.transducer(*_GROUPS)
    for batch in texts:
        counts, measures = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(MEASURES)), np.float32)]
        for some in slices(batch):
            c, m = measure(some, tables)
            counts.append(c)
            measures.append(m)
        flat = np.concatenate(measures).ravel()
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(MEASURES), dtype=np.int32), flat)
        yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in np.concatenate(counts).T), lists], [*COUNTS, "measures"])


@dataclass(frozen=True)
class Trees:
    """Boosted trees as flat arrays over all their nodes.

    A row at node i goes on to ``child[i]``, or to the node behind it if its value of ``feature[i]`` is above ``threshold[i]``. A leaf
    is its own child and adds ``value[i]``.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        node = np.repeat(self.roots[None, :], len(x), 0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = self.child[node] + (x[rows, self.feature[node]] > self.threshold[node])
        return 1 / (1 + np.exp(-np.clip(self.bias + self.value[node].sum(1), -30, 30)))


def _best_split(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, n_bins: int, signs: list[int], low: float, high: float,
                ridge: float, least_gain: float) -> tuple | None:
    """``(gain, feature, bin, value on the left, value on the right)`` of the best allowed split of some rows."""
    best = None
    for f, sign in enumerate(signs):
        g = np.cumsum(np.bincount(bins[:, f], slope, n_bins))
        h = np.cumsum(np.bincount(bins[:, f], curve, n_bins))
        left, right = (np.clip(-a / (b + ridge), low, high) for a, b in ((g, h), (g[-1] - g, h[-1] - h)))
        # What a value v saves in the loss, to the second order: -g v - h v^2 / 2.
        whole = np.clip(-g[-1] / (h[-1] + ridge), low, high)
        gain = -g * left - (h + ridge) * left**2 / 2 - (g[-1] - g) * right - (h[-1] - h + ridge) * right**2 / 2 \
            + g[-1] * whole + (h[-1] + ridge) * whole**2 / 2
        allowed = (h > 1) & (h[-1] - h > 1) & (sign * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        b = int(gain.argmax())
        if gain[b] > (best[0] if best else least_gain):
            best = (gain[b], f, b, left[b], right[b])
    return best


def grow_trees(x: np.ndarray, label: np.ndarray, signs: list[int], n_trees: int = 80, depth: int = 3, rate: float = 0.2,
               ridge: float = 1.0, n_bins: int = 32) -> Trees:
    """Gradient-boosted trees for labels of 0 and 1. Where ``signs`` has 1 or -1, the score never falls or rises with that feature.

    A split on such a feature must order its two values, and everything below stays on its side of their
    middle. Without rows, every score is 0.5.
    """
    feature, threshold, child, value, roots = [], [], [], [], []

    def node(v: float) -> int:
        feature.append(0)
        threshold.append(np.inf)
        child.append(len(child))
        value.append(v)
        return len(value) - 1

    mean = (label.sum() + 1) / (len(label) + 2)
    bias = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1])) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    z = np.full(len(x), bias)
    for _ in range(n_trees if len(x) else 0):
        p = 1 / (1 + np.exp(-z))
        slope, curve = p - label, p * (1 - p)
        roots.append(node(0.0))
        todo = [(roots[-1], np.arange(len(x)), -np.inf, np.inf, 0)]
        while todo:
            at, rows, low, high, level = todo.pop()
            found = level < depth and _best_split(bins[rows], slope[rows], curve[rows], n_bins, signs, low, high, ridge, 1e-3)
            if not found:
                z[rows] += value[at]
                continue
            _, f, b, left, right = found
            middle = (left + right) / 2
            feature[at], threshold[at], child[at] = f, edges[f][b], node(rate * left)
            node(rate * right)
            above = bins[rows, f] > b
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[signs[f]]
            for i, own in enumerate((rows[~above], rows[above])):
                todo.append((child[at] + i, own, *bounds[i], level + 1))
    return Trees(np.array(roots, np.int64), np.array(feature, np.int64), np.array(threshold, float), np.array(child, np.int64),
                 np.array(value, float), depth, bias)


def train_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees that tell good documents (label 1) from bad ones (0), from at most ``TRAINING_DOCUMENTS`` labels."""
    picked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(TRAINING_DOCUMENTS))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_id").select(
        "_label", statistics("_text")["measures"].alias("x")).collect()
    rows = sorted((r["_label"], *r["x"]) for r in rows)
    table = np.array(rows, np.float32).reshape(len(rows), 1 + len(MEASURES))
    return grow_trees(table[:, 1:], table[:, 0].astype(float), list(MEASURES.values()))


def rule_score(trees: Trees):
    """Column function: the probability that a document with the given ``measures`` is good."""

    @F.arrow_udf(T.DoubleType())
    def quality_score(measures: pa.Array) -> pa.Array:
        x = np.asarray(measures.flatten(), np.float32).reshape(-1, len(MEASURES))
        return pa.array(np.concatenate([trees.score(x[i:i + 4096]) for i in range(0, len(x), 4096)] or [np.zeros(0)]), pa.float64())

    return quality_score
