"""A quality classifier that needs no labels.

Simple heuristics each vote on a document: good, bad, or no opinion. Their votes overlap, and
expectation-maximisation finds how often each heuristic is right from how they agree, over
all documents. Its posterior then serves as the label for a linear scorer over hashed word shapes, which
also judges documents on which no heuristic has an opinion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.words import strings

#: Features of the linear scorer, and documents that it is trained on at most; they are picked by a hash of the text.
FEATURES = 1024
TRAINING_DOCUMENTS = 20_000

_PLAIN = re.compile(r"(?<!\S)[^\W\d_](?:[^\W\d_A-Z]*)[.,;:!?]?(?!\S)")

GOOD, BAD, NO_OPINION = 1, 0, -1
_SENTENCE_END = (".", "!", "?", '"', "'", ")", "…")
_CACHED_WORDS = 500_000
#: Longer words are seldom seen again and would fill the memory.
_LONGEST_CACHED = 64


@dataclass(frozen=True)
class Facts:
    """What the heuristics look at."""

    words: list[str]
    text: str

    @classmethod
    def of(cls, text: str) -> Facts:
        return cls(text.split(), text)

    def share(self, n: int) -> float:
        return n / max(len(self.words), 1)


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value < good_below else BAD if value > bad_above else NO_OPINION


def stuttering(f: Facts) -> int:
    """Words that repeat the one before."""
    return _vote(f.share(sum(map(str.__eq__, f.words, f.words[1:]))), 0.03, 0.15)


def shouting(f: Facts) -> int:
    """Words in capitals."""
    return _vote(f.share(sum(w.isupper() and len(w) > 1 for w in f.words)), 0.05, 0.3)


def decorated(f: Facts) -> int:
    """Characters that prose hardly uses."""
    return _vote(f.share(sum(map(f.text.count, "|*#$%&<>{}=~^\\"))), 0.03, 0.2)


def unpunctuated(f: Facts) -> int:
    """Words between the ends of sentences."""
    ends = sum(map(f.text.count, ".!?"))
    return _vote(len(f.words) / (ends + 1), 40, 80) if len(f.words) > 20 else NO_OPINION


def few_pairs(f: Facts) -> int:
    """Pairs of neighbouring words that occur before in the text."""
    pairs = len(f.words) - 1
    return _vote(1 - len(set(zip(f.words, f.words[1:], strict=False))) / pairs, 0.3, 0.5) if pairs > 20 else NO_OPINION


def few_plain_words(f: Facts) -> int:
    """Words that are not just letters, in small letters but for the first, with at most one mark behind them."""
    return _vote(1 - f.share(len(_PLAIN.findall(f.text))), 0.1, 0.25) if len(f.words) > 10 else NO_OPINION


def repeated_lines(f: Facts) -> int:
    """Lines that occur before in the text."""
    lines = [line for line in f.text.split("\n") if line.strip()]
    return _vote(1 - len(set(lines)) / len(lines), 0.2, 0.4) if len(lines) > 3 else NO_OPINION


def exclaiming(f: Facts) -> int:
    """Exclamation marks."""
    return _vote(f.share(f.text.count("!")), 0.03, 0.25)


def unfinished(f: Facts) -> int:
    """Very short texts that don't end like a sentence."""
    return BAD if len(f.words) < 5 and not f.text.rstrip().endswith(_SENTENCE_END) else NO_OPINION


LABELLERS = (stuttering, shouting, decorated, unpunctuated, few_pairs, few_plain_words, repeated_lines, exclaiming, unfinished)


def votes(text: str) -> str:
    """One character for each labeller: "1" good, "0" bad, "-" no opinion."""
    facts = Facts.of(text)
    return "".join("01-"[labeller(facts)] for labeller in LABELLERS)


_LETTERS = re.compile(r"[^\W\d_]+")


class Shapes(dict):
    """Word -> number of its hashed shape: letters become a or A, digits 0, and runs shrink to two characters."""

    def __missing__(self, word: str) -> int:
        shape = _LETTERS.sub(lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper() else "a", word)
        shape = re.sub(r"(.)\1+", r"\1\1", re.sub(r"\d", "0", shape))
        h = 2166136261
        for b in shape.encode():
            h = (h ^ b) * 16777619 % (1 << 32)
        number = h % (FEATURES - 8)
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = number
        return number


def features(text: str, shapes: Shapes) -> np.ndarray:
    """Root shares of the text's word shapes, and of a few patterns between words; the last feature is constant."""
    words = text.split()
    out = np.zeros(FEATURES, np.float32)
    if words:
        numbers = np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))
        out[:] = np.bincount(numbers, minlength=FEATURES)
        out[-8] = sum(map(str.__eq__, words, words[1:]))
        out[-7] = len(words) - len(set(words))
        out[-6] = sum(text.count(c) for c in ".!?")
        np.sqrt(out / len(words), out=out)
    out[-2] = len(words) < 5
    out[-1] = 1
    return out


def estimate_accuracies(patterns: dict[str, int], rounds: int = 200) -> tuple[np.ndarray, float, dict[str, float]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns each labeller's chance to vote right on bad and on good documents (given that it votes), the share of
    good documents, and each pattern's chance to be good. It starts from the belief that labellers
    miss most defects and rarely see one that is not there.
    """
    v = np.array([["01-".index(c) for c in p] for p in patterns]).reshape(len(patterns), -1)
    n = np.array(list(patterns.values()), float)
    right = np.repeat([[0.25], [0.99]], v.shape[1], 1)
    prior = 0.8
    p = np.full(len(n), prior)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + np.where(v == 1, np.log(right[1] / (1 - right[0])), 0).sum(1) \
            + np.where(v == 0, np.log((1 - right[1]) / right[0]), 0).sum(1)
        p = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for good, chance in ((1, p), (0, 1 - p)):
            weight = (n * chance)[:, None]
            right[good] = ((weight * (v == good)).sum(0) + 8) / ((weight * (v != 2)).sum(0) + 10)
        prior = float(np.clip((n * p).sum() / max(n.sum(), 1), 0.01, 0.99))
    return right, prior, dict(zip(patterns, p.tolist(), strict=True))


def fit_scorer(x: np.ndarray, target: np.ndarray, rounds: int = 400, rate: float = 2.0, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for targets between 0 and 1, by gradient descent with momentum."""
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed - rate * (x.T @ (p - target) / len(x) + ridge * w)
        w += speed
    return w


def train_quality(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights learned from the texts alone. Accuracies rest on all documents, the scorer on a bounded sample."""
    texts = docs.select(F.col(text_col).alias("text"))

    @F.arrow_udf(T.StringType())
    def pattern(text: pa.Array) -> pa.Array:
        return pa.array(map(votes, strings(text)), pa.string())

    # There are at most 3 ** len(LABELLERS) patterns, however many documents.
    counted = texts.groupBy(pattern("text").alias("votes")).count().collect()
    if not counted:
        return np.zeros(FEATURES, np.float32)
    _, _, good = estimate_accuracies({r["votes"]: r["count"] for r in sorted(counted)})
    share = min(1.0, TRAINING_DOCUMENTS / sum(r["count"] for r in counted))
    place = (F.xxhash64(F.lit("train"), "text") / F.lit(2.0**64)) + 0.5

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in batches:
            rows = [(features(t, shapes).astype(np.float16).tobytes(), good[votes(t)]) for t in strings(batch[0])]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.float64())], ["x", "good"])

    sample = texts.where(place < share).distinct().limit(2 * TRAINING_DOCUMENTS)  # about half of that is expected
    rows = sorted(sample.mapInArrow(examples, "x binary, good double").collect())
    if not rows:
        return np.zeros(FEATURES, np.float32)
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float16).reshape(len(rows), FEATURES).astype(np.float32)
    return fit_scorer(x, np.array([r["good"] for r in rows], np.float32))


def quality_scorer(weights: np.ndarray):
    """Column function: the probability that each text is good. A null text scores as an empty one."""

    @F.arrow_udf(T.DoubleType())
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = Shapes()
        for batch in texts:
            z = [float(features(t, shapes) @ weights) for t in strings(batch)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(z, float), -30, 30))), pa.float64())

    return quality
