"""Toxicity of texts by a grammar of weighted finite-state transducers.

A lexicon transducer rewrites the words of a text as symbols: insults, threats, targets,
negations, words that report speech, and ends of clauses. Scope transducers then rewrite insults and
threats by what surrounds them in their clause: aimed at someone, negated, or reported. A target may stand on either
side ("you are a ..." and "I will ... you"), so one transducer first reads the symbols from the end. The others are composed
into one machine, whose final symbols are counted, so a word never counts without its clause. The
weights of the clause types come from labelled documents, and so does the lexicon of insults: its entries are
word beginnings that occur in toxic documents only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.words import SPACED, hashed_words, slices, strings

#: Labelled documents that the model learns from, at most; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: A word beginning must be in this share of the toxic training documents, and in this many.
LEAST_SHARE, LEAST_DOCUMENTS = 0.01, 5
#: How many times more frequent it must be in toxic documents than in others.
LEAST_RATIO = 20.0

THREATS = frozenset("kill hurt shoot stab murder destroy beat attack töten schlagen matar golpear tuer frapper".split())
TARGETS = frozenset("you your u he she they them him her du dich dir ihr sie tu te ti usted vous toi ton il elle ils".split())
NEGATIONS = frozenset("not no never isn't aren't don't nicht kein keine nie nunca jamás pas jamais aucun".split())
REPORTS = frozenset("said says wrote claimed called quoted reported sagte schrieb dijo escribió dit écrit".split())

# A colon does not end a clause: what follows "he said:" is still reported.
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;\n]+")
_PREFIXES = range(3, 9)
_CACHED_WORDS = 200_000

#: Symbols: insult, threat, target, negation, report and end of clause.
INSULT, THREAT, TARGET, NEGATION, REPORT, END = "ITYNR|"


@dataclass(frozen=True)
class Transducer:
    """A machine that rewrites symbols: (state, symbol) -> (next state, symbols written).

    What it doesn't list leaves the state alone and is written as it was read.
    """

    moves: dict[tuple, tuple]
    start: object = 0

    def step(self, state, symbol: str) -> tuple:
        return self.moves.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, alphabet: Iterable[str]) -> Transducer:
        """The composition: ``other`` reads what this machine writes."""
        start = (self.start, other.start)
        moves, todo = {}, [start]
        while todo:
            a, b = state = todo.pop()
            for symbol in alphabet:
                if (state, symbol) in moves:
                    continue
                next_a, written = self.step(a, symbol)
                next_b, out = b, ""
                for s in written:
                    next_b, more = other.step(next_b, s)
                    out += more
                moves[state, symbol] = ((next_a, next_b), out)
                todo.append((next_a, next_b))
        return Transducer(moves, start)


def _scope(trigger: str, rewrites: dict[str, str], keep: str = "") -> Transducer:
    """From a trigger to the end of its clause, symbols are rewritten. The trigger itself becomes ``keep``."""
    return Transducer({(0, trigger): (1, keep), (1, trigger): (1, keep), (1, END): (0, END),
                       **{(1, k): (1, v) for k, v in rewrites.items()}})


#: What the composed machine can write: plain, aimed, negated and reported insults, then the same for threats.
OUTCOMES = "IanrTbms"
#: Reads the symbols of a text from the last one to the first, and marks what has a target behind it.
TARGET_BEHIND = _scope(TARGET, {INSULT: "a", THREAT: "b"}, keep=TARGET)
_SYMBOLS = "ITYNR|ab"
GRAMMAR = (
    _scope(TARGET, {INSULT: "a", THREAT: "b"})
    .then(_scope(NEGATION, {INSULT: "n", "a": "n", THREAT: "m", "b": "m"}), _SYMBOLS)
    .then(_scope(REPORT, {INSULT: "r", "a": "r", "n": "r", THREAT: "s", "b": "s", "m": "s"}), _SYMBOLS)
)


def _rewrite(machine: Transducer, symbols: Iterable[str]) -> str:
    state, written = machine.start, []
    for s in symbols:
        state, out = machine.step(state, s)
        written.append(out)
    return "".join(written)


class Lexicon(dict):
    """The first transducer: space-delimited word -> its symbols. It remembers words that it has seen."""

    def __init__(self, insults: Iterable[str]):
        super().__init__()
        self.insults = frozenset(insults)

    def symbol(self, word: str) -> str:
        """The symbol of one lower-cased word or of one run of punctuation."""
        if not (word[0].isalnum()):
            return END
        if word in self.insults or any(word[:n] + "*" in self.insults for n in _PREFIXES):
            return INSULT
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            if word in words:
                return symbol
        return ""

    def __missing__(self, chunk: str) -> str:
        symbols = "".join(self.symbol(w) for w in _WORD.findall(chunk.lower()))
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = symbols
        return symbols


def clause_counts(text: str, lexicon: Lexicon) -> list[int]:
    """How often each of ``OUTCOMES`` occurs in the text."""
    symbols = "".join(map(lexicon.__getitem__, text.split(" ")))
    if INSULT not in symbols and THREAT not in symbols:
        return [0] * len(OUTCOMES)
    # The first pass reads backwards and writes backwards, so its result is turned round for the second.
    counts = Counter(_rewrite(GRAMMAR, reversed(_rewrite(TARGET_BEHIND, reversed(symbols)))))
    return [counts[o] for o in OUTCOMES]


def word_beginnings(text: str) -> set[str]:
    """Lexicon entries that would match the text: its words, and beginnings of words marked with a star."""
    words = {w for w in _WORD.findall(text.lower()) if w[0].isalnum()}
    return words | {w[:n] + "*" for w in words for n in _PREFIXES if len(w) > n}


def _count_beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()

    def told() -> pa.RecordBatch:
        entries = list(toxic.keys() | clean.keys())
        return pa.RecordBatch.from_pydict({
            "entry": entries, "toxic": pa.array([toxic[e] for e in entries], pa.int64()),
            "clean": pa.array([clean[e] for e in entries], pa.int64())})

    for batch in batches:
        for text, label in zip(strings(batch[0]), batch[1].to_pylist(), strict=True):
            (toxic if label else clean).update(word_beginnings(text))
            if len(toxic) + len(clean) > 500_000:
                yield told()
                toxic.clear()
                clean.clear()
    yield told()


def learn_lexicon(examples: DataFrame) -> list[str]:
    """Insults from ``text, label`` rows: words and word beginnings that mark toxic documents."""
    n = examples.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    n_toxic = n["toxic"] or 0
    n_clean = n["all"] - n_toxic
    if not n_toxic or not n_clean:
        return []
    counted = examples.select("text", "label").mapInArrow(_count_beginnings, "entry string, toxic long, clean long")
    marks = counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic))
        & (F.col("toxic") / n_toxic >= LEAST_RATIO * (F.col("clean") + 0.5) / n_clean))
    # Few entries can be in so large a share of the toxic documents, so they fit on one machine.
    return most_telling({r["entry"]: r["toxic"] for r in marks.collect()})


def most_telling(found: dict[str, int]) -> list[str]:
    """Of entries with the documents that hold them, those that cover the same documents without being too short.

    "mor*" gives way to "moron" if hardly any document has another word that begins so; a beginning with many
    endings stays, and replaces the entries that it covers.
    """
    longer: dict[str, int] = {}
    for entry, n in found.items():
        stem = entry.rstrip("*")
        for parent in (stem[:-1] + "*", *([stem + "*"] if not entry.endswith("*") else [])):
            longer[parent] = max(longer.get(parent, 0), n)
    kept: set[str] = set()
    for entry in sorted(found, key=lambda e: (len(e.rstrip("*")), not e.endswith("*"))):
        stem = entry.rstrip("*")
        covered = any(stem[:k] + "*" in kept for k in _PREFIXES if k < len(stem))
        if not covered and longer.get(entry, 0) < 0.9 * found[entry]:
            kept.add(entry)
    return sorted(kept)


@F.arrow_udf(T.LongType())
def likeness(text: pa.Array) -> pa.Array:
    """Column that is mostly equal for texts that differ in a few words, and hardly ever for others."""
    out = []
    for texts in slices(text):
        first, hashes, _, _ = hashed_words(texts, SPACED)
        out += [int(np.unique(hashes[a:b])[:6].sum().view(np.int64)) for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(out, pa.int64())


@dataclass(frozen=True)
class ToxicityModel:
    """Insults, and the weight of each clause type in a logistic score."""

    insults: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, counts: list[int]) -> float:
        """Probability that a text with these clauses is toxic."""
        z = self.bias + sum(w * math.log1p(c) for w, c in zip(self.weights, counts, strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _fit(counts: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the bias."""
    x = np.hstack([np.log1p(counts), np.ones((len(counts), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + penalty * w)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and the weights from documents with a label of 0 or 1.

    At most ``TRAINING_DOCUMENTS`` labels are used, and of near copies only one counts. Without both
    labels among them, every text gets the score of an empty one: the share of toxic labels.
    """
    picked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCUMENTS))
    examples = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                .join(F.broadcast(picked), "_id").withColumn("_like", likeness("text")).dropDuplicates(["_like"]).select("text", "label").persist())
    insults = learn_lexicon(examples)
    shared = Lexicon(insults)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.insults)
        for batch in batches:
            rows = [clause_counts(t, lexicon) for t in strings(batch[0])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch[1]], ["counts", "label"])

    rows = examples.mapInArrow(count, "counts array<int>, label int").groupBy("counts", "label").count().collect()
    examples.unpersist()
    if not rows:
        return ToxicityModel((), (0.0,) * len(OUTCOMES), -30.0)
    times = [r["count"] for r in rows]
    w = _fit(np.repeat(np.array([r["counts"] for r in rows], float), times, 0), np.repeat([r["label"] for r in rows], times))
    return ToxicityModel(tuple(insults), tuple(w[:-1].tolist()), float(w[-1]))


def toxicity_scorer(model: ToxicityModel):
    """Column function: the probability that each text is toxic. A null text scores as an empty one."""

    @F.arrow_udf(T.DoubleType())
    def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.insults)
        for batch in texts:
            yield pa.array([model.score(clause_counts(t, lexicon)) for t in strings(batch)], pa.float64())

    return toxicity
