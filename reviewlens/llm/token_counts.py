"""Token counts and token ids of texts under a byte-level BPE tokenizer.

Such a tokenizer never merges across a space that stands between two other
characters, so a text splits there into pieces with tokens of their own. Pieces
are looked up in two tiers: a table of frequent pieces made once from the
vocabulary and broadcast, then a cache that each Python worker fills with what it
meets. Only pieces in neither tier are encoded, and nothing is shuffled.

Where the ids themselves are wanted, the different pieces of many texts are looked up
together. Those and their ids lie in a few arrays, which take a fraction of the memory of
such tables.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reviewlens.llm.words import strings

#: Pieces that a worker remembers beside the frequent ones; longer pieces than KEPT_LENGTH are never kept.
CACHE_PIECES = 300_000
KEPT_LENGTH = 64
#: Texts whose ids are looked up together have about this many characters.
SHARED_CHARS = 3_000_000

_SOLID = re.compile(r"\S+")
_UNSAFE_SPACE = re.compile(r"\s (?=\s|\Z)")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_pieces(text: str) -> list[str]:
    """Pieces whose tokens don't depend on each other; all but the first follow a space that belongs to them.

    Splitting at every space is safe unless white space stands on both of its sides.
    """
    return _SAFE_SPACE.split(text) if _UNSAFE_SPACE.search(text) else text.split(" ")


def byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes each byte: printable ones as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def n_ids(ids: bytes) -> int:
    """How many ids of four bytes there are."""
    return len(ids) // 4


class PieceEncoder:
    """Looks up what ``value`` makes of the token ids of each piece, given as unsigned 32-bit little-endian integers."""

    def __init__(self, tokenizer: str, value: Callable[[bytes], object], frequent: dict[str, object] | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker a core
        spec = json.loads(tokenizer)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or not pre.get("use_regex", True) \
                or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("a byte-level BPE tokenizer without normalizer and prefix space is needed")
        if any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec.get("added_tokens", ())):
            raise ValueError("added tokens that take in white space are not supported")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # How many bytes of text each token id stands for; letters of a byte-level vocabulary are bytes.
        sizes = {i: len(word) for word, i in spec["model"]["vocab"].items()} | {
            t["id"]: len(t["content"].encode()) for t in spec.get("added_tokens", ())}
        self.token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())
        self.value = value
        self.frequent = frequent or {}
        self.after_space, self.first = dict(self.frequent), {}
        self.again: set[str] = set()  # cached pieces that later texts had too
        self.long: list[tuple[dict, str]] = []  # to be forgotten after the texts at hand
        self.kept = pa.array([], pa.large_string())
        self.kept_ids = _PieceIds(np.zeros(0, "<u4"), np.zeros(0, np.int32), np.zeros(0, np.int32))

    def _make_room(self, n: int) -> None:
        """Before the cache grows beyond its limit, pieces that came only once are forgotten."""
        if len(self.first) > CACHE_PIECES // 10:
            self.first.clear()
        if len(self.after_space) + n > len(self.frequent) + CACHE_PIECES:
            kept = {p: self.after_space[p] for p in self.again if p in self.after_space} if len(self.again) < CACHE_PIECES // 2 else {}
            self.after_space = self.frequent | kept
            self.again.clear()

    def _encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        for some in batched(texts, 256):
            for e in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False):
                yield np.array(e.ids, "<u4")

    def _learn(self, known: dict, new: set[str], before: str) -> None:
        """Encode pieces with ``before`` in front. Those without white space are encoded side by side and told apart by their bytes."""
        self.long += [(known, p) for p in new if len(p) > KEPT_LENGTH]
        solid = [p for p in new if before and _SOLID.fullmatch(p)]
        odd = list(new.difference(solid))
        known.update(zip(odd, (self.value(ids.tobytes()) for ids in self._encode([before + p for p in odd])), strict=True))
        groups = [solid[i:i + 128] for i in range(0, len(solid), 128)]
        for group, ids in zip(groups, self._encode([before + before.join(g) for g in groups]), strict=True):
            ends = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in group]) + len(before) * np.arange(1, len(group) + 1)
            cuts = (4 * np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 4).tolist()
            raw, start = ids.tobytes(), 0
            for piece, end in zip(group, cuts, strict=True):
                known[piece] = self.value(raw[start:end])
                start = end

    def encode(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text, the values of its pieces in order."""
        for some in _by_size(texts):
            split = [split_pieces(t) for t in some]
            heads = [p.pop(0) for p in split]
            pieces = set().union(*split)
            self._make_room(len(pieces))
            self._learn(self.first, set(heads).difference(self.first), "")
            new = pieces.difference(self.after_space)
            self.again |= pieces - new
            self._learn(self.after_space, new, " ")
            for head, rest in zip(heads, split, strict=True):
                yield [self.first[head], *map(self.after_space.__getitem__, rest)]
            for known, piece in self.long:
                known.pop(piece, None)
            self.long.clear()

    def _ids_of_pieces(self, pieces: pa.Array, heads: list[str]) -> _PieceIds:
        """Encodes different ``pieces`` that follow a space, and ``heads`` that follow nothing; the heads are numbered behind the pieces."""
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        # A piece without white space at its ends can stand beside others.
        apart = [i for i, p in enumerate(words) if not p or p[0].isspace() or p[-1].isspace()]
        joined = np.ones(len(words), bool)
        joined[apart] = False
        groups = batched(compress(words, joined.tolist()), 128)
        together = np.concatenate([np.zeros(0, "<u4"), *self._encode(" " + " ".join(g) for g in groups)])
        byte_ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False)[joined] + 1)
        ends = np.searchsorted(np.cumsum(self.token_bytes[together]), byte_ends) + 1
        alone = list(self._encode(chain((" " + words[i] for i in apart), heads)))
        lengths = np.zeros(len(words) + len(heads), np.int32)
        starts = lengths.copy()
        lengths[:len(words)][joined] = np.diff(ends, prepend=0)
        starts[:len(words)][joined] = ends
        behind = [*apart, *range(len(words), len(lengths))]
        lengths[behind] = [len(a) for a in alone]
        starts[behind] = len(together) + np.cumsum(lengths[behind])
        return _PieceIds(np.concatenate([together, *alone]), starts - lengths, lengths)

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The token ids of each text, as unsigned 32-bit little-endian integers."""
        for some in _by_size(texts, SHARED_CHARS):
            yield from self._ids_together(some)
            pa.default_memory_pool().release_unused()

    def _ids_together(self, texts: list[str]) -> list[bytes]:
        heads, rests, parts = [], [], []
        for part in _by_size(texts):
            split = [split_pieces(t) for t in part]
            heads += [p.pop(0) for p in split]
            parts.append(np.array([len(p) for p in split]))
            rests.append(pa.array(list(chain.from_iterable(split)), pa.large_string()))
        coded = pa.concat_arrays(rests).dictionary_encode()
        number = pc.index_in(coded.dictionary, value_set=self.kept).fill_null(-1).to_numpy().astype(np.int64)
        new = coded.dictionary.filter(pa.array(number < 0))
        number[number < 0] = np.arange(len(self.kept), len(self.kept) + len(new))
        table = self.kept_ids.followed_by(self._ids_of_pieces(new, heads))
        out, at, head = [], 0, len(self.kept) + len(new)
        for counts in parts:
            rest = number[coded.indices[at:at + counts.sum()].to_numpy()]
            ids, ends = table.of(np.insert(rest, np.cumsum(counts) - counts, np.arange(head, head + len(counts))))
            cuts = [0, *(4 * ends[np.cumsum(counts + 1) - 1]).tolist()]
            raw = ids.tobytes()
            out += [raw[a:b] for a, b in pairwise(cuts)]
            at, head = at + len(rest), head + len(counts)
        self._keep(coded.dictionary, number, new, table)
        return out

    def _keep(self, pieces: pa.Array, number: np.ndarray, new: pa.Array, table: _PieceIds) -> None:
        """Remember the new pieces too or, if these are too many, only the ``pieces`` of the last texts."""
        if len(self.kept) + len(new) <= CACHE_PIECES:
            pieces, number = pa.concat_arrays([self.kept, new]), slice(len(self.kept) + len(new))
        else:
            ids, ends = table.of(number)
            table, number = _PieceIds(ids, ends - table.lengths[number], table.lengths[number]), slice(None)
        short = pc.binary_length(pieces).to_numpy(zero_copy_only=False) <= KEPT_LENGTH
        self.kept = pieces.filter(pa.array(short))
        self.kept_ids = _PieceIds(table.ids, table.starts[number][short], table.lengths[number][short])


@dataclass(frozen=True)
class _PieceIds:
    """Token ids of numbered pieces: where those of each start in ``ids``, and how many they are."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def followed_by(self, other: _PieceIds) -> _PieceIds:
        return _PieceIds(np.concatenate([self.ids, other.ids]), np.concatenate([self.starts, other.starts + np.int32(len(self.ids))]),
                         np.concatenate([self.lengths, other.lengths]))

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some pieces, one piece after another, and where each piece ends."""
        n = self.lengths[numbers]
        ends = np.cumsum(n, dtype=np.int64)
        return self.ids[np.repeat(self.starts[numbers] - ends + n, n) + np.arange(n.sum())], ends


def _by_size(texts: Iterable[str], limit: int = 1_000_000) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def frequent_pieces(tokenizer: str, value: Callable[[bytes], object]) -> dict[str, object]:
    """First tier: every vocabulary entry that is a word after a space, with the value of its tokens."""
    words = [w[1:] for w in json.loads(tokenizer)["model"]["vocab"] if w[:1] == "Ġ" and w[1:].isascii() and w[1:].isalnum()]
    encoder = PieceEncoder(tokenizer, value)
    encoder._learn(encoder.after_space, set(words), " ")
    return encoder.after_space


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_ENCODERS: dict[tuple, PieceEncoder] = {}


def worker_encoder(tokenizer: str, value: Callable[[bytes], object], frequent: dict[str, object]) -> PieceEncoder:
    """This process's encoder for a tokenizer; its cache serves one task after another."""
    key = (hash(tokenizer), value.__name__)
    if key not in _ENCODERS:
        _ENCODERS.clear()  # one cache at a time bounds the memory of a worker
        _ENCODERS[key] = PieceEncoder(tokenizer, value, frequent)
    return _ENCODERS[key]


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable:
    """Column function: how many tokens each text has, without any that the tokenizer would add around it.

    Null and empty texts have none. ``tokenizer_path`` is a ``tokenizers`` JSON file
    of a byte-level BPE; only the machine that starts the job needs to see it.
    """
    spec = read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast((spec, frequent_pieces(spec, n_ids)))

    @F.arrow_udf(T.LongType())
    def token_count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(shared.value[0], n_ids, shared.value[1])
        for batch in texts:
            yield pa.array([sum(x) for x in encoder.encode(strings(batch))], pa.int64())

    return token_count
