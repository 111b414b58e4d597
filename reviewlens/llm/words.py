"""Words of many texts at once, as 64-bit hashes computed on their UTF-8 bytes.

Working on whole byte arrays costs a few nanoseconds a character, where a Python
loop over words costs a hundred a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

#: Pieces of a text: what was found, its first character and the one behind its last.
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: Texts are handled in slices of about this many bytes, so a batch of long texts stays small in memory.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(word_bytes: set[int]) -> np.ndarray:
    """Maps each byte of a word to itself with A-Z lower-cased, and all others to 0.

    Upper-case letters no longer occur then, so "A" can stand for a NUL byte.
    """
    table = np.zeros(256, np.uint8)
    for b in word_bytes:
        table[b] = b + 32 if 65 <= b <= 90 else b or 65
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = byte_table(set(range(256)) - {9, 10, 11, 12, 13, 32})
#: Words are runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_table({*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)})


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_KNOWN_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next slice."""
    if len(_KNOWN_POWERS.get(base, ())) < n:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _KNOWN_POWERS[base] = np.multiply.accumulate(out)
    return _KNOWN_POWERS[base][:n]


def strings(texts: pa.Array) -> Iterator[str]:
    """The texts one by one; a null text is empty."""
    for start in range(0, len(texts), 256):
        for text in texts.slice(start, 256).to_pylist():
            yield text or ""


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The UTF-8 bytes of the texts, a few at a time; a null text is empty."""
    held, size = [], 0
    for start in range(0, len(texts), 64):
        for text in texts.slice(start, 64).cast(pa.large_binary()).to_pylist():
            held.append(text or b"")
            size += len(held[-1])
            if size >= limit:
                yield held
                held, size = [], 0
    if held:
        yield held


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span; equal bytes have equal hashes in every process."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_BASE, len(data)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in lower-cased bytes where 0 separates words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(starts) == 0:
        return starts, ends, np.zeros(0, np.uint64)
    return starts, ends, hash_spans(data, starts, ends)


def hashed_words(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, hashes, starts, ends)`` of the words of all ``texts``.

    The words of text i are those from ``first[i]`` to ``first[i + 1]``; ``starts`` and
    ``ends`` are byte positions in the texts joined by one newline. Equal words
    have equal hashes in every process. A long input is cut between words.
    """
    data = table[np.frombuffer(b"\n".join(texts), np.uint8)]
    parts, at = [], 0
    while at < len(data):
        end = at + 2 * SLICE_BYTES
        if end < len(data):
            gap = np.flatnonzero(data[at:end] == 0)
            while len(gap) == 0 and end < len(data):
                end += SLICE_BYTES
                gap = np.flatnonzero(data[at:end] == 0)
            end = at + int(gap[-1]) + 1 if len(gap) and end < len(data) else len(data)
        s, e, h = _hashes(data[at:end])
        parts.append((s + at, e + at, h))
        at = end
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return np.searchsorted(starts, offsets), hashes, starts, ends


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, by the position of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[i:i + n]
    return mix(out)
