"""Facts about many texts at once, from one pass of a byte transducer over their UTF-8 bytes.

The transducer has two states, between words and inside one. Tables give the next state and what is
written for each state and byte: the start of a word, a capital, a character, a symbol. Texts are joined
by line feeds, so one run over a large array handles many of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewlens.llm.words import SLICE_BYTES, hash_spans, mix

#: What the transducer writes; the i-th group of symbols has the bit SYMBOL << i.
WORD_START, CAPITAL, CHARACTER, SYMBOL = 1, 2, 4, 8


def transducer(*symbols: str) -> tuple[np.ndarray, np.ndarray]:
    """``(next_state, written)``: tables over a byte, and over a state and a byte.

    ``symbols`` are up to five groups of ASCII characters to count.
    A word ends at space, tab, line feed, vertical tab, form feed and carriage return. The next
    state depends on the byte alone, which lets the whole input run at once.
    """
    gap = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    written = np.zeros((2, 256), np.uint8)
    written[0, ~gap] |= WORD_START
    written[:, ord("A"):ord("Z") + 1] |= CAPITAL
    written[:, (np.arange(256) & 0xC0) != 0x80] |= CHARACTER
    for i, group in enumerate(symbols):
        written[:, list(group.encode("ascii"))] |= SYMBOL << i
    return (~gap).astype(np.uint8), written


@dataclass(frozen=True)
class Pass:
    """What the transducer found in some texts.

    ``data`` holds the texts, each with a line feed behind it; text i begins at ``offsets[i]``. ``starts`` and ``ends``
    are the words' places in it, and ``text_of`` tells to which text each word belongs.
    """

    data: np.ndarray
    inside: np.ndarray
    written: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray

    def count(self, what: np.ndarray) -> np.ndarray:
        """How many bytes of each text have a true value."""
        return np.add.reduceat(what, self.offsets[:-1], dtype=np.int64)

    def count_written(self, symbol: int) -> np.ndarray:
        """How often each text made the transducer write ``symbol``."""
        return self.count((self.written & symbol) != 0)

    @property
    def n_words(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.text_of, minlength=len(self.offsets) - 1)


def run(texts: list[bytes], tables: tuple[np.ndarray, np.ndarray]) -> Pass:
    """Send some texts through the transducer."""
    next_state, written = tables
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = next_state[data]
    before = np.concatenate([np.zeros(1, np.uint8), inside[:-1]])
    out = written[before, data]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    starts = np.flatnonzero(out & WORD_START)
    return Pass(data, inside, out, offsets, starts, np.flatnonzero(before & ~inside),
                np.searchsorted(offsets, starts, "right") - 1)


def word_hashes(found: Pass) -> np.ndarray:
    """A 64-bit hash of every word; capitals count. Long inputs are hashed piece by piece."""
    out = np.zeros(len(found.starts), np.uint64)
    cuts = np.searchsorted(found.starts, np.arange(0, len(found.data) + 2 * SLICE_BYTES, 2 * SLICE_BYTES))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            low, high = found.starts[a], found.ends[b - 1]
            # One more than each byte: a zero would not count.
            out[a:b] = hash_spans(found.data[low:high] + np.uint16(1), found.starts[a:b] - low, found.ends[a:b] - low)
    return out


def _same_bytes(eights: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans of ``lengths`` bytes from ``a`` and from ``b`` on are equal, eight bytes at a time."""
    same = np.ones(len(a), bool)
    todo, done = np.arange(len(a)), 0
    while len(todo):
        left = lengths[todo] - done
        # The first byte is the lowest one, so a shift to the left drops what lies behind the span.
        beyond = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        differs = ((eights[a[todo] + done] ^ eights[b[todo] + done]) << beyond) != 0
        same[todo[differs]] = False
        todo, done = todo[~differs & (left > 8)], done + 8
    return same


def n_distinct_words(found: Pass, hashes: np.ndarray) -> np.ndarray:
    """Distinct words of each text, exactly.

    All words go into one hash table with open addressing, a round at a time. A word that finds its
    place taken is dropped only if text, length and bytes equal those of the owner; otherwise it moves on.
    """
    n = len(found.starts)
    mask = (1 << max(1, (2 * n).bit_length())) - 1
    owner = np.full(mask + 1, -1, np.int64)
    place = (mix(hashes + found.text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(mask)).astype(np.int64)
    lengths = found.ends - found.starts
    padded = np.concatenate([found.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(found.data) + 1, "<u8", padded, strides=(1,))
    todo = np.arange(n)
    while len(todo):
        at = place[todo]
        free = owner[at] < 0
        owner[at[free]] = todo[free]
        held = owner[at]
        same = (found.text_of[held] == found.text_of[todo]) & (lengths[held] == lengths[todo])
        check = np.flatnonzero(same & (held != todo))
        same[check] = _same_bytes(eights, found.starts[held[check]], found.starts[todo[check]], lengths[todo[check]])
        todo = todo[~same]
        place[todo] = (place[todo] + 1) & mask
    return np.bincount(found.text_of[owner[owner >= 0]], minlength=len(found.offsets) - 1)
