"""Credentials in texts, found through a trigram index.

For each rule, the texts that can match are those holding certain three-letter
pieces. A rule's pattern gives a Boolean query over such trigrams. Every batch of
texts gets an inverted index of the trigrams that the queries name; only texts
that satisfy a rule's query are searched with its pattern. A rule whose pattern
has no mandatory trigram searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.llm.words import ARROW_SPANS, SPANS, slices

#: A query is True (every text), or ("and" | "or", parts); a part is a trigram or a query.
Query = bool | str | tuple


@dataclass(frozen=True)
class Rule:
    """A named pattern; a match counts if ``group`` has ``least`` characters or more."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


#: Assigned passwords and keys, access key ids, and long hexadecimal strings; then rules for
#: private key blocks, bearer tokens and tokens with a known prefix.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("bearer", r"[Bb]earer [A-Za-z0-9._~+/-]+=*", 0, 27),
    Rule("prefixed", r"(?:ghp_|gho_|ghs_|xoxb-|xoxp-|glpat-)[A-Za-z0-9_-]+", 0, 20),
)


def _all_of(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else ("and", *parts)


def _any_of(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    return True if True in parts else parts[0] if len(parts) == 1 else ("or", *parts)


def trigram_query(pattern: str) -> Query:
    """The trigrams that a text must hold, in lower case, to match ``pattern``.

    Literal runs of three characters or more are mandatory; one branch of an
    alternative must hold; optional pieces and character classes demand nothing.
    """

    def visit(items) -> Query:
        parts, run = [], ""

        def close() -> None:
            nonlocal run
            parts.extend(run[i:i + 3] for i in range(len(run) - 2))
            run = ""

        for code, value in items:
            if code is op.LITERAL and value < 128:
                run += chr(value).lower()
                continue
            close()
            if code is op.SUBPATTERN:
                parts.append(visit(value[3]))
            elif code is op.BRANCH:
                parts.append(_any_of([visit(branch) for branch in value[1]]))
            elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                parts.append(visit(value[2]))
        close()
        return _all_of(parts)

    return visit(parser.parse(pattern))


def trigrams_of(query: Query) -> set[str]:
    """Every trigram that a query names."""
    if isinstance(query, bool):
        return set()
    return {query} if isinstance(query, str) else set().union(*(trigrams_of(p) for p in query[1:]))


class TrigramIndex:
    """Inverted index of one batch of texts: for each known trigram, the texts that hold it."""

    def __init__(self, texts: list[bytes], known: list[str]):
        self.everything = set(range(len(texts)))
        codes = [int.from_bytes(k.encode()) for k in known]
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8).astype(np.uint32)
        at = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        table = np.zeros(1 << 24, np.uint8)
        table[codes] = np.arange(1, len(codes) + 1)
        number = table[at]
        hits = np.flatnonzero(number)
        ends = np.cumsum([len(t) + 1 for t in texts])
        owners = np.searchsorted(ends, hits, side="right")
        self.postings = {k: set(owners[number[hits] == i].tolist()) for i, k in enumerate(known, 1)}

    def candidates(self, query: Query) -> set[int]:
        """Numbers of the texts that satisfy a query."""
        if query is True:
            return self.everything
        if isinstance(query, str):
            return self.postings[query]
        sets = [self.candidates(p) for p in query[1:]]
        return set.intersection(*sorted(sets, key=len)) if query[0] == "and" else set().union(*sets)


def secret_finder(rules: tuple[Rule, ...] = RULES) -> Callable:
    """Column function: the secrets in each text as ``kind``, ``start`` and ``end``.

    Spans are listed by start, then in the order of the rules. Positions count characters,
    ``end`` is exclusive. Matches of one rule don't overlap; one that is too short is dropped,
    and the search goes on behind it. Null and empty texts have none. At most 255 trigrams
    may be mandatory over all rules.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    known = sorted(set().union(*map(trigrams_of, queries)))
    if len(known) > 255:
        raise ValueError("the rules name more than 255 trigrams; split them over two calls")

    @F.arrow_udf(SPANS)
    def secret_spans(text: pa.Array) -> pa.Array:
        patterns = [r.compiled() for r in rules]
        out = []
        for texts in slices(text):
            index = TrigramIndex(texts, known)
            found: list[list[tuple]] = [[] for _ in texts]
            read: dict[int, str] = {}
            for rank, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for i in index.candidates(query):
                    if i not in read:
                        read[i] = texts[i].decode()
                    for m in pattern.finditer(read[i]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), rank, m.end()))
            out += [[{"kind": rules[k].name, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
        return pa.array(out, ARROW_SPANS)

    return secret_spans
