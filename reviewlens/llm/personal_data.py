"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds the few characters and words that every kind of
personal data must hold: at-signs, digits, plus signs, schemes and words that
announce an identifier. Small parsers then expand each anchor to the left and
right and check what they found. Text without anchors costs one automaton pass.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.words import ARROW_SPANS, SPANS, strings

#: Kinds in the order in which spans are listed. The first four have fixed forms; the others
#: are web addresses and the identifiers that follow a cue word.
KINDS = ("email", "ip", "card", "phone", "url", "account")

#: Words before an account or document number, in lower case, capitalised and in upper case.
CUES = ("account", "acct", "iban", "passport", "ssn", "routing", "konto", "cuenta", "compte")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"://[^\s<>\"']+")
#: What may stand behind a cue: an IBAN, or up to three capitals and groups of digits.
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :#=]+(?:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})|([A-Z]{0,3}[0-9](?:[ -]?[0-9]){4,19}))(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    automaton.add_word("+", "plus")
    automaton.add_word("://", "scheme")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid_iban(iban: str) -> bool:
    """Whether an IBAN without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _small_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in address.split("."))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of personal data, by kind and then by position.

    Spans of one kind never overlap. A candidate that fails its check is dropped
    as a whole, and the search goes on behind it.
    """
    found: dict[str, list[tuple[str, int, int]]] = {}
    behind = dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, good: bool) -> None:
        behind[kind] = end
        if good:
            found.setdefault(kind, []).append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= behind["card"]:
                if m := _CARD.match(text, last):
                    digits = re.sub("[ -]", "", m[0])
                    keep("card", last, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
            if last >= behind["ip"]:
                if m := _IP.match(text, last):
                    keep("ip", last, m.end(), _small_parts(m[0]))
                else:  # no later start within these digits can match either
                    behind["ip"] = _DIGITS.match(text, last).end()
        elif anchor == "at":
            if m := _DOMAIN.match(text, last + 1):
                start = last
                while start > behind["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last:
                    keep("email", start, m.end(), True)
        elif anchor == "plus":
            if m := _PHONE.match(text, last):
                keep("phone", last, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "scheme":
            start = last - 2
            while start > behind["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < last - 2 and (m := _URL.match(text, last - 2)):
                keep("url", start, start + len(text[start:m.end()].rstrip(".,;:!?)")), True)
        elif last >= behind["account"]:
            m = _ACCOUNT.match(text, last + 1)
            if m:
                keep("account", *m.span(m.lastindex), m.lastindex == 2 or valid_iban(m[1].replace(" ", "")))
    return [span for kind in KINDS for span in found.get(kind, ())]


@F.arrow_udf(SPANS)
def personal_spans(text: pa.Array) -> pa.Array:
    """Column of the personal data in each text: ``kind``, ``start`` and ``end``.

    Positions count characters; ``end`` is exclusive. Null and empty texts have none.
    """
    return pa.array(
        [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] for t in strings(text)], ARROW_SPANS)


@F.arrow_udf(T.StringType())
def mask_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Column of the texts with every span replaced by its kind in angle brackets.

    Of overlapping spans, the one that starts first wins, then the longer one. A null text stays null.
    """
    out = []
    for start in range(0, len(text), 256):
        for t, found in zip(text.slice(start, 256).to_pylist(), spans.slice(start, 256).to_pylist(), strict=True):
            if t is not None and found:
                parts, at = [], 0
                for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += (t[at:s["start"]], f"<{s['kind']}>")
                        at = s["end"]
                t = "".join(parts) + t[at:]
            out.append(t)
    return pa.array(out, pa.string())


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
