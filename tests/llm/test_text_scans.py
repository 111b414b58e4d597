"""Operators that look at one text at a time, against plain searches of the whole text."""

import hashlib
import os
import re
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import decontamination, exact_dedup, personal_data, secrets, token_counts
from tests.llm.support import ODD_TEXTS, frame, random_texts

# Strings that look like personal data and credentials are made up for these tests.
DATA = ["a.b@x.org", "@", "@x", ".", "1", "23", "4111111111111111", "4111 1111-1111 1111", " ", "  ", "-", "+", "+1 (555) 010-9999",
        "10.0.0.1", "256.1.1.1", "7.", "0001.2.3.4", "word", "é", "(", ")", "http://a.b/c", "account 12345678", "%", "_", "\n"]
# Behind "account", the first four are numbers and the others are not.
ACCOUNTS = {"account 12345678": (8, 16), "Account: 12-345 678": (9, 19), "IBAN GB82 WEST 1234 5698 7654 32": (5, 32), "passport no. X1234567": (13, 21),
            "The account balance fell to 12345 dollars last year.": None, "IBAN GB83 WEST 1234 5698 7654 32": None, "account 1234": None,
            "account 12345abc": None}
KEYS = ["password", "PassWD", "secret", "token", "api_key", "apikey", "=", ":", " ", "'", '"', "abc123", "deadbeef", "0123456789abcdef",
        "AKIA", "ABCDEFGH", "QRSTUVWX", "\n", "é", "K", "ſecret=abcdefgh", "x", "ghp_", "/+.-"]


def test_account_numbers():
    for text, span in ACCOUNTS.items():
        found = [s[1:] for s in personal_data.find_spans(text) if s[0] == "account"]
        assert found == ([span] if span else []), text


def _plain_personal(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def test_personal_data_equals_plain_patterns():
    texts = [t or "" for t in ODD_TEXTS] + random_texts(DATA, 4000, 1)
    found = 0
    for text in texts:
        want = _plain_personal(text)
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.KINDS[:4]] == want, text
        found += len(want)
    assert found > 1000


def test_personal_data_column_and_mask(spark):
    texts = ["mail a.b@x.org or see http://x.org/a. My account no. 12345678!", None, "", "plain"]
    docs = frame(spark, texts).withColumn("spans", personal_data.personal_spans("text"))
    rows = docs.withColumn("masked", personal_data.mask_spans("text", "spans")).orderBy("doc_id").collect()
    assert [s["kind"] for s in rows[0].spans] == ["email", "url", "account"]
    assert [r.masked for r in rows] == ["mail <email> or see <url>. My account no. <account>!", None, "", "plain"]


def _plain_secrets(text):
    spans = []
    pattern = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans += [(m.start(), 0, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(spans)]


def test_secrets_equal_plain_patterns(spark):
    texts = ODD_TEXTS + random_texts(KEYS, 5000, 2, 16)
    docs = frame(spark, texts)
    rows = docs.select("doc_id", secrets.secret_finder()("text").alias("s")).collect()
    assert len(rows) == len(texts)
    found = 0
    for r in rows:
        want = _plain_secrets(texts[r.doc_id] or "")
        assert [tuple(s) for s in r.s if s["kind"] in ("assign", "access", "hex")] == want
        found += len(want)
    assert found > 500


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == ("and", "aki", "kia")
    assert secrets.trigram_query("[0-9a-f]+") is True
    assert secrets.trigram_query("(abcd|xyz)?") is True
    assert secrets.trigram_query("(?:abcd|xyz)+") == ("or", ("and", "abc", "bcd"), "xyz")


def _tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


SPACED = ["word", " ", "  ", "\n", "\t", "'s", "'", "!", "é", " ", " ", "\x1c", "\x85", "12", "<|endoftext|>", "😀", "don't", "...", "\r\n", "ñ"]


def test_pieces_have_the_tokens_of_the_whole_text():
    library = Tokenizer.from_file(_tokenizer_path())
    encoder = token_counts.PieceEncoder(token_counts.read_tokenizer(_tokenizer_path()), bytes)
    texts = [t or "" for t in ODD_TEXTS] + random_texts(SPACED, 5000, 3)
    for text, pieces in zip(texts, encoder.encode(texts), strict=True):
        ids = array("I", b"".join(pieces)).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize(("shared", "kept"), [(1, 0), (300, 100), (500, 5000), (3_000_000, 300_000)])
def test_ids_from_the_piece_table_are_those_of_the_whole_text(monkeypatch, shared, kept):
    monkeypatch.setattr(token_counts, "SHARED_CHARS", shared)
    monkeypatch.setattr(token_counts, "CACHE_PIECES", kept)
    library = Tokenizer.from_file(_tokenizer_path())
    encoder = token_counts.PieceEncoder(token_counts.read_tokenizer(_tokenizer_path()), bytes)
    texts = [t or "" for t in ODD_TEXTS] + random_texts(SPACED, 2000, 5) + ["", ""]
    for text, ids in zip(texts, encoder.ids(texts), strict=True):
        assert array("I", ids).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_counts(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_PIECES", 10)
    library = Tokenizer.from_file(_tokenizer_path())
    texts = ODD_TEXTS + random_texts(SPACED, 300, 4)
    count = token_counts.token_counter(spark, _tokenizer_path())
    rows = frame(spark, texts).select("doc_id", count("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_token_counts_refuse_other_tokenizers():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.PieceEncoder(f.read(), bytes)


def test_sorted_runs_merge_over_batches():
    rows = [(0, "a", 1), (0, "a", 1), (0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "b", 1), (1, "c", 1)]
    runs = pa.RecordBatch.from_pydict({
        "run": [r[0] for r in rows], "text_sha256": [r[1] for r in rows], "n_bytes": [r[2] for r in rows], "keep_id": list(range(7)),
        "group_size": [1, 2, 3, 4, 5, 6, 7]})
    runs = runs.cast(pa.schema([f.with_nullable(False) for f in runs.schema]))
    for size in (1, 2, 3, 7):
        merged = pa.Table.from_batches(exact_dedup.merge_sorted([runs.slice(i, size) for i in range(0, 7, size)]))
        assert merged["keep_id"].to_pylist() == [0, 2, 3, 4, 6] and merged["group_size"].to_pylist() == [3, 3, 4, 11, 7]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, monkeypatch, keep):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    texts = ODD_TEXTS + ["Same Text", "same text", "SAME TEXT", "same text É", "same text é"] * 20
    rows = exact_dedup.exact_duplicates(frame(spark, texts).repartition(7), keep=keep).collect()
    folded = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert len(rows) == len(texts)
    for r in rows:
        group = [i for i, t in enumerate(folded) if t == folded[r.doc_id]]
        best = min(group) if keep == "smallest" else max(group)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(group), r.doc_id == best)
        assert r.text_sha256 == hashlib.sha256(folded[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_without_ids_and_rows(spark):
    rows = exact_dedup.exact_duplicates(frame(spark, ["a", "a", "b", "c", "c"], ids=[None, 5, None, 7, 7])).collect()
    assert sorted((r.text_sha256, r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in rows) == sorted(
        (hashlib.sha256(t).hexdigest(), *x) for t, x in
        [(b"a", (-1, 5, 2, False)), (b"a", (5, 5, 2, True)), (b"b", (-1, -1, 1, True)), (b"c", (7, 7, 2, True)), (b"c", (7, 7, 2, True))])
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def _fold(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain_passages(text, items, size):
    words, hit, ids = _fold(text), set(), set()
    for item, passage in items:
        own = _fold(passage)
        n = min(size, len(own))
        known = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in known:
                hit.update(range(i, i + n))
                ids.add(str(item))
    return len(words), sorted(hit), sorted(ids)


@pytest.mark.parametrize("block", [500_000, 40])
def test_passages_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    pieces = ["a ", "B ", "b, ", "c\n", "é", "7-", "\x00", "😀 "]
    items = list(enumerate([*random_texts(pieces, 25, 5, 12), None, "", "?!", "a", "A a b"])) + [(3, "b b b b b"), (None, "c c c c c c")]
    texts = ODD_TEXTS + random_texts(pieces, 400, 6, 40)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = decontamination.passage_finder(benchmark, size=4)
    rows = frame(spark, texts).select("doc_id", find("text").alias("f")).collect()
    known = [(i, t) for i, t in items if i is not None]
    for r in rows:
        n, hit, ids = _plain_passages(texts[r.doc_id], items, 4)
        assert (r.f.n_words, r.f.hit_words) == (n, hit)
        assert [i for i in r.f.item_ids if i is not None] == _plain_passages(texts[r.doc_id], known, 4)[2]


def test_passages_are_cut_out(spark):
    benchmark = spark.createDataFrame([(1, "One two three")], "item_id int, text string")
    find = decontamination.passage_finder(benchmark, size=3)
    docs = frame(spark, ["É one, TWO three! four", None, "one two", "one two three one two three"])
    cut = docs.withColumn("f", find("text")).select(
        "doc_id", decontamination.without_passages("text", "f.hit_bytes").alias("t")).orderBy("doc_id")
    assert [r.t for r in cut.collect()] == ["É ! four", None, "one two", ""]
