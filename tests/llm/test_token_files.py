"""Token files: exact round trips, order, and random access."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from reviewlens.llm import token_files
from tests.llm.support import ODD_TEXTS, frame


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_compression_round_trips():
    rng = np.random.default_rng(1)
    for high, n, length in ((3, 5000, 7), (50_000, 3000, 100), (70_000, 400, 1), (2, 4000, 4000), (5, 1, 1)):
        ids = rng.integers(0, high, n).astype(np.uint32)
        if high == 50_000:
            ids = np.tile(ids[:50], 60)
        docs = np.array([0, *[min(length, n - i) for i in range(0, n, length)], 0])
        symbols, rules, doc_symbols, base = token_files.compress(ids, docs)
        decoder = token_files.Decoder(rules, base)
        assert np.array_equal(decoder.expand(symbols.astype(np.int64)), ids)
        assert decoder.lengths[base:].tolist() == token_files.rule_lengths(rules, base).tolist()
        ends = np.cumsum(doc_symbols)
        for i, n_ids in enumerate(docs.tolist()):
            assert decoder.lengths[symbols[ends[i] - doc_symbols[i]:ends[i]].astype(np.int64)].sum() == n_ids
    assert len(token_files.compress(np.zeros(4096, np.uint32), np.array([4096]))[0]) < 100


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    texts = ODD_TEXTS + ["Some words that come back. " * 40, "<|endoftext|> inside"] * 8
    ids = [(i * 37) % len(texts) for i in range(len(texts) - 2)] + [None, 5]
    docs = frame(spark, texts, ids=ids).repartition(6)
    token_files.write_token_files(docs, str(tmp_path / "t"), _path())
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    library = Tokenizer.from_file(_path())
    want = sorted((-1 if i is None else i, np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
                  for i, t in zip(ids, texts, strict=True))
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in rows) == want
    assert [-1 if r.doc_id is None else r.doc_id for r in rows] == [i for i, _ in want]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    block = spark.read.parquet(str(tmp_path / "t")).where("size(doc_ids) > 1").first().asDict()
    for i, doc_id in enumerate(block["doc_ids"]):
        own = [bytes(r.ids) for r in rows if r.doc_id == doc_id]
        assert token_files.read_document(block, i).astype("<u4").tobytes() in own
    assert {zlib.crc32(r.ids) for r in rows} == {zlib.crc32(b) for _, b in want}


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(frame(spark, []), str(tmp_path / "t"), _path())
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
