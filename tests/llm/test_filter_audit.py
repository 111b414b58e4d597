"""Filter audits against a plain count in Python."""

from itertools import permutations

from pyspark.sql import functions as F
from tests.llm.support import ODD_TEXTS, frame, random_texts

from reviewlens.llm import filter_audit, queries, text_facts


def _plain_facts(text):
    data = (text or "").encode()
    words = data.split()
    return (len(words), len(set(words)), sum(65 <= b <= 90 for b in data), len(text or ""), sum(b in b"#$%&*|" for b in data))


def test_facts_equal_plain_counts(spark):
    texts = ODD_TEXTS + random_texts(["Ab", "ab", " ", "\n", "é", "#", "😀", "\x00", "\x01", "longer-word-than-eight"], 300, 3)
    got = frame(spark, texts).select("doc_id", filter_audit.facts()("text").alias("f")).collect()
    assert {r.doc_id: tuple(r.f) for r in got} == {i: _plain_facts(t) for i, t in enumerate(texts)}


def test_words_with_equal_hashes_stay_apart():
    found = text_facts.run([b"one two one three-long-words three-long-wordz", b"one"], text_facts.transducer("#"))
    same_hash = text_facts.word_hashes(found) * 0
    assert text_facts.n_distinct_words(found, same_hash).tolist() == [4, 1]


def _plain_audit(rows):
    """``rows``: (id, part, text, good, toxic)."""
    fails = {}
    for i, _, text, _, _ in rows:
        n, distinct, capitals, chars, symbols = _plain_facts(text)
        fails[i] = {name for name, bad in (
            ("A", n < 100), ("B", 100 * distinct < 80 * n), ("C", 100 * capitals > 10 * chars), ("D", symbols > 0),
            ("E", any(j < i and (t or "") == (text or "") for j, _, t, _, _ in rows))) if bad}
    out = {}
    for part in {p or "" for _, p, _, _, _ in rows}:
        own = [r for r in rows if (r[1] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in fails[r[0]]]
                left = [r for r in left if f not in fails[r[0]]]
                shapley[f] += len(gone)
                failing = [r for r in own if f in fails[r[0]]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(bool(fails[r[0]] & set(order[:step - 1])) for r in failing),
                    sum(fails[r[0]] == {f} for r in own), sum(r[3] == 1 for r in gone), sum(r[4] == 1 for r in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_every_order_equals_a_plain_run(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(120))
    texts = ODD_TEXTS + [long, long, long + " # | #", long.upper(), long.upper(), long, None, "word " * 200] + random_texts(
        ["Ab ", "ab ", "c d ", "# ", "x1 x2 x3 x4 x5 x6 "], 60, 5, 60)
    langs = ["en", None, "", "de"]
    rows = [(i, langs[i % 4], t, i % 3 - 1, i % 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(r[0], r[2], r[1], "extra") for r in rows], "doc_id long, text string, lang string, part string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[3], r[4]) for r in rows if r[0] % 5], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in queries.documents_filter_audit(spark, str(tmp_path)).collect()}
    labelled = [r if r[0] % 5 else (*r[:3], None, None) for r in rows]
    assert got == _plain_audit(labelled)


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, digest string, part string, failed int, good int")
    failures = filter_audit.count_failures(empty, ["good"], 4)
    assert filter_audit.audit_orders(failures, "XYC", {"good": "good_lost"}).count() == 0
    assert frame(spark, []).select(filter_audit.facts()(F.col("text"))).count() == 0
