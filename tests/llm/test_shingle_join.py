"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import shingle_join
from tests.llm.support import ODD_TEXTS, frame


def _families(seed, n, length):
    """Made-up documents: originals, copies with a few changed words, and passages that many share."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdefghij", k=4))

    passage = [word() for _ in range(20)]
    texts = []
    for _ in range(n):
        words = [word() for _ in range(rng.randint(1, length))]
        if rng.random() < 0.5:
            words += passage
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = copy[rng.randint(0, 3):]
            texts.append("  ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rng.shuffle(texts)
    return texts


def _plain(texts, size, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent", "length", "cell"), [(3, 90, 200, 32), (5, 80, 120, 2), (1, 60, 40, 1)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, length, cell):
    monkeypatch.setattr(shingle_join, "CELL", cell)
    texts = ODD_TEXTS + _families(size, 90, length)
    rows = shingle_join.link_documents(frame(spark, texts).repartition(5), size, percent).collect()
    want = _plain(texts, size, percent)
    assert len({c for _, c in want.values()}) < len(texts) - 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len(rows) == len(texts)


def _short_families(seed):
    """Made-up texts of 8 to 16 words, most of 9, each with a copy that has one word added or changed at the end."""
    rng = random.Random(seed)
    for length in [9] * 300 + [*range(8, 17)] * 5:
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(length)]
        yield from (" ".join(words), " ".join([*(words[:-1] if length > 12 else words), "more0"]))


def test_short_texts_with_one_word_added_or_changed_at_the_end(spark):
    texts = list(_short_families(33))
    rows = shingle_join.link_documents(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _plain(texts, 5, 80)


@pytest.mark.parametrize("percent", [40, 60])
def test_low_thresholds_link_texts_of_very_different_lengths(spark, percent):
    rng = random.Random(60)
    texts = []
    for _ in range(60):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(rng.randint(20, 300))]
        texts += [" ".join(words), " ".join(words[:len(words) * (percent + 2) // 100])]
    rows = shingle_join.link_documents(frame(spark, texts), 1, percent).collect()
    want = _plain(texts, 1, percent)
    assert sum(i != c for i, (_, c) in want.items()) > 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want


def test_empty_tables_null_ids_and_repeated_rows(spark):
    assert shingle_join.link_documents(frame(spark, [])).count() == 0
    rows = shingle_join.link_documents(frame(spark, ["a b", "A b", "a b", None, "c", None], ids=[None, 4, 4, None, None, 9])).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in rows) == [
        (-1, 0, -1), (-1, 1, -1), (-1, 1, 4), (4, 1, 4), (4, 1, 4), (9, 0, 9)]


def test_shingles_of_one_set_are_not_looked_up_however_full_the_counters_are(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_COUNTERS", 4)
    shingle_join.checkpoint_root(spark)
    sets = spark.createDataFrame([(i, [*range(100 * i, 100 * i + 20), *([-1] if i < 2 else [])]) for i in range(6)], "node long, shingles array<long>")
    members = sets.select(F.lit(1).alias("key"), "node", F.col("node").alias("component"))
    rows = shingle_join._rarest_shingles(members, sets, shingle_join.Similarity(1)).collect()
    assert {(r.node, r.shingle) for r in rows} == {(0, -1), (1, -1)}
