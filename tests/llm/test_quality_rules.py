"""Document statistics against plain counts, and the trees on held-out and made-up rows."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.support import ODD_TEXTS, frame, random_texts

from reviewlens.llm import quality_rules, queries


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


def test_statistics_equal_plain_counts(spark):
    texts = ODD_TEXTS[:10] + ODD_TEXTS[11:] + random_texts(["a ", "b ", "\n", "é ", "#", "A\n", "\x00 ", "😀 "], 200, 8, 60)
    got = frame(spark, texts).select("doc_id", quality_rules.statistics("text").alias("s")).collect()
    assert {r.doc_id: tuple(r.s)[:5] for r in got} == {i: _plain(t) for i, t in enumerate(texts)}


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3)).astype(np.float32)
    label = (x[:, 0] + 0.3 * np.sin(12 * x[:, 1]) + 0.1 * rng.standard_normal(4000) > 0.6).astype(float)
    trees = quality_rules.grow_trees(x[:3000], label[:3000], [1, 0, -1])
    assert ((trees.score(x[3000:]) > 0.5) == label[3000:]).mean() > 0.9
    for f, sign in ((0, 1), (2, -1)):
        rows = np.repeat(x[:50], 40, 0)
        rows[:, f] = np.tile(np.linspace(0, 1, 40), 50)
        steps = np.diff(trees.score(rows).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-12).all()


def test_no_labels_keep_everything_undecided(spark):
    trees = quality_rules.train_rules(frame(spark, ["a b"]), spark.createDataFrame([], "doc_id long, quality int"))
    assert trees.score(np.zeros((2, len(quality_rules.MEASURES)), np.float32)).tolist() == [0.5, 0.5]
    assert frame(spark, []).select(quality_rules.statistics("text")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_held_out_labels(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    rows = queries.documents_quality_rules(spark, folder).join(labels, "doc_id").select("score", "quality").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.95
