"""The learned operators: held-out accuracy on made-up texts, and odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import quality, queries, toxicity
from tests.llm.support import ODD_TEXTS, frame

WORDS = "river stone light paper window garden table music letter winter summer bridge".split()


def _prose(rng, n=60, extra=()):
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "."]) for _ in range(n)]
    for w in extra:
        words.insert(rng.randrange(n), w)
    return " ".join(words)


def test_grammar_looks_at_clauses():
    lexicon = toxicity.Lexicon(["grub", "zorr*"])

    def count(text):
        return {o: n for o, n in zip(toxicity.OUTCOMES, toxicity.clause_counts(text, lexicon), strict=True) if n}

    assert count("A grub. Zorrlike things!") == {"I": 2}
    assert count("You are a grub") == {"a": 1}
    assert count("you left. A grub") == {"I": 1}
    assert count("you are not a grub") == {"n": 1}
    assert count("He said you are a grub, he said") == {"r": 1}
    assert count("They will hurt you") == {"b": 1}
    assert count("I will hurt you") == {"b": 1} and count("Hurt nobody. You left") == {"T": 1}
    assert count("I will not hurt you") == {"m": 1} and count("What a grub, that neighbour of yours and you") == {"a": 1}
    assert count("He said: you are a grub. You grub") == {"r": 1, "a": 1}
    assert count("grubs and a zor") == {}


def test_toxicity_is_learned_and_transfers(spark):
    rng = random.Random(1)  # "grub" and words that begin with "zorr" are made-up insults
    texts, toxic = [], []
    for i in range(600):
        bad = rng.random() < 0.2
        extra = [rng.choice(["grub", "zorr" + rng.choice(WORDS)]) for _ in range(3)] if bad else []
        texts.append(_prose(rng, extra=extra))
        toxic.append(int(bad))
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(None, 1), (9999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id % 2 = 0 or doc_id is null"))
    assert "grub" in model.insults and any(i.startswith("zorr") for i in model.insults)
    rows = docs.select("doc_id", toxicity.toxicity_scorer(model)("text").alias("s")).where("doc_id % 2 = 1").collect()
    assert all((r.s >= 0.7) == bool(toxic[r.doc_id]) for r in rows)


def test_toxicity_without_labels_and_with_odd_texts(spark):
    docs = frame(spark, ODD_TEXTS)
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (empty, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")):
        scores = docs.select(toxicity.toxicity_scorer(toxicity.train(docs, labels))("text").alias("s")).collect()
        assert len(scores) == len(ODD_TEXTS) and all(0 <= r.s < 0.7 for r in scores)


def test_label_model_finds_the_better_labeller():
    rng = random.Random(2)
    counts: dict = {}
    for _ in range(5000):
        good = rng.random() < 0.8
        vote = "".join("1" if good or rng.random() > hit else "0" for hit in (0.9, 0.7, 0.6)) + "-"
        counts[vote] = counts.get(vote, 0) + 1
    right, share, chance = quality.estimate_accuracies(counts)
    assert abs(share - 0.8) < 0.05 and right[0][0] > right[0][1] > right[0][2]
    assert chance["111-"] > 0.9 > 0.1 > chance["001-"]


def test_word_shapes_cover_the_whole_word():
    shapes = quality.Shapes()
    start = "字" * 80
    assert len({shapes[start], shapes[start + "。"], shapes[start + "|#12"]}) == 3
    assert not shapes
    assert shapes["Word,"] == shapes["Other,"]
    assert len(shapes) == 2


def test_quality_separates_prose_from_junk(spark):
    rng = random.Random(3)
    junk = [lambda: " ".join(w for w in rng.choices(WORDS, k=5) for _ in range(15)),
            lambda: " | ".join(rng.choices(WORDS, k=40)), lambda: "!! ".join(_prose(rng).upper().split())]
    made = [(rng.choice(junk)() if i % 5 == 0 else _prose(rng, 80), i % 5 != 0) for i in range(500)]
    made = [(t if good is False else ". ".join(p.capitalize() for p in t.split(". ")) + ".", good) for t, good in made]
    docs = frame(spark, [t for t, _ in made] + ODD_TEXTS)
    score = quality.quality_scorer(quality.train_quality(docs))
    rows = docs.select("doc_id", score("text").alias("s")).collect()
    assert len(rows) == len(made) + len(ODD_TEXTS) and all(0 <= r.s <= 1 for r in rows)
    right = sum((r.s >= 0.5) == made[r.doc_id][1] for r in rows if r.doc_id < len(made))
    assert right >= 0.95 * len(made)
    assert quality.train_quality(frame(spark, [])).shape == (quality.FEATURES,)


@pytest.mark.parametrize(("job", "label", "column"), [
    (queries.documents_toxicity, "toxic", "predicted"), (queries.documents_quality, "quality", "kept")])
def test_held_out_accuracy(spark, job, label, column):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(held_out)
    rows = job(spark, folder).join(labels, "doc_id").select(F.col(column).cast("int").alias("got"), label).collect()
    assert sum(r.got == r[label] for r in rows) >= 0.95 * len(rows)
