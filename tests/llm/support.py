"""Small documents made up for these tests, odd ones among them."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])

ODD_TEXTS = [None, "", " ", "\n", "a", "\x00", "a\x00b \x00", "é", "  two  spaces  ", "\t\n a b c ", "word " * 3000,
             "x" * 20000, "😀 emoji 😀", "İstanbul ſ K", "a b a b a b a b a b a b", "trailing \n", "\n \n  lead"]


def frame(spark, texts, sources=None, ids=None):
    """Documents with the given texts; ids count up unless given."""
    rows = [(i if ids is None else ids[i], t, "en", sources[i] if sources else f"src{i % 3}", len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def random_texts(pieces, n, seed, length=30):
    """Random strings over the given pieces."""
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randint(0, length))) for _ in range(n)]
