"""What the words of reviews say: complaints about a product, and whether a text goes with a like."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators.ranking import top_k_with_ties

#: Places for words in the model's weights, however many different words there are.
WORD_PLACES = 1 << 18
#: Bytes of text whose words a task counts at once, about.
PART_BYTES = 8 << 20
#: The least distance of a predicted probability from 0 and 1.
_MARGIN = 1e-6


def words_of(text: Column | str) -> Column:
    """The distinct words of a text: runs of letters, lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1))
    return F.array_distinct(F.transform(runs, F.lower))


def review_words() -> Column:
    """The distinct words of a review's summary and text. Null holds none."""
    return words_of(F.concat_ws("\n", "summary", "text"))


def complaint_words_per_product(reviews: DataFrame, k: int = 10, min_users: int = 3, liked: int = 4) -> DataFrame:
    """``product_id, word, n_critics, critic_share, fan_share, rank``: words that a product's critics use more than its fans.

    Critics gave a score below ``liked``, fans that or more; a user can be both. A word counts once per user
    and side, and needs ``min_users`` critics. Words rank by how much larger their share of critics is, ties kept.
    """
    counted = reviews.where(counted_review(need_time=False)).withColumn("critic", F.col("score") < liked)
    critic, fan = F.count_if("critic"), F.count_if(~F.col("critic"))
    users = counted.select("product_id", "user_id", "critic").distinct().groupBy("product_id").agg(
        critic.alias("critics"), fan.alias("fans")).where(F.col("critics") >= min_users)
    # Products with too few critics have no such word, so their texts are not taken apart. The others are dealt out in
    # parts of about PART_BYTES of text, so that the words of a part fit in a task's memory however many reviews there are.
    spoken = counted.select("product_id", "user_id", "critic", F.concat_ws("\n", "summary", "text").alias("said"))
    size = spoken.agg(F.sum(F.octet_length("said"))).first()[0] or 0
    texts = spoken.join(users, "product_id", "left_semi").repartition(1 + size // PART_BYTES, "product_id")
    # One row per user and side, so only the words of repeated reviews have to be compared.
    used = texts.groupBy("product_id", "user_id", "critic").agg(F.flatten(F.collect_list(words_of("said"))).alias("words")).select(
        "product_id", "critic", F.explode(F.array_distinct("words")).alias("word"))
    words = used.groupBy("product_id", "word").agg(critic.alias("n_critics"), fan.alias("n_fans")).where(
        F.col("n_critics") >= min_users).join(users, "product_id")
    # Within a product, this whole number orders the words like the difference of their shares.
    lead = F.col("n_critics") * F.greatest("fans", F.lit(1)) - F.col("n_fans") * F.col("critics")
    ranked = top_k_with_ties(words.withColumn("lead", lead).where("lead > 0"), "product_id", "lead", k)
    return ranked.select(
        "product_id", "word", "n_critics", (F.col("n_critics") / F.col("critics")).alias("critic_share"),
        (F.col("n_fans") / F.greatest("fans", F.lit(1))).alias("fan_share"), "rank")


def like_prediction_from_text(reviews: DataFrame, cut: int = 1_356_998_400, liked: int = 4) -> DataFrame:
    """``id, product_id, user_id, time, liked, p_liked`` of every review since ``cut``, judged by its words alone.

    A logistic regression learns from the reviews before ``cut`` (2013 unless given) which words go with a like. Its
    penalty is what the best of as many meaningless words would reach by chance. So words without
    a message get no weight, and the more reviews there are, the weaker a message may be. If there was nothing to
    tell apart before ``cut``, every review gets the share of likes, counted with one more like and one more dislike.
    """
    counted = reviews.where(counted_review()).select(
        "id", "product_id", "user_id", "time", (F.col("score") >= liked).alias("liked"), review_words().alias("words"))
    past, judged = counted.where(F.col("time") < cut), counted.where(F.col("time") >= cut)
    n, likes = past.agg(F.count(F.lit(1)), F.count_if("liked")).first()
    columns = ["id", "product_id", "user_id", "time", "liked"]
    if likes in (0, n):
        return judged.select(*columns, F.lit((likes + 1) / (n + 2)).alias("p_liked"))
    share = likes / n
    chance = math.sqrt(2 * math.log(WORD_PLACES) * share * (1 - share) / n)
    model = Pipeline(stages=[
        HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="words", outputCol="features"),
        LogisticRegression(regParam=chance, elasticNetParam=1.0, labelCol="label", maxIter=100),
    ]).fit(past.select("words", F.col("liked").cast("double").alias("label")))
    p = vector_to_array("probability")[1]
    return model.transform(judged).select(*columns, F.least(F.greatest(p, F.lit(_MARGIN)), F.lit(1 - _MARGIN)).alias("p_liked"))
