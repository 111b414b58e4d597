"""Similar-users jobs in two stages, with the text outputs of each analysis.

Stage one saves, per product, the pairs of its distinct likers (Parquet rows
``user1, user2, product_id``); stage two reads only that folder, so it can be
rerun alone, with any threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import affinity
from reviewlens.plans.outputs import publish, run_folder
from reviewlens.sinks.text import pair_lines, sorted_pair_lines, tsv_lines
from reviewlens.sources.tables import load_reviews

PAIR_COLUMNS = ["user1", "user2", "product_ids"]


def save_liker_pairs(spark: SparkSession, likes: DataFrame, folder: str,
                     block_size: int = affinity.DEFAULT_BLOCK_SIZE) -> str:
    """Stage one: write every (user1, user2, product_id) of distinct likes.

    The blocked likes are stored first (``<folder>/blocked_likes``), so the
    per-product counts and the de-duplication run once, and the two sides of
    the pair join read the stored rows. Returns ``<folder>/liker_pairs``.
    """
    blocked = f"{folder}/blocked_likes"
    affinity.assign_blocks(likes, block_size).write.parquet(blocked)
    path = f"{folder}/liker_pairs"
    affinity.pairs_in_blocks(spark.read.parquet(blocked)).write.parquet(path)
    return path


def pairs_from_saved(spark: SparkSession, path: str, min_common: int = 3) -> DataFrame:
    """Stage two: user pairs with at least ``min_common`` products, from saved pairs."""
    overlap = affinity.pair_overlap(spark.read.parquet(path))
    return affinity.with_min_common(overlap, min_common).select("user1", "user2", "n_common", "product_ids")


def similar_users_in_stages(spark: SparkSession, reviews: DataFrame, folder: str,
                            min_score: int = 4, min_common: int = 3) -> DataFrame:
    """Both stages over typed reviews; writes pair text lines and a sorted TSV export."""
    stage_one = save_liker_pairs(spark, affinity.distinct_likes(reviews, min_score), folder)
    result = pairs_from_saved(spark, stage_one, min_common)
    return publish(spark, result, folder, {
        "text": pair_lines,
        "tsv": lambda df: tsv_lines(df, PAIR_COLUMNS, order_by=["user1", "user2"]),
    })


def stored_similar_users(spark: SparkSession, reviews: DataFrame, folder: str, min_score: int = 4,
                         min_common: int = 3, block_size: int = affinity.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Similar users computed once and stored under ``folder``; returns the stored rows.

    Users with fewer than ``min_common`` likes are dropped before pairing,
    and the blocked likes are stored so each later step reads them once.
    """
    likes = affinity.active_likers(affinity.distinct_likes(reviews, min_score), min_common)
    blocked = f"{folder}/blocked_likes"
    affinity.assign_blocks(likes, block_size).write.parquet(blocked)
    overlap = affinity.pair_overlap(affinity.pairs_in_blocks(spark.read.parquet(blocked)))
    result = affinity.with_min_common(overlap, min_common).select("user1", "user2", "n_common", "product_ids")
    return publish(spark, result, folder)


def similar_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pairs of users who both liked at least three of the same products."""
    folder = run_folder(spark, "similar-users", output_dir)
    return similar_users_in_stages(spark, load_reviews(spark, data_dir), folder)


def similar_users_bag(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      min_score: int = 4, min_common: int = 3) -> DataFrame:
    """Similar users counting every pairing of like rows; writes sorted tuple lines.

    Like rows are first counted per (product, user) and stored with their
    blocks; a pair's weight is the product of its two counts.
    """
    folder = run_folder(spark, "similar-users-bag", output_dir)
    counts = affinity.like_counts(load_reviews(spark, data_dir), min_score)
    blocked = f"{folder}/blocked_like_counts"
    affinity.assign_blocks(counts).write.parquet(blocked)
    pairs = affinity.pairs_in_blocks(spark.read.parquet(blocked), weight="m")
    overlap = affinity.pair_overlap(pairs, weight="m")
    result = affinity.with_min_common(overlap, min_common).select("user1", "user2", "n_common", "product_ids")
    return publish(spark, result, folder, {"text": sorted_pair_lines})
