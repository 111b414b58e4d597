"""Graph analyses of the similar-users graph and of the user-product review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import counted_review
from reviewlens.operators import graph
from reviewlens.plans.affinity_jobs import stored_similar_users
from reviewlens.plans.outputs import run_folder
from reviewlens.sources.tables import load_reviews

# Node keys of the review graph: users sort before products, and among users
# the key order is the user_id order, so a component's smallest key is its
# smallest user.
USER_KEY, PRODUCT_KEY = "0", "1"


def similar_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user of a similar pair with the smallest user id reachable from it."""
    folder = run_folder(spark, "similar-user-components", None)
    pairs = stored_similar_users(spark, load_reviews(spark, data_dir), folder)
    comps = graph.connected_components(pairs, "user1", "user2")
    return comps.select(F.col("node").alias("user_id"), "component")


def user_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and products linked by counted reviews, with each group's smallest user."""
    counted = load_reviews(spark, data_dir).where(counted_review(need_time=False))
    edges = counted.select(
        F.concat(F.lit(USER_KEY), "user_id").alias("src"),
        F.concat(F.lit(PRODUCT_KEY), "product_id").alias("dst"),
    ).distinct()
    comps = graph.connected_components(edges)
    return comps.select(
        F.when(F.substring("node", 1, 1) == USER_KEY, F.lit("user")).otherwise(F.lit("product")).alias("node_type"),
        F.expr("substring(node, 2)").alias("node_id"),
        F.expr("substring(component, 2)").alias("component"),
    )


def similar_user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of each user in the similar-users graph."""
    folder = run_folder(spark, "similar-user-pagerank", None)
    pairs = stored_similar_users(spark, load_reviews(spark, data_dir), folder)
    ranks = graph.pagerank(pairs, "user1", "user2")
    return ranks.select(F.col("node").alias("user_id"), "pagerank")


def pagerank_of_review_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user and product, linked by reviews and weighted by their mean score."""
    counted = load_reviews(spark, data_dir).where(counted_review(need_time=False) & (F.col("score") > 0))
    edges = counted.groupBy("user_id", "product_id").agg(F.avg("score").alias("w")).select(
        F.concat(F.lit(USER_KEY), "user_id").alias("src"), F.concat(F.lit(PRODUCT_KEY), "product_id").alias("dst"), "w")
    ranks = graph.pagerank(edges, weight="w")
    return ranks.select(
        F.when(F.substring("node", 1, 1) == USER_KEY, F.lit("user")).otherwise(F.lit("product")).alias("node_type"),
        F.expr("substring(node, 2)").alias("node_id"), "pagerank")


def similar_user_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits in the similar-users graph: the core number."""
    folder = run_folder(spark, "similar-user-cores", None)
    pairs = stored_similar_users(spark, load_reviews(spark, data_dir), folder)
    return graph.core_numbers(pairs, "user1", "user2").select(F.col("node").alias("user_id"), "core")


def similar_user_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, how many pairs of similar users are similar to each other too."""
    folder = run_folder(spark, "similar-user-triangles", None)
    pairs = stored_similar_users(spark, load_reviews(spark, data_dir), folder)
    return graph.triangles(pairs, "user1", "user2").select(
        F.col("node").alias("user_id"), F.col("n_neighbours").alias("n_similar"), "n_triangles", "closeness")
