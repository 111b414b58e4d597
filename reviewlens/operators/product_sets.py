"""Sets of products that the same users all liked, each in its fullest form (closed frequent sets).

The sets grow from prefixes. A prefix is a closed set; its rows are the other products that enough of its users like, with
these users. Adding one product and whatever all users left share gives a longer closed set, which counts only if
it contains no new product that comes before the added one. So each set is found once, from one prefix, and no
prefix needs to know of another. Products come in order of their likers, rare ones first, which keeps the rows few.

The first level covers all products in joins. After that, prefixes with few rows are searched to the end in one task each, and
larger ones grow another level in joins until they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators import affinity, companions
from reviewlens.session import scratch_path

#: Rows of a prefix that one task searches to the end.
TASK_ROWS = 100_000

_KEY = ["prefix", "core"]


def closed_sets(likes: dict[tuple, int], core: tuple, users: int, min_users: int) -> Iterator[tuple[list, int]]:
    """``(added products, number of users)`` of all closed sets that grow from a prefix.

    ``likes`` has the users of each further product as bits, ``users`` all users of the prefix. Products compare by their
    order; only those after ``core`` may be added next.
    """
    todo = [([], core, users, sorted(likes))]
    while todo:
        added, core, users, open_products = todo.pop()
        for e in open_products:
            left = users & likes[e]
            if e <= core or left.bit_count() < min_users:
                continue
            shared = [j for j in open_products if likes[j] & left == left]
            if shared[0] < e:
                continue
            found = added + shared
            yield found, left.bit_count()
            todo.append((found, e, left, [j for j in open_products if j not in shared and (likes[j] & left).bit_count() >= min_users]))


def _search(min_users: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        bit = {u: 1 << i for i, u in enumerate(sorted(set(rows["user_id"])))}
        likes: dict[tuple, int] = {}
        for item, user in zip(rows["item"], rows["user_id"], strict=True):
            item = (item["n"], item["id"])
            likes[item] = likes.get(item, 0) | bit[user]
        prefix, core = list(rows["prefix"].iloc[0]), rows["core"].iloc[0]
        found = [(sorted([*prefix, *(i for _, i in added)], key=str.encode), n)
                 for added, n in closed_sets(likes, (core["n"], core["id"]), (1 << len(bit)) - 1, min_users)]
        return pd.DataFrame(found, columns=["product_ids", "n_users"])

    return search


def grow(level: DataFrame, met: DataFrame, min_users: int) -> tuple[DataFrame, DataFrame]:
    """``(sets, next level)`` after adding one product to every prefix.

    ``level`` holds ``prefix, core, item, user_id``; ``met`` holds ``prefix, core, added, item, user_id`` for each two different
    products of a prefix that a user likes, if enough users like both. ``sets`` holds ``product_ids, n_users``.
    """
    added = level.where("core IS NULL OR item > core").groupBy(*_KEY, F.col("item").alias("added")).agg(
        F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") >= min_users)
    together = met.groupBy(*_KEY, "added", "item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_users)
    same = [F.col("a.prefix") == F.col("t.prefix"), F.col("a.core").eqNullSafe(F.col("t.core")), F.col("a.added") == F.col("t.added")]
    shared = F.col("n") == F.col("n_users")
    grown = (added.alias("a").join(together.alias("t"), same, "left")
             .groupBy("a.prefix", "a.core", "a.added", "n_users")
             .agg(F.collect_list(F.when(shared, F.col("item.id"))).alias("shared"), F.max(shared & (F.col("item") < F.col("a.added"))).alias("earlier"))
             .where("earlier IS NULL OR NOT earlier")
             .select("prefix", "core", "added", "n_users", "shared",
                     F.array_sort(F.concat("prefix", F.array("added.id"), "shared")).alias("product_ids")))
    rows = met.alias("m").join(grown.alias("g"), [
        F.col("m.prefix") == F.col("g.prefix"), F.col("m.core").eqNullSafe(F.col("g.core")), F.col("m.added") == F.col("g.added")])
    following = rows.where(~F.array_contains("g.shared", F.col("m.item.id"))).select(
        F.col("product_ids").alias("prefix"), F.col("g.added").alias("core"), "m.item", "user_id")
    return grown.select("product_ids", "n_users"), following


def _first_meetings(likes: DataFrame, min_users: int) -> DataFrame:
    """Both orders of two products and a user who likes both, if ``min_users`` users do; ``likes`` holds ``item, user_id``."""
    by_id = likes.select(F.col("item.id").alias("product_id"), "user_id")
    pairs = companions.pairs_with_likers(by_id, min_users)
    item = likes.groupBy("item").agg(F.lit(1)).select("item", F.col("item.id").alias("id"))
    named = (pairs.join(item.select(F.col("item").alias("item1"), F.col("id").alias("product1")), "product1")
             .join(item.select(F.col("item").alias("item2"), F.col("id").alias("product2")), "product2"))
    both = F.explode(F.array(F.struct(F.col("item1").alias("added"), F.col("item2").alias("item")),
                             F.struct(F.col("item2").alias("added"), F.col("item1").alias("item"))))
    return named.select("user_id", both.alias("p")).select("p.added", "p.item", "user_id")


def frequent_product_sets(reviews: DataFrame, min_score: int = 4, min_users: int = 3, min_products: int = 3) -> DataFrame:
    """``product_ids, n_products, n_users``: all that some group of ``min_users`` users or more have in common.

    ``n_users`` counts everyone who likes the whole set. A part of a set has a row of its own only if more users like it.
    The number of such sets is a property of the likes and can be large where many users like much the same.
    """
    spark = reviews.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    likes = affinity.distinct_likes(reviews, min_score)
    likers = likes.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_users)
    likes = stored(likes.join(likers, "product_id").select(F.struct("n", F.col("product_id").alias("id")).alias("item"), "user_id"), "set-likes")
    start = [F.array().cast("array<string>").alias("prefix"), F.lit(None).cast("struct<n:bigint,id:string>").alias("core")]
    level, met = likes.select(*start, "item", "user_id"), stored(_first_meetings(likes, min_users), "set-pairs").select(*start, "added", "item", "user_id")
    found = []
    while True:
        sets, level = grow(level, met, min_users)
        found.append(stored(sets.where(F.size("product_ids") >= min_products), "product-sets"))
        level = stored(level, "set-prefixes")
        large = level.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > TASK_ROWS).select(*_KEY)
        small = level.join(large, _KEY, "left_anti").groupBy(*_KEY).applyInPandas(_search(min_users), "product_ids array<string>, n_users long")
        found.append(small.where(F.size("product_ids") >= min_products))
        if large.isEmpty():
            break
        level = level.join(large, _KEY, "left_semi")
        other = level.withColumnRenamed("item", "added")
        met = other.where("added > core").join(level, [*_KEY, "user_id"]).where("added <> item")
    return reduce(DataFrame.unionByName, found).select("product_ids", F.size("product_ids").cast("long").alias("n_products"), "n_users")
