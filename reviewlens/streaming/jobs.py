"""Structured Streaming versions of the review analyses.

Reviews arrive as files in a landing folder and are read with a file stream
source, so the query's checkpoint records which files were taken and a
restart resumes after the last committed batch. No watermark is used: rows
may arrive years after their review time and still count.

Each job has a ``start_*`` function that starts the streaming query (by
default with an available-now trigger, which processes what has landed and
stops) and a ``current_*`` function that reads the result as of the last
committed batch. Aggregating jobs store per-batch partial results through a
:class:`BatchLedger` and merge them on read; the merge is the same grouped
aggregation as the batch analysis, so the streamed result equals it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators import affinity, graph, ranking
from reviewlens.operators.activity import monthly_reviews
from reviewlens.schema import LINES, REVIEW_COLUMNS, REVIEWS
from reviewlens.sources import catalog, lines
from reviewlens.streaming.ledger import BatchLedger

Handler = Callable[[DataFrame, int], None]
Merge = Callable[[DataFrame], DataFrame]

# Batches between compactions of a job's stored partial results.
COMPACT_EVERY = 100


def review_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming reviews from Parquet files landing in ``landing``."""
    return (spark.readStream.schema(REVIEWS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing).select(*REVIEW_COLUMNS))


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming ``(file_name, line_no, line)`` rows from Parquet files in ``landing``."""
    return spark.readStream.schema(LINES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def text_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming lines of landed text files, numbered from 1 within each file.

    Each file is read whole, so every line of a file arrives in one batch.
    """
    files = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
             .text(landing, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), "value"))
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    split = F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1))
    return (files.select("file_name", F.posexplode(split).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def run(stream: DataFrame, handler: Handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on each micro-batch of ``stream``, checkpointed at ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _compact(ledger: BatchLedger, batch_id: int, every: int, merges: dict[str, tuple[str, Merge]]) -> None:
    if every and (batch_id + 1) % every == 0:
        for name, (schema, merge) in merges.items():
            ledger.compact(name, schema, merge, upto=batch_id)


def _sum_by(*keys: str) -> Merge:
    def merge(df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in keys]
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
    return merge


def _distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def _partials(ledger: BatchLedger, outputs: Callable[[DataFrame], dict[str, DataFrame]],
              merges: dict[str, tuple[str, Merge]], every: int) -> Handler:
    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.attempt()
        batch.persist()
        try:
            for name, df in outputs(batch).items():
                ledger.write(df, name, batch_id, attempt)
        finally:
            batch.unpersist()
        ledger.commit(batch_id, attempt)
        _compact(ledger, batch_id, every, merges)
    return handle


# Per user and product: review counts and score sums.

USER_TOTALS = "user_id string, product_id string, score_sum bigint, n_reviews bigint"


def start_user_product_averages(stream: DataFrame, state: str, checkpoint: str,
                                compact_every: int = COMPACT_EVERY, **kw) -> StreamingQuery:
    """Keep per (user, product) counts and sums of counted reviews."""
    ledger = BatchLedger(stream.sparkSession, state)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {"totals": ranking.user_product_totals(batch)}
    merges = {"totals": (USER_TOTALS, _sum_by("user_id", "product_id"))}
    return run(stream, _partials(ledger, outputs, merges, compact_every), checkpoint, **kw)


def current_user_product_averages(spark: SparkSession, state: str) -> DataFrame:
    """Counts, sums and both averages per (user, product) over committed batches."""
    parts = BatchLedger(spark, state).read("totals", USER_TOTALS)
    totals = parts.groupBy("user_id", "product_id").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("n_reviews").alias("n_reviews"))
    return ranking.averages_table(totals, ["user_id", "product_id"])


# Per month and product: the monthly top five.

MONTH_TOTALS = "month string, product_id string, score_sum bigint, n_reviews bigint"


def start_top_products_per_month(stream: DataFrame, state: str, checkpoint: str,
                                 compact_every: int = COMPACT_EVERY, **kw) -> StreamingQuery:
    """Keep per (month, product) counts and sums of counted reviews."""
    ledger = BatchLedger(stream.sparkSession, state)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {"totals": ranking.month_product_totals(batch)}
    merges = {"totals": (MONTH_TOTALS, _sum_by("month", "product_id"))}
    return run(stream, _partials(ledger, outputs, merges, compact_every), checkpoint, **kw)


def current_top_products_per_month(spark: SparkSession, state: str, k: int = 5) -> DataFrame:
    """The monthly top ``k`` truncated averages over committed batches, ties kept."""
    parts = BatchLedger(spark, state).read("totals", MONTH_TOTALS)
    totals = parts.groupBy("month", "product_id").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("n_reviews").alias("n_reviews"))
    return ranking.rank_averages(totals, "month", k, "floor", tiers=False)


# Per month: volume, distinct reviewers and products, likes.

VOLUME_TOTALS = "month string, n_reviews bigint, score_sum bigint, n_liked bigint"


def start_monthly_review_volume(stream: DataFrame, state: str, checkpoint: str, min_score: int = 4,
                                compact_every: int = COMPACT_EVERY, **kw) -> StreamingQuery:
    """Keep monthly totals and the distinct (month, user) and (month, product) keys."""
    ledger = BatchLedger(stream.sparkSession, state)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        m = monthly_reviews(batch)
        return {
            "totals": m.groupBy("month").agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.sum(F.col("score").cast("long")).alias("score_sum"),
                F.count(F.when(F.col("score") >= min_score, 1)).alias("n_liked")),
            "users": m.select("month", "user_id").distinct(),
            "products": m.select("month", "product_id").distinct(),
        }
    merges = {
        "totals": (VOLUME_TOTALS, _sum_by("month")),
        "users": ("month string, user_id string", _distinct),
        "products": ("month string, product_id string", _distinct),
    }
    return run(stream, _partials(ledger, outputs, merges, compact_every), checkpoint, **kw)


def current_monthly_review_volume(spark: SparkSession, state: str) -> DataFrame:
    """Per month over committed batches: reviews, reviewers, products, likes, mean score."""
    ledger = BatchLedger(spark, state)
    totals = ledger.read("totals", VOLUME_TOTALS).groupBy(
        "month").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("score_sum").alias("score_sum"),
                     F.sum("n_liked").alias("n_liked"))
    users = ledger.read("users", "month string, user_id string").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("n_users"))
    products = ledger.read("products", "month string, product_id string").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("n_products"))
    return totals.join(users, "month").join(products, "month").select(
        "month", "n_reviews", "n_users", "n_products", "n_liked",
        (F.col("score_sum") / F.col("n_reviews")).alias("avg_score"))


# Similar users: new likes pair with earlier likes of the same products.

LIKES_SCHEMA = "product_id string, user_id string"
TRIPLES_SCHEMA = "user1 string, user2 string, product_id string"
# All that a like is made of; a batch reads no texts.
LIKE_COLUMNS = ("product_id", "user_id", "score")
# Each like and each (pair, product) is stored once, so a snapshot is their union.
LIKE_MERGES = {"likes": (LIKES_SCHEMA, _distinct), "triples": (TRIPLES_SCHEMA, _distinct)}


def _add_likes(ledger: BatchLedger, batch: DataFrame, batch_id: int, attempt: str, min_score: int, block_size: int) -> DataFrame:
    """Store the batch's new likes and the (pair, product) rows that they complete; returns the latter."""
    likes = affinity.distinct_likes(batch, min_score).persist()
    # Only earlier likes of the products in this batch matter; the semi-join
    # against the batch's (small) product set keeps the rest of the state
    # out of every shuffle.
    seen = ledger.read("likes", LIKES_SCHEMA, before_batch=batch_id).join(
        likes.select("product_id").distinct(), "product_id", "left_semi").persist()
    new = likes.join(seen, ["product_id", "user_id"], "left_anti").persist()
    try:
        among_new = affinity.co_raters(new, block_size)
        with_old = affinity.pairs_between(new, seen, block_size)
        ledger.write(new, "likes", batch_id, attempt)
        ledger.write(among_new.unionByName(with_old), "triples", batch_id, attempt)
    finally:
        for kept in (new, seen, likes):
            kept.unpersist()
    return ledger.written("triples", TRIPLES_SCHEMA, batch_id, attempt)


def start_similar_users(stream: DataFrame, state: str, checkpoint: str, min_score: int = 4,
                        block_size: int = affinity.DEFAULT_BLOCK_SIZE,
                        compact_every: int = COMPACT_EVERY, **kw) -> StreamingQuery:
    """Keep every like seen and every (pair, product) it completes.

    A batch keeps only likes not seen in earlier batches, pairs them with
    each other and with the earlier likers of the same products, and stores
    both. Each (pair, product) is thus stored exactly once, in the batch of
    its later like; a replayed batch reads only earlier batches' state.
    """
    ledger = BatchLedger(stream.sparkSession, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.attempt()
        _add_likes(ledger, batch, batch_id, attempt, min_score, block_size)
        ledger.commit(batch_id, attempt)
        _compact(ledger, batch_id, compact_every, LIKE_MERGES)

    return run(stream.select(*LIKE_COLUMNS), handle, checkpoint, **kw)


def current_similar_users(spark: SparkSession, state: str, min_common: int = 3) -> DataFrame:
    """Pairs sharing at least ``min_common`` liked products over committed batches."""
    triples = BatchLedger(spark, state).read("triples", TRIPLES_SCHEMA)
    overlap = affinity.with_min_common(affinity.pair_overlap(triples), min_common)
    return overlap.select("user1", "user2", "n_common", "product_ids")


# Groups of users connected by similar taste: new similar pairs merge them.

GROUPS_SCHEMA = "user_id string, component string"


def _smallest(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(F.min("component").alias("component"))


def start_user_components(stream: DataFrame, state: str, checkpoint: str, min_score: int = 4, min_common: int = 3,
                          block_size: int = affinity.DEFAULT_BLOCK_SIZE, compact_every: int = COMPACT_EVERY, **kw) -> StreamingQuery:
    """Keep the groups of users connected through similar pairs, each named by its smallest user id.

    Likes are kept as in :func:`start_similar_users`. When a batch brings a pair to ``min_common`` products, it links the
    groups of both users. Only those groups are looked at, each as one node, and only users whose group gets a smaller
    name are written again. Groups never split, so a user's group is the smallest one ever written.
    """
    spark = stream.sparkSession
    ledger = BatchLedger(spark, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.attempt()
        new = _add_likes(ledger, batch, batch_id, attempt, min_score, block_size).groupBy("user1", "user2").agg(F.count(F.lit(1)).alias("new"))
        before = (ledger.read("triples", TRIPLES_SCHEMA, before_batch=batch_id).join(new, ["user1", "user2"], "left_semi")
                  .groupBy("user1", "user2").agg(F.count(F.lit(1)).alias("n")))
        n = F.coalesce("n", F.lit(0))
        linked = new.join(before, ["user1", "user2"], "left").where((n < min_common) & (n + F.col("new") >= min_common))
        groups = _smallest(ledger.read("groups", GROUPS_SCHEMA, before_batch=batch_id))
        links = linked.select("user1", "user2")
        for end in ("user1", "user2"):  # a user without a group is one of its own
            links = links.join(groups.select(F.col("user_id").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
        links = links.select("user1", "user2", *(F.coalesce(f"{end}_group", end).alias(f"{end}_group") for end in ("user1", "user2"))).persist()
        try:
            merged = graph.connected_components(links, "user1_group", "user2_group")
            renamed = groups.withColumnRenamed("component", "node").join(merged.where("node <> component"), "node").select(
                "user_id", "component")
            ends = links.select(F.explode(F.array(*(F.struct(F.col(end).alias("user_id"), F.col(f"{end}_group").alias("node")) for end in (
                "user1", "user2")))).alias("e")).select("e.*").distinct()
            joined = ends.join(merged, "node", "left").select("user_id", F.coalesce("component", "node").alias("component"))
            ledger.write(renamed.unionByName(joined), "groups", batch_id, attempt)
        finally:
            links.unpersist()
        ledger.commit(batch_id, attempt)
        _compact(ledger, batch_id, compact_every, LIKE_MERGES | {"groups": (GROUPS_SCHEMA, _smallest)})

    return run(stream.select(*LIKE_COLUMNS), handle, checkpoint, **kw)


def current_user_components(spark: SparkSession, state: str) -> DataFrame:
    """``user_id, component`` over committed batches, for every user with a similar user."""
    return _smallest(BatchLedger(spark, state).read("groups", GROUPS_SCHEMA))


# Exact-copy removal with Spark's streaming de-duplication state.

def start_dedup_reviews(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct review row once into Parquet files at ``output``.

    The state store remembers a digest of every row passed (all ten columns, nulls
    equal and told apart from empty text), across restarts; the file sink's log makes the output
    exactly once. On a large stream, choose the RocksDB state store provider.
    """
    # JSON leaves out null fields, so a null and an empty text give different digests.
    digest = F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256)
    writer = (stream.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest").writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_dedup_reviews(spark: SparkSession, output: str) -> DataFrame:
    """The committed output of :func:`start_dedup_reviews`."""
    return spark.read.schema(REVIEWS).parquet(output).select(*REVIEW_COLUMNS)


# Landed review lines into typed rows, with a quarantine.

def start_ingest_review_lines(stream: DataFrame, table: str, rejects: str, checkpoint: str,
                              **kw) -> StreamingQuery:
    """Append typed rows of valid lines to ``table``; put bad lines in ``rejects``.

    Both tables are partitioned by load. A load is one micro-batch of one
    stream, named by the id that Spark keeps in the stream's checkpoint. A replayed batch
    replaces its own rows, and neither another batch with lines of the same
    file nor another stream touches them, so every line lands exactly once.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        load_id = F.lit(f"{stream_id}-{batch_id}").alias("load_id")
        parsed = lines.parse_review_lines(batch).persist()
        try:
            valid = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *lines.typed_fields(), load_id)
            bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", load_id)
            catalog.overwrite_partitions(valid, table)
            catalog.overwrite_partitions(bad, rejects)
        finally:
            parsed.unpersist()
    return run(stream, handle, checkpoint, **kw)


def current_ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows ingested so far, keyed by ``file_name, line_no``."""
    return spark.table(table).select("file_name", "line_no", *REVIEW_COLUMNS)

