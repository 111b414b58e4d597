"""One job per operator over the tables of a data folder.

Each takes the session and the folder, which holds ``documents.parquet`` (``doc_id, text,
lang, source``) and, where a job needs them, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    mixing,
    personal_data,
    quality,
    quality_rules,
    secrets,
    shingle_join,
    token_counts,
    token_files,
    toxicity,
)
from reviewlens.session import scratch_path
from reviewlens.sources.tables import load_table


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digest(spans, kinds: tuple[str, ...]):
    return F.sha2(personal_data.listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = load_table(spark, sf_dir, "documents").select(
        "doc_id", personal_data.personal_spans("text").alias("found"))
    base = personal_data.KINDS[:4]
    return found.select(
        "doc_id", *(personal_data.count_kind(F.col("found"), k).alias(f"n_{k}") for k in base),
        _digest(F.col("found"), base).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def documents_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = load_table(spark, sf_dir, "documents").select("doc_id", secrets.secret_finder()("text").alias("found"))
    base = tuple(r.name for r in secrets.RULES[:3])
    return found.select(
        "doc_id", *(personal_data.count_kind(F.col("found"), k).alias(f"n_{k}") for k in base),
        _digest(F.col("found"), base).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def documents_token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None,
                           limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    count = token_counts.token_counter(spark, tokenizer_path or default_tokenizer())
    counted = load_table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents; of each group, the row with the largest ``doc_id`` stays."""
    return exact_dedup.exact_duplicates(load_table(spark, sf_dir, "documents"), keep="largest")


def documents_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document also stands in benchmark items, and in which."""
    find = decontamination.passage_finder(load_table(spark, sf_dir, "benchmark"))
    found = load_table(spark, sf_dir, "documents").select("doc_id", find("text").alias("found"))
    return found.select(
        "doc_id", "found.n_words", F.size("found.hit_words").cast("long").alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (F.size("found.hit_words") > 0).alias("contaminated"))


def documents_mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights 5, 2 and 1 in turn."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.with_copies(docs, mixing.plan_mix(docs)).withColumn("size", mixing.n_words("text"))
    return taken.select("doc_id", "size", "_mix.source_size", "_mix.target",
                        (F.col("_mix.copies") * F.col("size")).alias("taken"))


def token_file_digests(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token files to a new folder, read them back, and sum up every document."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path or default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_file_digests(spark, load_table(spark, sf_dir, "documents"))


def _held_out(id_col: str = "doc_id"):
    """A third of all ids, by checksum; their labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that has seen no held-out label."""
    return toxicity.train(docs, labels.where(~_held_out()))


def documents_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; 0.7 and above is toxic."""
    docs = load_table(spark, sf_dir, "documents")
    score = toxicity.toxicity_scorer(toxicity_model(docs, load_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.9 or more over three-word shingles."""
    return shingle_join.link_documents(load_table(spark, sf_dir, "documents"), size=3, percent=90)


def documents_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned without labels; 0.5 and above is kept."""
    docs = load_table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", quality.quality_scorer(quality.train_quality(docs))("text").alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def documents_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five common filters remove in every order, for each language.

    A removes texts under 100 words, B those with fewer than 80% distinct words, C those with over 10% capitals,
    D those with any of ``#$%&*|``, and E copies of a document with a smaller id.
    """
    labels = load_table(spark, sf_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    read = load_table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        filter_audit.facts()("text").alias("f"))
    checks = {
        "A": F.col("f.n_words") < 100,
        "B": 100 * F.col("f.n_distinct_words") < 80 * F.col("f.n_words"),
        "C": 100 * F.col("f.n_capitals") > 10 * F.col("f.n_chars"),
        "D": F.col("f.n_symbols") > 0,
    }
    rows = read.select("doc_id", "part", "digest", filter_audit.failed_filters(checks).alias("failed")).join(labels, "doc_id", "left")
    failures = filter_audit.count_failures(rows.fillna(0, ["good", "toxic"]), ["good", "toxic"], copy_bit=1 << len(checks))
    return filter_audit.audit_orders(failures, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})


def documents_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is kept.

    Texts of under 20 words, and those with over 30% of their words in repeated runs, fail; boosted trees judge the others.
    """
    docs = load_table(spark, sf_dir, "documents")
    trees = quality_rules.train_rules(docs, load_table(spark, sf_dir, "labels").where(~_held_out()))
    found = docs.select("doc_id", quality_rules.statistics("text").alias("s")).select(
        "doc_id", *(F.col(f"s.{c}") for c in quality_rules.COUNTS), quality_rules.rule_score(trees)("s.measures").alias("score"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))
