"""From raw documents to token files for training, in five stages.

Each stage gets the rows that the one before it kept, from the Parquet files that it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, mixing, queries, shingle_join, toxicity
from reviewlens.session import scratch_path
from reviewlens.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, by a model learned from ``labels``."""
    score = toxicity.toxicity_scorer(queries.toxicity_model(docs, load_table(spark, sf_dir, "labels")))
    return docs.where(score("text") < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar shingles (five words, 0.8), the one with the smallest id.

    Documents without an id or without words stay.
    """
    copies = shingle_join.link_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with an item of ``benchmark``."""
    find = decontamination.passage_finder(load_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(find("text")["hit_words"]) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at weights 5, 2 and 1 in turn; a document is repeated up to three times or left out to get there."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files, read back from them."""
    return queries.token_file_digests(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is stored below the session's checkpoint folder."""
    rows = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
