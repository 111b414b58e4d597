"""The review analyses in one job that starts from raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import ranking
from reviewlens.plans.affinity_jobs import similar_users_in_stages
from reviewlens.plans.outputs import publish, run_folder
from reviewlens.schema import REVIEW_COLUMNS
from reviewlens.sinks.text import ranked_lines
from reviewlens.sources import lines
from reviewlens.sources.text import read_text_lines, with_line_numbers


def _rows(result: DataFrame, analysis: str, key1: str, key2: str) -> DataFrame:
    def own(name: str, kind: str) -> F.Column:
        return (F.col(name) if name in result.columns else F.lit(None)).cast(kind).alias(name)

    return result.select(
        F.lit(analysis).alias("analysis"), F.col(key1).alias("key1"), F.col(key2).alias("key2"), own("avg_score", "double"),
        own("rank", "bigint"), own("n_common", "bigint"), own("product_ids", "array<string>"))


def all_analyses_from_text_path(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Monthly top five, top ten per user and similar users from the path of one text file or of a folder.

    ``analysis`` names what a row belongs to: ``month``, ``user`` or ``pair``. The lines are parsed once. Invalid ones go to
    ``<output>/rejects`` with file, line number and reason. Each analysis writes its text files
    below the output folder. A line with a bad time counts for all but the monthly analysis.
    """
    folder = run_folder(spark, "analyses-from-text", output_dir)
    bad = F.col("reason").isNotNull()
    (lines.parse_review_lines(read_text_lines(spark, path))
     .select("file_name", "split", "place", *lines.typed_fields(), "reason", F.when(bad, F.col("line")).alias("line"))
     .write.parquet(f"{folder}/parsed"))
    stored = spark.read.parquet(f"{folder}/parsed")
    rejects = stored.where(bad).select("file_name", "split", "place", "line", "reason")
    with_line_numbers(stored, rejects).select("file_name", "line_no", "line", "reason").write.parquet(f"{folder}/rejects")
    timed = stored.where(~bad).select(*REVIEW_COLUMNS)
    reviews = stored.where(~bad | (F.col("reason") == "bad_time")).select(*REVIEW_COLUMNS)
    months = publish(spark, ranking.top_products_per_month(timed, k=5), f"{folder}/month",
                     {"text": lambda df: ranked_lines(df, "month")})
    users = publish(spark, ranking.top_products_per_user(reviews, k=10), f"{folder}/user",
                    {"text": lambda df: ranked_lines(df, "user_id")})
    pairs = similar_users_in_stages(spark, reviews, f"{folder}/pair")
    return (_rows(months, "month", "month", "product_id").unionByName(_rows(users, "user", "user_id", "product_id"))
            .unionByName(_rows(pairs, "pair", "user1", "user2")))
