"""Jobs over landed review lines and saved liker-pair lines.

The landed lines arrive as ``(file_name, line_no, line)``; every job parses
them with the same fixed ten-field layout and validity rules, sets invalid
lines aside with their reason, and writes its text outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import affinity, history, ranking
from reviewlens.plans.affinity_jobs import similar_users_in_stages
from reviewlens.plans.outputs import publish, run_folder
from reviewlens.session import fresh_name
from reviewlens.sinks.text import pair_lines, ranked_lines
from reviewlens.sources import catalog, lines
from reviewlens.sources.tables import load_liker_pair_lines, load_review_lines, load_reviews
from reviewlens.schema import REVIEW_COLUMNS


def ingest_review_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed review rows from every valid landed line, with file and line number.

    Invalid lines are set aside with their reason in ``<output>/rejects``.
    """
    folder = run_folder(spark, "ingest-review-lines", output_dir)
    parse_once(spark, load_review_lines(spark, data_dir), folder, require_time=True)
    stored = spark.read.parquet(f"{folder}/parsed")
    return stored.where(F.col("reason").isNull()).select("file_name", "line_no", *REVIEW_COLUMNS)


def review_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of landed lines failing validation, with the first reason."""
    return lines.review_line_rejects(load_review_lines(spark, data_dir))


def review_lines_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines declared as a ten-text-column table and appended file by file."""
    table = catalog.declare_lines_table(spark, fresh_name("review_lines_raw"))
    return catalog.append_lines_table(spark, load_review_lines(spark, data_dir), table)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: line counts, valid and invalid lines, span of review times."""
    return lines.landing_file_audit(load_review_lines(spark, data_dir))


def redelivered_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review lines delivered more than once, with where they landed."""
    return lines.redelivered_review_lines(load_review_lines(spark, data_dir))


def append_review_lines_to_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table with the valid landed lines appended as typed rows.

    The table is created, loaded with ``product_reviews`` and then appended
    file by file; running the append again adds nothing.
    """
    table = catalog.create_reviews_table(spark, fresh_name("reviews"))
    catalog.load_reviews(spark, load_reviews(spark, data_dir), table, load_id="product_reviews")
    quarantine = run_folder(spark, "review-line-quarantine", None)
    landed = load_review_lines(spark, data_dir)
    catalog.append_landed_lines(spark, landed, table, quarantine=quarantine)
    return spark.table(table).select(*REVIEW_COLUMNS)


def parse_once(spark: SparkSession, landed: DataFrame, folder: str,
               require_time: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines a single time; return (valid typed reviews, rejects).

    Every line is parsed and stored once under ``<folder>/parsed`` with its
    typed fields and reason (the raw text is kept only for rejected lines),
    so the quarantine and every later step read stored columns instead of
    splitting the text again. The rejects are written to ``<folder>/rejects``.
    """
    parsed = lines.parse_review_lines(landed, require_time)
    bad = F.col("reason").isNotNull()
    stored_path = f"{folder}/parsed"
    parsed.select("file_name", "line_no", *lines.typed_fields(), "reason",
                  F.when(bad, F.col("line")).alias("line")).write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    rejects = stored.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    rejects.write.parquet(f"{folder}/rejects")
    valid = stored.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)
    return valid, spark.read.parquet(f"{folder}/rejects")


def top_products_per_month_from_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly top five from landed lines to 'month product_id<TAB>avg_score' files."""
    folder = run_folder(spark, "top-products-per-month-from-files", output_dir)
    reviews, _ = parse_once(spark, load_review_lines(spark, data_dir), folder, require_time=True)
    result = ranking.top_products_per_month(reviews, k=5)
    return publish(spark, result, folder, {"text": lambda df: ranked_lines(df, "month")})


def monthly_top_as_known(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every monthly top five as it stood on each landing day, saved as a table that can be asked for any day.

    :func:`reviewlens.operators.history.as_known_on` gives the ranking of one day. Invalid lines are set aside as in
    :func:`ingest_review_lines`.
    """
    reviews = ingest_review_lines(spark, data_dir, output_dir)
    landed = reviews.withColumn("landing_day", history.landing_day("file_name"))
    return catalog.materialize(spark, history.monthly_top_as_known(landed), fresh_name("monthly_top_history"))


def top_products_per_user_from_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-user top ten from landed lines to 'user_id product_id<TAB>avg_score' files.

    Time is unused here, so a line with a bad time still counts.
    """
    folder = run_folder(spark, "top-products-per-user-from-files", output_dir)
    reviews, _ = parse_once(spark, load_review_lines(spark, data_dir), folder, require_time=False)
    result = ranking.top_products_per_user(reviews, k=10)
    return publish(spark, result, folder, {"text": lambda df: ranked_lines(df, "user_id")})


def similar_users_from_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The two-stage similar-users job from landed lines to pair text files."""
    folder = run_folder(spark, "similar-users-from-files", output_dir)
    reviews, _ = parse_once(spark, load_review_lines(spark, data_dir), folder, require_time=False)
    return similar_users_in_stages(spark, reviews, folder)


def explode_liker_pair_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user pair and product of the saved liker-pair lines."""
    return lines.explode_liker_pair_lines(load_liker_pair_lines(spark, data_dir))


def similar_users_resume_from_pair_lists(spark: SparkSession, data_dir: str,
                                         output_dir: str | None = None, min_common: int = 3) -> DataFrame:
    """Second stage alone, from saved liker-pair lines, to pair text files.

    Lines repeated by a rerun change nothing: each (pair, product) counts once.
    """
    exploded = lines.explode_liker_pair_lines(load_liker_pair_lines(spark, data_dir))
    triples = exploded.select("user1", "user2", "product_id").distinct()
    result = affinity.with_min_common(affinity.pair_overlap(triples), min_common)
    folder = run_folder(spark, "similar-users-resumed", output_dir)
    return publish(spark, result.select("user1", "user2", "n_common", "product_ids"), folder,
                   {"text": pair_lines})
