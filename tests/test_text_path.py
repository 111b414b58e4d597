"""The job from a text path gives the same rows however its files are split."""

from pyspark.sql import functions as F

from reviewlens.plans import file_jobs, text_jobs
from reviewlens.sources import lines
from reviewlens.sources.tables import load_review_lines
from tests.support import data_dir, spark_rows


def test_one_file_read_in_many_splits(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = load_review_lines(spark, folder).orderBy("file_name", "line_no").collect()
    file = tmp_path / "reviews.tsv"
    file.write_bytes("".join(r.line + "\n" for r in rows).encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "5000")
    try:
        out = str(tmp_path / "out")
        got = text_jobs.all_analyses_from_text_path(spark, str(file), out)
        assert spark.read.parquet(f"{out}/parsed").select("split").distinct().count() > 5
    finally:
        spark.conf.set(key, before)
    for analysis, job, columns in (
            ("month", file_jobs.top_products_per_month_from_files, ["month", "product_id", "avg_score", "rank"]),
            ("user", file_jobs.top_products_per_user_from_files, ["user_id", "product_id", "avg_score", "rank"]),
            ("pair", file_jobs.similar_users_from_files, ["user1", "user2", "n_common", "product_ids"])):
        own = got.where(F.col("analysis") == analysis).select(
            "key1", "key2", *(["avg_score", "rank"] if analysis != "pair" else ["n_common", "product_ids"]))
        assert spark_rows(own) == spark_rows(job(spark, folder).select(*columns))
    numbered = spark.createDataFrame([("f", i, r.line) for i, r in enumerate(rows, 1)], "file_name string, line_no long, line string")
    want = lines.review_line_rejects(numbered).select("line_no", "line", "reason")
    assert spark_rows(spark.read.parquet(f"{out}/rejects").select("line_no", "line", "reason")) == spark_rows(want)
