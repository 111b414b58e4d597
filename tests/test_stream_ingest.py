"""Lines of one landed file that arrive in several batches and streams all stay."""

from pyspark.sql import functions as F

from reviewlens.session import fresh_name, scratch_path
from reviewlens.sources import catalog, lines
from reviewlens.sources.tables import load_review_lines
from reviewlens.streaming import jobs
from tests.support import data_dir, spark_rows


def test_files_split_over_batches_and_restarts(spark):
    landed = load_review_lines(spark, data_dir("sf0.001"))
    table = catalog.create_landed_reviews_table(spark, fresh_name("landed"))
    rejects = catalog.create_rejects_table(spark, fresh_name("rejects"))
    landing, checkpoint = scratch_path(spark, "landing"), scratch_path(spark, "checkpoint")
    for part in range(2):
        landed.where(F.col("line_no") % 2 == part).repartition(3).write.mode("append").parquet(landing)
        jobs.start_ingest_review_lines(jobs.line_stream(spark, landing), table, rejects, checkpoint).awaitTermination()
    assert spark_rows(jobs.current_ingested_lines(spark, table)) == spark_rows(lines.ingest_review_lines(landed))
    bad = spark.table(rejects).select("file_name", "line_no", "line", "reason")
    assert spark_rows(bad) == spark_rows(lines.review_line_rejects(landed))
    # Another stream over the same files adds its rows and replaces none.
    jobs.start_ingest_review_lines(
        jobs.line_stream(spark, landing), table, rejects, scratch_path(spark, "checkpoint")).awaitTermination()
    assert spark.table(table).count() == 2 * lines.ingest_review_lines(landed).count()
