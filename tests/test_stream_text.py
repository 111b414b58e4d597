"""Streaming ingestion of landed text files equals the batch parse of the same files."""

import os
import tempfile

from pyspark.sql import functions as F

from reviewlens.session import fresh_name, scratch_path
from reviewlens.sources import catalog, lines
from reviewlens.sources.text import read_landed_files
from reviewlens.streaming import jobs
from tests.support import spark_rows

T = "\t"
# Made-up landed files: valid lines, a header, a bad score and a trailing carriage return.
FILES = {
    "reviews-000.tsv": [
        T.join(["id", "product_id", "user_id", "profile_name", "helpful_num", "helpful_den", "score", "time",
                "summary", "text"]),
        T.join(["1", "P1", "U1", "Ann", "1", "2", "5", "946684800", "Good", "Tasty"]),
        T.join(["2", "P2", "U1", "Ann", "0", "0", "4", "946684800", "Ok", "Fine"]) + "\r",
    ],
    "reviews-001.tsv": [
        T.join(["3", "P1", "U2", "Bo", "0", "0", "x", "946684800", "s", "t"]),
        T.join(["4", "P1", "U2", "Bo", "0", "0", "3", "949363200", "s", "t"]),
    ],
}


def _land(folder, name):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(FILES[name]) + "\n")


def test_text_stream_ingests_each_line_once_across_a_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    table = catalog.create_landed_reviews_table(spark, fresh_name("landed"))
    rejects = catalog.create_rejects_table(spark, fresh_name("rejects"))
    checkpoint = scratch_path(spark, "text-stream-checkpoint")
    for name in sorted(FILES):
        _land(landing, name)
        stream = jobs.text_line_stream(spark, landing)
        jobs.start_ingest_review_lines(stream, table, rejects, checkpoint).awaitTermination()
    got = jobs.current_ingested_lines(spark, table)
    want = lines.ingest_review_lines(read_landed_files(spark, landing))
    assert spark_rows(got) == spark_rows(want)
    assert got.count() == 3
    reasons = {r.reason for r in spark.table(rejects).collect()}
    assert reasons == {"bad_score"}
    # The header of the first file and the bad score opening the second are both line 1.
    assert spark.table(rejects).where(F.col("line_no") == 1).count() == 2
