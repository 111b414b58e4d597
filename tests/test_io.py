"""Sources, sinks and tables: parsing rules, round trips and idempotent loads."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewlens.operators import affinity
from reviewlens.plans import affinity_jobs, file_jobs, ranking_jobs
from reviewlens.session import fresh_name
from reviewlens.sources import catalog, lines
from reviewlens.sources.tables import load_review_lines, load_reviews
from reviewlens.sources.text import read_key_value, read_landed_files, read_reviews
from tests.support import data_dir, spark_rows

T = "\t"
# Made-up landed lines: a header, a good line, a profile name with an unmatched
# quote, short and long lines, bad numbers, an empty user and a trailing CR.
LINES = [
    T.join(["id", "product_id", "user_id", "profile_name", "helpful_num", "helpful_den", "score", "time",
            "summary", "text"]),
    T.join(["1", "P1", "U1", "Ann", "1", "2", "5", "946684800", "Good", "Tasty"]),
    T.join(["2", "P1", "U2", '"Bob', "x", "2", "05", "946684800", "Ok", "Fine"]) + "\r",
    T.join(["3", "P2", "U1", "Cy", "0", "0", "4", "-5"]),
    T.join(["4", "P2", "U3", "Di", "0", "0", "3", "946684800", "s", "t", "extra"]),
    T.join(["5", "P3", "U4", "Ed", "0", "0", "3.5", "946684800", "s", "t"]),
    T.join(["6", "P3", "", "Fa", "0", "0", "4", "946684800", "s", "t"]),
    T.join(["7", "P3", "U5", "Gi", "0", "0", " 4", "946684800", "s", "t"]),
    T.join(["8", "P3", "U5", "Ha", "0", "0", "4", "1.3e9", "s", "t"]),
    "",
    T.join(["9", "P4", "U6", "Io", "0", "0", "99999999999", "946684800", "s", "t"]),
]
REASONS = [("bad_score", 1), (None, 2), (None, 3), (None, 4), (None, 5), ("bad_score", 6), ("missing_user", 7),
           ("bad_score", 8), ("bad_time", 9), ("missing_product", 10), ("bad_score", 11)]


@pytest.fixture
def landed(spark):
    return spark.createDataFrame([("f1", i + 1, s) for i, s in enumerate(LINES)], "file_name string, line_no bigint, line string")


def test_reasons_follow_the_check_order(landed):
    got = {(r.reason, r.line_no) for r in lines.parse_review_lines(landed).collect()}
    assert got == set(REASONS)


def test_fields_stay_in_place_and_numbers_parse_strictly(landed):
    rows = {r.line_no: r for r in lines.ingest_review_lines(landed).collect()}
    assert set(rows) == {2, 3, 4, 5}
    assert rows[3].profile_name == '"Bob' and rows[3].score == 5 and rows[3].helpful_num is None
    assert rows[3].text == "Fine"
    assert rows[4].time == -5 and rows[4].summary is None and rows[4].text is None
    assert rows[5].text == "t"


def test_raw_table_keeps_every_line(landed):
    rows = {r.line_no: r for r in lines.review_lines_as_table(landed).collect()}
    assert len(rows) == len(LINES)
    blank = rows[10]
    assert blank.id == "" and blank.product_id is None and blank.text is None


def test_on_bad_fail_raises_and_drop_skips(landed):
    assert lines.typed_reviews(landed, on_bad="drop").count() == 4
    with pytest.raises(PySparkException):
        lines.typed_reviews(landed, on_bad="fail").collect()


def test_landed_text_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    with open(os.path.join(folder, "reviews-000.tsv"), "w", newline="") as f:
        f.write("\n".join(LINES) + "\n")
    got = read_landed_files(spark, folder)
    assert [r.line for r in got.orderBy("line_no").collect()] == LINES
    assert read_reviews(spark, folder, on_bad="drop").count() == 4
    with pytest.raises(PySparkException):
        read_reviews(spark, folder).collect()


def test_one_file_in_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    rows = [f"{i}\tP{i % 7}\tU{i}\tAnn\t0\t0\t{i % 5 + 1}\t94668480{i % 10}\ts\t{'é' * (i % 90)}" for i in range(900)]
    with open(os.path.join(folder, "large.tsv"), "w", newline="") as f:
        f.write("\n".join(rows))
    whole = spark_rows(read_reviews(spark, folder))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000")
    try:
        assert read_reviews(spark, folder).rdd.getNumPartitions() > 5
        assert spark_rows(read_reviews(spark, folder)) == whole and len(whole) == 900
        assert [r.line for r in read_landed_files(spark, folder).orderBy("line_no").collect()] == rows
        table = catalog.create_reviews_table(spark, fresh_name("split_reviews"))
        for _ in range(2):
            assert catalog.append_review_files(spark, folder, table).count() == 900
    finally:
        spark.conf.set(setting, before)


def test_liker_pair_lines_explode(spark):
    # Made-up saved stage-one lines: one cut short, one with a product holding a tab and comma.
    saved = spark.createDataFrame([
        ("s", 1, "U1,U2&U1,U3&U2,U3&\tP,1"),
        ("s", 2, "U1,U2&\tP\t2"),
        ("s", 3, "U1,U2&U1,U3"),
    ], "file_name string, line_no bigint, line string")
    got = {(r.line_no, r.user1, r.user2, r.product_id) for r in lines.explode_liker_pair_lines(saved).collect()}
    assert got == {(1, "U1", "U2", "P,1"), (1, "U1", "U3", "P,1"), (1, "U2", "U3", "P,1"), (2, "U1", "U2", "P\t2")}


def test_ranked_text_output_round_trips(spark):
    out = tempfile.mkdtemp(prefix="ranked-", dir="/tmp")
    result = ranking_jobs.top_products_per_month(spark, data_dir("sf0.001"), output_dir=out)
    kv = read_key_value(spark, f"{out}/text")
    parsed = kv.select(F.substring_index("key", " ", 1).alias("month"),
                       F.expr("substring(key, instr(key, ' ') + 1)").alias("product_id"),
                       F.col("value").cast("double").alias("avg_score"))
    assert spark_rows(parsed) == spark_rows(result.select("month", "product_id", "avg_score"))
    assert all(" " not in r.value and "." in r.value for r in kv.collect())


def test_pair_outputs_round_trip_and_are_ordered(spark):
    out = tempfile.mkdtemp(prefix="pairs-", dir="/tmp")
    result = affinity_jobs.similar_users(spark, data_dir("sf0.001"), output_dir=out)
    kv = read_key_value(spark, f"{out}/text")
    back = {(r.key, r.value) for r in kv.collect()}
    want = {(f"{r.user1},{r.user2}", "[" + ", ".join(r.product_ids) + "]") for r in result.collect()}
    assert back == want
    tsv = [line.split("\t") for line in (r.value for r in spark.read.text(f"{out}/tsv").collect())]
    assert [(a, b) for a, b, _ in tsv] == sorted((r.user1, r.user2) for r in result.collect())
    assert all(c.startswith('["') for _, _, c in tsv)
    bag = tempfile.mkdtemp(prefix="bag-", dir="/tmp")
    affinity_jobs.similar_users_bag(spark, data_dir("sf0.001"), output_dir=bag)
    text = [r.value for r in spark.read.text(f"{bag}/text").collect()]
    keys = [t[1:t.index(",")].split(" ") for t in text]
    assert keys == sorted(keys) and all(t.startswith("(") and t.endswith("])") for t in text)


def test_tier_report_is_ordered(spark):
    out = tempfile.mkdtemp(prefix="tiers-", dir="/tmp")
    ranking_jobs.top_products_per_month_tiers(spark, data_dir("sf0.001"), output_dir=out)
    report = [r.value for r in spark.read.text(f"{out}/report").collect()]
    months = [line.split(" ")[0] for line in report]
    assert months == sorted(months) and all(line.endswith("]") for line in report)


def test_two_stage_job_resumes_from_saved_pairs(spark):
    out = tempfile.mkdtemp(prefix="stages-", dir="/tmp")
    first = affinity_jobs.similar_users(spark, data_dir("sf0.01"), output_dir=out)
    again = affinity_jobs.pairs_from_saved(spark, f"{out}/liker_pairs")
    assert spark_rows(first) == spark_rows(again)


def test_appending_landed_lines_twice_adds_nothing(spark):
    folder = data_dir("sf0.001")
    table = catalog.create_reviews_table(spark, fresh_name("reviews"))
    catalog.load_reviews(spark, load_reviews(spark, folder), table, load_id="base")
    landed = load_review_lines(spark, folder)
    once = catalog.append_landed_lines(spark, landed, table).count()
    twice = catalog.append_landed_lines(spark, landed, table).count()
    reload = catalog.load_reviews(spark, load_reviews(spark, folder), table, load_id="base").count()
    assert once == twice == reload == load_reviews(spark, folder).count() + lines.ingest_review_lines(landed).count()


def _landed_line(i, score="5"):
    return T.join([str(i), f"P{i}", "U1", "Ann", "0", "0", score, "946684800", "s", "t"])


def test_lines_that_a_known_file_gets_later_are_loaded(spark):
    schema = "file_name string, line_no bigint, line string"
    rows = [("f", i, _landed_line(i)) for i in range(1, 7)]
    typed, raw = catalog.create_reviews_table(spark, fresh_name("reviews")), catalog.declare_lines_table(spark, fresh_name("raw"))
    for end in (2, 2, 6):
        landed = spark.createDataFrame(rows[:end], schema)
        assert sorted(r.id for r in catalog.append_landed_lines(spark, landed, typed).collect()) == [str(i + 1) for i in range(end)]
        assert catalog.append_lines_table(spark, landed, raw).count() == end


@pytest.mark.parametrize("stop_at", range(6))
def test_a_stopped_load_is_finished_once(spark, monkeypatch, stop_at):
    """The load is stopped before its n-th write, then run again: each line is found exactly once."""
    landed = spark.createDataFrame([("f", i, _landed_line(i, "bad" if i % 2 else "4")) for i in range(1, 9)],
                                   "file_name string, line_no bigint, line string")
    table = catalog.create_reviews_table(spark, fresh_name("reviews"))
    quarantine = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp") + "/q"
    writes = []

    def stopping(original):
        def write(*args):
            writes.append(original.__name__)
            if len(writes) == stop_at + 1:
                raise KeyboardInterrupt
            return original(*args)
        return write

    with monkeypatch.context() as patched:
        for name in ("overwrite_partitions", "_record"):
            patched.setattr(catalog, name, stopping(getattr(catalog, name)))
        try:
            catalog.append_landed_lines(spark, landed, table, quarantine)
        except KeyboardInterrupt:
            pass
    for _ in range(2):
        catalog.append_landed_lines(spark, landed, table, quarantine)
        assert sorted(r.id for r in spark.table(table).collect()) == ["2", "4", "6", "8"]
        assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [1, 3, 5, 7]


def test_reloading_without_rows_empties_the_load(spark):
    reviews = load_reviews(spark, data_dir("sf0.001"))
    table = catalog.create_reviews_table(spark, fresh_name("reviews"))
    catalog.load_reviews(spark, reviews.limit(3), table, "a'b")
    catalog.load_reviews(spark, reviews.limit(2), table, "other")
    assert catalog.load_reviews(spark, reviews.limit(0), table, "a'b").count() == 2


def test_saved_pairs_serve_every_threshold(spark):
    out = tempfile.mkdtemp(prefix="stages-", dir="/tmp")
    affinity_jobs.similar_users(spark, data_dir("sf0.001"), output_dir=out)
    reviews = load_reviews(spark, data_dir("sf0.001"))
    for n in (1, 2, 3):
        saved = affinity_jobs.pairs_from_saved(spark, f"{out}/liker_pairs", n)
        assert spark_rows(saved) == spark_rows(affinity.similar_users(reviews, min_common=n))


def test_lines_table_appends_only_new_files(spark):
    folder = data_dir("sf0.001")
    table = catalog.declare_lines_table(spark, fresh_name("raw"))
    landed = load_review_lines(spark, folder)
    first_file = landed.select(F.min("file_name")).first()[0]
    catalog.append_lines_table(spark, landed.where(F.col("file_name") == first_file), table)
    catalog.declare_lines_table(spark, table)
    total = catalog.append_lines_table(spark, landed, table)
    assert total.count() == landed.count()
    assert spark_rows(total) == spark_rows(file_jobs.review_lines_as_table(spark, folder))


def test_text_table_and_file_append(spark):
    folder = tempfile.mkdtemp(prefix="tsv-", dir="/tmp")
    with open(os.path.join(folder, "reviews-000.tsv"), "w", newline="") as f:
        f.write("\n".join(LINES) + "\n")
    table = catalog.declare_review_text_table(spark, fresh_name("reviews_text"), folder)
    rows = spark.table(table).collect()
    assert len(rows) == len([line for line in LINES if line])
    quoted = [r for r in rows if r.id == "2"][0]
    assert quoted.profile_name == '"Bob' and quoted.text == "Fine"
    long_line = [r for r in rows if r.id == "4"][0]
    assert long_line.text == "t"
    typed = catalog.create_reviews_table(spark, fresh_name("reviews"))
    once = catalog.append_review_files(spark, folder, typed).count()
    again = catalog.append_review_files(spark, folder, typed).count()
    assert once == again == 4


def test_materialize_never_replaces_a_managed_table_or_view(spark):
    name = fresh_name("kept")
    spark.range(3).createOrReplaceTempView(name)
    with pytest.raises(ValueError):
        catalog.materialize(spark, spark.range(5), name)
    assert spark.table(name).count() == 3
    external = fresh_name("replaced")
    catalog.materialize(spark, spark.range(2), external)
    assert catalog.materialize(spark, spark.range(4), external).count() == 4
