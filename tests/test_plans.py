"""Physical-plan properties the analyses rely on at scale."""

import pytest

from reviewlens.operators import affinity, approx, ranking
from reviewlens.sources.tables import load_reviews
from tests.support import data_dir

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture
def reviews(spark):
    return load_reviews(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("build", [
    lambda r: ranking.top_products_per_month(r),
    lambda r: ranking.top_products_per_user(r, tiers=True),
    lambda r: affinity.similar_users(r),
    lambda r: affinity.similar_users(r, distinct=False),
    lambda r: approx.minhash_candidates(r),
])
def test_no_python_rows_and_no_cartesian_products(reviews, capsys, build):
    text = plan(build(reviews), capsys)
    assert not [p for p in SLOW_PATHS if p in text]


def test_rank_cut_is_pushed_below_the_shuffle(reviews, capsys):
    text = plan(ranking.top_products_per_month(reviews), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_and_columns_reach_the_scan(reviews, capsys):
    text = plan(ranking.top_products_per_month(reviews), capsys)
    scan = next(line for line in text.splitlines() if "ReadSchema" in line)
    for column in ("product_id", "user_id", "score", "time"):
        assert column in scan
    for unused in ("summary", "profile_name", "text:"):
        assert unused not in scan
    assert "IsNotNull(product_id)" in text and "IsNotNull(time)" in text


def test_scores_are_aggregated_before_the_shuffle(reviews, capsys):
    text = plan(ranking.top_products_per_user(reviews), capsys)
    assert "partial_sum" in text and "partial_count" in text
