"""Batch analytics queries against their plain-SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from shelfspark.plans import analytics as A
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (A.clean_books, A.CLEAN_BOOKS_SQL),
    (A.clean_ratings, A.CLEAN_RATINGS_SQL),
    (A.clean_tags, A.CLEAN_TAGS_SQL),
    (A.clean_book_tags, A.CLEAN_BOOK_TAGS_SQL),
    (A.clean_to_read, A.CLEAN_TO_READ_SQL),
    (A.rating_stats, A.RATING_STATS_SQL),
    (A.to_read_stats, A.TO_READ_STATS_SQL),
    (A.tag_stats, A.TAG_STATS_SQL),
    (A.tag_usage, A.TAG_USAGE_SQL),
    (A.user_profiles, A.USER_PROFILES_SQL),
    (A.rating_distribution, A.RATING_DISTRIBUTION_SQL),
    (A.corpus_totals, A.CORPUS_TOTALS_SQL),
    (A.top_rated_books, A.TOP_RATED_BOOKS_SQL),
    (A.top_tags, A.TOP_TAGS_SQL),
    (A.top_raters, A.TOP_RATERS_SQL),
    (A.enrich_books, A.ENRICHED_BOOKS_SQL),
    (A.build_ml_popularity_dataset, A.ML_POPULARITY_DATASET_SQL),
    (A.popularity_level_distribution, A.POPULARITY_LEVEL_DISTRIBUTION_SQL),
    (A.rating_reach, A.RATING_REACH_SQL),
    (A.to_read_reach, A.TO_READ_REACH_SQL),
    (A.build_book_features, A.BOOK_FEATURES_SQL),
    (A.top_by_engagement, A.TOP_BY_ENGAGEMENT_SQL),
    (A.book_tag_weights, A.BOOK_TAG_WEIGHTS_SQL),
    (A.feature_correlation, A.FEATURE_CORRELATION_SQL),
]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_approximate_reach(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = {r[0]: r for r in A.rating_reach(spark, data_dir).collect()}
    found = A.rating_reach_approx(spark, data_dir).collect()
    assert len(found) == len(exact)
    for book, rows, readers, mean in found:
        assert (rows, mean) == (exact[book][1], exact[book][3])
        assert readers == exact[book][2] if exact[book][2] <= 100 else abs(readers / exact[book][2] - 1) <= 0.05


def test_approximate_reach_beyond_the_sketch(spark):
    from shelfspark.operators.stats import rating_reach_approx

    rows = spark.range(60_000).selectExpr("id % 50000 AS user_id", "1L AS book_id", "3 AS rating")
    found = rating_reach_approx(rows).first()
    assert abs(found.approx_distinct_users / 50_000 - 1) <= 0.05


def test_correlation_matrix_edges(spark):
    import numpy as np

    from shelfspark.operators.stats import correlation_matrix

    rows = [(1.0, 2, 5.0), (2.0, 4, 5.0), (3.0, 7, 5.0), (4.0, -1, 5.0)]
    df = spark.createDataFrame(rows, "a double, b long, c double")
    got = {(r.feature_x, r.feature_y): r.correlation for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    want = np.corrcoef(np.array([[r[0] for r in rows], [r[1] for r in rows]], dtype=float))
    assert abs(got[("a", "b")] - want[0, 1]) < 1e-12
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("b", "b")] == 1.0
    assert all(got[(x, "c")] is None and got[("c", x)] is None for x in "abc")
    one = correlation_matrix(df.limit(1), ["a", "b"]).collect()
    assert len(one) == 4 and all(r.correlation is None for r in one)
    none = correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(none) == 4 and all(r.correlation is None for r in none)


def test_book_features_are_written_in_parallel_parts(spark, sf_tiny, tmp_path):
    # Small tables would otherwise be joined and written in one task.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        features = A.build_book_features(spark, sf_tiny, str(tmp_path))
    finally:
        for name in settings:
            spark.conf.unset(name)
    parts = list((tmp_path / "book_features").glob("part-*"))
    assert len(parts) > 1
    assert spark.read.csv(str(tmp_path / "book_features"), header=True, multiLine=True, escape='"').count() == features.count()
