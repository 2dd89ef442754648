"""Every job with an SQL statement of its result returns the same rows as DuckDB running it."""

import pytest

from compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_static_features_match_sql(spark, data_root, scale):
    from shelfcast.plans import prepare as P

    data_dir = f"{data_root}/{scale}"
    got = P.static_features(spark, data_dir, reuse_vocabulary=False).drop("tfidf")
    assert_same_rows(got, duckdb_frame(data_dir, P.STATIC_FEATURES_WITHOUT_WEIGHTS_SQL))
    with_ratings = P.static_features_with_ratings(spark, data_dir).drop("tfidf")
    assert_same_rows(with_ratings, duckdb_frame(data_dir, P.STATIC_FEATURES_WITH_RATINGS_SQL))
