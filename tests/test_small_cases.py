"""Exact results on small tables built here, including rows that break naive code."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.expr import fixed_width, unigrams_and_bigrams, word_tokens
from shelfcast.operators import history as H
from shelfcast.operators import split as S
from shelfcast.operators import text as T
from shelfcast.operators.order_stats import exact_median
from shelfcast.operators.vectors import masked_mean_pool

INTERACTIONS = "row_id bigint, user_id bigint, book_id bigint, has_read int, rating double, event_time timestamp_ntz"


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (1, 1, 10, 1, 10.0, ts("2020-01-01 23:00")),
        (2, 1, 11, 1, 6.0, ts("2020-01-02 01:00")),
        (3, 1, 12, 1, 7.0, ts("2020-01-05 12:00")),
        (4, 1, 13, 1, 2.0, ts("2020-01-05 12:00")),
        (5, 2, 10, 1, 5.0, ts("2020-01-03 00:00")),
        (6, 2, 11, 0, 0.0, ts("2020-01-04 00:00")),
        (7, 3, 12, 0, 0.0, ts("2020-01-06 00:00")),
    ]
    interactions = spark.createDataFrame(rows, INTERACTIONS)
    genres = [(10, 1), (10, 2), (11, 1), (12, 3), (14, 1), (14, 2), (14, 4)]
    book_genres = spark.createDataFrame(genres, "book_id bigint, genre_id smallint")
    books = spark.createDataFrame(
        [(1, 10, 100), (2, 11, 100), (3, 12, 200), (4, 13, None), (5, 14, 100), (6, 14, 999)],
        "row_id bigint, book_id bigint, author_id bigint",
    )
    pairs = spark.createDataFrame([(1, 1, 14), (2, 2, 12), (3, 3, 10), (4, 4, 13)], "row_id bigint, user_id bigint, book_id bigint")
    return interactions, book_genres, books, pairs


EXPECTED = {
    "user_mean_rating": [6.25, 5, 6, 6],
    "user_ratings_count": [4, 1, 0, 0],
    "user_n_ratings": [4, 1, 0, 0],
    "book_mean_rating": [6, 7, 7.5, 2],
    "book_ratings_count": [0, 1, 2, 1],
    "ug_mean_rating": [9, 6, 6, 6],
    "ug_rating_count": [3, 0, 0, 0],
    "user_last_rating": [2, 5, 6, 6],
    "user_mean_recent_3": [5, 5, 6, 6],
    "user_recent_diff": [-1, -1, 6, 6],
    "user_days_active": [3, 0, 0, 0],
    "user_reading_rate": [4 / 3, 1, 0, 0],
    "user_te": [6.067235, 5.982014, 6, 6],
    "book_te": [6, 6.017986, 6.071139, 5.928055],
    "user_total_interactions": [4, 2, 1, 0],
    "user_read_count": [4, 1, 0, 0],
    "user_toread_count": [0, 1, 1, 0],
    "user_read_ratio": [1, 0.5, 0, 0],
    # Author 100 wrote books 10, 11 and 14 (first row wins): ratings 10, 6 and 5.
    "author_mean_rating": [7.0, 7.0, 7.0, 2.0],
}


def test_history_features(small):
    interactions, book_genres, books, pairs = small
    history = interactions.filter("has_read = 1")
    tables = H.fit_history(history, interactions, books, book_genres)
    frame = H.attach_history_features(H.with_author(pairs, books), tables).orderBy("row_id").toPandas()
    assert len(frame) == 4
    for column, values in EXPECTED.items():
        assert np.allclose(frame[column].astype(float), values, atol=1e-6), column
    assert frame[H.HISTORY_FEATURES].notna().all().all()


def test_book_genre_count_counts_repeats_and_ignores_nulls(spark):
    links = spark.createDataFrame([(1, 5), (1, 5), (1, None), (2, None), (3, 77)], "book_id bigint, genre_id smallint")
    got = {r["book_id"]: r["book_genres_count"] for r in H.book_genre_count(links).collect()}
    assert got == {1: 2, 2: 0, 3: 1}


def test_time_split(small):
    interactions = small[0]
    history = interactions.filter("has_read = 1")
    found = S.cutoff_from_ratio(history, 0.5)
    assert found["cutoff"] == ts("2020-01-03 00:00") and found["n"] == 5 and found["position"] == 2
    sided = S.assign_sides(history, S.cutoff_literal(found["cutoff"]))
    audit = S.require_both_sides(sided)
    assert (audit["train_rows"], audit["validation_rows"]) == (3, 2)
    late = S.cutoff_from_ratio(history, 0.8)
    with pytest.raises(ValueError):
        S.require_both_sides(S.assign_sides(history, S.cutoff_literal(late["cutoff"])))
    with pytest.raises(ValueError):
        S.split_position(10, 1.0)


def test_cutoff_counts_null_times_and_breaks_ties_toward_train(spark):
    rows = [(i, 1, 1, 1, 1.0, ts("2021-03-01 10:00") if i < 8 else None) for i in range(10)]
    history = spark.createDataFrame(rows, INTERACTIONS)
    found = S.cutoff_from_ratio(history, 0.8)
    assert found["position"] == 8 and found["cutoff"] is None
    assert S.split_position(100, 0.29) == 28


def test_text_terms_and_weights(spark):
    texts = ["The red fox", "the red fox, red!", "the blue fox", "the a ёж"]
    corpus = spark.createDataFrame([(i + 1, i + 1, t) for i, t in enumerate(texts)], "row_id bigint, book_id bigint, description string")
    vocab = {r["term"]: r for r in T.fit_vocabulary(corpus).collect()}
    assert set(vocab) == {"fox", "red", "red fox", "the red"}
    assert math.isclose(vocab["fox"]["idf"], 1.223144, abs_tol=1e-6)
    assert math.isclose(vocab["red"]["idf"], 1.510826, abs_tol=1e-6)
    assert [vocab[t]["term_index"] for t in ["fox", "red", "red fox", "the red"]] == [0, 1, 2, 3]
    weights = {r["book_id"]: dict(r["tfidf"]) for r in T.tfidf_weights(corpus, T.fit_vocabulary(corpus)).collect()}
    assert np.allclose([weights[1][i] for i in range(4)], [0.423442, 0.523035, 0.523035, 0.523035], atol=1e-6)
    assert np.allclose([weights[2][i] for i in range(4)], [0.313816, 0.775250, 0.387625, 0.387625], atol=1e-6)
    assert weights[3] == {0: 1.0}
    assert weights[4] == {}


def test_tokens_follow_unicode_word_rules(spark):
    df = spark.createDataFrame([("Ёжик и ВОЙНА_2 éa x² l’été a-b 42",), (None,), ("   ",)], "description string")
    got = [r[0] for r in df.select(word_tokens(F.col("description"))).collect()]
    assert got == [["ёжик", "война_2", "éa", "x²", "été", "42"], [], []]
    pairs = df.select(unigrams_and_bigrams(word_tokens(F.col("description")))).collect()[0][0]
    assert pairs[6:] == ["ёжик война_2", "война_2 éa", "éa x²", "x² été", "été 42"]


def test_vectors_pool_and_fixed_width(spark):
    pooled = masked_mean_pool(np.array([[[1, 2], [3, 4], [9, 9]]], dtype=np.float32), np.array([[1, 1, 0]]))
    assert np.allclose(pooled, [[2, 3]])
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), ([1.0],), (None,)], "vector array<float>")
    got = [r[0] for r in df.select(fixed_width(F.col("vector"), 3)).collect()]
    assert got == [[1.0, 2.0, 3.0], [1.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_exact_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "age double")
    assert exact_median(df, "age") == 2.5
    weighted = spark.createDataFrame([(20.0, 3), (30.5, 1)], "age double, n bigint")
    assert exact_median(weighted, "age", weight="n") == 20.0


PAIRS = [(1, 1, 10), (2, 1, 11), (3, 2, 10), (4, 3, 12)]


def test_dense_text_weights_place_each_weight_at_its_index(spark):
    from shelfcast.operators.text import tfidf_dense

    df = spark.createDataFrame(
        [(1, {1: 0.5, 3: 0.25}), (2, {}), (3, {0: 1.0, 4: 0.75}), (4, None), (5, {2: 0.5, 7: 9.0})],
        "id int, tfidf map<int,double>",
    )
    got = {r["id"]: r["d"] for r in df.select("id", tfidf_dense("tfidf", 5).alias("d")).collect()}
    assert got == {
        1: [0.0, 0.5, 0.0, 0.25, 0.0], 2: [0.0] * 5, 3: [1.0, 0.0, 0.0, 0.0, 0.75], 4: [0.0] * 5,
        5: [0.0, 0.0, 0.5, 0.0, 0.0],
    }
