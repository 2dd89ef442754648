"""Properties of the history features: row counts kept, no leakage across the time split,
smoothed means between the key mean and the global mean, independence of partitioning."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shelfcast.operators import history as H
from shelfcast.operators import split as S
from shelfcast.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = f"{data_root}/odd"
    return {t: read_table(spark, d, t) for t in ["interactions", "books", "book_genres", "test_pairs"]}


def test_attaching_features_keeps_every_pair_once(odd):
    interactions = odd["interactions"]
    history = interactions.filter("has_read = 1")
    tables = H.fit_history(history, interactions, odd["books"], odd["book_genres"])
    pairs = H.with_author(odd["test_pairs"], odd["books"])
    out = H.attach_history_features(pairs, tables)
    assert out.count() == odd["test_pairs"].count()
    assert out.select("row_id").distinct().count() == odd["test_pairs"].count()


def test_validation_ratings_do_not_leak_into_features(odd):
    interactions = odd["interactions"]
    history = interactions.filter("has_read = 1")
    found = S.cutoff_from_ratio(history, 0.8)
    sided = S.assign_sides(history, S.cutoff_literal(found["cutoff"]))
    changed = sided.withColumn(
        "rating", F.when(F.col("side") == S.VALIDATION, F.lit(10.0) - F.col("rating")).otherwise(F.col("rating"))
    )

    def features(frame):
        tables = H.fit_history(frame.filter(F.col("side") == S.TRAIN), interactions, odd["books"], odd["book_genres"])
        target = H.with_author(frame.filter(F.col("side") == S.VALIDATION).select("row_id", "user_id", "book_id"), odd["books"])
        return H.attach_history_features(target, tables)

    assert_same_rows(features(changed), features(sided).toPandas())


def test_smoothed_mean_lies_between_key_mean_and_global_mean(odd):
    history = odd["interactions"].filter("has_read = 1")
    g_value = history.agg(F.avg("rating")).first()[0]
    te = H.smoothed_target_means(history, odd["books"], F.lit(g_value))
    users = history.groupBy("user_id").agg(F.avg("rating").alias("m"))
    joined = te.filter("key_kind = 'user'").join(users, te["key_id"] == users["user_id"])
    lo = F.least(F.col("m"), F.lit(g_value)) - F.lit(1e-9)
    hi = F.greatest(F.col("m"), F.lit(g_value)) + F.lit(1e-9)
    assert joined.filter((F.col("te") < lo) | (F.col("te") > hi)).count() == 0


def test_statistics_do_not_depend_on_partitioning(odd):
    history = odd["interactions"].filter("has_read = 1")
    a = H.user_temporal_table(history, F.lit(5.0))
    b = H.user_temporal_table(history.repartition(13, "book_id"), F.lit(5.0))
    assert_same_rows(a, b.toPandas())
