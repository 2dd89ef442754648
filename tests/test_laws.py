"""Queries without a fixed result, checked by the properties they promise."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import vectors as V
from shelfcast.plans import split_jobs as SJ
from shelfcast.plans import text_jobs as XJ


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_cutoff_rank_is_near_the_ratio(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    row = SJ.split_date_approx(spark, data_dir).first()
    history = spark.read.parquet(f"{data_dir}/interactions.parquet").filter("has_read = 1 AND event_time IS NOT NULL")
    m = history.count()
    assert row["m"] == m
    below = history.filter(F.col("event_time") <= F.lit(row["cutoff"])).count()
    tie = history.filter(F.col("event_time") == F.lit(row["cutoff"])).count()
    assert tie >= 1
    assert 0.8 * m - 0.001 * m - tie <= below <= 0.8 * m + 0.001 * m + tie


def test_embeddings_equal_direct_encoding(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r["book_id"]: np.array(r["vector"]) for r in XJ.embed_descriptions(spark, data_dir).collect()}
    descriptions = spark.read.parquet(f"{data_dir}/book_descriptions.parquet").toPandas()
    first = descriptions.sort_values("row_id").groupby("book_id").head(1)
    encoder = V.HashingEncoder()
    assert set(got) == set(first["book_id"])
    for row in first.head(60).itertuples():
        vectors, mask = encoder([row.description or ""])
        assert np.allclose(got[row.book_id], V.masked_mean_pool(vectors, mask)[0], atol=1e-6)


def test_every_cached_vector_has_the_fixed_width(spark, data_root):
    df = XJ.embedding_features(spark, f"{data_root}/odd")
    assert df.filter(F.size("vector") != 32).count() == 0


def test_cache_refresh_covers_every_described_book_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    refreshed = XJ.embedding_cache_refresh(spark, data_dir)
    described = spark.read.parquet(f"{data_dir}/book_descriptions.parquet").select("book_id").distinct()
    assert refreshed.groupBy("book_id").count().filter("count > 1").count() == 0
    assert described.join(refreshed, "book_id", "left_anti").count() == 0
    missing = XJ.embedding_backfill(spark, data_dir).count()
    assert refreshed.filter("origin = 'encoded'").count() == missing


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_features_of_wide_frames_equal_direct_joins(spark, data_root, scale):
    from compare import assert_same_rows
    from shelfcast.operators import history as H
    from shelfcast.sources.tables import read_table

    data_dir = f"{data_root}/{scale}"
    interactions = read_table(spark, data_dir, "interactions")
    history = interactions.filter("has_read = 1")
    books = read_table(spark, data_dir, "books")
    tables = H.fit_history(history, interactions, books, read_table(spark, data_dir, "book_genres"))
    # Every third pair loses its author and every fifth its book, so null keys are covered;
    # repeated pairs come from stacking the test pairs twice.
    pairs = H.with_author(read_table(spark, data_dir, "test_pairs"), books).select(
        "row_id", "user_id",
        F.when(F.col("row_id") % 5 != 0, F.col("book_id")).alias("book_id"),
        F.when(F.col("row_id") % 3 != 0, F.col("author_id")).alias("author_id"),
    )
    pairs = pairs.unionByName(pairs)
    flat = H.attach_history_features(pairs, tables)
    wide = H.attach_history_features(pairs.withColumn("payload", F.array(F.col("row_id"))), tables)
    assert "payload" in wide.columns
    assert_same_rows(wide.drop("payload"), flat.toPandas())
