"""Lookups of unevenly spread keys, and statistics as of each row's time, against plain versions."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shelfcast.operators import spread
from shelfcast.operators.point_in_time import point_in_time_features
from shelfcast.operators.spread import heavy_keys, join_lookup


def uneven_rows(spark):
    """Half of the rows have key 7, a sixth have none."""
    rows = [(n, 7 if n % 2 else None if n % 3 == 0 else n % 40) for n in range(4000)]
    return rows, spark.createDataFrame(rows, "row_id long, key long").repartition(4)


def test_lookup_of_heavy_keys_keeps_every_row(spark):
    rows, frame = uneven_rows(spark)
    heavy = heavy_keys(frame, "key")
    assert {value for values in heavy.shares["key"].values() for value in values} == {7, None}
    lookup = frame.where("key % 3 <> 0").groupBy("key").agg(F.count("*").alias("n"))
    counts = Counter(key for _, key in rows if key is not None and key % 3)
    found = join_lookup(frame, lookup, "key", heavy).select("row_id", "key", "n").collect()
    assert Counter(map(tuple, found)) == Counter((n, key, counts.get(key)) for n, key in rows)


def test_a_heavy_key_is_shared_by_tasks(spark):
    _, frame = uneven_rows(spark)
    off = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in off}
    for name, value in off.items():
        spark.conf.set(name, value)
    try:
        lookup = frame.groupBy("key").agg(F.count("*").alias("n"))
        joined = join_lookup(frame, lookup, "key", heavy_keys(frame, "key"))
        largest = [
            max(row[1] for row in df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("n")).collect())
            for df in (joined, frame.join(lookup, "key", "left"))
        ]
        assert largest[0] < largest[1] / 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


START = datetime(2021, 3, 1, 23, 59, 59)
HISTORY = "row_id long, user_id long, book_id long, has_read int, rating double, event_time timestamp_ntz"
BOOKS = "row_id long, book_id long, author_id long, publication_year double, language string, publisher string, avg_rating double"


def random_history(seed, rows=300):
    rng = random.Random(seed)
    times = [START + timedelta(microseconds=rng.choice([0, 1, 999_999, 1_000_000, 86_400_000_000]) * rng.randrange(4)) for _ in range(40)]
    return [
        (n, rng.randrange(4), rng.randrange(8), 1, rng.choice([None, 1.0, 4.0, 9.5]), rng.choice([*times, None]))
        for n in range(rows)
    ]


def test_statistics_before_each_row_match_a_plain_loop(spark):
    rows = random_history(5)
    authors = {0: 1, 1: 1, 2: 2, 3: None}
    books = spark.createDataFrame([(n, book, author, None, None, None, None) for n, (book, author) in enumerate(authors.items())], BOOKS)
    found = {r.row_id: r for r in point_in_time_features(spark.createDataFrame(rows, HISTORY), books).collect()}
    assert len(found) == len(rows)

    def before(row, same):
        return [r[4] for r in rows if r[5] and row[5] and r[5] < row[5] and r[4] is not None and same(r)]

    def mean(ratings):
        return round(sum(ratings) / len(ratings), 9) if ratings else None

    for row in rows:
        user, book = before(row, lambda r: r[1] == row[1]), before(row, lambda r: r[2] == row[2])
        author = before(row, lambda r: (authors.get(r[2]) or -1) == (authors.get(row[2]) or -1))
        got = found[row[0]]
        means = [None if value is None else round(value, 9) for value in (got.user_mean_rating, got.book_mean_rating, got.author_mean_rating)]
        assert means == [mean(user), mean(book), mean(author)]
        assert (got.user_ratings_count, got.book_ratings_count) == (len(user), len(book))


def test_later_rows_change_no_earlier_value(spark):
    rows, books = random_history(6), spark.createDataFrame([], BOOKS)
    cut = START + timedelta(seconds=2)
    every = {r.row_id: r for r in point_in_time_features(spark.createDataFrame(rows, HISTORY), books).collect()}
    early = [row for row in rows if row[5] and row[5] < cut]
    assert 0 < len(early) < len(rows)
    for row in point_in_time_features(spark.createDataFrame(early, HISTORY), books).collect():
        assert row == every[row.row_id]


def test_wide_lookups_bound_the_rows_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(spread, "WIDE_ROWS_PER_TASK", 500)
    # A third of the rows have one key, and some keys have no lookup row.
    frame = spark.range(20_000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 3 > 0, F.col("id") % 5_000).alias("key"))
    lookup = spark.range(4_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("n"))
    joined = join_lookup(frame, lookup, "key", heavy_keys(frame, "key"), wide=True)
    assert joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2_000
    found = joined.agg(F.count("*"), F.countDistinct("row_id"), F.count("n"), F.count_if(F.col("n") != F.col("key") * 2)).first()
    assert tuple(found) == (20_000, 20_000, sum(i % 3 > 0 and i % 5_000 < 4_000 for i in range(20_000)), 0)


def test_a_large_table_bounds_the_rows_of_a_task_for_every_common_key(spark, monkeypatch):
    monkeypatch.setattr(spread, "WIDE_ROWS_PER_TASK", 500)
    # Each of ten keys fills less than one of the few shuffle partitions, but many tasks.
    frame = spark.range(20_000).select(F.col("id").alias("row_id"), (F.col("id") % 10).alias("key"))
    lookup = spark.range(10).select(F.col("id").alias("key"), (F.col("id") * 2).alias("n"))
    joined = join_lookup(frame, lookup, "key", heavy_keys(frame, "key"), wide=True)
    assert joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1_800
    assert joined.where("n = key * 2").count() == joined.count() == 20_000
