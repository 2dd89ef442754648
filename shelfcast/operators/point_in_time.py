"""Rating statistics as they stood before each row's own time.

A key's history can't be one sorted group: one reader, one book or the group of unknown authors may
hold a large part of all rows. So a row's earlier ratings are summed in two parts. Whole days before
its own come from running totals over one small row per key and day; what came earlier on the same
day comes from a window over that day's rows of the key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import mean_of
from shelfcast.operators.history import UNKNOWN_AUTHOR, book_authors
from shelfcast.operators.spread import heavy_keys, join_lookup

EPOCH = "1970-01-01 00:00:00"


def with_earlier_ratings(rows: DataFrame, ratings: DataFrame, key: str, mean_name: str, count_name: str) -> DataFrame:
    """Add mean and count of the key's non-null ratings strictly before each row's `event_time`.

    `ratings` holds the same rows, or any plan of them that is cheaper to read. Every row has a
    time. Rows at the same time don't count for each other; without earlier ratings the mean is null.
    """
    days = ratings.groupBy(key, "_day").agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.sum("_sum").over(before).alias("_days_sum"), F.sum("_n").over(before).alias("_days_n"))
    earlier = Window.partitionBy(key, "_day").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    total = F.coalesce("_days_sum", F.lit(0.0)) + F.coalesce(F.sum("rating").over(earlier), F.lit(0.0))
    number = F.coalesce("_days_n", F.lit(0)) + F.count("rating").over(earlier)
    counted = rows.join(days, [key, "_day"]).withColumns({"_total": total, count_name: number})
    mean = mean_of(F.col("_total"), F.col(count_name))
    return counted.select(*rows.columns, mean.alias(mean_name), count_name)


def point_in_time_features(history: DataFrame, books: DataFrame) -> DataFrame:
    """Reader, book and author statistics from the ratings before each labelled row.

    One row per history row; one without a time has null means and counts 0, and counts for no
    other. Books without an author, or without a catalogue row, share author -1. Because only
    strictly earlier rows count, a model trained on these columns sees neither its own nor later
    ratings, and removing later rows changes nothing.
    """
    given = history.select("row_id", "user_id", "book_id", "rating", "event_time")
    timed = given.where("event_time is not null")
    authors = join_lookup(timed, book_authors(books), "book_id", heavy_keys(timed, "book_id"))
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("event_time"))
    keyed = authors.withColumns({
        "author_id": F.coalesce("author_id", F.lit(UNKNOWN_AUTHOR)), "_day": F.to_date("event_time"), "_time": micros,
    })
    rows = keyed
    for name in ("user", "book", "author"):
        rows = with_earlier_ratings(rows, keyed, f"{name}_id", f"{name}_mean_rating", f"{name}_ratings_count")
    features = ["user_mean_rating", "user_ratings_count", "book_mean_rating", "book_ratings_count", "author_mean_rating"]
    untimed = given.where("event_time is null").withColumns({
        name: F.lit(0).cast("long") if name.endswith("_count") else F.lit(None).cast("double") for name in features
    })
    return rows.select(*given.columns, *features).unionByName(untimed)
