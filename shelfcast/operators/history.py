"""History statistics: fitted per reader, book, author and genre, then attached by left joins.

*History* is the set of labelled rows statistics are fitted on; ``g`` is its mean rating and
the default for every unseen key. Fitting returns small keyed tables (one row per key) and
applying is a join, so one code path serves training, validation and scoring.

Scale notes. Every statistic is an aggregate that Spark combines map-side before the shuffle,
so a reader holding a tenth of all rows costs one partial row per map task, not a hot
partition. The only ordered step (a reader's last three rows) uses ``row_number() <= 3``, which
Spark turns into a partial group limit ahead of the shuffle. Author statistics are summed from
per-book sums, so the raw history is never joined to the catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from shelfcast.functions.expr import (
    SMOOTHING_MIN_COUNT,
    mean_of,
    ratio_or_zero_divisor,
    smoothed_mean,
    time_order_key,
)
from shelfcast.operators.rows import first_book_rows

UNKNOWN_AUTHOR = -1
RECENT_ROWS = 3


def global_mean(history: DataFrame) -> Column:
    """``g`` as a literal: one small aggregate job (column-pruned, filter pushed to the scan)
    computes the scalar, so every later use in a plan is a constant, not a repeated scan."""
    value = history.agg(F.avg("rating")).first()[0]
    return F.lit(value).cast("double")


def global_mean_table(history: DataFrame) -> DataFrame:
    """One row: ``g`` and ``n_ratings``, the number of non-null history ratings."""
    return history.agg(F.avg("rating").alias("g"), F.count("rating").alias("n_ratings"))


def rating_stats(history: DataFrame, key: str, mean_name: str, count_name: str) -> DataFrame:
    """Mean and count of non-null ratings per key, for keys with at least one history row."""
    return history.groupBy(key).agg(F.avg("rating").alias(mean_name), F.count("rating").alias(count_name))


def book_authors(books: DataFrame) -> DataFrame:
    """Author of each catalogued book from its first row; a missing author becomes -1."""
    first = first_book_rows(books)
    return first.select("book_id", F.coalesce("author_id", F.lit(UNKNOWN_AUTHOR)).cast("bigint").alias("author_id"))


def with_author(df: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``author_id`` of each row's book; a book absent from the catalogue gets -1."""
    return df.join(book_authors(books), "book_id", "left").withColumn(
        "author_id", F.coalesce("author_id", F.lit(UNKNOWN_AUTHOR)).cast("bigint")
    )


def book_sums(history: DataFrame) -> DataFrame:
    """Per book: sum and count of non-null ratings, and the number of history rows."""
    return history.groupBy("book_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def author_sums(history: DataFrame, books: DataFrame) -> DataFrame:
    """Per author: rating sum and count over interactions, summed from per-book sums."""
    per_book = with_author(book_sums(history), books)
    return per_book.groupBy("author_id").agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").cast("bigint").alias("rating_n"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def author_rating_stats(history: DataFrame, books: DataFrame) -> DataFrame:
    """Mean history rating per author, weighted by interactions (not averaged over books)."""
    sums = author_sums(history, books)
    return sums.select("author_id", mean_of(F.col("rating_sum"), F.col("rating_n")).alias("author_mean_rating"))


def smoothed_target_means(history: DataFrame, books: DataFrame, g: Column, min_count: int = SMOOTHING_MIN_COUNT) -> DataFrame:
    """Smoothed mean per user, book and author: ``key_kind, key_id, n, te``.

    Keys whose history ratings are all null are left out.
    """
    def encode(sums: DataFrame, kind: str, key: str) -> DataFrame:
        m = mean_of(F.col("rating_sum"), F.col("rating_n"))
        return sums.filter(F.col("rating_n") > 0).select(
            F.lit(kind).alias("key_kind"),
            F.col(key).cast("bigint").alias("key_id"),
            F.col("rating_n").cast("bigint").alias("n"),
            smoothed_mean(m, F.col("rating_n"), g, min_count).alias("te"),
        )

    user = history.groupBy("user_id").agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"))
    return (
        encode(user, "user", "user_id")
        .unionByName(encode(book_sums(history), "book", "book_id"))
        .unionByName(encode(author_sums(history, books), "author", "author_id"))
    )


def implicit_feedback_stats(interactions: DataFrame) -> DataFrame:
    """Per reader over every interaction: total rows, read rows, reading-list rows, share read."""
    agg = interactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_total_interactions"),
        F.count(F.when(F.col("has_read") == 1, 1)).alias("user_read_count"),
    )
    return agg.select(
        "user_id",
        "user_total_interactions",
        "user_read_count",
        (F.col("user_total_interactions") - F.col("user_read_count")).alias("user_toread_count"),
        ratio_or_zero_divisor(F.col("user_read_count"), F.col("user_total_interactions")).alias("user_read_ratio"),
    )


def genre_links(book_genres: DataFrame) -> DataFrame:
    """Book-to-genre links with a genre; repeated links are kept and count again."""
    return book_genres.filter(F.col("genre_id").isNotNull()).select("book_id", "genre_id")


def book_genre_count(book_genres: DataFrame) -> DataFrame:
    """Non-null genre links per book, repeats included; a book whose links are all null gets 0."""
    return book_genres.groupBy("book_id").agg(F.count("genre_id").alias("book_genres_count"))


def user_genre_stats(history: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Mean and count of each reader's ratings per genre; a rating counts once per genre link."""
    paired = history.select("user_id", "book_id", "rating").join(genre_links(book_genres), "book_id")
    return paired.groupBy("user_id", "genre_id").agg(
        F.avg("rating").alias("ug_mean"), F.count("rating").alias("ug_count")
    )


def genre_rating_report(history: DataFrame, book_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: labelled ratings (a rating counts once per genre link of its book), distinct
    readers and mean rating, with the genre's name when the genre list has it.

    Readers are counted distinct in two steps (per genre and reader, then per genre), so no
    single task has to hold a genre's reader set.
    """
    paired = history.select("user_id", "book_id", "rating").join(genre_links(book_genres), "book_id")
    per_reader = paired.groupBy("genre_id", "user_id").agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n")
    )
    per_genre = per_reader.groupBy("genre_id").agg(
        F.sum("_n").cast("bigint").alias("ratings"),
        F.count(F.lit(1)).alias("readers"),
        F.sum("_sum").alias("_sum"),
    )
    names = genres.select(F.col("genre_id").cast("smallint").alias("genre_id"), "genre_name")
    return per_genre.join(names, "genre_id", "left").select(
        "genre_id", "genre_name", "ratings", "readers", mean_of(F.col("_sum"), F.col("ratings")).alias("mean_rating")
    )


def bridge_expand(pairs: DataFrame, book_genres: DataFrame, ug_stats: DataFrame) -> DataFrame:
    """One row per genre link of each pair's book with the reader's statistics for that genre.

    A repeated link gives two rows, a null genre a row with null genre; a book without links
    keeps one row with null genre. Statistics are null where the reader has none.
    """
    links = book_genres.select("book_id", "genre_id")
    expanded = pairs.join(links, "book_id", "left")
    return expanded.join(ug_stats, ["user_id", "genre_id"], "left")


def user_genre_affinity(pairs: DataFrame, book_genres: DataFrame, ug_stats: DataFrame, g: Column) -> DataFrame:
    """Per (user_id, book_id) of ``pairs``: unweighted mean of the reader's per-genre means over
    the book's genres, and the sum of their counts; ``g`` and 0 when there is no overlap.

    Genres are expanded on distinct pairs only, then joined back.
    """
    keys = pairs.select("user_id", "book_id").distinct()
    rated = ug_stats.filter(F.col("ug_mean").isNotNull())
    matched = keys.join(genre_links(book_genres), "book_id").join(rated, ["user_id", "genre_id"])
    per_pair = matched.groupBy("user_id", "book_id").agg(
        F.avg("ug_mean").alias("_ug_mean"), F.sum("ug_count").alias("_ug_count")
    )
    return keys.join(per_pair, ["user_id", "book_id"], "left").select(
        "user_id",
        "book_id",
        F.coalesce("_ug_mean", g).alias("ug_mean_rating"),
        F.coalesce("_ug_count", F.lit(0)).cast("bigint").alias("ug_rating_count"),
    )


def user_recent_raw(history: DataFrame, k: int = RECENT_ROWS) -> DataFrame:
    """Mean of the non-null ratings among each reader's last ``k`` history rows (null ratings
    take a place among the ``k``); null when all of them are null."""
    latest_first = Window.partitionBy("user_id").orderBy(
        F.col("event_time").isNull().desc(), F.col("event_time").desc(), F.col("row_id").desc()
    )
    recent = history.withColumn("_rn", F.row_number().over(latest_first)).filter(F.col("_rn") <= k)
    return recent.groupBy("user_id").agg(F.avg("rating").alias("recent_raw"))


def user_history_aggregates(history: DataFrame) -> DataFrame:
    """One pass per reader: rating sum and count, last non-null rating, first and last time."""
    key = time_order_key(F.col("event_time"), F.col("row_id"))
    last_rated = F.max(F.when(F.col("rating").isNotNull(), F.struct(key.alias("k"), F.col("rating").alias("v"))))
    return history.groupBy("user_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        last_rated["v"].alias("last_raw"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def whole_days(first: Column, last: Column) -> Column:
    """Whole 24-hour periods from first to last, at least 0; 0 when either is null."""
    micros = F.timestamp_diff("MICROSECOND", first, last)
    days = F.floor(micros / F.lit(86_400_000_000))
    return F.coalesce(F.greatest(days, F.lit(0)), F.lit(0)).cast("bigint")


USER_TEMPORAL_COLUMNS = [
    "user_last_rating", "user_mean_recent_3", "user_recent_diff", "user_n_ratings", "user_days_active",
    "user_reading_rate",
]


def user_table(history: DataFrame, g: Column) -> DataFrame:
    """Per reader with history: rating mean, count and smoothed mean, and the six recency and
    activity features, before defaults for unseen readers (those come from
    :func:`attach_history_features`)."""
    agg = user_history_aggregates(history).join(user_recent_raw(history), "user_id", "left")
    recent = F.coalesce("recent_raw", "last_raw")
    days = whole_days(F.col("first_time"), F.col("last_time"))
    mean = mean_of(F.col("rating_sum"), F.col("rating_n"))
    return agg.select(
        "user_id",
        mean.alias("user_mean_rating"),
        F.col("rating_n").alias("user_ratings_count"),
        F.when(F.col("rating_n") > 0, smoothed_mean(mean, F.col("rating_n"), g)).alias("user_te"),
        F.coalesce("last_raw", g).alias("user_last_rating"),
        F.coalesce(recent, g).alias("user_mean_recent_3"),
        F.coalesce(recent - g, g).alias("user_recent_diff"),
        F.col("rating_n").alias("user_n_ratings"),
        days.alias("user_days_active"),
        ratio_or_zero_divisor(F.col("rating_n"), days).alias("user_reading_rate"),
    )


def user_temporal_table(history: DataFrame, g: Column) -> DataFrame:
    """Per reader with history: the six recency and activity features."""
    return user_table(history, g).select("user_id", *USER_TEMPORAL_COLUMNS)


@dataclass
class HistoryTables:
    """Fitted per-key tables; apply them with :func:`attach_history_features`."""

    g: Column
    users: DataFrame
    books: DataFrame
    authors: DataFrame
    user_genres: DataFrame
    implicit: DataFrame
    book_genres: DataFrame


def fit_history(history: DataFrame, interactions: DataFrame, books: DataFrame, book_genres: DataFrame) -> HistoryTables:
    """Fit every history statistic.

    ``history`` holds the labelled rows statistics are fitted on; implicit counts use all of
    ``interactions``, which may reach beyond ``history`` (for example past a time split).
    """
    g = global_mean(history)
    users = user_table(history, g)
    bsum = book_sums(history)
    book_mean = mean_of(F.col("rating_sum"), F.col("rating_n"))
    books_t = bsum.select(
        "book_id",
        book_mean.alias("book_mean_rating"),
        F.col("rating_n").alias("book_ratings_count"),
        F.when(F.col("rating_n") > 0, smoothed_mean(book_mean, F.col("rating_n"), g)).alias("book_te"),
    )
    asum = author_sums(history, books)
    author_mean = mean_of(F.col("rating_sum"), F.col("rating_n"))
    authors = asum.select(
        "author_id",
        author_mean.alias("author_mean_rating"),
        F.when(F.col("rating_n") > 0, smoothed_mean(author_mean, F.col("rating_n"), g)).alias("author_te"),
    )
    return HistoryTables(
        g=g,
        users=users,
        books=books_t,
        authors=authors,
        user_genres=user_genre_stats(history, book_genres),
        implicit=implicit_feedback_stats(interactions),
        book_genres=book_genres,
    )


HISTORY_FEATURES = [
    "user_mean_rating",
    "user_ratings_count",
    "book_mean_rating",
    "book_ratings_count",
    "author_mean_rating",
    "ug_mean_rating",
    "ug_rating_count",
    "user_last_rating",
    "user_mean_recent_3",
    "user_recent_diff",
    "user_n_ratings",
    "user_days_active",
    "user_reading_rate",
    "user_te",
    "book_te",
    "author_te",
    "user_total_interactions",
    "user_read_count",
    "user_toread_count",
    "user_read_ratio",
]

# Defaults for keys without a statistic: "g" means the global history mean.
HISTORY_DEFAULTS = {
    "user_mean_rating": "g",
    "user_ratings_count": 0,
    "book_mean_rating": "g",
    "book_ratings_count": 0,
    "author_mean_rating": "g",
    "ug_mean_rating": "g",
    "ug_rating_count": 0,
    "user_last_rating": "g",
    "user_mean_recent_3": "g",
    "user_recent_diff": "g",
    "user_n_ratings": 0,
    "user_days_active": 0,
    "user_reading_rate": 0.0,
    "user_te": "g",
    "book_te": "g",
    "author_te": "g",
    "user_total_interactions": 0,
    "user_read_count": 0,
    "user_toread_count": 0,
    "user_read_ratio": 0.0,
}


def history_feature_rows(keys: DataFrame, tables: HistoryTables) -> DataFrame:
    """``keys`` with the 20 history features, filled with their defaults (needs user_id, book_id
    and author_id; a null key takes the defaults)."""
    affinity = user_genre_affinity(keys, tables.book_genres, tables.user_genres, tables.g)
    joined = (
        keys.join(tables.users, "user_id", "left")
        .join(tables.implicit, "user_id", "left")
        .join(tables.books, "book_id", "left")
        .join(tables.authors, "author_id", "left")
        .join(affinity, ["user_id", "book_id"], "left")
    )
    filled = {}
    for name in HISTORY_FEATURES:
        default = HISTORY_DEFAULTS[name]
        fill = tables.g if default == "g" else F.lit(default)
        filled[name] = F.coalesce(F.col(name), fill)
    return joined.withColumns(filled).select(*keys.columns, *HISTORY_FEATURES)


HISTORY_KEYS = ["user_id", "book_id", "author_id"]


def _carries_nested_columns(frame: DataFrame) -> bool:
    return any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in frame.schema.fields)


def attach_history_features(frame: DataFrame, tables: HistoryTables) -> DataFrame:
    """Add the 20 history features to ``frame`` (which needs user_id, book_id, author_id),
    filled with their defaults, so that no feature is null. Rows are neither dropped nor
    repeated.

    The lookups join on four different keys, and each join moves the rows it is given. A flat
    frame (ids and scalars) is joined directly. A frame with nested columns (text weights,
    vectors), whose rows are wide, is not moved once per key: the lookups run on its distinct
    (user_id, book_id, author_id) keys and the result joins back once, null-safe on all three.
    """
    if not _carries_nested_columns(frame):
        return history_feature_rows(frame, tables)
    keys = frame.select(*HISTORY_KEYS).distinct()
    features = history_feature_rows(keys, tables).select(
        *[F.col(k).alias(f"_k_{k}") for k in HISTORY_KEYS], *HISTORY_FEATURES
    )
    match = [frame[k].eqNullSafe(features[f"_k_{k}"]) for k in HISTORY_KEYS]
    return frame.join(features, match, "left").select(*frame.columns, *HISTORY_FEATURES)
