"""Jobs over the raw tables that fit and attach history statistics.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
The SQL constants beside them state the same results in plain SQL over the raw tables
(registered under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.expr import smoothed_mean
from shelfcast.operators import history as H
from shelfcast.operators.point_in_time import point_in_time_features as earlier_statistics
from shelfcast.operators.rows import labelled_rows
from shelfcast.sources.tables import read_table

# Common SQL prelude: the labelled history with NaN ratings read as null, and g.
HISTORY_CTE = """
interactions_typed AS (
    SELECT row_id, user_id, book_id, CAST(has_read AS INTEGER) AS has_read,
           CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN NULL ELSE CAST(rating AS DOUBLE) END AS rating,
           event_time
    FROM interactions
),
history AS (SELECT * FROM interactions_typed WHERE has_read = 1),
gm AS (SELECT avg(rating) AS g FROM history)
"""

FIRST_BOOKS_CTE = """
first_books AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_id) AS rn FROM books
    ) WHERE rn = 1
),
authors AS (SELECT book_id, coalesce(author_id, -1) AS author_id FROM first_books)
"""


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    interactions = read_table(spark, data_dir, "interactions")
    return interactions, labelled_rows(interactions)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean history rating ``g`` and the number of ratings behind it."""
    _, history = _history(spark, data_dir)
    return H.global_mean_table(history)


GLOBAL_MEAN_SQL = f"""
WITH {HISTORY_CTE}
SELECT avg(rating) AS g, count(rating) AS n_ratings FROM history
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of each reader's history ratings."""
    _, history = _history(spark, data_dir)
    return H.rating_stats(history, "user_id", "user_mean_rating", "user_ratings_count")


USER_RATING_STATS_SQL = f"""
WITH {HISTORY_CTE}
SELECT user_id, avg(rating) AS user_mean_rating, count(rating) AS user_ratings_count
FROM history GROUP BY user_id
"""


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of each book's history ratings."""
    _, history = _history(spark, data_dir)
    return H.rating_stats(history, "book_id", "book_mean_rating", "book_ratings_count")


BOOK_RATING_STATS_SQL = f"""
WITH {HISTORY_CTE}
SELECT book_id, avg(rating) AS book_mean_rating, count(rating) AS book_ratings_count
FROM history GROUP BY book_id
"""


def author_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean history rating per author, weighted by interactions."""
    _, history = _history(spark, data_dir)
    return H.author_rating_stats(history, read_table(spark, data_dir, "books"))


AUTHOR_RATING_STATS_SQL = f"""
WITH {HISTORY_CTE}, {FIRST_BOOKS_CTE}
SELECT coalesce(a.author_id, -1) AS author_id, avg(h.rating) AS author_mean_rating
FROM history h LEFT JOIN authors a USING (book_id)
GROUP BY coalesce(a.author_id, -1)
"""


def book_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of genre links per book, repeats included."""
    return H.book_genre_count(read_table(spark, data_dir, "book_genres"))


BOOK_GENRE_COUNT_SQL = """
SELECT book_id, count(genre_id) AS book_genres_count FROM book_genres GROUP BY book_id
"""


def user_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of each reader's ratings per genre."""
    _, history = _history(spark, data_dir)
    return H.user_genre_stats(history, read_table(spark, data_dir, "book_genres"))


USER_GENRE_STATS_SQL = f"""
WITH {HISTORY_CTE}
SELECT h.user_id, bg.genre_id, avg(h.rating) AS ug_mean, count(h.rating) AS ug_count
FROM history h JOIN book_genres bg ON h.book_id = bg.book_id AND bg.genre_id IS NOT NULL
GROUP BY h.user_id, bg.genre_id
"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair to score: the reader's mean of per-genre means over the book's genres."""
    _, history = _history(spark, data_dir)
    book_genres = read_table(spark, data_dir, "book_genres")
    pairs = read_table(spark, data_dir, "test_pairs")
    ug = H.user_genre_stats(history, book_genres)
    affinity = H.user_genre_affinity(pairs, book_genres, ug, H.global_mean(history))
    return pairs.join(affinity, ["user_id", "book_id"], "left").select(
        "row_id", "user_id", "book_id", "ug_mean_rating", "ug_rating_count"
    )


UG_CTE = """
ug AS (
    SELECT h.user_id, bg.genre_id, avg(h.rating) AS ug_mean, count(h.rating) AS ug_count
    FROM history h JOIN book_genres bg ON h.book_id = bg.book_id AND bg.genre_id IS NOT NULL
    GROUP BY h.user_id, bg.genre_id
),
affinity AS (
    SELECT t.row_id, avg(ug.ug_mean) AS m, sum(ug.ug_count) AS c
    FROM test_pairs t
    JOIN book_genres bg ON bg.book_id = t.book_id AND bg.genre_id IS NOT NULL
    JOIN ug ON ug.user_id = t.user_id AND ug.genre_id = bg.genre_id AND ug.ug_mean IS NOT NULL
    GROUP BY t.row_id
)
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {HISTORY_CTE}, {UG_CTE}
SELECT t.row_id, t.user_id, t.book_id,
       coalesce(a.m, (SELECT g FROM gm)) AS ug_mean_rating,
       CAST(coalesce(a.c, 0) AS BIGINT) AS ug_rating_count
FROM test_pairs t LEFT JOIN affinity a USING (row_id)
"""


def implicit_feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader over all interactions: read and reading-list counts and the share read."""
    return H.implicit_feedback_stats(read_table(spark, data_dir, "interactions"))


IMPLICIT_CTE = """
implicit AS (
    SELECT user_id, count(*) AS user_total_interactions,
           count(CASE WHEN has_read = 1 THEN 1 END) AS user_read_count
    FROM interactions GROUP BY user_id
)
"""

IMPLICIT_FEEDBACK_STATS_SQL = f"""
WITH {IMPLICIT_CTE}
SELECT user_id, user_total_interactions, user_read_count,
       user_total_interactions - user_read_count AS user_toread_count,
       user_read_count / greatest(user_total_interactions, 1) AS user_read_ratio
FROM implicit
"""


def implicit_feedback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score with its reader's implicit feedback counts, zero when never seen."""
    stats = H.implicit_feedback_stats(read_table(spark, data_dir, "interactions"))
    pairs = read_table(spark, data_dir, "test_pairs")
    joined = pairs.join(stats, "user_id", "left")
    return joined.select(
        "row_id",
        "user_id",
        *[
            F.coalesce(c, F.lit(0.0 if c == "user_read_ratio" else 0)).alias(c)
            for c in ["user_total_interactions", "user_read_count", "user_toread_count", "user_read_ratio"]
        ],
    )


IMPLICIT_FEEDBACK_FEATURES_SQL = f"""
WITH {IMPLICIT_CTE}
SELECT t.row_id, t.user_id,
       coalesce(i.user_total_interactions, 0) AS user_total_interactions,
       coalesce(i.user_read_count, 0) AS user_read_count,
       coalesce(i.user_total_interactions - i.user_read_count, 0) AS user_toread_count,
       coalesce(i.user_read_count / greatest(i.user_total_interactions, 1), 0.0) AS user_read_ratio
FROM test_pairs t LEFT JOIN implicit i USING (user_id)
"""


def smoothed_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean rating per reader, book and author."""
    _, history = _history(spark, data_dir)
    return H.smoothed_target_means(history, read_table(spark, data_dir, "books"), H.global_mean(history))


TE_CTE = f"""
{FIRST_BOOKS_CTE},
keyed AS (
    SELECT h.rating, h.user_id, h.book_id, coalesce(a.author_id, -1) AS author_id
    FROM history h LEFT JOIN authors a USING (book_id)
),
te AS (
    SELECT kind AS key_kind, key_id, n,
           (SELECT g FROM gm) * (1 - 1 / (1 + exp(-(n - 5)))) + m * (1 / (1 + exp(-(n - 5)))) AS te
    FROM (
        SELECT 'user' AS kind, user_id AS key_id, count(rating) AS n, avg(rating) AS m FROM keyed GROUP BY user_id
        UNION ALL
        SELECT 'book', book_id, count(rating), avg(rating) FROM keyed GROUP BY book_id
        UNION ALL
        SELECT 'author', author_id, count(rating), avg(rating) FROM keyed GROUP BY author_id
    ) WHERE n > 0
)
"""

SMOOTHED_TARGET_MEAN_SQL = f"""
WITH {HISTORY_CTE}, {TE_CTE}
SELECT key_kind, key_id, n, te FROM te
"""


def target_encoding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score with smoothed reader, book and author ratings (default g)."""
    _, history = _history(spark, data_dir)
    books = read_table(spark, data_dir, "books")
    g = H.global_mean(history)
    te = H.smoothed_target_means(history, books, g)
    pairs = H.with_author(read_table(spark, data_dir, "test_pairs"), books)

    def lookup(kind: str, key: str, name: str) -> DataFrame:
        return te.filter(F.col("key_kind") == kind).select(F.col("key_id").alias(key), F.col("te").alias(name))

    joined = (
        pairs.join(lookup("user", "user_id", "user_te"), "user_id", "left")
        .join(lookup("book", "book_id", "book_te"), "book_id", "left")
        .join(lookup("author", "author_id", "author_te"), "author_id", "left")
    )
    return joined.select(
        "row_id",
        "user_id",
        "book_id",
        *[F.coalesce(c, g).alias(c) for c in ["user_te", "book_te", "author_te"]],
    )


TARGET_ENCODING_FEATURES_SQL = f"""
WITH {HISTORY_CTE}, {TE_CTE}
SELECT t.row_id, t.user_id, t.book_id,
       coalesce(u.te, (SELECT g FROM gm)) AS user_te,
       coalesce(b.te, (SELECT g FROM gm)) AS book_te,
       coalesce(au.te, (SELECT g FROM gm)) AS author_te
FROM test_pairs t
LEFT JOIN authors a ON a.book_id = t.book_id
LEFT JOIN te u ON u.key_kind = 'user' AND u.key_id = t.user_id
LEFT JOIN te b ON b.key_kind = 'book' AND b.key_id = t.book_id
LEFT JOIN te au ON au.key_kind = 'author' AND au.key_id = coalesce(a.author_id, -1)
"""


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score with its book's history statistics, or g and 0."""
    _, history = _history(spark, data_dir)
    stats = H.rating_stats(history, "book_id", "book_mean_rating", "book_ratings_count")
    pairs = read_table(spark, data_dir, "test_pairs")
    return pairs.join(stats, "book_id", "left").select(
        "row_id",
        "user_id",
        "book_id",
        F.coalesce("book_mean_rating", H.global_mean(history)).alias("book_mean_rating"),
        F.coalesce("book_ratings_count", F.lit(0)).cast("bigint").alias("book_ratings_count"),
    )


LOOKUP_WITH_DEFAULT_SQL = f"""
WITH {HISTORY_CTE},
bs AS (SELECT book_id, avg(rating) AS m, count(rating) AS n FROM history GROUP BY book_id)
SELECT t.row_id, t.user_id, t.book_id,
       coalesce(bs.m, (SELECT g FROM gm)) AS book_mean_rating,
       coalesce(bs.n, 0) AS book_ratings_count
FROM test_pairs t LEFT JOIN bs USING (book_id)
"""


def bridge_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score expanded to one row per genre link of its book, with genre stats."""
    _, history = _history(spark, data_dir)
    book_genres = read_table(spark, data_dir, "book_genres")
    ug = H.user_genre_stats(history, book_genres)
    pairs = read_table(spark, data_dir, "test_pairs")
    return H.bridge_expand(pairs, book_genres, ug).select(
        "row_id", "user_id", "book_id", "genre_id", "ug_mean", "ug_count"
    )


BRIDGE_EXPAND_SQL = f"""
WITH {HISTORY_CTE},
ug AS (
    SELECT h.user_id, bg.genre_id, avg(h.rating) AS ug_mean, count(h.rating) AS ug_count
    FROM history h JOIN book_genres bg ON h.book_id = bg.book_id AND bg.genre_id IS NOT NULL
    GROUP BY h.user_id, bg.genre_id
)
SELECT t.row_id, t.user_id, t.book_id, bg.genre_id, ug.ug_mean, ug.ug_count
FROM test_pairs t
LEFT JOIN book_genres bg ON bg.book_id = t.book_id
LEFT JOIN ug ON ug.user_id = t.user_id AND ug.genre_id = bg.genre_id
"""


def _user_order_sql(body: str) -> str:
    return f"""
WITH {HISTORY_CTE},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY event_time IS NULL DESC, event_time DESC, row_id DESC) AS rn_desc
    FROM history
),
last_rated AS (
    SELECT user_id, rating AS last_raw FROM (
        SELECT user_id, rating, row_number() OVER (PARTITION BY user_id
            ORDER BY event_time IS NULL DESC, event_time DESC, row_id DESC) AS r
        FROM history WHERE rating IS NOT NULL
    ) WHERE r = 1
),
recent AS (SELECT user_id, avg(rating) AS recent_raw FROM ordered WHERE rn_desc <= 3 GROUP BY user_id),
activity AS (
    SELECT user_id, count(rating) AS n,
           CAST(coalesce(greatest(floor((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 86400000000.0), 0), 0) AS BIGINT) AS days
    FROM history GROUP BY user_id
)
{body}
"""


def user_last_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's most recent non-null history rating (g when there is none)."""
    _, history = _history(spark, data_dir)
    return H.user_temporal_table(history, H.global_mean(history)).select("user_id", "user_last_rating")


USER_LAST_RATING_SQL = _user_order_sql("""
SELECT a.user_id, coalesce(l.last_raw, (SELECT g FROM gm)) AS user_last_rating
FROM activity a LEFT JOIN last_rated l USING (user_id)
""")


def user_recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null ratings among each reader's last three history rows."""
    _, history = _history(spark, data_dir)
    return H.user_temporal_table(history, H.global_mean(history)).select("user_id", "user_mean_recent_3")


USER_RECENT_MEAN_SQL = _user_order_sql("""
SELECT a.user_id, coalesce(r.recent_raw, l.last_raw, (SELECT g FROM gm)) AS user_mean_recent_3
FROM activity a LEFT JOIN recent r USING (user_id) LEFT JOIN last_rated l USING (user_id)
""")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's rating count, whole active days and ratings per active day."""
    _, history = _history(spark, data_dir)
    return H.user_temporal_table(history, H.global_mean(history)).select(
        "user_id", "user_n_ratings", "user_days_active", "user_reading_rate"
    )


USER_ACTIVITY_SQL = _user_order_sql("""
SELECT user_id, n AS user_n_ratings, days AS user_days_active,
       n / greatest(days, 1) AS user_reading_rate
FROM activity
""")


USER_RECENCY_SQL = _user_order_sql("""
SELECT a.user_id, coalesce(l.last_raw, (SELECT g FROM gm)) AS user_last_rating,
       coalesce(r.recent_raw, l.last_raw, (SELECT g FROM gm)) AS user_mean_recent_3,
       a.days AS user_days_active
FROM activity a LEFT JOIN recent r USING (user_id) LEFT JOIN last_rated l USING (user_id)
""")


def user_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score with its reader's recency and activity features."""
    _, history = _history(spark, data_dir)
    g = H.global_mean(history)
    table = H.user_temporal_table(history, g)
    pairs = read_table(spark, data_dir, "test_pairs")
    joined = pairs.join(table, "user_id", "left")
    return joined.select(
        "row_id",
        "user_id",
        *[F.coalesce(c, g).alias(c) for c in ["user_last_rating", "user_mean_recent_3", "user_recent_diff"]],
        F.coalesce("user_n_ratings", F.lit(0)).cast("bigint").alias("user_n_ratings"),
        F.coalesce("user_days_active", F.lit(0)).cast("bigint").alias("user_days_active"),
        F.coalesce("user_reading_rate", F.lit(0.0)).alias("user_reading_rate"),
    )


USER_TEMPORAL_FEATURES_SQL = _user_order_sql("""
, per_user AS (
    SELECT a.user_id, coalesce(l.last_raw, (SELECT g FROM gm)) AS user_last_rating,
           coalesce(r.recent_raw, l.last_raw, (SELECT g FROM gm)) AS user_mean_recent_3,
           coalesce(coalesce(r.recent_raw, l.last_raw) - (SELECT g FROM gm), (SELECT g FROM gm)) AS user_recent_diff,
           a.n AS user_n_ratings, a.days AS user_days_active, a.n / greatest(a.days, 1) AS user_reading_rate
    FROM activity a LEFT JOIN recent r USING (user_id) LEFT JOIN last_rated l USING (user_id)
)
SELECT t.row_id, t.user_id,
       coalesce(p.user_last_rating, (SELECT g FROM gm)) AS user_last_rating,
       coalesce(p.user_mean_recent_3, (SELECT g FROM gm)) AS user_mean_recent_3,
       coalesce(p.user_recent_diff, (SELECT g FROM gm)) AS user_recent_diff,
       coalesce(p.user_n_ratings, 0) AS user_n_ratings,
       coalesce(p.user_days_active, 0) AS user_days_active,
       coalesce(p.user_reading_rate, 0.0) AS user_reading_rate
FROM test_pairs t LEFT JOIN per_user p USING (user_id)
""")


def user_book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair to score: reader and book mean rating, rating count and smoothed rating
    from all history, with g / 0 / g for keys without ratings."""
    _, history = _history(spark, data_dir)
    g = H.global_mean(history)
    users = history.groupBy("user_id").agg(F.avg("rating").alias("um"), F.count("rating").alias("un"))
    books = history.groupBy("book_id").agg(F.avg("rating").alias("bm"), F.count("rating").alias("bn"))
    pairs = read_table(spark, data_dir, "test_pairs")
    joined = pairs.join(users, "user_id", "left").join(books, "book_id", "left")
    return joined.select(
        "row_id",
        "user_id",
        "book_id",
        F.coalesce("um", g).alias("user_mean_rating"),
        F.coalesce("un", F.lit(0)).cast("bigint").alias("user_ratings_count"),
        F.coalesce("bm", g).alias("book_mean_rating"),
        F.coalesce("bn", F.lit(0)).cast("bigint").alias("book_ratings_count"),
        F.coalesce(F.when(F.col("un") > 0, smoothed_mean(F.col("um"), F.col("un"), g)), g).alias("user_te"),
        F.coalesce(F.when(F.col("bn") > 0, smoothed_mean(F.col("bm"), F.col("bn"), g)), g).alias("book_te"),
    )


USER_BOOK_RATING_SUMMARY_SQL = f"""
WITH {HISTORY_CTE},
us AS (SELECT user_id, avg(rating) AS m, count(rating) AS n FROM history GROUP BY user_id HAVING count(rating) > 0),
bs AS (SELECT book_id, avg(rating) AS m, count(rating) AS n FROM history GROUP BY book_id HAVING count(rating) > 0)
SELECT t.row_id, t.user_id, t.book_id,
       coalesce(us.m, (SELECT g FROM gm)) AS user_mean_rating,
       coalesce(us.n, 0) AS user_ratings_count,
       coalesce(bs.m, (SELECT g FROM gm)) AS book_mean_rating,
       coalesce(bs.n, 0) AS book_ratings_count,
       coalesce((SELECT g FROM gm) * (1 - 1 / (1 + exp(-(us.n - 5)))) + us.m / (1 + exp(-(us.n - 5))), (SELECT g FROM gm)) AS user_te,
       coalesce((SELECT g FROM gm) * (1 - 1 / (1 + exp(-(bs.n - 5)))) + bs.m / (1 + exp(-(bs.n - 5))), (SELECT g FROM gm)) AS book_te
FROM test_pairs t LEFT JOIN us USING (user_id) LEFT JOIN bs USING (book_id)
"""


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score with all twenty history features fitted on all labelled history."""
    interactions, history = _history(spark, data_dir)
    books = read_table(spark, data_dir, "books")
    tables = H.fit_history(history, interactions, books, read_table(spark, data_dir, "book_genres"))
    pairs = H.with_author(read_table(spark, data_dir, "test_pairs"), books)
    return H.attach_history_features(pairs, tables).select("row_id", "user_id", "book_id", *H.HISTORY_FEATURES)


HISTORY_FEATURES_SQL = _user_order_sql(f"""
, {FIRST_BOOKS_CTE},
{UG_CTE},
{IMPLICIT_CTE},
keyed AS (
    SELECT h.rating, h.user_id, h.book_id, coalesce(a.author_id, -1) AS author_id
    FROM history h LEFT JOIN authors a USING (book_id)
),
us AS (SELECT user_id, avg(rating) AS m, count(rating) AS n FROM history GROUP BY user_id),
bs AS (SELECT book_id, avg(rating) AS m, count(rating) AS n FROM history GROUP BY book_id),
aus AS (SELECT author_id, avg(rating) AS m, count(rating) AS n FROM keyed GROUP BY author_id),
per_user AS (
    SELECT a.user_id, coalesce(l.last_raw, (SELECT g FROM gm)) AS user_last_rating,
           coalesce(r.recent_raw, l.last_raw, (SELECT g FROM gm)) AS user_mean_recent_3,
           coalesce(coalesce(r.recent_raw, l.last_raw) - (SELECT g FROM gm), (SELECT g FROM gm)) AS user_recent_diff,
           a.n AS user_n_ratings, a.days AS user_days_active, a.n / greatest(a.days, 1) AS user_reading_rate
    FROM activity a LEFT JOIN recent r USING (user_id) LEFT JOIN last_rated l USING (user_id)
)
SELECT t.row_id, t.user_id, t.book_id,
       coalesce(us.m, (SELECT g FROM gm)) AS user_mean_rating, coalesce(us.n, 0) AS user_ratings_count,
       coalesce(bs.m, (SELECT g FROM gm)) AS book_mean_rating, coalesce(bs.n, 0) AS book_ratings_count,
       coalesce(aus.m, (SELECT g FROM gm)) AS author_mean_rating,
       coalesce(af.m, (SELECT g FROM gm)) AS ug_mean_rating, CAST(coalesce(af.c, 0) AS BIGINT) AS ug_rating_count,
       coalesce(p.user_last_rating, (SELECT g FROM gm)) AS user_last_rating,
       coalesce(p.user_mean_recent_3, (SELECT g FROM gm)) AS user_mean_recent_3,
       coalesce(p.user_recent_diff, (SELECT g FROM gm)) AS user_recent_diff,
       coalesce(p.user_n_ratings, 0) AS user_n_ratings, coalesce(p.user_days_active, 0) AS user_days_active,
       coalesce(p.user_reading_rate, 0.0) AS user_reading_rate,
       CASE WHEN coalesce(us.n, 0) > 0 THEN (SELECT g FROM gm) * (1 - 1 / (1 + exp(-(us.n - 5)))) + us.m / (1 + exp(-(us.n - 5)))
            ELSE (SELECT g FROM gm) END AS user_te,
       CASE WHEN coalesce(bs.n, 0) > 0 THEN (SELECT g FROM gm) * (1 - 1 / (1 + exp(-(bs.n - 5)))) + bs.m / (1 + exp(-(bs.n - 5)))
            ELSE (SELECT g FROM gm) END AS book_te,
       CASE WHEN coalesce(aus.n, 0) > 0 THEN (SELECT g FROM gm) * (1 - 1 / (1 + exp(-(aus.n - 5)))) + aus.m / (1 + exp(-(aus.n - 5)))
            ELSE (SELECT g FROM gm) END AS author_te,
       coalesce(i.user_total_interactions, 0) AS user_total_interactions,
       coalesce(i.user_read_count, 0) AS user_read_count,
       coalesce(i.user_total_interactions - i.user_read_count, 0) AS user_toread_count,
       coalesce(i.user_read_count / greatest(i.user_total_interactions, 1), 0.0) AS user_read_ratio
FROM test_pairs t
LEFT JOIN authors au ON au.book_id = t.book_id
LEFT JOIN us ON us.user_id = t.user_id
LEFT JOIN bs ON bs.book_id = t.book_id
LEFT JOIN aus ON aus.author_id = coalesce(au.author_id, -1)
LEFT JOIN affinity af ON af.row_id = t.row_id
LEFT JOIN per_user p ON p.user_id = t.user_id
LEFT JOIN implicit i ON i.user_id = t.user_id
""")


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: labelled ratings, distinct readers and mean rating, to show which genres the
    genre affinity features draw on."""
    _, history = _history(spark, data_dir)
    return H.genre_rating_report(
        history, read_table(spark, data_dir, "book_genres"), read_table(spark, data_dir, "genres")
    )


GENRE_RATING_REPORT_SQL = f"""
WITH {HISTORY_CTE},
paired AS (
    SELECT bg.genre_id, h.user_id, h.rating
    FROM history h JOIN book_genres bg ON h.book_id = bg.book_id AND bg.genre_id IS NOT NULL
)
SELECT p.genre_id, g.genre_name, count(p.rating) AS ratings, count(DISTINCT p.user_id) AS readers,
       avg(p.rating) AS mean_rating
FROM paired p LEFT JOIN genres g ON CAST(g.genre_id AS SMALLINT) = p.genre_id
GROUP BY p.genre_id, g.genre_name
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs to score whose reader or book has no labelled history, by category."""
    _, history = _history(spark, data_dir)
    seen_users = history.select("user_id").distinct().withColumn("_u", F.lit(True))
    seen_books = history.select("book_id").distinct().withColumn("_b", F.lit(True))
    pairs = read_table(spark, data_dir, "test_pairs")
    flagged = pairs.join(seen_users, "user_id", "left").join(seen_books, "book_id", "left")
    u = F.col("_u").isNotNull()
    b = F.col("_b").isNotNull()
    category = (
        F.when(u & b, "both_seen").when(~u & b, "user_unseen").when(u & ~b, "book_unseen").otherwise("both_unseen")
    )
    counts = flagged.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("test_rows"))
    categories = spark.createDataFrame(
        [("both_seen",), ("user_unseen",), ("book_unseen",), ("both_unseen",)], "category string"
    )
    return categories.join(F.broadcast(counts), "category", "left").select(
        "category", F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows")
    )


COLD_START_REPORT_SQL = f"""
WITH {HISTORY_CTE},
flags AS (
    SELECT t.user_id IN (SELECT user_id FROM history) AS u,
           t.book_id IN (SELECT book_id FROM history) AS b
    FROM test_pairs t
),
cats AS (
    SELECT CASE WHEN u AND b THEN 'both_seen' WHEN NOT u AND b THEN 'user_unseen'
                WHEN u AND NOT b THEN 'book_unseen' ELSE 'both_unseen' END AS category
    FROM flags
)
SELECT c.category, CAST(coalesce(n, 0) AS BIGINT) AS test_rows
FROM (VALUES ('both_seen'), ('user_unseen'), ('book_unseen'), ('both_unseen')) AS c(category)
LEFT JOIN (SELECT category, count(*) AS n FROM cats GROUP BY category) USING (category)
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled row: reader, book and author statistics from strictly earlier ratings."""
    _, history = _history(spark, data_dir)
    return earlier_statistics(history, read_table(spark, data_dir, "books"))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {HISTORY_CTE}, {FIRST_BOOKS_CTE},
keyed AS (
    SELECT h.row_id, h.user_id, h.book_id, h.rating, h.event_time, coalesce(a.author_id, -1) AS author_id
    FROM history h LEFT JOIN authors a USING (book_id) WHERE h.event_time IS NOT NULL
)
SELECT row_id, user_id, book_id, rating, event_time, avg(rating) OVER u AS user_mean_rating,
       count(rating) OVER u AS user_ratings_count, avg(rating) OVER b AS book_mean_rating,
       count(rating) OVER b AS book_ratings_count, avg(rating) OVER a AS author_mean_rating
FROM keyed
WINDOW u AS (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       b AS (PARTITION BY book_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       a AS (PARTITION BY author_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
UNION ALL
SELECT row_id, user_id, book_id, rating, event_time, NULL, 0, NULL, 0, NULL FROM history WHERE event_time IS NULL
"""
