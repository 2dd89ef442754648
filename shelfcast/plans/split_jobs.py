"""Jobs of the time split of labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.expr import smoothed_mean
from shelfcast.operators import split as S
from shelfcast.operators.drift import column_drift
from shelfcast.operators.history import HISTORY_FEATURES, attach_history_features, fit_history, global_mean, with_author
from shelfcast.operators.rows import labelled_rows
from shelfcast.operators.spread import heavy_keys, join_lookup
from shelfcast.plans.history_jobs import HISTORY_CTE, history_features
from shelfcast.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(read_table(spark, data_dir, "interactions"))


def split_date_from_ratio(spark: SparkSession, data_dir: str, ratio: float = S.DEFAULT_RATIO) -> DataFrame:
    """The cutoff time at position floor(n * ratio) of history sorted by time, nulls last."""
    found = S.cutoff_from_ratio(_history(spark, data_dir), ratio)
    return spark.range(1).select(
        S.cutoff_literal(found["cutoff"]).alias("cutoff"),
        F.lit(found["n"]).cast("bigint").alias("n"),
        F.lit(found["position"]).cast("bigint").alias("position"),
    )


CUTOFF_CTE = f"""
{HISTORY_CTE},
counts AS (SELECT count(*) AS n FROM history),
ranked AS (SELECT event_time, row_number() OVER (ORDER BY event_time ASC NULLS LAST) - 1 AS pos FROM history),
cut AS (
    SELECT (SELECT n FROM counts) AS n, CAST(floor((SELECT n FROM counts) * 0.8) AS BIGINT) AS position,
           (SELECT event_time FROM ranked WHERE pos = CAST(floor((SELECT n FROM counts) * 0.8) AS BIGINT)) AS cutoff
)
"""

SPLIT_DATE_FROM_RATIO_SQL = f"WITH {CUTOFF_CTE} SELECT cutoff, n, position FROM cut"


def _sides(spark: SparkSession, data_dir: str, ratio: float = S.DEFAULT_RATIO) -> DataFrame:
    history = _history(spark, data_dir)
    found = S.cutoff_from_ratio(history, ratio)
    return S.assign_sides(history, S.cutoff_literal(found["cutoff"]))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed history row on the training or validation side; fails on an empty side."""
    sided = _sides(spark, data_dir)
    S.require_both_sides(sided)
    return sided.select("row_id", "side")


SIDES_CTE = f"""
{CUTOFF_CTE},
sided AS (
    SELECT h.*, CASE WHEN h.event_time <= c.cutoff THEN 'train' ELSE 'validation' END AS side
    FROM history h, cut c WHERE h.event_time IS NOT NULL
)
"""

TEMPORAL_SPLIT_SQL = f"WITH {SIDES_CTE} SELECT row_id, side FROM sided"


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per side, latest train time, earliest validation time, and their order."""
    return S.audit_sides(_sides(spark, data_dir))


SPLIT_AUDIT_SQL = f"""
WITH {SIDES_CTE}
SELECT count(CASE WHEN side = 'train' THEN 1 END) AS train_rows,
       count(CASE WHEN side = 'validation' THEN 1 END) AS validation_rows,
       max(CASE WHEN side = 'train' THEN event_time END) AS train_max_time,
       min(CASE WHEN side = 'validation' THEN event_time END) AS validation_min_time,
       coalesce(min(CASE WHEN side = 'validation' THEN event_time END)
                > max(CASE WHEN side = 'train' THEN event_time END), false) AS ordered
FROM sided
"""


def split_date_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximate cutoff from one sketch pass, for very large histories."""
    return S.approximate_cutoff(_history(spark, data_dir))


def split_side_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timed history row: its side and reader/book statistics fitted on the train side."""
    sided = _sides(spark, data_dir)
    train = sided.filter(F.col("side") == S.TRAIN)
    g = global_mean(train)
    users = train.groupBy("user_id").agg(F.avg("rating").alias("um"), F.count("rating").alias("un"))
    books = train.groupBy("book_id").agg(F.avg("rating").alias("bm"), F.count("rating").alias("bn"))
    heavy = heavy_keys(sided, "user_id", "book_id")
    joined = join_lookup(join_lookup(sided, users, "user_id", heavy), books, "book_id", heavy)
    un = F.coalesce(F.col("un"), F.lit(0)).cast("bigint")
    bn = F.coalesce(F.col("bn"), F.lit(0)).cast("bigint")
    return joined.select(
        "row_id",
        "side",
        F.coalesce("um", g).alias("user_mean_rating"),
        un.alias("user_ratings_count"),
        F.coalesce("bm", g).alias("book_mean_rating"),
        bn.alias("book_ratings_count"),
        F.coalesce(F.when(un > 0, smoothed_mean(F.col("um"), un, g)), g).alias("user_te"),
        F.coalesce(F.when(bn > 0, smoothed_mean(F.col("bm"), bn, g)), g).alias("book_te"),
    )


SPLIT_SIDE_RATING_STATS_SQL = f"""
WITH {SIDES_CTE},
gt AS (SELECT avg(rating) AS g FROM sided WHERE side = 'train'),
us AS (SELECT user_id, avg(rating) AS m, count(rating) AS n FROM sided WHERE side = 'train' GROUP BY user_id),
bs AS (SELECT book_id, avg(rating) AS m, count(rating) AS n FROM sided WHERE side = 'train' GROUP BY book_id)
SELECT s.row_id, s.side,
       coalesce(us.m, (SELECT g FROM gt)) AS user_mean_rating, coalesce(us.n, 0) AS user_ratings_count,
       coalesce(bs.m, (SELECT g FROM gt)) AS book_mean_rating, coalesce(bs.n, 0) AS book_ratings_count,
       CASE WHEN coalesce(us.n, 0) > 0 THEN (SELECT g FROM gt) * (1 - 1 / (1 + exp(-(us.n - 5)))) + us.m / (1 + exp(-(us.n - 5)))
            ELSE (SELECT g FROM gt) END AS user_te,
       CASE WHEN coalesce(bs.n, 0) > 0 THEN (SELECT g FROM gt) * (1 - 1 / (1 + exp(-(bs.n - 5)))) + bs.m / (1 + exp(-(bs.n - 5)))
            ELSE (SELECT g FROM gt) END AS book_te
FROM sided s LEFT JOIN us USING (user_id) LEFT JOIN bs USING (book_id)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history feature: its mean on the rows the model learns from and on the pairs it scores,
    and the largest gap between their cumulative shares."""
    interactions, books = read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "books")
    train = _sides(spark, data_dir).where(F.col("side") == S.TRAIN)
    tables = fit_history(train, interactions, books, read_table(spark, data_dir, "book_genres"))
    rated = with_author(train.where("rating is not null").select("row_id", "user_id", "book_id"), books)
    drift = column_drift(attach_history_features(rated, tables), history_features(spark, data_dir), HISTORY_FEATURES)
    return drift.withColumnsRenamed({"first_mean": "training_mean", "second_mean": "scoring_mean"})
