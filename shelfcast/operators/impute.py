"""Missing-value fills: exact median age, own categories, global-mean and zero defaults."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.order_stats import exact_median

MISSING_NUMBER = -1
MISSING_TEXT = "-1"
NUMERIC_CATEGORIES = ["author_id", "publication_year"]
TEXT_CATEGORIES = ["gender", "language", "publisher"]

# Last-resort fill by name: a column whose name contains "rating" or "_te" gets g, others 0.
LAST_RESORT_COLUMNS = [
    "ug_mean_rating",
    "ug_rating_count",
    "user_total_interactions",
    "user_read_count",
    "user_toread_count",
    "user_read_ratio",
    "user_last_rating",
    "user_mean_recent_3",
    "user_recent_diff",
    "user_n_ratings",
    "user_days_active",
    "user_reading_rate",
    "user_te",
    "book_te",
    "author_te",
]


def median_age(rows: DataFrame, readers: DataFrame) -> float | None:
    """Exact median of reader ages over ``rows`` joined to ``readers`` on user_id.

    Readers listed twice count twice and active readers weigh by their row count. Rows are
    counted per reader first, so the median is found on an (age, rows) table, never by
    sorting the joined rows.
    """
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    weighted = (
        readers.filter(F.col("age").isNotNull())
        .select("user_id", "age")
        .join(per_user, "user_id")
        .groupBy("age")
        .agg(F.sum("_rows").alias("_rows"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return exact_median(weighted, "age", weight="_rows")
    finally:
        weighted.unpersist()


def fill_age(df: DataFrame, median: float | None) -> DataFrame:
    return df.withColumn("age", F.coalesce(F.col("age"), F.lit(median).cast("double")))


def fill_categories(df: DataFrame) -> DataFrame:
    """Missing categorical values become their own category: -1 for numbers, '-1' for text."""
    fills = {}
    for c in NUMERIC_CATEGORIES:
        if c in df.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(MISSING_NUMBER).cast(df.schema[c].dataType))
    for c in TEXT_CATEGORIES:
        if c in df.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(MISSING_TEXT))
    return df.withColumns(fills)


def fill_avg_rating(df: DataFrame, g: Column) -> DataFrame:
    """The catalogue average rating defaults to the global history mean."""
    return df.withColumn("avg_rating", F.coalesce(F.col("avg_rating"), g))


def fill_by_name_rule(df: DataFrame, g: Column, columns: list[str] = LAST_RESORT_COLUMNS) -> DataFrame:
    """Fill the listed columns that exist: g where the name has 'rating' or '_te', else 0."""
    fills = {}
    for c in columns:
        if c in df.columns:
            default = g if ("rating" in c or "_te" in c) else F.lit(0).cast(df.schema[c].dataType)
            fills[c] = F.coalesce(F.col(c), default)
    return df.withColumns(fills)
