"""Faults of the raw inputs: counted by rule, and set aside from the interaction log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expr import RATING_MAX, RATING_MIN
from shelfcast.operators.rows import labelled_rows
from shelfcast.operators.spread import heavy_keys, join_lookup

KEPT, REPEATED, UNUSABLE, WITHOUT_TIME = "kept", "repeated", "label_unusable", "label_without_time"
EVENT_COLUMNS = ["user_id", "book_id", "has_read", "rating", "event_time"]


def unusable_rating() -> Column:
    """A rating that can't train a model; NaN became null when the table was read."""
    return F.col("rating").isNull() | ~F.col("rating").between(RATING_MIN, RATING_MAX)


def count_input_faults(
    interactions: DataFrame, readers: DataFrame, books: DataFrame, book_genres: DataFrame, genres: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Eight rules with the rows they look at and those that break them: rule, checked_rows, failing_rows.

    Every table is reduced to one count per key first, and only those counts are joined, so a
    reader with very many rows is one row per task.
    """

    def counted(table: DataFrame, key: str) -> DataFrame:
        return table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def repeated(rule: str, table: DataFrame, key: str) -> DataFrame:
        return counted(table, key).agg(F.sum("n").alias("checked"), F.sum(F.col("n") - 1).alias("failing")).withColumn("rule", F.lit(rule))

    def unmatched(rule: str, table: DataFrame, key: str, known: DataFrame) -> DataFrame:
        keys = known.select(key).distinct().withColumn("found", F.lit(True))
        missing = F.sum(F.when(F.col("found").isNull(), F.col("n")))
        joined = counted(table, key).join(keys, key, "left")
        return joined.agg(F.sum("n").alias("checked"), missing.alias("failing")).withColumn("rule", F.lit(rule))

    def unusable(rule: str, fault: Column) -> DataFrame:
        counts = labelled_rows(interactions).agg(F.count(F.lit(1)).alias("checked"), F.count_if(fault).alias("failing"))
        return counts.withColumn("rule", F.lit(rule))

    rules = [
        repeated("repeated_reader", readers, "user_id"),
        repeated("repeated_book", books, "book_id"),
        repeated("repeated_description", descriptions, "book_id"),
        unmatched("event_without_reader", interactions, "user_id", readers),
        unmatched("event_without_book", interactions, "book_id", books),
        unmatched("link_without_genre", book_genres, "genre_id", genres),
        unusable(UNUSABLE, unusable_rating()),
        unusable(WITHOUT_TIME, F.col("event_time").isNull()),
    ]
    return reduce(DataFrame.unionByName, rules).select(
        "rule", F.coalesce("checked", F.lit(0)).alias("checked_rows"), F.coalesce("failing", F.lit(0)).alias("failing_rows")
    )


def judge_events(interactions: DataFrame) -> DataFrame:
    """Add `status` and `original_row_id` to every interaction row.

    The first row of equal events (by row_id; nulls equal nulls) may be kept, later ones are
    repeated and name it. A labelled row without a rating from 0 to 10, or without a time, can't
    be used. All others are kept, however late they arrived.
    """
    event = F.concat_ws("|", *(F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in EVENT_COLUMNS))
    rows = interactions.withColumn("_event", event)
    firsts = rows.groupBy("_event").agg(F.min("row_id").alias("_first"))
    joined = join_lookup(rows, firsts, "_event", heavy_keys(rows, "_event"))
    repeated, labelled = F.col("_first") < F.col("row_id"), F.col("has_read") == 1
    status = (
        F.when(repeated, REPEATED).when(labelled & unusable_rating(), UNUSABLE)
        .when(labelled & F.col("event_time").isNull(), WITHOUT_TIME).otherwise(KEPT)
    )
    return joined.select(*interactions.columns, status.alias("status"), F.when(repeated, F.col("_first")).alias("original_row_id"))
