"""Streaming jobs: the interaction log read as a stream, statistics kept current to the end.

Each job streams ``<data_dir>/interactions.parquet`` through a fresh checkpoint and change log
in the shared work folder and returns the final table; it equals the batch job of the same
statistic however the rows are cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import run_folder
from shelfcast.sources.tables import table_path
from shelfcast.streaming import running_stats as RS


def _run(spark: SparkSession, data_dir: str, name: str, build, key: str) -> DataFrame:
    folder = run_folder(spark, name)
    # A one-character glob class makes the table file a file pattern, as stream sources expect.
    stream = RS.interaction_stream(spark, table_path(data_dir, "interactions")[:-1] + "[t]")
    RS.run_to_end(build(stream), f"{folder}/checkpoint", f"{folder}/changes")
    return RS.current_table(spark, f"{folder}/changes", key)


def user_rating_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean and count of each reader's ratings, final state."""
    return _run(spark, data_dir, "user-rating-stream",
                lambda s: RS.rating_stats_stream(s, "user_id", "user_mean_rating", "user_ratings_count"), "user_id")


def book_rating_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean and count of each book's ratings, final state."""
    return _run(spark, data_dir, "book-rating-stream",
                lambda s: RS.rating_stats_stream(s, "book_id", "book_mean_rating", "book_ratings_count"), "book_id")


def implicit_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running read and reading-list counts of each reader, final state."""
    table = _run(spark, data_dir, "implicit-stream", RS.implicit_feedback_stream, "user_id")
    return RS.implicit_feedback_columns(table)


def user_recency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's last rating, recent three-row mean and active days, kept in event order
    while late rows arrive, final state."""
    table = _run(spark, data_dir, "recency-stream", RS.recency_stream, "user_id")
    return RS.recency_columns(table, RS.stream_global_mean(table))
