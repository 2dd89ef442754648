"""Statistics kept current while interaction rows arrive (Structured Streaming).

Every stream reads interaction files from a folder, keeps its state in a checkpoint folder,
and writes each micro-batch's changed keys to a change log partitioned by batch id. A batch
re-run after a stop overwrites its own partition, so a restart resumes from the last
committed batch without counting a row twice; the current table is the newest change-log row
per key. Late and re-delivered rows are counted like any other row: nothing is dropped by a
watermark, because each statistic is exact over all rows seen.

Reader, book and implicit-feedback counts use Spark's own streaming aggregation (partially
aggregated before the shuffle, so hot keys are cheap). The recency statistics need each
reader's three latest rows in event order, which late rows can change; they are kept by
``applyInPandasWithState`` with a bounded state per reader (at most four rows), many readers at a time.
Before the shuffle to that state, every Arrow chunk of every input partition is reduced per
reader (sums, time range, last rated row and last three rows), so a very active reader sends
a few rows per chunk rather than all of its rows to the one task that owns its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.functions.expr import ratio_or_zero_divisor
from shelfcast.sources.schemas import schema_ddl
from shelfcast.sources.tables import apply_declared_types


def interaction_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Interaction rows arriving as Parquet files in ``source`` (a folder or file pattern)."""
    reader = spark.readStream.schema(_raw_schema()).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return apply_declared_types(reader.load(source), "interactions")


def _raw_schema() -> str:
    return schema_ddl("interactions").replace("has_read int", "has_read tinyint").replace("rating double", "rating float")


def _write_changes(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def run_to_end(stream: DataFrame, checkpoint: str, output: str, mode: str = "update") -> None:
    """Process every available row, in as many micro-batches as the source allows, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, output: str, key: str) -> DataFrame:
    """The newest change-log row of every key."""
    log = spark.read.parquet(output)
    others = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def rating_stats_stream(stream: DataFrame, key: str, mean_name: str, count_name: str) -> DataFrame:
    """Running mean and count of non-null ratings per key over rows with has_read = 1."""
    return stream.filter(F.col("has_read") == 1).groupBy(key).agg(
        F.avg("rating").alias(mean_name), F.count("rating").alias(count_name)
    )


def implicit_feedback_stream(stream: DataFrame) -> DataFrame:
    """Running total and read counts per reader over every row."""
    return stream.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_total_interactions"),
        F.count(F.when(F.col("has_read") == 1, 1)).alias("user_read_count"),
    )


def implicit_feedback_columns(table: DataFrame) -> DataFrame:
    return table.select(
        "user_id",
        "user_total_interactions",
        "user_read_count",
        (F.col("user_total_interactions") - F.col("user_read_count")).alias("user_toread_count"),
        ratio_or_zero_divisor(F.col("user_read_count"), F.col("user_total_interactions")).alias("user_read_ratio"),
    )


# Readers are dealt into groups that share one state and one call of the state function, because a call
# costs much more than a reader's few rows. A batch rewrites the whole state of each group that it touches.
READER_GROUPS = 4_096
RECENCY_STATE = "rows binary"
RECENCY_OUTPUT = "user_id long, rating_sum double, rating_n long, last_rating double, recent_raw double, days_active long"
DAY_MICROS = 86_400_000_000
RECENT_ROWS = 3
_NO_FIRST = np.iinfo(np.int64).max
_NO_LAST = np.iinfo(np.int64).min
# Event order is (time_key, row_id) ascending, where time_key is the time in microseconds and
# the largest long for a missing time: null times sort last, ties go by row position.
_NULL_TIME_KEY = _NO_FIRST
# What is kept of a reader's rows, in a chunk as in the state: candidate rows for the ordered
# statistics, and sums, counts and time range (in microseconds) carried on the last of them. Every
# column is a plain number (the largest and smallest long stand for "no timed row"), so rows
# cross Arrow as exact integers and need no timestamp conversion per reader.
PARTIAL_ROWS = (
    "user_id long, row_id long, time_key long, rating double, "
    "part_sum double, part_n long, part_first long, part_last long"
)
_PARTIAL = np.dtype([(name, {"long": "i8", "double": "f8"}[kind]) for name, kind in (c.split() for c in PARTIAL_ROWS.split(", "))])


def _time_keys(chunk: pd.DataFrame) -> np.ndarray:
    times = chunk["event_time"].to_numpy(dtype="datetime64[us]")
    return np.where(np.isnat(times), _NULL_TIME_KEY, times.astype(np.int64))


def _partial(columns: dict) -> np.ndarray:
    rows = np.empty(len(columns["user_id"]), _PARTIAL)
    for name in _PARTIAL.names:
        rows[name] = columns[name]
    return rows


def _reader_ranges(users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows of each reader start and end, in rows sorted by reader."""
    starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
    return starts, np.r_[starts[1:], users.size]


def _last_rated(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The place of each reader's last rated row, or -1."""
    return np.maximum.reduceat(np.where(np.isnan(rows["rating"]), -1, np.arange(rows.size)), starts)


def _reduced(rows: np.ndarray) -> np.ndarray:
    """Per reader: the rows that can still be among its last three or be its last rated row, in
    event order, with the rating sum, count and time range of all on the last one (others 0)."""
    rows = rows[np.lexsort((rows["row_id"], rows["time_key"], rows["user_id"]))]
    starts, ends = _reader_ranges(rows["user_id"])
    keep = np.arange(rows.size) >= np.repeat(ends, ends - starts) - RECENT_ROWS
    last_rated = _last_rated(rows, starts)
    keep[last_rated[last_rated >= 0]] = True
    for name, merge, none in (
        ("part_sum", np.add, 0), ("part_n", np.add, 0), ("part_first", np.minimum, _NO_FIRST), ("part_last", np.maximum, _NO_LAST)
    ):
        merged = merge.reduceat(rows[name], starts)
        rows[name] = none
        rows[name][ends - 1] = merged
    return rows[keep]


def _combine_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk reduced to a few rows per reader."""
    for chunk in chunks:
        if chunk.empty:
            continue
        time_key, rating = _time_keys(chunk), chunk["rating"].to_numpy(dtype=np.float64)
        rated, timed = ~np.isnan(rating), time_key != _NULL_TIME_KEY
        rows = _reduced(_partial({
            "user_id": chunk["user_id"], "row_id": chunk["row_id"], "time_key": time_key, "rating": rating,
            "part_sum": np.where(rated, rating, 0.0), "part_n": rated,
            "part_first": np.where(timed, time_key, _NO_FIRST), "part_last": np.where(timed, time_key, _NO_LAST),
        }))
        yield pd.DataFrame({name: rows[name] for name in _PARTIAL.names})


def _recency_of(rows: np.ndarray) -> pd.DataFrame:
    """The current statistics of every reader, from its reduced rows."""
    starts, ends = _reader_ranges(rows["user_id"])
    total, last_rated = rows[ends - 1], _last_rated(rows, starts)
    recent = (np.arange(rows.size) >= np.repeat(ends, ends - starts) - RECENT_ROWS) & ~np.isnan(rows["rating"])
    recent_n = np.add.reduceat(recent.astype(np.int64), starts)
    recent_sum = np.add.reduceat(np.where(recent, rows["rating"], 0.0), starts)
    timed = total["part_first"] != _NO_FIRST
    return pd.DataFrame({
        "user_id": total["user_id"],
        "rating_sum": total["part_sum"],
        "rating_n": total["part_n"],
        "last_rating": np.where(last_rated >= 0, rows["rating"][last_rated], np.nan),
        "recent_raw": np.where(recent_n > 0, recent_sum / np.maximum(recent_n, 1), np.nan),
        # Whole 24-hour periods from the first to the last timed row; 0 without timed rows.
        "days_active": np.where(timed, total["part_last"] - np.where(timed, total["part_first"], 0), 0) // DAY_MICROS,
    })


def _update_recency(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new rows into the state of a group of readers; returns the readers that have new rows."""
    rows = np.frombuffer(state.get[0], _PARTIAL) if state.exists else np.empty(0, _PARTIAL)
    changed = []
    for chunk in chunks:
        changed.append(chunk["user_id"].unique())
        rows = _reduced(np.concatenate([rows, _partial(chunk)]))
    state.update((rows.tobytes(),))
    yield _recency_of(rows[np.isin(rows["user_id"], np.concatenate(changed))])


def recency_stream(stream: DataFrame) -> DataFrame:
    """Per reader with has_read = 1 rows: rating sum and count, last non-null rating in event
    order, mean of the three latest rows' ratings, first and last time; late rows reorder."""
    history = stream.filter(F.col("has_read") == 1).select("user_id", "row_id", "event_time", "rating")
    combined = history.mapInPandas(_combine_chunks, PARTIAL_ROWS)
    grouped = combined.withColumn("readers", F.pmod(F.xxhash64("user_id"), F.lit(READER_GROUPS)))
    return grouped.groupBy("readers").applyInPandasWithState(
        _update_recency, RECENCY_OUTPUT, RECENCY_STATE, "update", GroupStateTimeout.NoTimeout
    )


def recency_columns(table: DataFrame, g: Column) -> DataFrame:
    """Final recency features with the defaults of the batch job (g where nothing is rated)."""
    days = F.col("days_active")
    recent = F.coalesce(F.col("recent_raw"), F.col("last_rating"))
    return table.select(
        "user_id",
        F.coalesce("last_rating", g).alias("user_last_rating"),
        F.coalesce(recent, g).alias("user_mean_recent_3"),
        days.alias("user_days_active"),
    )


def stream_global_mean(table: DataFrame) -> Column:
    """g from the per-reader sums of the recency state: total rating sum over total count."""
    return F.lit(table.agg(F.sum("rating_sum") / F.sum("rating_n")).first()[0]).cast("double")


__all__ = [
    "interaction_stream", "run_to_end", "current_table", "rating_stats_stream", "implicit_feedback_stream",
    "implicit_feedback_columns", "recency_stream", "recency_columns", "stream_global_mean",
]
