"""Streams give the batch result whatever the batching, and resume without double counting."""

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same_rows
from shelfcast.operators import history as H
from shelfcast.streaming import running_stats as RS

RAW = "row_id bigint, user_id bigint, book_id bigint, has_read tinyint, rating float, event_time timestamp_ntz"


def _rows():
    # Made-up interaction rows: reader 1 is very active, some rows arrive late (earlier times
    # than rows before them), one is a re-delivered copy, some ratings and times are null.
    t0 = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(1, 41):
        user = 1 if i % 3 else 2 + i % 4
        late = i % 7 == 0
        when = t0 + dt.timedelta(hours=(i - 30 if late else i) * 5)
        rating = None if i % 11 == 0 else float(i % 10)
        rows.append((i, user, 100 + i % 5, 0 if i % 9 == 0 else 1, rating, None if i % 13 == 0 else when))
    rows.append((41, rows[5][1], rows[5][2], rows[5][3], rows[5][4], rows[5][5]))
    return rows


def _land(spark, folder, rows, start, stop):
    spark.createDataFrame(rows[start:stop], RAW).coalesce(1).write.mode("append").parquet(folder)


def test_streams_resume_and_equal_batch(spark):
    rows = _rows()
    work = tempfile.mkdtemp(prefix="shelfcast-stream-test-")
    landing, ckpt, out = f"{work}/in", f"{work}/ckpt", f"{work}/out"
    rckpt, rout = f"{work}/rckpt", f"{work}/rout"
    for start in range(0, 24, 8):
        _land(spark, landing, rows, start, start + 8)
    # First run: three files, one per micro-batch; then a stop.
    RS.run_to_end(RS.rating_stats_stream(RS.interaction_stream(spark, landing, 1), "user_id", "m", "n"), ckpt, out)
    RS.run_to_end(RS.recency_stream(RS.interaction_stream(spark, landing, 1)), rckpt, rout)
    for start in range(24, len(rows), 9):
        _land(spark, landing, rows, start, start + 9)
    # Restart from the same checkpoints: only the new files are read.
    RS.run_to_end(RS.rating_stats_stream(RS.interaction_stream(spark, landing, 1), "user_id", "m", "n"), ckpt, out)
    RS.run_to_end(RS.recency_stream(RS.interaction_stream(spark, landing, 2)), rckpt, rout)

    batch = spark.createDataFrame(rows, RAW).selectExpr(
        "row_id", "user_id", "book_id", "CAST(has_read AS INT) AS has_read", "CAST(rating AS DOUBLE) AS rating", "event_time"
    )
    history = batch.filter("has_read = 1")
    expected = H.rating_stats(history, "user_id", "m", "n").toPandas()
    assert_same_rows(RS.current_table(spark, out, "user_id").select("user_id", "m", "n"), expected)

    g = H.global_mean(history)
    want = H.user_temporal_table(history, g).select("user_id", "user_last_rating", "user_mean_recent_3", "user_days_active")
    table = RS.current_table(spark, rout, "user_id")
    got = RS.recency_columns(table, RS.stream_global_mean(table))
    assert_same_rows(got, want.toPandas())


def test_readers_share_calls_of_the_state_function(spark, monkeypatch):
    # Made-up rows of 60 readers in two batches; with two groups, the state function returns many readers at once.
    monkeypatch.setattr(RS, "READER_GROUPS", 2)
    t0 = dt.datetime(2021, 1, 1)
    rows = [(i, i * 7 % 60, 1, 1, None if i % 5 == 0 else float(i % 11), t0 + dt.timedelta(hours=i * 37 % 500)) for i in range(300)]
    work = tempfile.mkdtemp(prefix="shelfcast-stream-test-")
    for start in (0, 150):
        _land(spark, f"{work}/in", rows, start, start + 150)
    stream = RS.recency_stream(RS.interaction_stream(spark, f"{work}/in", 1))
    query = stream.writeStream.outputMode("update").option("checkpointLocation", f"{work}/ckpt").foreachBatch(
        RS._write_changes(f"{work}/out")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert [progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress][-1] == 2
    history = spark.createDataFrame(rows, RAW).withColumn("rating", F.col("rating").cast("double"))
    want = H.user_temporal_table(history, H.global_mean(history))
    table = RS.current_table(spark, f"{work}/out", "user_id")
    names = ["user_id", "user_last_rating", "user_mean_recent_3", "user_days_active"]
    assert_same_rows(RS.recency_columns(table, RS.stream_global_mean(table)), want.select(names).toPandas())


def _event_order(frame):
    if "time_key" in frame:
        return frame.sort_values(["time_key", "row_id"], kind="stable")
    frame = frame.assign(_no_time=frame["event_time"].isna(), _t=frame["event_time"].fillna(pd.Timestamp(0)))
    return frame.sort_values(["_no_time", "_t", "row_id"], kind="stable")


def test_chunk_combine_keeps_every_ordered_statistic():
    # Made-up history rows: reader 0 holds about a third of them; some ratings and times are null.
    rng = np.random.default_rng(7)
    n = 3000
    users = np.where(rng.random(n) < 0.35, 0, rng.integers(1, 60, n))
    times = pd.to_datetime("2020-01-01") + pd.to_timedelta(rng.integers(0, 10**6, n), unit="s")
    raw = pd.DataFrame({
        "user_id": users.astype("int64"),
        "row_id": rng.permutation(n).astype("int64"),
        "event_time": pd.Series(times).where(rng.random(n) > 0.1),
        "rating": pd.Series(rng.integers(0, 11, n).astype(float)).where(rng.random(n) > 0.2),
    })
    chunks = [raw.iloc[i:i + 400] for i in range(0, n, 400)]
    combined = pd.concat(list(RS._combine_chunks(iter(chunks))), ignore_index=True)
    assert (combined["user_id"] == 0).sum() <= 4 * len(chunks) < (raw["user_id"] == 0).sum() / 10
    assert combined["part_sum"].sum() == raw["rating"].sum()
    assert combined["part_n"].sum() == raw["rating"].notna().sum()
    for user, rows in raw.groupby("user_id"):
        part = combined[combined["user_id"] == user]
        want, got = _event_order(rows), _event_order(part)
        assert list(got["row_id"].tail(3)) == list(want["row_id"].tail(3))
        rated_want, rated_got = want[want["rating"].notna()], got[got["rating"].notna()]
        assert list(rated_got["row_id"].tail(1)) == list(rated_want["row_id"].tail(1))
        timed = rows["event_time"].dropna().astype("datetime64[us]").astype("int64")
        assert part["part_first"].min() == timed.min() and part["part_last"].max() == timed.max()
