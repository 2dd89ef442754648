"""Written tables: missing tables fail loudly, rewrites replace, saved tables are reused only
when their inputs and settings match."""

import tempfile

import pytest

from shelfcast.sources import storage


def test_missing_table_is_an_error(spark):
    with pytest.raises(storage.MissingTableError):
        storage.read_table_at(spark, tempfile.mkdtemp(prefix="shelfcast-empty-") + "/nothing")


def test_rewrite_replaces_and_partitions_by_source(spark):
    path = tempfile.mkdtemp(prefix="shelfcast-store-") + "/t"
    df = spark.createDataFrame([("train", 1), ("test", 2)], "source string, v int")
    storage.write_partitioned(df, path)
    storage.write_partitioned(df, path)
    back = storage.read_table_at(spark, path)
    assert sorted((r["source"], r["v"]) for r in back.collect()) == [("test", 2), ("train", 1)]
    assert back.filter("source = 'train'").count() == 1


def test_reuse_only_with_equal_manifest(spark):
    place = tempfile.mkdtemp(prefix="shelfcast-reuse-") + "/vocab"
    calls = []

    def build(value):
        def run():
            calls.append(value)
            return spark.createDataFrame([(value,)], "v int")
        return run

    assert storage.reuse_or_build(spark, place, {"k": 1}, build(1)).first()["v"] == 1
    assert storage.reuse_or_build(spark, place, {"k": 1}, build(2)).first()["v"] == 1
    assert storage.reuse_or_build(spark, place, {"k": 2}, build(3)).first()["v"] == 3
    assert calls == [1, 3]


def test_a_failed_rewrite_leaves_the_table_readable(spark):
    place = tempfile.mkdtemp(prefix="shelfcast-safe-") + "/t"
    storage.write_partitioned(spark.createDataFrame([("a", 1)], "source string, v int"), place)
    broken = spark.createDataFrame([("a", 1), ("b", 0)], "source string, v int").selectExpr("source", "1 / v as v")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            storage.write_partitioned(broken, place)
        with pytest.raises(RuntimeError):
            storage.publish(spark, place, lambda folder: stopped_midway(spark, folder))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [tuple(row) for row in storage.read_table_at(spark, place).collect()] == [(1, "a")]
    storage.write_partitioned(spark.createDataFrame([("c", 2)], "source string, v int"), place)
    assert [tuple(row) for row in storage.read_table_at(spark, place).collect()] == [(2, "c")]


def stopped_midway(spark, folder):
    spark.range(3).write.parquet(folder)
    raise RuntimeError("stopped before the second table")


def test_input_fingerprint_changes_with_any_file_and_only_then(spark):
    import os
    import time

    folder = tempfile.mkdtemp(prefix="shelfcast-fingerprint-")
    spark.range(10).coalesce(1).write.mode("append").parquet(f"{folder}/t")
    first = storage.input_versions(spark, [f"{folder}/t"])
    assert first == storage.input_versions(spark, [f"{folder}/t"])
    assert first["files"] >= 1 and first["bytes"] > 0
    spark.range(5).coalesce(1).write.mode("append").parquet(f"{folder}/t")
    added = storage.input_versions(spark, [f"{folder}/t"])
    assert added["files"] == first["files"] + 1 and added != first
    part = next(f for f in sorted(os.listdir(f"{folder}/t")) if f.endswith(".parquet"))
    later = time.time() + 5
    os.utime(f"{folder}/t/{part}", (later, later))
    assert storage.input_versions(spark, [f"{folder}/t"]) != added
