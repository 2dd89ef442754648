"""Written tables: the partitioned feature table, the predictions file and saved fitted tables.

Only Spark's own readers and writers are used, so the same code works on local disks, HDFS
and object stores. A rewrite never touches the table it replaces: it goes to a new folder, which
becomes current when it is complete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Part of every saved-table record: raise it when a change alters what saved tables contain,
# so tables written by an earlier version are rebuilt instead of reused.
TABLE_FORMAT = 4


class MissingTableError(FileNotFoundError):
    """Raised when nothing complete was ever written to a place."""


def versions(spark: SparkSession, place: str) -> list[dict]:
    """Everything published at ``place``, oldest first: number, folder and description."""
    try:
        entries = [json.loads(row["value"]) for row in spark.read.text(f"{place}/versions").collect()]
    except AnalysisException:
        return []
    return sorted(entries, key=lambda entry: (entry["number"], entry["folder"]))


def latest_version(spark: SparkSession, place: str) -> dict | None:
    """The current version, if there is one."""
    return (versions(spark, place) or [None])[-1]


def publish(spark: SparkSession, place: str, write: Callable[[str], None], about: dict | None = None) -> str:
    """Let ``write(folder)`` fill a new folder below ``place``, then make it the current version.

    The switch is one small line added to a list, after everything else is written. Until then,
    and for good if the write fails, readers get the version before. Returns the folder.
    Earlier versions stay on disk, as a running job may still read them.
    """
    name = uuid.uuid4().hex[:12]
    write(f"{place}/{name}")
    last = latest_version(spark, place)
    entry = {"number": last["number"] + 1 if last else 1, "folder": name, "about": about}
    spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode("append").text(f"{place}/versions")
    return f"{place}/{name}"


def current_folder(spark: SparkSession, place: str) -> str:
    """Folder of the current version; an error if there is none."""
    version = latest_version(spark, place)
    if version is None:
        raise MissingTableError(f"no complete table at {place}")
    return f"{place}/{version['folder']}"


def write_partitioned(df: DataFrame, place: str, partition_col: str = "source", about: dict | None = None) -> None:
    """Publish Snappy Parquet split by ``partition_col``; it replaces an earlier table once complete."""
    writer = df.write.partitionBy(partition_col).option("compression", "snappy")
    publish(df.sparkSession, place, writer.parquet, about)


def read_table_at(spark: SparkSession, place: str, columns: list[str] | None = None) -> DataFrame:
    """Read the table published at ``place``; a missing one is an error, never empty."""
    df = spark.read.parquet(current_folder(spark, place))
    return df.select(*columns) if columns else df


def write_csv_ordered(df: DataFrame, path: str, order_col: str, columns: list[str], single_file: bool = True) -> None:
    """Write a headed comma-separated file of ``columns`` in ascending ``order_col``.

    With ``single_file`` one task sorts and writes everything, spilling to disk as needed. For large
    output leave it off: ranges are then sorted in parallel, each its own part file, and part files
    follow the order of their names.
    """
    ordered = df.repartition(1).sortWithinPartitions(order_col) if single_file else df.orderBy(order_col)
    ordered.select(*columns).write.mode("overwrite").option("header", True).csv(path)


def input_versions(spark: SparkSession, paths: list[str]) -> dict:
    """A fingerprint of every file below ``paths`` (file contents unread): the number of files,
    their total size, and an order-independent sum of 64-bit hashes of each file's path, size
    and modification time. Any added, removed, resized or rewritten file changes it; the
    listing is reduced by Spark, so only three numbers reach the driver however many files
    there are."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .select("path", "length", "modificationTime")
    )
    digest = F.xxhash64(F.col("path"), F.col("length"), F.col("modificationTime")).cast("decimal(38,0)")
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.sum(digest).cast("string").alias("fingerprint"),
    ).first()
    return {"files": row["files"], "bytes": row["bytes"], "fingerprint": row["fingerprint"]}


def reuse_or_build(spark: SparkSession, place: str, manifest: dict, build: Callable[[], DataFrame]) -> DataFrame:
    """The table published at ``place`` with an equal ``manifest``, else a new one from ``build()``."""
    manifest = {"format": TABLE_FORMAT, **manifest}
    saved = latest_version(spark, place)
    if saved is None or saved["about"] != manifest:
        publish(spark, place, lambda folder: build().write.parquet(folder), manifest)
    return read_table_at(spark, place)
