"""Row-level operators: tagging and stacking, first/last row per key, dimension joins, positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.spread import heavy_keys, join_lookup
from shelfcast.session import checkpointed

SOURCE_TRAIN = "train"
SOURCE_TEST = "test"


def labelled_rows(interactions: DataFrame) -> DataFrame:
    """The labelled history: rows marked as read and rated (``has_read = 1``), repeats kept."""
    return interactions.filter(F.col("has_read") == 1)


def tagged_union(interactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stack interactions (source 'train') and pairs to score (source 'test') by column name.

    Duplicates stay; columns one side lacks (has_read, rating, event_time on test rows) are null.
    """
    train = interactions.withColumn("source", F.lit(SOURCE_TRAIN))
    test = pairs.withColumn("source", F.lit(SOURCE_TEST))
    stacked = train.unionByName(test, allowMissingColumns=True)
    ordered = ["source"] + [c for c in stacked.columns if c != "source"]
    return stacked.select(*ordered)


def _pick_row(df: DataFrame, keys: list[str], order_col: str, first: bool) -> DataFrame:
    # An aggregate rather than a window: partial aggregation keeps one candidate per key and
    # map task before the shuffle, however many duplicates a key has.
    others = [c for c in df.columns if c not in keys]
    picker = F.min_by if first else F.max_by
    picked = df.groupBy(*keys).agg(picker(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def keep_first(df: DataFrame, keys: str | list[str], order_col: str = "row_id") -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (file order), values as they are."""
    return _pick_row(df, [keys] if isinstance(keys, str) else list(keys), order_col, first=True)


def keep_last(df: DataFrame, keys: str | list[str], order_col: str = "row_id") -> DataFrame:
    """One row per key: the row with the largest ``order_col``."""
    return _pick_row(df, [keys] if isinstance(keys, str) else list(keys), order_col, first=False)


BOOK_ATTRIBUTES = ["author_id", "publication_year", "language", "publisher", "avg_rating"]
READER_ATTRIBUTES = ["gender", "age"]


def first_book_rows(books: DataFrame) -> DataFrame:
    """The valid catalogue row of each book: the first one in file order."""
    return keep_first(books, "book_id")


def enrich_dimensions(rows: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Left-join reader profiles and the first catalogue row of each book onto ``rows``.

    Readers are not deduplicated, so a reader listed twice doubles its rows; rows without a
    match keep null attributes. Nothing is cleaned or filled. Rows of very active readers and
    widely read books are dealt over several tasks.
    """
    reader_cols = readers.select("user_id", *READER_ATTRIBUTES)
    book_cols = first_book_rows(books).select("book_id", *BOOK_ATTRIBUTES)
    heavy = heavy_keys(rows, "user_id", "book_id")
    return join_lookup(join_lookup(rows, reader_cols, "user_id", heavy), book_cols, "book_id", heavy).select(
        *rows.columns, *READER_ATTRIBUTES, *BOOK_ATTRIBUTES
    )


def dense_positions(df: DataFrame, order_col: str = "row_id", name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3 ... without gaps in ascending ``order_col`` (assumed unique).

    Rows are range-partitioned on ``order_col``; each partition's row count gives its offset,
    and rows are ranked inside their own partition only. No step moves all rows to one task.
    The partitioned rows are written once with their partition's number, because partitioning
    them again for the counts could draw the range borders elsewhere.
    """
    parts = checkpointed(df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over partition numbers gives each offset.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    ranked = parts.withColumn("_local", local)
    return ranked.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name)
    )


def file_order() -> Column:
    """Sort key of rows just read from files: file, block in it, position in the block. Spark deals
    blocks into read tasks by size, so the order in which it reads rows isn't theirs."""
    path = F.col("_metadata.file_path")
    return F.struct(
        F.regexp_extract(path, r"part-(\d+)", 1).try_cast("bigint").alias("part"), path.alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("position"),
    )
