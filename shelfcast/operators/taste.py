"""Taste vectors of readers and books, learned from ratings alone.

A rating is the mean rating plus what is usual for the reader, what is usual for the book, and how
well the two fit. MLlib's alternating least squares learns the fit. All three parts are kept in one
vector per reader and per book, so that their inner product is the expected distance from the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.rows import dense_positions
from shelfcast.operators.spread import heavy_keys, join_lookup
from shelfcast.session import checkpointed

# Ratings that a bias is shrunk by: keys with few ratings stay near the mean.
BIAS_SHRINKAGE = 5.0
BOOKS_PER_BLOCK, READERS_PER_PART, READERS_AT_ONCE = 10_000, 10_000, 500
# Steps of readers' vector lengths in which a block's highest products are known.
RADII = 16
# Far above what rounding changes in a product of two vectors, far below any difference that counts.
ROUNDING = 1e-6


@dataclass
class TasteVectors:
    """(user_id, vector) and (book_id, vector), of one length, and the mean rating they add to."""

    mean: float
    readers: DataFrame
    books: DataFrame


def bias(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Mean of a value per key, shrunk towards 0."""
    return rows.groupBy(key).agg((F.sum(value) / (F.count(F.lit(1)) + BIAS_SHRINKAGE)).alias(name))


def learn_taste(history: DataFrame, rank: int = 8, regularization: float = 0.3, rounds: int = 8, seed: int = 42) -> TasteVectors:
    """Learn vectors from non-null ratings; a repeated row counts each time.

    Every reader and every book with a rating gets a vector. Ids may be any 64-bit numbers: they
    are numbered first, as the learner takes small ones only.
    """
    rated = history.where("rating is not null").select("row_id", "user_id", "book_id", "rating")
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        raise ValueError("no rating to learn from")
    heavy = heavy_keys(rated, "user_id", "book_id")
    books = dense_positions(bias(rated, "book_id", F.col("rating") - mean, "book_bias"), "book_id", "book_number")
    rows = join_lookup(rated, books, "book_id", heavy)
    rest = F.col("rating") - mean - F.col("book_bias")
    readers = dense_positions(bias(rows, "user_id", rest, "reader_bias"), "user_id", "reader_number")
    rows = checkpointed(join_lookup(rows, readers, "user_id", heavy).select(
        F.col("reader_number").cast("int").alias("user"), F.col("book_number").cast("int").alias("item"),
        (rest - F.col("reader_bias")).cast("float").alias("rating"),
    ))
    model = ALS(rank=rank, regParam=regularization, maxIter=rounds, seed=seed, checkpointInterval=4).fit(rows)

    def vectors(keys: DataFrame, key: str, number: str, factors: DataFrame, ends: Column) -> DataFrame:
        learned = factors.select(F.col("id").cast("long").alias(number), F.col("features").cast("array<double>").alias("factors"))
        none = F.array_repeat(F.lit(0.0), rank)
        return keys.join(learned, number, "left").select(key, F.concat(ends, F.coalesce("factors", none)).alias("vector"))

    one = F.lit(1.0)
    return TasteVectors(
        mean,
        checkpointed(vectors(readers, "user_id", "reader_number", model.userFactors, F.array("reader_bias", one))),
        checkpointed(vectors(books, "book_id", "book_number", model.itemFactors, F.array(one, "book_bias"))),
    )


def expected_ratings(pairs: DataFrame, taste: TasteVectors) -> DataFrame:
    """Add `known` and `expected` to pairs with row_id. Without a reader's or a book's vector, what
    is usual for the other, or else the mean rating, is expected."""
    heavy = heavy_keys(pairs, "user_id", "book_id")
    joined = join_lookup(pairs, taste.readers.withColumnRenamed("vector", "_reader"), "user_id", heavy)
    joined = join_lookup(joined, taste.books.withColumnRenamed("vector", "_book"), "book_id", heavy)
    product = F.aggregate(F.zip_with("_reader", "_book", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    fit = F.coalesce(product, F.col("_reader")[0], F.col("_book")[1], F.lit(0.0))
    known = F.col("_reader").isNotNull() & F.col("_book").isNotNull()
    return joined.select(*pairs.columns, known.alias("known"), (fit + taste.mean).alias("expected"))


def best_in_blocks(asked: DataFrame, blocks: DataFrame, met: DataFrame, count: int, mean: float) -> DataFrame:
    """The `count` best unmet books of one block for every row of `asked` (user_id, reader, least, block).

    Books that score below `least` are left out. One task multiplies a block's books with up to about
    READERS_PER_PART readers, so nothing is held whole.
    """
    parts = F.broadcast(asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / READERS_PER_PART).cast("int").alias("parts")))
    left = asked.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("user_id"), "parts").cast("int"))
    # New names for the right side's columns: both sides may come from the same table of blocks.
    right = blocks.join(parts, "block").select(
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("book_part"), F.col("block").alias("book_block"),
        F.col("book_id").alias("book_id"), F.col("book").alias("book"),
    )

    def best(readers: pd.DataFrame, books: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(readers) and len(books):
            books = books.sort_values("book_id")
            ids, matrix = books["book_id"].to_numpy(), np.stack(books["book"].to_numpy()).T
            chunks = (readers.iloc[begin : begin + READERS_AT_ONCE] for begin in range(0, len(readers), READERS_AT_ONCE))
            found = [np.concatenate(column) for column in zip(*(chunk_best(chunk, ids, matrix) for chunk in chunks))]
        return pd.DataFrame({"user_id": found[0], "book_id": found[1], "score": found[2] + mean})

    def chunk_best(readers: pd.DataFrame, ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.stack(readers["reader"].to_numpy()) @ matrix
        for row, seen in enumerate(readers["met"]):
            if seen is not None:
                scores[row, np.searchsorted(ids, seen)] = -np.inf
        enough = readers["least"].to_numpy() - mean
        many = np.flatnonzero((scores >= enough[:, None]).sum(axis=1) > count)
        if len(many):
            enough[many] = np.partition(scores[many], -count, axis=1)[:, -count]
        row, place = np.nonzero((scores >= enough[:, None]) & (scores > -np.inf))
        order = np.lexsort((place, -scores[row, place], row))
        row, place = row[order], place[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < count
        row, place = row[kept], place[kept]
        return readers["user_id"].to_numpy()[row], ids[place], scores[row, place]

    own = met.join(blocks.select("book_id", "block"), "book_id").groupBy("user_id", "block").agg(F.collect_list("book_id").alias("met"))
    left = left.join(own, ["user_id", "block"], "left").select(*(F.col(c).alias(c) for c in ("part", "block", "user_id", "reader", "least", "met")))
    return left.groupBy("part", "block").cogroup(right.groupBy("book_part", "book_block")).applyInPandas(
        best, "user_id long, book_id long, score double"
    )


def best_unmet(taste: TasteVectors, met: DataFrame, count: int = 10) -> DataFrame:
    """The `count` books that each reader hasn't met and is expected to rate highest.

    Returns user_id, position, book_id and score; ties go to the smaller book_id. Books are cut into
    blocks, the ones that are rated highest first. Every reader is matched with the first block, and
    then only with those blocks that could hold a book above the last one found: a product
    is at most what is usual for reader and book plus the product of the lengths of the other parts.
    """
    def length(vector: str) -> Column:
        return F.sqrt(F.aggregate(F.slice(vector, 3, 1_000), F.lit(0.0), lambda total, x: total + x * x))

    readers = taste.readers.select("user_id", F.col("vector").alias("reader"), length("vector").alias("length"))
    shares = [n / RADII for n in range(1, RADII)]
    *radii, longest = readers.agg(F.percentile_approx("length", shares, 1_000), F.max("length")).first()
    radii = sorted({*(radii[0] or []), longest or 0.0})
    books = taste.books.withColumn("length", length("vector")).withColumn("usual", F.col("vector")[1])
    strength = F.struct(-(F.col("usual") + F.col("length") * radii[len(radii) // 2]), "book_id")
    blocks = checkpointed(dense_positions(books.withColumn("order", strength), "order", "place").select(
        "book_id", F.col("vector").alias("book"), "usual", "length", F.floor((F.col("place") - 1) / BOOKS_PER_BLOCK).cast("int").alias("block")
    ))
    met = met.select("user_id", "book_id").distinct()
    vectors = blocks.select("book_id", "book", "block")
    asked = readers.select("user_id", "reader", F.lit(float("-inf")).alias("least"), F.lit(0).alias("block"))
    first = checkpointed(best_in_blocks(asked, vectors, met, count, taste.mean))

    # The highest product with any book of a block, for readers up to each length.
    caps = blocks.where("block > 0").groupBy("block").agg(
        F.min(F.col("book")[0] - 1).alias("low"), F.max(F.col("book")[0] - 1).alias("high"), F.min("usual").alias("least_usual"),
        F.max("usual").alias("most_usual"), F.array(*(F.max(F.col("usual") + F.col("length") * radius) for radius in radii)).alias("caps"),
    )
    own, one = F.col("reader")[0], F.col("reader")[1] - 1
    cap = F.coalesce(*(F.when(F.col("length") <= radius, F.col("caps")[place]) for place, radius in enumerate(radii)))
    most = own + cap + F.greatest(own * F.col("low"), own * F.col("high")) + F.greatest(one * F.col("least_usual"), one * F.col("most_usual"))
    least = first.groupBy("user_id").agg(F.when(F.count(F.lit(1)) >= count, F.min("score")).alias("least"))
    open_readers = readers.join(least, "user_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    further = open_readers.join(F.broadcast(caps), most + taste.mean + ROUNDING >= F.col("least")).select("user_id", "reader", "least", "block")
    listed = first.unionByName(best_in_blocks(checkpointed(further), vectors, met, count, taste.mean))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "book_id")
    ranked = listed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= count)
    return ranked.select("user_id", "position", "book_id", "score")
