"""Importance resampling: documents drawn so that their words resemble a target collection's.

Words fall into buckets. A bucket's gain says how much likelier it is in the target than in the
documents, and a document's weight is the mean gain of its words. That sum is bit-sliced: the
word counts of a document become one bit plane per binary digit, the signed gains too, and every
pair of planes adds a power of two for each bucket that both hold. All sums are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.rows import dense_positions
from shelfcast.session import checkpointed

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = "2024"
PIECE_BYTES = 1 << 20
# Letters A-Z fold to lower case; other ASCII characters than letters and digits part words.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The bucket of every word of a text, a piece of the text at a time."""
    data, start = (text or "").encode().translate(FOLD), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        yield np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
        start = end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket: one row per task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for part in word_buckets(text.as_py(), buckets):
                    total += np.bincount(part, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    size, target_size = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * size / ((s + 1.0) * target_size) for s, t in zip(documents.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def bit_planes(values: np.ndarray, digits: int) -> np.ndarray:
    """One row of 64-bit words per binary digit: bit `i` is that digit of `values[i]`."""
    bits = (values >> np.arange(digits)[:, None] & 1).astype(np.uint8)
    return np.packbits(np.pad(bits, ((0, 0), (0, -len(values) % 64))), axis=1).view(np.uint64)


class SlicedGains:
    """Signed gains as bit planes; the last plane holds the sign and counts as a negative power of two."""

    def __init__(self, gains: np.ndarray):
        digits = int(np.abs(gains).max(initial=1)).bit_length() + 1
        self.planes = bit_planes(gains, digits)
        self.powers = [1 << digit for digit in range(digits - 1)] + [-(1 << digits - 1)]

    def total(self, counts: np.ndarray) -> int:
        """The sum of `counts[i] * gains[i]`."""
        found = 0
        for digit, plane in enumerate(bit_planes(counts, int(counts.max()).bit_length())):
            shared = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64)
            found += sum(power * n for power, n in zip(self.powers, shared.tolist())) << digit
        return found


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row: doc_id, n_features (its words) and weight, their mean gain rounded down (0 without words)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = SlicedGains(gains)
        for batch in batches:
            sizes, weights = [], []
            for text in batch["text"]:
                counts = np.zeros(len(gains), np.int64)
                for part in word_buckets(text.as_py(), len(gains)):
                    counts += np.bincount(part, minlength=len(gains))
                sizes.append(int(counts.sum()))
                weights.append(sliced.total(counts) // max(sizes[-1], 1))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: str = SEED) -> Column:
    """Thousand times a Gumbel-distributed number that depends on the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample_towards(
    documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: str = SEED
) -> DataFrame:
    """Draw a share of the documents, likelier ones the more their words resemble the target's.

    Returns every row's doc_id, n_features, weight, score (weight plus noise) and rank. Of the
    rows with at least `min_words` words, `percent` in a hundred with the highest scores are
    drawn, which is a weighted draw without replacement; ties go to the smaller doc_id, and other
    rows have a null rank. Null texts have no words; a null doc_id comes after all others.
    Repeated rows count each time. An empty target draws too: then rare words count most.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = weigh_documents(documents, gains)
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    long_enough = F.col("n_features") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = F.struct(~long_enough, -F.col("score"), F.col("doc_id").isNull(), F.col("doc_id"))
    ranked = dense_positions(scored.withColumn("order", order), "order", "rank")
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
