"""Removal of word windows that already stand in an earlier document.

Windows are compared level by level. Half-length windows come first, and of those only one in
each run that a full window holds: the one with the smallest hash, which copies of a passage
share. Where a half window stands in several documents, and only there, full windows are formed
around it and compared. Nothing is lost: a repeated full window holds a repeated half window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.packed import PackedTexts, ngram_hashes, packed, row_of
from shelfcast.llm.worker_state import held

WINDOW = 50
LAST = 2**63 - 1
PLACE_BITS = 26


def smallest_of_runs(hashes: np.ndarray, run: int) -> np.ndarray:
    """Position of the smallest value in each run of `run` neighbours; the first one of equals.

    Values compare by their upper bits, then by position, so equal runs choose alike. Positions
    have 26 bits, so longer inputs are cut into parts that share all runs across a cut.
    """
    part = 2**PLACE_BITS - run
    if len(hashes) > part + run:
        starts = range(0, len(hashes) - run + 1, part)
        return np.concatenate([start + smallest_of_runs(hashes[start : start + part + run - 1], run) for start in starts])
    keys = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < run:
        step = min(width, run - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return (keys & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)


def sparse_windows(part: PackedTexts, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, hash) of windows of `length` words, at least one inside every full window."""
    starts, ends, firsts = part.words()
    rows = row_of(firsts)
    if len(rows) < window:
        return np.zeros((3, 0), np.int64)
    hashes = ngram_hashes(part.hashes(starts, ends), length)
    chosen = smallest_of_runs(hashes, window - length + 1)
    chosen = np.unique(chosen[rows[: len(chosen)] == rows[window - 1 :]])
    return rows[chosen], chosen - firsts[rows[chosen]], hashes[chosen]


def windows_around(part: PackedTexts, places: list[list[int]], length: int, window: int) -> tuple[np.ndarray, ...]:
    """(row, place, hash) of all full windows that hold a half window at one of the row's places."""
    starts, ends, firsts = part.words()
    rows = row_of(firsts)
    if len(rows) < window:
        return np.zeros((3, 0), np.int64)
    hashes = ngram_hashes(part.hashes(starts, ends), window)
    marks = np.zeros(len(rows) + 1, dtype=np.int64)
    for row, own in enumerate(places):
        own = np.minimum(np.asarray(own, dtype=np.int64), firsts[row + 1] - firsts[row])
        np.add.at(marks, firsts[row] + np.maximum(own - (window - length), 0), 1)
        np.add.at(marks, np.minimum(firsts[row] + own + 1, firsts[row + 1]), -1)
    inside = rows[: len(hashes)] == rows[window - 1 :]
    chosen = np.flatnonzero((np.cumsum(marks)[: len(hashes)] > 0) & inside)
    return rows[chosen], chosen - firsts[rows[chosen]], hashes[chosen]


def in_several(windows: DataFrame) -> DataFrame:
    """The windows whose hash occurs under more than one id, with the smallest such id as `first`."""
    spread = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return windows.join(spread.where("first < last").drop("last"), "hash")


def remove_repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller id.

    Returns per row doc_id, n_words, n_removed and kept_text, the kept words joined by spaces.
    A row without an id counts as later than all others; rows that share an id, repeated ones
    included, don't remove each other's words. Null and empty texts have no words. A later copy
    of a whole text needs no comparison: all its windows stand in the first copy.
    """
    half = (window + 1) // 2
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"copy": F.unhex(F.md5("text")), "text_hash": F.xxhash64("text")})
    copies = texts.groupBy("copy").agg(F.min("id").alias("id"), F.first("text_hash").alias("text_hash"))

    def rows_of(batch: pa.RecordBatch, part: PackedTexts, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        rows, places, hashes = found
        owners = batch.drop_columns(["text"]).slice(part.first_row, len(part)).take(pa.array(rows, pa.int64()))
        owners = owners.append_column("place", pa.array(places.astype(np.int32)))
        return owners.append_column("hash", pa.array(hashes.astype(np.uint64).view(np.int64)))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("windows")
        for batch in batches:
            for part in packed(batch["text"]):
                yield rows_of(batch, part, sparse_windows(part, half, window))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("windows")
        for batch in batches:
            for part in packed(batch["text"]):
                places = batch["places"].slice(part.first_row, len(part)).to_pylist()
                yield rows_of(batch.drop_columns(["places", "doc_id", "copy"]), part, windows_around(part, places, half, window))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("windows")
        for batch in batches:
            counts, gone, kept = [], [], []
            for text, own, first, places in zip(*(batch[name] for name in ("text", "id", "first", "places"))):
                words = text.as_py().encode().split()
                covered = np.zeros(len(words), dtype=bool)
                if own.as_py() > first.as_py() and len(words) >= window:
                    covered[:] = True
                elif places.is_valid:
                    marks = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(marks, starts, 1)
                    np.add.at(marks, starts + window, -1)
                    covered = np.cumsum(marks[:-1]) > 0
                counts.append(len(words))
                gone.append(int(covered.sum()))
                kept.append(b" ".join(compress(words, ~covered) if gone[-1] else words))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"]
            )

    candidates = in_several(texts.select("id", "text").mapInArrow(halves, "id long, place int, hash long"))
    candidates = candidates.groupBy("id").agg(F.collect_set("place").alias("places"))
    first_copies = copies.join(candidates, "id").select("copy", F.col("id").alias("first"), "places")
    around = texts.join(first_copies, "copy").where("id <= first").select(*texts.columns, "places")
    repeated = in_several(around.mapInArrow(extended, "id long, text_hash long, place int, hash long")).where("id > first")
    repeated = repeated.groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"))
    verdicts = copies.join(repeated, ["id", "text_hash"], "left").select("copy", F.col("id").alias("first"), "places")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(verdicts, "copy").select(*texts.columns, "first", "places")
        .mapInArrow(removed, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
    )
