"""Quality rules: text statistics, fixed limits on them, and an isolation forest for the rest.

The forest is grown on the statistics of documents labelled good, so that a document which few
random splits set apart from them is anomalous; the limit on that score comes from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.packed import WHITE, PackedTexts, mix, ngram_hashes, packed, row_of
from shelfcast.llm.worker_state import held

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPES = ["n_upper", "n_marks", "n_digits"]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LABELLED_ROWS = 20_000
TREES = 100
TREE_ROWS = 256
GOOD_REJECTED = 0.01


def byte_set(characters: str) -> np.ndarray:
    members = np.zeros(256, dtype=bool)
    members[list(characters.encode())] = True
    return members


SYMBOLS = byte_set("#*$%&|<>")
UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_set("0123456789")
MARKS = byte_set("!\"'(),-./:;?@[]_{}~")
WORD_CHARACTERS = ~WHITE & (np.arange(256) & 0xC0 != 0x80)  # first bytes of characters other than white space


def earlier_equal(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal hash of the same row stands before an item, and whether one stands anywhere else."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order[1:][same]] = True
    other[order[1:][same]] = other[order[:-1][same]] = True
    return before, other


def text_counts(part: PackedTexts) -> np.ndarray:
    """The columns of COUNTS and SHAPES for each text."""

    def per_row(marked: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[cuts])

    starts, ends, firsts = part.words()
    word_rows = row_of(firsts)

    breaks = np.flatnonzero(part.data == 0x0A)
    line_starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(part.data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(part.data)), len(part.data))
    line_ends = line_ends - (part.data[line_ends - 1] == 0x0A)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_rows = np.searchsorted(part.offsets, line_starts, side="right") - 1
    repeated_line, _ = earlier_equal(line_rows, part.hashes(line_starts, line_ends))

    triples = ngram_hashes(part.hashes(starts, ends), 3)
    inside = np.flatnonzero(word_rows[: len(triples)] == word_rows[2:]) if len(triples) else np.zeros(0, np.int64)
    _, twice = earlier_equal(word_rows[inside], triples[inside])
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[inside[twice] + k] = True

    counts = [
        np.diff(firsts),
        per_row(WORD_CHARACTERS[part.data], part.offsets),
        per_row(SYMBOLS[part.data], part.offsets),
        np.bincount(line_rows[repeated_line], minlength=len(part)),
        per_row(covered, firsts),
        *(per_row(members[part.data], part.offsets) for members in (UPPER, MARKS, DIGITS)),
    ]
    return np.stack(counts, axis=1).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and means from the counts, so that they don't grow with a text's length."""
    words, characters = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    shares = [counts[:, 1] / words, counts[:, 4] / words, counts[:, 3] / words]
    return np.stack([np.log1p(counts[:, 0]), *shares, *(counts[:, k] / characters for k in (2, 5, 6, 7))], axis=1)


def expected_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary search tree over so many rows ends."""
    rows = np.maximum(rows, 2)
    return np.where(rows > 2, 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows, 1.0)


@dataclass
class Forest:
    """Trees as arrays: `column` is -1 at leaves, where `depth` is the path length."""

    column: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    limit: float = 1.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row: towards 1 the fewer splits isolate it, about 0.5 for ordinary rows."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, cut, depth in zip(self.column, self.cut, self.depth):
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := column[node] >= 0).any():
                right = rows[every, column[node]] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.column) / expected_path(TREE_ROWS))


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Trees over random samples, each node split at a random value of a random column."""
    random = np.random.default_rng(seed)
    height = int(np.ceil(np.log2(tree_rows)))
    column = np.full((trees, 2 ** (height + 1) - 1), -1)
    cut, depth = np.zeros(column.shape), np.zeros(column.shape)
    for tree in range(trees):
        waiting = [(0, 0, rows[random.choice(len(rows), min(tree_rows, len(rows)), replace=False)])]
        while waiting:
            node, level, own = waiting.pop()
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == height or not len(varied):
                depth[tree, node] = level + (expected_path(len(own)) if len(own) > 1 else 0)
                continue
            k = column[tree, node] = random.choice(varied)
            at = cut[tree, node] = random.uniform(np.nextafter(low[k], high[k]), high[k])
            waiting += [(2 * node + 1, level + 1, own[own[:, k] < at]), (2 * node + 2, level + 1, own[own[:, k] >= at])]
    return Forest(column, cut, depth)


def fit_forest(rows: np.ndarray, good: np.ndarray, good_rejected: float = GOOD_REJECTED) -> Forest | None:
    """A forest of the good half's rows; its limit is set on the other labelled rows.

    The limit separates good from bad rows best (by the mean of both shares told right) among
    limits that reject at most `good_rejected` of the good ones. Without good rows on both
    sides there is no forest, and only the fixed rules decide.
    """
    held = np.arange(len(rows)) % 2 == 1
    if not (good & held).any() or not (good & ~held).any():
        return None
    forest = grow_forest(features(rows[good & ~held]))
    scores, right = forest.scores(features(rows[held])), good[held]
    least = np.quantile(scores[right], 1 - good_rejected, method="higher")
    limits = np.unique(np.append(scores[scores >= least], least))
    told = [(scores[~right] > limit).mean() - (scores[right] > limit).mean() if (~right).any() else 0 for limit in limits]
    forest.limit = float(limits[int(np.argmax(told))]) if (~right).any() else float(scores.max())
    return forest


def measure_documents(documents: DataFrame, forest: Forest | None = None) -> DataFrame:
    """doc_id, the counts of every whole text, and its anomaly score (null without a forest)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("quality")
        for batch in batches:
            for part in packed(batch["text"]):
                counts = text_counts(part)
                ids = batch["doc_id"].slice(part.first_row, len(part))
                scores = pa.nulls(len(part), pa.float64()) if forest is None else pa.array(forest.scores(features(counts)))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(column) for column in counts.T), scores], ["doc_id", *COUNTS, *SHAPES, "anomaly"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in COUNTS + SHAPES)
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, {columns}, anomaly double")


def learn_forest(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Forest | None:
    """Fit on at most `labelled_rows` labelled documents, chosen by a hash of their id.

    The sample is small by that bound, so its labels are broadcast and its counts collected.
    Null labels are left out; an id labelled both ways counts as bad.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    counts = measure_documents(texts).join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS)
    table = counts.select(*COUNTS, *SHAPES, "quality").toPandas().to_numpy(dtype=np.int64).reshape(-1, 9)
    return fit_forest(table[:, :-1], table[:, -1] == 1)


def judge_documents(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Per document its counts, `base_failed` by the fixed rules, its anomaly score and `kept`.

    Null and empty texts have no words and fail the fixed rules. Repeated rows get equal verdicts.
    """
    forest = learn_forest(documents, labels, labelled_rows)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    normal = F.lit(True) if forest is None else F.col("anomaly") <= forest.limit
    return measure_documents(documents, forest).withColumn("base_failed", failed).withColumn("kept", ~failed & normal)
