"""Near-duplicate join: documents whose word shingles overlap enough, by partition signatures.

Two sets that are similar enough differ in few elements. Split the possible elements into more
partitions than half of those differences: in one partition the sets differ at most once, and if
it has three parts, two of them hold the same elements in both sets. The hash of every choice of
two parts is a signature, so similar sets share one. Sets that share none are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.graph import connected_components
from shelfcast.llm.packed import PackedTexts, mix, ngram_hashes, packed, row_of
from shelfcast.llm.worker_state import held
from shelfcast.session import checkpointed

SHINGLE_WORDS = 3
MIN_PERCENT = 90
PARTS = 3
BLOCK_SHINGLES = 2_000_000
SKETCH_WORDS = 8
LAST = 2**63 - 1


def size_bands(largest: int, percent: int) -> np.ndarray:
    """First sizes of the size bands. Similar sets lie in the same band or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(int(firsts[-1] * (100 / percent) ** 3) + 1)
    return np.array(firsts)


def most_differences(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Most elements in just one of two similar sets whose sizes add up to `total`."""
    return (100 - percent) * total // (100 + percent)


def shingle_sets(part: PackedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sorted, distinct shingle hashes, one row after the other, and where rows begin.

    A text with fewer words than a shingle has one shingle, its whole sequence of words.
    """
    starts, ends, firsts = part.words()
    words, rows = part.hashes(starts, ends, fold_case=True), row_of(firsts)
    grams = ngram_hashes(words, size)
    inside = rows[: len(grams)] == rows[len(rows) - len(grams) :]
    grams, gram_rows = grams[inside], rows[: len(inside)][inside]
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([ngram_hashes(words[firsts[row] : firsts[row + 1]], int(counts[row]))[0] for row in short], np.uint64)
    cuts = np.searchsorted(gram_rows, np.arange(len(part) + 1))
    sets = [np.unique(grams[a:b]) for a, b in zip(cuts, cuts[1:])]
    for row, value in zip(short, whole):
        sets[row] = np.array([value], np.uint64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(own) for own in sets])])


def sums_by_bin(values: np.ndarray, bins: np.ndarray, count: int) -> np.ndarray:
    """Sum of 64-bit values in each bin modulo 2**64; halves are summed exactly as floats."""
    low = np.bincount(bins, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), count)
    high = np.bincount(bins, (values >> np.uint64(32)).astype(np.float64), count)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def signatures(values: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of all sets, for each set's own size band and the next one if it reaches it."""
    sizes = np.diff(firsts)
    bands = size_bands(int(sizes.max(initial=1)) * 100 // percent + 1, percent)
    own = np.searchsorted(bands, sizes, side="right") - 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for step in (0, 1):
        band = np.maximum(own + step, 0)
        differences = most_differences(2 * (bands[np.minimum(band + 1, len(bands) - 1)] - 1), percent)
        used = (sizes > 0) & (differences > 0) & ((step == 0) | (sizes * 100 // percent >= bands[np.minimum(band, len(bands) - 1)]))
        partitions = np.where(used, differences // 2 + 1, 0)
        bases = np.concatenate([[0], np.cumsum(partitions * PARTS)])
        members = np.repeat(used, sizes)
        rows = np.repeat(np.arange(len(sizes)), sizes)[members]
        bins = bases[rows] + (values[members] % (partitions[rows] * PARTS).astype(np.uint64)).astype(np.int64)
        sums = sums_by_bin(mix(values[members]), bins, int(bases[-1])).reshape(-1, PARTS)
        owner = np.repeat(np.arange(len(sizes)), partitions)
        place = np.arange(len(owner)) - np.repeat(bases[:-1] // PARTS, partitions)
        for left_out in range(PARTS):
            tag = mix((band[owner] * PARTS + left_out).astype(np.uint64) << np.uint64(32) | place.astype(np.uint64))
            kept = [sums[:, k] for k in range(PARTS) if k != left_out]
            found.append((owner, mix(mix(kept[0] + tag) + kept[1])))
    rows, hashes = (np.concatenate(columns) for columns in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], hashes[order]


class Links:
    """Links found so far between the sets of one group; keeps one path between any two."""

    def __init__(self, count: int):
        self.parents = np.arange(count)

    def root(self, item: int) -> int:
        while self.parents[item] != item:
            self.parents[item] = item = self.parents[self.parents[item]]
        return item

    def roots(self) -> np.ndarray:
        while (above := self.parents[self.parents]).tolist() != self.parents.tolist():
            self.parents = above
        return self.parents


def sketch(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls on each of 512 bits: sets differ in no fewer elements than bits."""
    odd = np.bincount((values >> np.uint64(20)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def linking_edges(nodes: list[int], sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect exactly the similar sets of a group, as a forest.

    Each set is held against those after it that aren't connected with it yet; sizes and sketches
    rule most of them out before the elements are compared. With sets of two blocks, only pairs
    across the blocks are compared.
    """
    sizes, sketches = np.array([len(own) for own in sets]), np.stack([sketch(own) for own in sets])
    crossing, links, edges = len(np.unique(blocks)) > 1, Links(len(sets)), []
    for one in range(len(sets) - 1):
        rest = slice(one + 1, None)
        bits = np.bitwise_count(sketches[rest] ^ sketches[one]).sum(axis=1, dtype=np.int64)
        near = bits <= most_differences(sizes[rest] + sizes[one], percent)
        if crossing:
            near &= blocks[rest] != blocks[one]
        near = np.flatnonzero(near) + one + 1
        if len(near) > 1:
            near = near[links.roots()[near] != links.root(one)]
        for other in near:
            if links.root(one) == links.root(other):
                continue
            common = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            if 100 * common >= percent * (sizes[one] + sizes[other] - common):
                links.parents[links.root(other)] = links.root(one)
                edges.append((nodes[one], nodes[other]))
    return edges


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Per row doc_id, n_shingles and component_id, the smallest id among all that links reach.

    Two documents link when their distinct shingles have at least `percent` of their union in
    common. Equal sets form a class before any comparison, so copies cost one narrow row each.
    Null and empty texts have no shingles and link with nothing: their component is their own id.
    Rows without an id take part; a component's id is null only when none of its rows has one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumns({"text_hash": F.xxhash64("text"), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("shingles")
        for batch in batches:
            for part in packed(batch["text"]):
                values, firsts = shingle_sets(part, shingle_words)
                sizes, rows = np.diff(firsts), row_of(firsts)
                keys = mix(sums_by_bin(mix(values), rows, len(part)) + sizes.astype(np.uint64)).view(np.int64)
                owners, hashes = signatures(values, firsts, percent)
                cuts = pa.array(np.searchsorted(owners, np.arange(len(part) + 1)).astype(np.int32))
                own = batch.slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["id"], own["text_hash"], pa.array(sizes.astype(np.int64)), pa.array(keys, mask=sizes == 0),
                     pa.ListArray.from_arrays(cuts, pa.array(hashes.view(np.int64)))],
                    ["doc_id", "id", "text_hash", "n_shingles", "node", "signatures"],
                )

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("shingles")
        for batch in batches:
            for part in packed(batch["text"]):
                values, firsts = shingle_sets(part, shingle_words)
                own = batch.slice(part.first_row, len(part)).drop_columns(["text"])
                yield own.append_column("shingles", pa.array([values[a:b].tobytes() for a, b in zip(firsts, firsts[1:])], pa.binary()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges_of(rows: list[tuple]) -> pa.RecordBatch:
            nodes, blocks, shingles = zip(*rows)
            sets = [np.frombuffer(own, np.uint64) for own in shingles]
            edges = linking_edges(list(nodes), sets, np.array(blocks), percent)
            return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in (zip(*edges) if edges else ([], []))], ["a", "b"])

        group, rows = None, []
        for batch in batches:
            for key, *row in zip(batch["pair"].to_pylist(), *(batch[name].to_pylist() for name in ("node", "block", "shingles"))):
                if key != group:
                    if len(rows) > 1:
                        yield edges_of(rows)
                    group, rows = key, []
                rows.append(tuple(row))
        if len(rows) > 1:
            yield edges_of(rows)

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, id long, text_hash long, n_shingles long, node long, signatures array<long>"
    described = checkpointed(texts.mapInArrow(describe, columns))

    marks = described.select("node", F.explode("signatures").alias("signature"))
    shared = marks.groupBy("signature").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    candidates = connected_components(marks.join(shared, "signature").where("node <> a").select("a", F.col("node").alias("b")))

    # A group's sets are dealt to blocks of bounded size, and each pair of blocks is one piece of work.
    classes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("id", "text_hash", "n_shingles")).alias("one"),
    )
    placed = candidates.join(classes, "node").select("node", "component", "one.*")
    sizes = placed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    placed = placed.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    wanted = texts.select("id", "text_hash", "text").join(placed.drop("n_shingles"), ["id", "text_hash"])
    sets = wanted.select("node", "component", "blocks", "block", "text").mapInArrow(
        to_sets, "node long, component long, blocks int, block int, shingles binary"
    )
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("component", F.least("block", other), F.greatest("block", other)),
    )
    work = sets.select("node", "block", "shingles", F.explode(pairs).alias("pair"))
    edges = work.repartition("pair").sortWithinPartitions("pair").mapInArrow(link, "a long, b long")

    linked = connected_components(edges).join(classes.select("node", "first_id"), "node")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.select("node", "first_id").join(
        linked.select("node", "component").join(smallest, "component").select("node", "component_id"), "node", "left"
    ).select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return described.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", own.alias("component_id")
    )
