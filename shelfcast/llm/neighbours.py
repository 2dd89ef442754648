"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into balanced partitions with few edges between them. A
small classifier learns to tell a vector's partition; it files every row, and sends each query to
the partitions that it finds likeliest, where candidates are ranked exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
SAMPLE_ROWS = 8_000
PARTITIONS = 32
PROBED = 24
GRAPH_NEIGHBOURS = 20
BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 1_024


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """The nearest other rows of each row by inner product, a few rows at a time."""
    found = []
    for start in range(0, len(vectors), 512):
        scores = vectors[start : start + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """Part of each row: rows move to where most neighbours are, while no part exceeds its share.

    Rows start in equal slices around random rows. In each round, the rows with the most to gain
    move first, until the parts they move to are full.
    """
    random, size = np.random.default_rng(3), int(np.ceil(slack * len(vectors) / parts))
    pull = vectors @ vectors[random.choice(len(vectors), parts, replace=False)].T
    own = np.full(len(vectors), -1)
    for _ in range(rounds):
        room, gain = np.full(parts, size), np.sort(pull, axis=1)
        for row in np.argsort(gain[:, -2] - gain[:, -1], kind="stable"):
            wished = np.argsort(-pull[row], kind="stable")
            own[row] = wished[np.argmax(room[wished] > 0)]
            room[own[row]] -= 1
        votes = np.zeros((len(vectors), parts))
        ends = graph.ravel()
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), own[ends]), 1.0)
        np.add.at(votes, (ends, np.repeat(own, graph.shape[1])), 1.0)
        votes[np.arange(len(own)), own] += 0.5
        pull = votes
    return own


class Router:
    """A classifier with one hidden layer from a vector to the chance of each partition."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, hidden: int = 128, steps: int = 800, rate: float = 0.01):
        random = np.random.default_rng(9)
        shapes = [(vectors.shape[1], hidden), (hidden, targets.shape[1])]
        self.weights = [w for shape in shapes for w in (random.normal(0, np.sqrt(2 / shape[0]), shape), np.zeros(shape[1]))]
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(vectors), 256)
            inner = np.maximum(vectors[rows] @ self.weights[0] + self.weights[1], 0)
            wrong = (self.softmax(inner @ self.weights[2] + self.weights[3]) - targets[rows]) / len(rows)
            below = wrong @ self.weights[2].T * (inner > 0)
            for k, slope in enumerate([vectors[rows].T @ below, below.sum(axis=0), inner.T @ wrong, wrong.sum(axis=0)]):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                move = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = self.weights[k] - rate * (1 - step / (steps + 1)) * move

    @staticmethod
    def softmax(scores: np.ndarray) -> np.ndarray:
        grown = np.exp(scores - scores.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The likeliest partitions of each vector; vectors are scaled to unit length first."""
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay finite
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        inner = np.maximum(units @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")[:, :count]


def fit_router(vectors: np.ndarray, parts: int) -> Router | None:
    """Cut the sample's neighbour graph and learn where vectors and their neighbours went.

    Too small a sample for `parts` partitions gives no router: all rows are then one partition.
    """
    if len(vectors) < parts * 4 * GRAPH_NEIGHBOURS:
        return None
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    own = balanced_partitions(vectors, graph, parts)
    targets = 0.5 * np.eye(parts)[own] + 0.5 * np.eye(parts)[own[graph]].mean(axis=1)
    return Router(vectors, targets)


def fitted_router(sample: DataFrame, parts: int) -> Router | None:
    """`fit_router` over the vectors of a small sample, run in one task: the driver gets only the result."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [to_matrix(batch["vector"]) for batch in batches if len(batch)]
        if tables:
            table = np.concatenate(tables)
            table = np.unique(table / np.abs(table).max(axis=1, keepdims=True), axis=0)
            router = fit_router(table / np.linalg.norm(table, axis=1, keepdims=True), parts)
            yield pa.RecordBatch.from_pydict({"router": [pickle.dumps(router)]})

    found = sample.select("vector").coalesce(1).mapInArrow(fit, "router binary").first()
    return pickle.loads(found.router) if found else None


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector is neither null nor all zero, with finite parts only."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return usable.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def to_matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple]:
    """(query id, vec_id, score) of each query's `count` best rows other than itself; an id counts once.

    A matrix product narrows the rows down; the scores of those, and the order of ties, come from
    sums that don't depend on where in the block a row lies.
    """
    reach = count + len(ids) - len(np.unique(ids))
    for start in range(0, len(queries), 256):
        rough = queries[start : start + 256] @ rows.T
        for own, query_id, scores in zip(queries[start : start + 256], query_ids[start : start + 256], rough):
            scores[ids == query_id] = -np.inf
            least = np.partition(scores, -reach)[-reach] if len(scores) > reach else -np.inf
            margin = 1e-9 * max(1.0, abs(least)) if least > -np.inf else 0.0
            near = np.flatnonzero((scores >= least - margin) & (scores > -np.inf))
            exact = np.einsum("ij,j->i", rows[near], own)
            best = dict(zip(reversed(ids[near][order := np.lexsort((ids[near], -exact))].tolist()), reversed(exact[order].tolist())))
            for vec_id, score in sorted(best.items(), key=lambda item: (-item[1], item[0]))[:count]:
                yield int(query_id), vec_id, score


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, partitions: int = PARTITIONS, probed: int = PROBED,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """query_id, rank, vec_id and score of the `count` nearest rows found for each query.

    Both inputs have vec_id and embedding; nearness is the inner product in double precision and
    a row is never its own neighbour. Null or zero vectors and those with null or non-finite
    parts take no part, nor do vectors of another width than most. Of a repeated vec_id the nearest row counts.
    The index is fitted on at most `sample_rows` rows, chosen by hash, and files every row. Full
    partitions are dealt to blocks of bounded size, so equal vectors don't meet in one task.
    """
    usable = usable_vectors(vectors)
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths.width if widths else 0
    usable = usable.where(F.size("vector") == width)
    router = fitted_router(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows), partitions)

    def route(rows: DataFrame, choices: int) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if router is None or not len(batch):
                    parts = np.zeros((len(batch), 1), np.int64)
                else:
                    parts = router.likeliest(to_matrix(batch["vector"]), choices)
                yield batch.append_column("part", pa.array(parts.tolist(), pa.list_(pa.int32())))

        routed = rows.mapInArrow(choose, "vec_id long, vector array<double>, part array<int>")
        return routed.withColumn("part", F.explode("part"))

    rows = route(usable, 1)
    wanted = route(usable_vectors(queries).where(F.size("vector") == width), probed)

    def blocks_of(own: DataFrame, size: int, name: str) -> DataFrame:
        return own.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # Bounded: one row for each partition.
    blocks = blocks_of(rows, BLOCK_ROWS, "blocks").join(blocks_of(wanted, QUERY_BLOCK_ROWS, "query_blocks"), "part")
    blocks = F.broadcast(blocks)
    dealt = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    asked = F.pmod(F.xxhash64("vec_id"), F.col("query_blocks")).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    left = rows.join(blocks, "part").select("part", dealt.alias("block"), every("query_blocks").alias("query_block"), "vec_id", "vector")
    right = wanted.join(blocks, "part").select("part", every("blocks").alias("block"), asked.alias("query_block"), "vec_id", "vector")

    def rank(stored: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(stored) and len(asking):
            stored, asking = stored.combine_chunks(), asking.combine_chunks()
            found = list(best_rows(
                to_matrix(asking["vector"].combine_chunks()), asking["vec_id"].to_numpy(),
                to_matrix(stored["vector"].combine_chunks()), stored["vec_id"].to_numpy(), count,
            ))
        kinds = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])

    keys = ["part", "block", "query_block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(rank, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
