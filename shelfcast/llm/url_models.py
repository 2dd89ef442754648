"""URL filters: listed host and path rules, and character Markov models for all other URLs.

The models learn from every URL that the rules decide: one from accepted, one from rejected ones.
Orders are mixed by how varied a context's continuations were (Witten-Bell smoothing), so a URL
is read with the longest contexts known and shorter ones behind them. Spark counts the runs of bytes.
The counts are kept in tables of a fixed size, so the models don't grow with the number of URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpointed

Rule = tuple[str, str]  # host and path start, and allow or block

ORDER = 5
SYMBOLS = 256
CELLS = 1_048_573  # a prime, so that the remainders of similar runs differ
URLS_AT_ONCE = 1_000
END = b"\n"


def byte_runs(urls: Sequence[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The URL number of every byte to predict, the end included, and for each order from 0 the
    places among them with that many bytes before and the run of those bytes and the byte itself.

    A run is one number: its order, the bytes before (latest lowest), then the byte in the lowest 8 bits.
    """
    texts = [END + url.encode("utf-8", "replace") + END for url in urls]
    letters = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    predicted = np.flatnonzero(at > 0)
    before, runs = np.zeros(len(predicted), np.int64), []
    for order in range(ORDER + 1):
        if order:
            before += letters[np.maximum(predicted - order, 0)] << 8 * order
        places = np.flatnonzero(at[predicted] >= order)
        runs.append((places, (order << 48) + before[places] + letters[predicted[places]]))
    return owner[predicted], runs


@dataclass
class RunCounts:
    """How often each run was seen, and how often and before how many different bytes each context was."""

    seen: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    def __getstate__(self) -> dict[str, bytes]:
        """Compressed, since every executor keeps a copy on disk and most counts are small or 0."""
        return {name: zlib.compress(counts.tobytes(), 1) for name, counts in vars(self).items()}

    def __setstate__(self, state: dict[str, bytes]) -> None:
        vars(self).update({name: np.frombuffer(zlib.decompress(counts), np.float32) for name, counts in state.items()})

    def log_likelihood(self, owner: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Mean log probability per byte of each URL."""
        chance = np.full(len(owner), 1 / SYMBOLS)
        for places, run in runs:
            context = (run - run % SYMBOLS) % CELLS
            total, kinds = self.totals[context], self.kinds[context]
            seen = np.minimum(self.seen[run % CELLS], total)
            mixed = (seen + kinds * chance[places]) / np.maximum(total + kinds, 1)
            chance[places] = np.where(total > 0, mixed, chance[places])
        return np.bincount(owner, np.log(chance)) / np.bincount(owner)


def learn_runs(examples: DataFrame) -> dict[bool, RunCounts]:
    """Counts of all byte runs in all examples (url, good), for good and for bad ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for good in (True, False):
                urls = [url for url, side in zip(batch["url"].to_pylist(), batch["good"].to_pylist()) if side == good]
                for begin in range(0, len(urls), URLS_AT_ONCE):
                    _, runs = byte_runs(urls[begin : begin + URLS_AT_ONCE])
                    run, seen = np.unique(np.concatenate([run for _, run in runs]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"good": [good] * len(run), "run": run, "seen": seen.astype(np.int64)})

    runs = examples.mapInArrow(count, "good boolean, run long, seen long").groupBy("good", "run").agg(F.sum("seen").alias("seen"))
    context = F.col("run") - F.col("run") % SYMBOLS
    cells = runs.select("good", "seen", F.explode(F.array(
        F.struct(F.lit(False).alias("context"), (F.col("run") % CELLS).cast("int").alias("cell")),
        F.struct(F.lit(True).alias("context"), (context % CELLS).cast("int").alias("cell")),
    )).alias("at")).groupBy("good", "at.context", "at.cell").agg(F.sum("seen").alias("seen"), F.count(F.lit(1)).alias("kinds"))
    found = cells.toArrow()
    good, of_context, cell, seen, kinds = (found[name].to_numpy() for name in ("good", "context", "cell", "seen", "kinds"))
    learned = {}
    for side in (True, False):
        learned[side] = counts = RunCounts(*(np.zeros(CELLS, np.float32) for _ in range(3)))
        own, before = (good == side) & ~of_context.astype(bool), (good == side) & of_context.astype(bool)
        counts.seen[cell[own]] = seen[own]
        counts.totals[cell[before]], counts.kinds[cell[before]] = seen[before], kinds[before]
    return learned


def differences(learned: dict[bool, RunCounts], urls: Sequence[str | None]) -> np.ndarray:
    """How much better the good model explains each URL than the bad one; 0 for null and empty URLs."""
    result = np.zeros(len(urls))
    given = np.array([place for place, url in enumerate(urls) if url], np.int64)
    for begin in range(0, len(given), URLS_AT_ONCE):
        places = given[begin : begin + URLS_AT_ONCE]
        owner, runs = byte_runs([urls[place] for place in places])
        result[places] = learned[True].log_likelihood(owner, runs) - learned[False].log_likelihood(owner, runs)
    return result


def best_limit(examples: DataFrame) -> float:
    """The difference with the best mean share of examples told right, midway between neighbouring values.

    The examples are halved by a hash, and each half is told apart with models of the other, so every
    one counts. Differences count in steps of 0.001.
    """
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    if examples.select("good", half).distinct().count() < 4:
        return 0.0

    def steps(own: int) -> DataFrame:
        learned = learn_runs(examples.where(half != own))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.round(differences(learned, batch["url"].to_pylist()) * 1000).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["good"], pa.array(found)], ["good", "step"])

        return examples.where(half == own).mapInArrow(score, "good boolean, step long")

    held = steps(0).unionByName(steps(1)).groupBy("step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).orderBy("step").toPandas()
    told = (held["bad"].cumsum() / held["bad"].sum() - held["good"].cumsum() / held["good"].sum()).to_numpy()
    best = int(np.argmax(told))
    return float(held["step"][best] + held["step"][min(best + 1, len(held) - 1)]) / 2000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty without `://`."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, url.substr(mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fits(rule: str) -> Column:
    """Whether columns host and path fall under a rule: its host or a subdomain, and its path start."""
    name, slash, start = rule.partition("/")
    own = (F.col("host") == name) | F.col("host").endswith("." + name)
    return own & F.col("path").startswith(slash + start)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, the longest rule that fits (else null), url_score and verdict per page.

    The models are fitted on all different URLs that a rule decides.
    The rule decides where there is one; the models decide every other URL, and accept when
    they can't tell (score 0), as for null or empty URLs or when one side had no examples.
    """
    verdicts = dict(rules)
    longest = sorted(verdicts, key=lambda rule: (-len(rule), rule))
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    placed = placed.withColumn("rule", F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in longest), F.lit(None).cast("string")))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules), F.lit(None).cast("string"))

    examples = checkpointed(placed.where("rule is not null").select("url", (by_rule == "allow").alias("good")).distinct())
    both_sides = examples.select("good").distinct().count() == 2
    limit, learned = (best_limit(examples), learn_runs(examples)) if both_sides else (0.0, None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, scores = batch["url"].to_pylist(), np.zeros(batch.num_rows)
            if learned:
                scores = np.where([bool(url) for url in urls], differences(learned, urls) - limit, 0.0)
            yield batch.append_column("url_score", pa.array(scores, pa.float64()))

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in placed.schema)
    by_model = F.when(F.col("url_score") >= 0, "allow").otherwise("block")
    return placed.mapInArrow(score, f"{kinds}, url_score double").withColumn("verdict", F.coalesce(by_rule, by_model))
