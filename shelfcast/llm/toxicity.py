"""Toxic passages: maximum-scoring segments of word log-odds, calibrated by extreme values.

Each word scores the log-odds of occurring in a toxic document against a harmless one, smoothed
by a Dirichlet prior in proportion to the word's overall use. One scan over a text finds every
passage whose scores add up to a maximum. The best passages of harmless texts follow an
extreme-value distribution, which turns a passage's sum into how unlikely it is by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.worker_state import held

# Letters with their combining marks, digits and connectors: one list for counting and for scoring.
WORD_PATTERN = r"[\p{IsAlphabetic}\p{M}\p{Nd}\p{Pc}\u200c\u200d]+"
WORD = regex.compile(WORD_PATTERN)
LABELLED_ROWS = 20_000
PRIOR_SHARE = 0.05  # weight of the prior, as a share of all counted uses
LEXICON_WORDS = 50_000
DEVIATIONS = 2.0
FILLER_SCORE = -0.5


@dataclass
class ToxicityModel:
    """Word scores; the extreme-value scale and size of harmless passages; and the cut on surprise."""

    words: dict[str, float]
    scale: float = 1.0
    size: float = 1.0
    cut: float = 1.0

    def segments(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        """(sum, first word, last word) of all maximal passages, and the number of words."""
        words = WORD.findall(text.lower())
        scored = [(at, score) for at, word in enumerate(words) if (score := self.words.get(word))]
        return maximal_segments(scored, FILLER_SCORE), len(words)

    def surprise(self, text: str) -> float:
        """Summed -log chance of the passages that stand out from a harmless text of this length."""
        found, length = self.segments(text)
        return sum(max(0.0, self.scale * score - np.log(self.size * length)) for score, _, _ in found)

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 at the cut."""
        surprise = self.surprise(text) if text else 0.0
        return surprise / (surprise + self.cut)


def maximal_segments(scored: list[tuple[int, float]], filler: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring runs (Ruzzo and Tompa) of (position, score); words between cost `filler`.

    Runs are kept with the total before and after them; a new run joins the earlier ones for as
    long as that raises its sum, so the scan takes linear time.
    """
    # Total before and after, first and last word, and the nearest earlier run that starts lower.
    runs: list[tuple[float, float, int, int, int]] = []
    total, previous = 0.0, -1
    for at, score in scored:
        total += filler * (at - previous - 1)
        previous = at
        before, total = total, total + score
        if score <= 0:
            continue
        first, lower = at, len(runs) - 1
        while lower >= 0:
            if runs[lower][0] >= before:
                lower = runs[lower][4]
            elif runs[lower][1] < total:
                before, _, first, _, below = runs[lower]
                del runs[lower:]
                lower = below
            else:
                break
        runs.append((before, total, first, at, lower))
    return [(after - before, first, last) for before, after, first, last, _ in runs]


def word_scores(counts: list[tuple[str, int, int]], toxic: int, harmless: int) -> dict[str, float]:
    """Log-odds of words from (word, toxic uses, harmless uses) with a Dirichlet prior.

    A word scores what its log-odds exceed with confidence, `DEVIATIONS` below the estimate, less
    the cost of a filler word. The `LEXICON_WORDS` highest positive scores are kept, which bounds
    the model; all other words are filler.
    """
    if not toxic or not harmless or not counts:
        return {}
    words, bad, good = zip(*counts)
    bad, good = np.array(bad, float), np.array(good, float)
    prior, weight = PRIOR_SHARE * (bad + good), PRIOR_SHARE * (toxic + harmless)
    odds = [np.log((n + prior) / (total + weight - n - prior)) for n, total in ((bad, toxic), (good, harmless))]
    spread = np.sqrt(1 / (bad + prior) + 1 / (good + prior))
    scores = odds[0] - odds[1] - DEVIATIONS * spread + FILLER_SCORE
    return {words[k]: float(scores[k]) for k in np.argsort(-scores, kind="stable")[:LEXICON_WORDS] if scores[k] > 0}


def calibrate(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> None:
    """Fit the extreme-value distribution to harmless texts' best passages, then the cut to all.

    By the method of moments, with each maximum lowered by the log of its text's length.
    """
    best = []
    for text in (text for text, bad in zip(texts, toxic) if not bad):
        found, length = model.segments(text)
        best.append((max((score for score, _, _ in found), default=0.0), max(length, 1)))
    if best:
        peaks, lengths = np.array(best).T
        model.scale = float(np.pi / np.sqrt(6) / max(peaks.std(), 0.25))
        model.size = float(np.exp(np.mean(model.scale * peaks - np.log(lengths)) - np.euler_gamma))
    surprise = np.array([model.surprise(text) for text in texts])
    order = np.argsort(surprise, kind="stable")
    values, bad = surprise[order], toxic[order]
    if not bad.any() or bad.all():
        return
    errors = np.cumsum(bad) + (~bad).sum() - np.cumsum(~bad)  # texts told wrong when the cut is behind k
    errors[:-1][values[1:] == values[:-1]] = len(bad)
    k = int(np.argmin(errors))
    model.cut = float(max((values[k] + values[min(k + 1, len(values) - 1)]) / 2, 1e-6))


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_toxicity(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on at most `labelled_rows` labelled documents outside the held-out fifth.

    The sample is chosen by a hash of the id. It is bounded, so its labels are broadcast. Half of
    it gives the word scores, counted by Spark, and the other half the calibration. A word counts
    once for each different word before it, so that copies of one text don't count as evidence.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .where(~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled_rows)
    )
    texts = (
        documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("text", F.col("toxic").cast("int").alias("toxic"), (F.xxhash64("doc_id") % 2 == 0).alias("counted"))
        .distinct()
    )
    counted = texts.where("counted")
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    before = F.concat(F.array(F.lit("")), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))))
    uses = (
        counted.select(words.alias("words"), "toxic")
        .select(F.explode(F.arrays_zip("words", before.alias("before"))).alias("use"), "toxic")
        .where("use.words is not null").distinct()
    )
    counts = (
        uses.groupBy("use.words")
        .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    ).persist(StorageLevel.DISK_ONLY)
    totals = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    seen = counts.where("bad + good >= 5 and bad > 0").orderBy("words").collect()
    counts.unpersist()
    model = ToxicityModel(word_scores([tuple(row) for row in seen], *totals))
    rest = texts.where("not counted").orderBy(F.xxhash64("text")).collect()
    calibrate(model, [row.text for row in rest], np.array([row.toxic == 1 for row in rest], dtype=bool))
    return model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, whether the id is held out, score and predicted label of every whole text.

    Null and empty texts score 0. The text is a score's only input, so copies score the same.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("toxicity")
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def harmless_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("toxicity")
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) < 0.5 for text in batch["text"]], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
