"""TF-IDF text features of book descriptions.

Terms are lower-cased word unigrams plus adjacent bigrams. The vocabulary keeps terms whose
document frequency lies in [min_df, max_df * N], then the ``max_terms`` with the largest total
count (ties by term), indexed in term order, with idf = ln((1 + N) / (1 + df)) + 1. A book's
vector is raw count times idf, divided by its Euclidean length, stored as a map from term
index to weight. The vocabulary is bounded by ``max_terms``, so it is the one table that is
always broadcast.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shelfcast.functions.expr import unigrams_and_bigrams, word_tokens
from shelfcast.operators.rows import keep_last


@dataclass(frozen=True)
class VocabularySettings:
    max_terms: int = 500
    min_df: int = 2
    max_df: float = 0.95

    def as_dict(self) -> dict:
        return asdict(self)


SPLIT_BYTES = 128 << 20
# Of stored text per task that counts terms by text: they take about twenty times as much memory.
COUNTED_BYTES = 4 << 20
# Spark takes rows that don't come from files for more than any table holds.
UNKNOWN_BYTES = 1 << 50


def stored_bytes(texts: DataFrame) -> int:
    """Spark's estimate of a table's size."""
    return int(texts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def over_all_cores(texts: DataFrame) -> DataFrame:
    """Spread a table over the cluster's cores if it is too small for one read task per core.

    Tokenising is costly, and a few small files would be tokenised by a few tasks. A larger table
    already has more tasks than cores and isn't moved.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(cores) if stored_bytes(texts) < cores * SPLIT_BYTES else texts


def text_terms(descriptions: DataFrame, id_cols: list[str]) -> DataFrame:
    """Per text row, the array ``terms`` of its words and adjacent word pairs."""
    return _with_terms(over_all_cores(descriptions), id_cols)


def _with_terms(descriptions: DataFrame, id_cols: list[str]) -> DataFrame:
    # Tokens get their own column first, so the regular expression runs once per text rather
    # than once for the unigrams and again for each side of the bigrams.
    tokens = descriptions.select(*id_cols, word_tokens(F.col("description")).alias("_tokens"))
    return tokens.select(*id_cols, unigrams_and_bigrams(F.col("_tokens")).alias("terms"))


def description_terms(descriptions: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per text row and distinct term: ``term`` and ``term_count`` (INT).

    Texts are dealt by their ids to tasks of bounded size, which also count: terms aren't shuffled.
    """
    spark, size = descriptions.sparkSession, stored_bytes(descriptions)
    tasks = size // COUNTED_BYTES if size < UNKNOWN_BYTES else int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = descriptions.repartition(max(tasks, spark.sparkContext.defaultParallelism), *id_cols)
    exploded = _with_terms(dealt, id_cols).select(*id_cols, F.explode("terms").alias("term"))
    return exploded.groupBy(*id_cols, "term").agg(F.count(F.lit(1)).cast("int").alias("term_count"))


def training_corpus(descriptions: DataFrame, history: DataFrame) -> DataFrame:
    """Description rows of books that occur in ``history``; null text becomes ''."""
    books = history.select("book_id").distinct()  # else a best-seller's events meet in one task
    return descriptions.join(books, "book_id", "left_semi").select(
        "row_id", "book_id", F.coalesce(F.col("description"), F.lit("")).alias("description")
    )


def fit_vocabulary(corpus: DataFrame, settings: VocabularySettings = VocabularySettings()) -> DataFrame:
    """``term, term_index, df, total, idf`` for the kept terms of ``corpus``.

    The kept terms are at most ``max_terms`` rows, so they are brought to the driver once and
    returned as a small local table: later joins broadcast it without re-running the fit.
    Fails when no term is kept.
    """
    n_docs = corpus.agg(F.count(F.lit(1))).first()[0]
    # Each text gives its terms once with repeats and once without, so both counts combine
    # within a task before the one shuffle by term.
    both = F.array(
        F.struct(F.lit(0).alias("once"), F.col("terms")), F.struct(F.lit(1).alias("once"), F.array_distinct("terms").alias("terms"))
    )
    listed = text_terms(corpus, ["row_id"]).select(F.explode(both).alias("t"))
    stats = listed.select("t.once", F.explode("t.terms").alias("term")).groupBy("term").agg(
        F.sum("once").cast("bigint").alias("df"), F.sum(1 - F.col("once")).cast("bigint").alias("total")
    )
    allowed = stats.filter((F.col("df") >= settings.min_df) & (F.col("df") <= F.lit(settings.max_df) * F.lit(n_docs)))
    kept = allowed.orderBy(F.desc("total"), F.asc("term")).limit(settings.max_terms).collect()
    if not kept:
        raise ValueError("text vocabulary is empty: no term passes the document-frequency limits")
    rows = [
        (r["term"], i, r["df"], r["total"], math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0)
        for i, r in enumerate(sorted(kept, key=lambda r: _code_points(r["term"])))
    ]
    spark = corpus.sparkSession
    return spark.createDataFrame(rows, "term string, term_index int, df bigint, total bigint, idf double")


def _code_points(term: str) -> bytes:
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    return term.encode("utf-8")


def require_terms(vocabulary: DataFrame) -> DataFrame:
    """Fail on an empty vocabulary (a fitted one is never empty; a loaded one might be)."""
    if vocabulary.limit(1).count() == 0:
        raise ValueError("text vocabulary is empty: no term passes the document-frequency limits")
    return vocabulary


def book_texts_for_weights(descriptions: DataFrame) -> DataFrame:
    """The text each book's weights use: its last description row, null as ''."""
    last = keep_last(descriptions.select("row_id", "book_id", "description"), "book_id")
    return last.select("book_id", F.coalesce(F.col("description"), F.lit("")).alias("description"))


def tfidf_weights(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per distinct book of ``descriptions``: ``tfidf`` map of term index to L2-normalised
    weight; an empty map when its text has no vocabulary term."""
    texts = book_texts_for_weights(descriptions)
    vocab = F.broadcast(vocabulary.select("term", "term_index", "idf"))
    # Terms outside the vocabulary drop out before anything is shuffled.
    known = text_terms(texts, ["book_id"]).select("book_id", F.explode("terms").alias("term")).join(vocab, "term")
    weighted = known.groupBy("book_id", "term_index").agg((F.count(F.lit(1)) * F.first("idf")).alias("w"))
    # At most one entry per vocabulary term per book, so each collected list is bounded.
    per_book = weighted.groupBy("book_id").agg(
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"),
        F.array_sort(F.collect_list(F.struct("term_index", "w"))).alias("entries"),
    )
    normalised = per_book.select(
        "book_id",
        F.map_from_entries(
            F.transform("entries", lambda e: F.struct(e["term_index"], e["w"] / F.col("norm")))
        ).alias("tfidf"),
    )
    empty = F.create_map().cast("map<int,double>")
    return texts.select("book_id").join(normalised, "book_id", "left").select(
        "book_id", F.coalesce(F.col("tfidf"), empty).alias("tfidf")
    )


def tfidf_dense(tfidf: str, size: int) -> Column:
    """Dense ``array<double>`` of ``size`` weights from a term-index map (zeros where absent;
    a null map gives zeros, indices outside [0, size) are ignored).

    Each Arrow batch of maps is scattered into a zero matrix with numpy, one vectorised step per
    batch. Built-in alternatives were measured on 327k rows: a lambda over a sequence runs
    interpreted (three times slower), and 500 listed map lookups outgrow the JVM's method size
    limit inside whole-stage code generation, so Spark logs a failed compile and falls back.
    """
    return _scatter(size)(F.map_keys(F.col(tfidf)), F.map_values(F.col(tfidf)))


def _scatter(size: int):
    @pandas_udf("array<double>")
    def scatter(keys: pd.Series, values: pd.Series) -> pd.Series:
        present = keys.notna().to_numpy()
        lengths = np.zeros(len(keys), dtype=np.int64)
        lengths[present] = keys[present].map(len).to_numpy()
        dense = np.zeros((len(keys), size))
        if lengths.sum():
            rows = np.repeat(np.arange(len(keys)), lengths)
            cols = np.concatenate(keys[present].to_numpy()).astype(np.int64)
            weights = np.concatenate(values[present].to_numpy()).astype(np.float64)
            inside = (cols >= 0) & (cols < size)
            dense[rows[inside], cols[inside]] = weights[inside]
        return pd.Series(list(dense))

    return scatter
