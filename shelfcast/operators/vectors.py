"""Dense text vectors: fixed-width attachment, export to columns, and batched encoding.

Encoding runs on executors through ``mapInPandas``: each task builds the encoder once from a
picklable factory and encodes its rows in batches of ``batch_size``, so texts are never
gathered on the driver. An encoder maps a list of texts to ``(token_vectors, mask)`` arrays
of shapes (batch, tokens, dim) and (batch, tokens); :func:`masked_mean_pool` reduces them
to one vector per text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expr import fixed_width
from shelfcast.operators.rows import keep_first

DEFAULT_DIM = 32
BATCH_SIZE = 8
MAX_TOKENS = 512


def book_vectors_fixed(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``book_id, vector`` cut or zero-padded to ``dim``; a null vector gives zeros."""
    return vectors.select("book_id", fixed_width(F.col("vector"), dim).alias("vector"))


def attach_vectors(df: DataFrame, vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ``vector`` (width ``dim``) of each row's book; unknown books get zeros."""
    fixed = vectors.select("book_id", F.col("vector").alias("_v"))
    return df.join(fixed, "book_id", "left").withColumn("vector", fixed_width(F.col("_v"), dim)).drop("_v")


def vector_columns(df: DataFrame, column: str = "vector", prefix: str = "vec_", dim: int = DEFAULT_DIM) -> list:
    """Element lookups ``<prefix>0 ... <prefix>{dim-1}`` of a fixed-width array column."""
    fixed = fixed_width(F.col(column), dim)
    return [fixed[i].alias(f"{prefix}{i}") for i in range(dim)]


def masked_mean_pool(token_vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """sum(h * mask) / max(sum(mask), 1e-9) over the token axis; no normalisation."""
    m = mask.astype(np.float32)[..., None]
    summed = (token_vectors * m).sum(axis=1)
    return summed / np.maximum(m.sum(axis=1), 1e-9)


@dataclass(frozen=True)
class HashingEncoder:
    """A dependency-free text encoder: each lower-cased word (cut to ``max_tokens`` words,
    with a start and an end marker, as a transformer tokenizer adds) gets a fixed
    pseudo-random unit vector derived from its CRC-32. Useful where no pretrained model is
    installed; quality is that of bag-of-words hashing."""

    dim: int = DEFAULT_DIM
    max_tokens: int = MAX_TOKENS

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        import re

        tokenised = []
        for t in texts:
            words = re.findall(r"\w+", (t or "").lower())[: self.max_tokens - 2]
            tokenised.append(["[start]"] + words + ["[end]"])
        width = max(len(t) for t in tokenised)
        vectors = np.zeros((len(texts), width, self.dim), dtype=np.float32)
        mask = np.zeros((len(texts), width), dtype=np.int64)
        for i, words in enumerate(tokenised):
            for j, w in enumerate(words):
                vectors[i, j] = self._word_vector(w)
                mask[i, j] = 1
        return vectors, mask

    def _word_vector(self, word: str) -> np.ndarray:
        rng = np.random.default_rng(zlib.crc32(word.encode("utf-8")))
        v = rng.standard_normal(self.dim).astype(np.float32)
        return v / np.float32(np.linalg.norm(v) or 1.0)


def texts_to_encode(descriptions: DataFrame) -> DataFrame:
    """The text each book is encoded from: its first description row, null as ''."""
    first = keep_first(descriptions.select("row_id", "book_id", "description"), "book_id")
    return first.select("book_id", F.coalesce(F.col("description"), F.lit("")).alias("description"))


def encode_texts(
    texts: DataFrame,
    encoder_factory: Callable[[], Callable[[list[str]], tuple[np.ndarray, np.ndarray]]],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """``book_id, vector`` for every row of ``texts`` (book_id, description), encoded on the
    executors in batches of ``batch_size`` and mean-pooled over the token mask."""

    def encode_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_factory()
        for frame in frames:
            ids = frame["book_id"].tolist()
            docs = frame["description"].tolist()
            out = []
            for start in range(0, len(docs), batch_size):
                token_vectors, mask = encoder(docs[start : start + batch_size])
                out.extend(masked_mean_pool(token_vectors, mask).astype(np.float32).tolist())
            yield pd.DataFrame({"book_id": ids, "vector": out})

    return texts.mapInPandas(encode_partition, "book_id bigint, vector array<float>")


def books_needing_vectors(descriptions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Books with a description but no usable cached vector (no row, or a null vector).

    Vectors of another width still count as usable (they are cut or padded on use).
    """
    usable = vectors.filter(F.col("vector").isNotNull()).select("book_id")
    return texts_to_encode(descriptions).join(usable, "book_id", "left_anti")
