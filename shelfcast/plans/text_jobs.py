"""Jobs of the text features: terms, vocabulary, TF-IDF weights and text vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import text as T
from shelfcast.operators import vectors as V
from shelfcast.operators.rows import labelled_rows
from shelfcast.plans.history_jobs import HISTORY_CTE
from shelfcast.plans.prepare import load_inputs, vocabulary_for
from shelfcast.sources.tables import read_table


def text_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per description row and distinct term (word unigram or adjacent bigram): its count."""
    return T.description_terms(read_table(spark, data_dir, "book_descriptions"), ["row_id", "book_id"])


def _vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    history = labelled_rows(read_table(spark, data_dir, "interactions"))
    corpus = T.training_corpus(read_table(spark, data_dir, "book_descriptions"), history)
    return T.fit_vocabulary(corpus)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted vocabulary: term, index, document frequency, total count and idf."""
    return _vocabulary(spark, data_dir)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book with a description: L2-normalised TF-IDF weights of its last description, over
    the fitted vocabulary (the saved one when its inputs and settings are unchanged)."""
    inputs = load_inputs(spark, data_dir)
    vocabulary = vocabulary_for(spark, data_dir, inputs, T.VocabularySettings(), reuse=True)
    return T.tfidf_weights(inputs.descriptions, vocabulary)


def fitted_table_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary, reused from the shared work folder when its inputs and settings are
    unchanged since it was saved, else fitted and saved again."""
    inputs = load_inputs(spark, data_dir)
    vocab = vocabulary_for(spark, data_dir, inputs, T.VocabularySettings(), reuse=True)
    return vocab.select("term", "term_index", "idf")


def embedding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair to score with its book's cached vector at width 32, zeros when missing."""
    pairs = read_table(spark, data_dir, "test_pairs").select("row_id", "book_id")
    return V.attach_vectors(pairs, read_table(spark, data_dir, "book_vectors"), V.DEFAULT_DIM).select(
        "row_id", "book_id", "vector"
    )


def vector_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cached book vector expanded to 32 numeric columns for export."""
    vectors = read_table(spark, data_dir, "book_vectors")
    return vectors.select("book_id", *V.vector_columns(vectors))


def embed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's first description encoded on the executors in batches of 8, cut to 512
    tokens and mean-pooled (here with the built-in hashing encoder)."""
    texts = V.texts_to_encode(read_table(spark, data_dir, "book_descriptions"))
    return V.encode_texts(texts, lambda: V.HashingEncoder(dim=V.DEFAULT_DIM, max_tokens=V.MAX_TOKENS))


def masked_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per description row: the mask-weighted mean of its token vectors, with the mask
    length and the vector norm, from the hashing encoder."""
    descriptions = read_table(spark, data_dir, "book_descriptions").select(
        F.col("row_id").alias("book_id"), F.coalesce(F.col("description"), F.lit("")).alias("description")
    )
    pooled = V.encode_texts(descriptions, lambda: V.HashingEncoder(dim=V.DEFAULT_DIM, max_tokens=V.MAX_TOKENS))
    return pooled.select(
        F.col("book_id").alias("row_id"),
        "vector",
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)).alias("norm"),
    )


def embedding_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose text still needs encoding: described, but without a usable cached vector."""
    return V.books_needing_vectors(
        read_table(spark, data_dir, "book_descriptions"), read_table(spark, data_dir, "book_vectors")
    )


def embedding_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector cache made complete: cached vectors kept, and every described book without a
    usable vector encoded now (on the executors, only those books), marked by origin."""
    descriptions = read_table(spark, data_dir, "book_descriptions")
    cached = read_table(spark, data_dir, "book_vectors")
    missing = V.books_needing_vectors(descriptions, cached)
    encoded = V.encode_texts(missing, lambda: V.HashingEncoder(dim=V.DEFAULT_DIM, max_tokens=V.MAX_TOKENS))
    kept = cached.filter(F.col("vector").isNotNull()).select("book_id", "vector", F.lit("cached").alias("origin"))
    return kept.unionByName(encoded.withColumn("origin", F.lit("encoded")))


EMBEDDING_BACKFILL_SQL = """
WITH first_desc AS (
    SELECT book_id, coalesce(description, '') AS description FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_id) AS rn FROM book_descriptions
    ) WHERE rn = 1
)
SELECT book_id, description FROM first_desc
WHERE book_id NOT IN (SELECT book_id FROM book_vectors WHERE vector IS NOT NULL)
"""

EMBEDDING_FEATURES_SQL = """
SELECT t.row_id, t.book_id,
       CASE WHEN v.vector IS NULL THEN list_resize([]::FLOAT[], 32, 0::FLOAT)
            ELSE list_resize(v.vector, 32, 0::FLOAT) END AS vector
FROM test_pairs t LEFT JOIN book_vectors v USING (book_id)
"""

TERMS_CTE = r"""
toks AS (
    SELECT row_id, book_id, regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]{2,}') AS t
    FROM book_descriptions
),
terms AS (
    SELECT row_id, book_id,
           unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
    FROM toks
)
"""

TEXT_NGRAMS_SQL = f"""
WITH {TERMS_CTE}
SELECT row_id, book_id, term, CAST(count(*) AS INTEGER) AS term_count FROM terms GROUP BY row_id, book_id, term
"""

TFIDF_VOCABULARY_SQL = f"""
WITH {HISTORY_CTE}, {TERMS_CTE},
corpus AS (SELECT row_id FROM book_descriptions WHERE book_id IN (SELECT book_id FROM history)),
per_doc AS (
    SELECT term, row_id, count(*) AS c FROM terms WHERE row_id IN (SELECT row_id FROM corpus) GROUP BY term, row_id
),
stats AS (SELECT term, count(*) AS df, sum(c) AS total FROM per_doc GROUP BY term),
n AS (SELECT count(*) AS n FROM corpus),
kept AS (
    SELECT * FROM stats WHERE df >= 2 AND df <= 0.95 * (SELECT n FROM n)
    ORDER BY total DESC, term ASC LIMIT 500
)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, CAST(df AS BIGINT) AS df,
       CAST(total AS BIGINT) AS total, ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf
FROM kept
"""


# The reused vocabulary equals a fresh fit: term, index and idf.
FITTED_TABLE_REUSE_SQL = f"""
SELECT term, term_index, idf FROM ({TFIDF_VOCABULARY_SQL})
"""

# Positions 0..31 of each cached vector, cut or zero-padded; generated by rule.
VECTOR_TO_COLUMNS_SQL = (
    "SELECT book_id, "
    + ", ".join(f"list_resize(coalesce(vector, []::FLOAT[]), 32, 0::FLOAT)[{i + 1}] AS vec_{i}" for i in range(32))
    + " FROM book_vectors"
)
