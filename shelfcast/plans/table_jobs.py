"""Jobs that scan, stack, deduplicate, join, position, fill and encode the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import encode as E
from shelfcast.operators import history as H
from shelfcast.operators import impute as I
from shelfcast.operators import rows as R
from shelfcast.plans.history_jobs import FIRST_BOOKS_CTE, HISTORY_CTE
from shelfcast.sources.tables import read_table


def typed_interactions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw interaction log with declared types; every row kept, NaN ratings as null."""
    return read_table(spark, data_dir, "interactions")


TYPED_INTERACTIONS_SCAN_SQL = """
SELECT row_id, user_id, book_id, CAST(has_read AS INTEGER) AS has_read,
       CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN NULL ELSE CAST(rating AS DOUBLE) END AS rating, event_time
FROM interactions
"""


def genres_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre list (loaded for completeness; no feature uses it)."""
    return read_table(spark, data_dir, "genres")


GENRES_SCAN_SQL = "SELECT CAST(genre_id AS INTEGER) AS genre_id, genre_name FROM genres"


def descriptions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book blurbs with multi-line, quoted and long text intact."""
    return read_table(spark, data_dir, "book_descriptions")


DESCRIPTIONS_SCAN_SQL = "SELECT row_id, book_id, description FROM book_descriptions"


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled history: rows with has_read = 1."""
    return R.labelled_rows(read_table(spark, data_dir, "interactions")).select(
        "row_id", "user_id", "book_id", "rating", "event_time"
    )


LABELLED_ROWS_SQL = f"""
WITH {HISTORY_CTE}
SELECT row_id, user_id, book_id, rating, event_time FROM history
"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions and pairs to score stacked and tagged by source."""
    return R.tagged_union(read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "test_pairs"))


UNION_CTE = """
stacked AS (
    SELECT 'train' AS source, row_id, user_id, book_id, CAST(has_read AS INTEGER) AS has_read,
           CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN NULL ELSE CAST(rating AS DOUBLE) END AS rating,
           event_time
    FROM interactions
    UNION ALL
    SELECT 'test', row_id, user_id, book_id, NULL, NULL, NULL FROM test_pairs
)
"""

TAGGED_UNION_SQL = f"WITH {UNION_CTE} SELECT * FROM stacked"


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per book: the first in file order."""
    books = read_table(spark, data_dir, "books")
    return R.keep_first(books, "book_id").select(
        "book_id", "row_id", "author_id", "publication_year", "language", "publisher", "avg_rating"
    )


DEDUP_KEEP_FIRST_SQL = f"""
WITH {FIRST_BOOKS_CTE}
SELECT book_id, row_id, author_id, CAST(publication_year AS DOUBLE) AS publication_year, language, publisher,
       CAST(avg_rating AS DOUBLE) AS avg_rating
FROM first_books
"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description per book: the last in file order."""
    return R.keep_last(read_table(spark, data_dir, "book_descriptions"), "book_id").select(
        "book_id", "row_id", "description"
    )


DEDUP_KEEP_LAST_SQL = """
SELECT book_id, row_id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_id DESC) AS rn FROM book_descriptions
) WHERE rn = 1
"""


def enrich_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions and pairs to score with reader profile and first catalogue row attached."""
    stacked = R.tagged_union(read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "test_pairs"))
    enriched = R.enrich_dimensions(stacked, read_table(spark, data_dir, "readers"), read_table(spark, data_dir, "books"))
    return enriched.select(
        "source", "row_id", "user_id", "book_id", *R.READER_ATTRIBUTES, *R.BOOK_ATTRIBUTES
    )


ENRICH_CTE = f"""
{UNION_CTE},
{FIRST_BOOKS_CTE},
enriched AS (
    SELECT s.source, s.row_id, s.user_id, s.book_id, s.has_read, s.rating, s.event_time,
           r.gender, CASE WHEN isnan(CAST(r.age AS DOUBLE)) THEN NULL ELSE CAST(r.age AS DOUBLE) END AS age,
           b.author_id, CAST(b.publication_year AS DOUBLE) AS publication_year, b.language, b.publisher,
           CAST(b.avg_rating AS DOUBLE) AS avg_rating
    FROM stacked s LEFT JOIN readers r ON r.user_id = s.user_id LEFT JOIN first_books b ON b.book_id = s.book_id
)
"""

ENRICH_DIMENSIONS_SQL = f"""
WITH {ENRICH_CTE}
SELECT source, row_id, user_id, book_id, gender, age, author_id, publication_year, language, publisher, avg_rating
FROM enriched
"""


def load_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched interactions-plus-test-pairs table (see :func:`shelfcast.plans.prepare.load_and_merge`)."""
    from shelfcast.plans.prepare import load_inputs

    return load_inputs(spark, data_dir).merged


LOAD_AND_MERGE_SQL = f"WITH {ENRICH_CTE} SELECT * FROM enriched"


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based positions in row order of the pairs to score and of the submission."""
    tests = R.dense_positions(read_table(spark, data_dir, "test_pairs").select("row_id"))
    subs = R.dense_positions(read_table(spark, data_dir, "submissions").select("row_id"))
    return tests.select(F.lit("test_pairs").alias("source_table"), "row_id", "position").unionByName(
        subs.select(F.lit("submissions").alias("source_table"), "row_id", "position")
    )


ROW_ORDINAL_SQL = """
SELECT 'test_pairs' AS source_table, row_id, row_number() OVER (ORDER BY row_id) AS position FROM test_pairs
UNION ALL
SELECT 'submissions', row_id, row_number() OVER (ORDER BY row_id) FROM submissions
"""


def training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions the text vocabulary is fitted on."""
    from shelfcast.operators.text import training_corpus as corpus

    history = R.labelled_rows(read_table(spark, data_dir, "interactions"))
    return corpus(read_table(spark, data_dir, "book_descriptions"), history)


TRAINING_CORPUS_SQL = f"""
WITH {HISTORY_CTE}
SELECT row_id, book_id, coalesce(description, '') AS description FROM book_descriptions
WHERE book_id IN (SELECT book_id FROM history)
"""


def match_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted predictions paired with true ratings on reader and book."""
    from shelfcast.operators.evaluate import match_solution as match

    return match(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "solution"))


MATCH_SOLUTION_SQL = """
SELECT s.row_id, s.user_id, s.book_id, s.rating_predict, CAST(t.rating AS DOUBLE) AS rating, t.stage
FROM submissions s JOIN solution t ON s.user_id = t.user_id AND s.book_id = t.book_id
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader ages over interactions and pairs to score, missing ones filled with the exact
    median age of those rows."""
    stacked = R.tagged_union(read_table(spark, data_dir, "interactions"), read_table(spark, data_dir, "test_pairs"))
    readers = read_table(spark, data_dir, "readers")
    median = I.median_age(stacked, readers)
    rows = stacked.select("source", "row_id", "user_id").join(readers.select("user_id", "age"), "user_id", "left")
    return I.fill_age(rows, median).select(
        "source", "row_id", "user_id", "age", F.lit(median).cast("double").alias("median")
    )


IMPUTE_MEDIAN_SQL = f"""
WITH {UNION_CTE},
aged AS (
    SELECT s.source, s.row_id, s.user_id,
           CASE WHEN isnan(CAST(r.age AS DOUBLE)) THEN NULL ELSE CAST(r.age AS DOUBLE) END AS age
    FROM stacked s LEFT JOIN readers r ON r.user_id = s.user_id
),
med AS (SELECT median(age) AS m FROM aged)
SELECT source, row_id, user_id, coalesce(age, (SELECT m FROM med)) AS age, (SELECT m FROM med) AS median FROM aged
"""


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """First catalogue row per book with missing categories as their own category."""
    first = R.first_book_rows(read_table(spark, data_dir, "books"))
    return I.fill_categories(first).select("book_id", "author_id", "publication_year", "language", "publisher")


IMPUTE_CATEGORIES_SQL = f"""
WITH {FIRST_BOOKS_CTE}
SELECT book_id, coalesce(author_id, -1) AS author_id, coalesce(CAST(publication_year AS DOUBLE), -1) AS publication_year,
       coalesce(language, '-1') AS language, coalesce(publisher, '-1') AS publisher
FROM first_books
"""


def impute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """First catalogue row per book with a missing average rating set to the global mean."""
    history = R.labelled_rows(read_table(spark, data_dir, "interactions"))
    first = R.first_book_rows(read_table(spark, data_dir, "books"))
    return I.fill_avg_rating(first, H.global_mean(history)).select("book_id", "avg_rating")


IMPUTE_DEFAULTS_SQL = f"""
WITH {HISTORY_CTE}, {FIRST_BOOKS_CTE}
SELECT book_id, coalesce(CAST(avg_rating AS DOUBLE), (SELECT g FROM gm)) AS avg_rating FROM first_books
"""


def impute_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interaction with the history statistics of its reader, book, author and genres
    (null where a key has none), then filled by the last-resort name rule: g for rating and encoding columns,
    else 0."""
    interactions = read_table(spark, data_dir, "interactions")
    history = R.labelled_rows(interactions)
    g = H.global_mean(history)
    users = H.user_temporal_table(history, g)
    books, book_genres = read_table(spark, data_dir, "books"), read_table(spark, data_dir, "book_genres")
    user_te = H.smoothed_target_means(history, books, g)
    te_user = user_te.filter(F.col("key_kind") == "user").select(F.col("key_id").alias("user_id"), F.col("te").alias("user_te"))
    te_book = user_te.filter(F.col("key_kind") == "book").select(F.col("key_id").alias("book_id"), F.col("te").alias("book_te"))
    te_author = user_te.filter(F.col("key_kind") == "author").select(F.col("key_id").alias("author_id"), F.col("te").alias("author_te"))
    authors = R.first_book_rows(books).select("book_id", "author_id")
    pairs = interactions.select("row_id", "user_id", "book_id")
    no_default = F.lit(None).cast("double")
    raw = (
        pairs.join(authors, "book_id", "left").join(te_author, "author_id", "left").drop("author_id")
        .join(H.user_genre_affinity(pairs, book_genres, H.user_genre_stats(history, book_genres), no_default), ["user_id", "book_id"], "left")
        .join(H.implicit_feedback_stats(interactions), "user_id", "left")
        .join(users, "user_id", "left")
        .join(te_user, "user_id", "left")
        .join(te_book, "book_id", "left")
    )
    return I.fill_by_name_rule(raw, g)


def categorical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code tables of reader gender, book language and publisher."""
    readers = read_table(spark, data_dir, "readers")
    first = R.first_book_rows(read_table(spark, data_dir, "books"))
    return E.category_code_tables(readers, first)


CATEGORICAL_ENCODE_SQL = f"""
WITH {FIRST_BOOKS_CTE},
vals AS (
    SELECT DISTINCT 'gender' AS column_name, coalesce(gender, '-1') AS value FROM readers
    UNION ALL
    SELECT DISTINCT 'language', coalesce(language, '-1') FROM first_books
    UNION ALL
    SELECT DISTINCT 'publisher', coalesce(publisher, '-1') FROM first_books
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM vals
"""


def narrow_numeric_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest numeric type for each numeric column of the interaction log."""
    interactions = read_table(spark, data_dir, "interactions")
    return E.narrowing_plan(spark, interactions, ["row_id", "user_id", "book_id", "has_read", "rating"])


NARROW_NUMERIC_SCHEMA_SQL = """
WITH t AS (
    SELECT row_id, user_id, book_id, CAST(has_read AS INTEGER) AS has_read,
           CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN NULL ELSE CAST(rating AS DOUBLE) END AS rating
    FROM interactions
),
p AS (
    SELECT 'row_id' AS column_name, CAST(min(row_id) AS DOUBLE) AS lo, CAST(max(row_id) AS DOUBLE) AS hi, 'int' AS kind FROM t
    UNION ALL SELECT 'user_id', min(user_id), max(user_id), 'int' FROM t
    UNION ALL SELECT 'book_id', min(book_id), max(book_id), 'int' FROM t
    UNION ALL SELECT 'has_read', min(has_read), max(has_read), 'int' FROM t
    UNION ALL SELECT 'rating', min(rating), max(rating), 'float' FROM t
)
SELECT column_name, lo AS min_value, hi AS max_value,
       CASE WHEN lo IS NULL THEN (CASE column_name WHEN 'has_read' THEN 'INT' WHEN 'rating' THEN 'DOUBLE' ELSE 'BIGINT' END)
            WHEN kind = 'float' THEN
                CASE WHEN lo > -3.4028234663852886e38 AND hi < 3.4028234663852886e38 THEN 'FLOAT' ELSE 'DOUBLE' END
            WHEN lo > -128 AND hi < 127 THEN 'TINYINT'
            WHEN lo > -32768 AND hi < 32767 THEN 'SMALLINT'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'INT'
            ELSE 'BIGINT' END AS narrowed_type
FROM p
"""
