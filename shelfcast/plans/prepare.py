"""Feature preparation: load and merge the raw inputs, add static book features, write.

One lazy plan per step. Book-level features (catalogue attributes, genre count, TF-IDF
weights, text vector) are first combined into one table keyed by book, so the large
interaction table is joined once to readers and once to books.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.expr import fixed_width
from shelfcast.operators import history as H
from shelfcast.operators import impute as I
from shelfcast.operators import rows as R
from shelfcast.operators import text as T
from shelfcast.operators.encode import apply_narrowing, narrowing_plan
from shelfcast.operators.spread import HeavyKeys, heavy_keys, join_lookup
from shelfcast.operators.vectors import DEFAULT_DIM
from shelfcast.session import fixed_folder
from shelfcast.sources import storage
from shelfcast.sources.tables import read_table, table_path

FEATURE_COLUMNS = [
    "source", "row_id", "user_id", "book_id", "has_read", "rating", "event_time", "gender", "age",
    "author_id", "publication_year", "language", "publisher", "avg_rating", "book_genres_count",
    "tfidf", "vector",
]


@dataclass
class Inputs:
    """The raw inputs, typed, with the enriched interactions-plus-test-pairs table."""

    interactions: DataFrame
    pairs: DataFrame
    readers: DataFrame
    books: DataFrame
    book_genres: DataFrame
    genres: DataFrame
    descriptions: DataFrame
    vectors: DataFrame
    merged: DataFrame


def load_inputs(spark: SparkSession, data_dir: str, interactions: DataFrame | None = None) -> Inputs:
    """Read every input with its declared types and build the enriched table: each interaction
    (source 'train') and pair to score (source 'test') with reader and first catalogue row.
    ``interactions``, for example a cleaned log, stands in for the stored table."""
    t = {name: read_table(spark, data_dir, name) for name in
         ["interactions", "test_pairs", "readers", "books", "book_genres", "genres", "book_descriptions", "book_vectors"]}
    if interactions is not None:
        t["interactions"] = interactions
    stacked = R.tagged_union(t["interactions"], t["test_pairs"])
    merged = R.enrich_dimensions(stacked, t["readers"], t["books"])
    return Inputs(t["interactions"], t["test_pairs"], t["readers"], t["books"], t["book_genres"], t["genres"],
                  t["book_descriptions"], t["book_vectors"], merged)


def vocabulary_for(spark: SparkSession, data_dir: str, inputs: Inputs, settings: T.VocabularySettings,
                   reuse: bool = True) -> DataFrame:
    """The fitted vocabulary, reused from the shared work folder when it was saved from the
    same input files with the same settings, otherwise fitted and saved."""
    history = R.labelled_rows(inputs.interactions)

    def build() -> DataFrame:
        return T.fit_vocabulary(T.training_corpus(inputs.descriptions, history), settings)

    if not reuse:
        return build()
    manifest = {
        "inputs": storage.input_versions(
            spark, [table_path(data_dir, "interactions"), table_path(data_dir, "book_descriptions")]
        ),
        "settings": settings.as_dict(),
    }
    return storage.reuse_or_build(spark, fixed_folder(spark, f"vocabulary-{dataset_key(data_dir)}"), manifest, build)


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, so saved tables of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


FEATURE_INPUTS = ["interactions", "test_pairs", "readers", "books", "book_genres", "book_descriptions", "book_vectors"]


def book_feature_table(inputs: Inputs, vocabulary: DataFrame, g, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per known book: filled catalogue attributes, genre count, TF-IDF map, vector."""
    first = I.fill_categories(R.first_book_rows(inputs.books).select("book_id", *R.BOOK_ATTRIBUTES))
    first = I.fill_avg_rating(first, g)
    genre_counts = H.book_genre_count(inputs.book_genres)
    weights = T.tfidf_weights(inputs.descriptions, vocabulary)
    vectors = inputs.vectors.select("book_id", "vector")
    keys = (
        first.select("book_id")
        .unionByName(genre_counts.select("book_id"))
        .unionByName(weights.select("book_id"))
        .unionByName(vectors.select("book_id"))
        .distinct()
    )
    return (
        keys.join(first, "book_id", "left")
        .join(genre_counts, "book_id", "left")
        .join(weights, "book_id", "left")
        .join(vectors, "book_id", "left")
    )


def static_features(spark: SparkSession, data_dir: str, reuse_vocabulary: bool = True,
                    settings: T.VocabularySettings = T.VocabularySettings(), dim: int = DEFAULT_DIM,
                    interactions: DataFrame | None = None, with_ratings: bool = False) -> DataFrame:
    """Static feature rows of interactions and pairs to score, without history statistics unless
    ``with_ratings`` adds those of :data:`RATING_COLUMNS`.

    Fills: age with the exact median over all output rows, avg_rating with g, missing numeric
    categories with -1 and text categories with '-1', genre count 0, empty TF-IDF map, zero
    vector.
    """
    inputs = load_inputs(spark, data_dir, interactions)
    history = R.labelled_rows(inputs.interactions)
    g = H.global_mean(history)
    stacked = R.tagged_union(inputs.interactions, inputs.pairs)
    median = I.median_age(stacked, inputs.readers)
    vocabulary = vocabulary_for(spark, data_dir, inputs, settings, reuse_vocabulary and interactions is None)
    books = book_feature_table(inputs, vocabulary, g, dim)
    readers = inputs.readers.select("user_id", "gender", "age")
    heavy = heavy_keys(stacked, "user_id", "book_id")
    if with_ratings:
        stacked = add_rating_statistics(stacked, history, inputs.books, g, heavy)
    rows = join_lookup(join_lookup(stacked, readers, "user_id", heavy), books, "book_id", heavy, wide=True)
    filled = I.fill_categories(I.fill_age(rows, median))
    filled = I.fill_avg_rating(filled, g).withColumns({
        "book_genres_count": F.coalesce(F.col("book_genres_count"), F.lit(0)).cast("bigint"),
        "tfidf": F.coalesce(F.col("tfidf"), F.create_map().cast("map<int,double>")),
        "vector": fixed_width(F.col("vector"), dim),
    })
    return filled.select(*FEATURE_COLUMNS, *(RATING_COLUMNS if with_ratings else []))


RATING_COLUMNS = ["user_mean_rating", "user_ratings_count", "book_mean_rating", "book_ratings_count", "author_mean_rating"]


def add_rating_statistics(rows: DataFrame, history: DataFrame, books: DataFrame, g, heavy: HeavyKeys) -> DataFrame:
    """Reader, book and author rating statistics from all history, a row's own rating included.

    Keys without ratings get the global mean and count 0. Books without a known author form no
    group: they get the global mean too. Rows are still narrow here, and authors are looked up by
    book, so two joins do.
    """
    authors = H.author_rating_stats(history, books).where(F.col("author_id") != H.UNKNOWN_AUTHOR)
    by_book = H.rating_stats(history, "book_id", "book_mean_rating", "book_ratings_count").join(
        H.book_authors(books).join(authors, "author_id").drop("author_id"), "book_id", "full"
    )
    by_user = H.rating_stats(history, "user_id", "user_mean_rating", "user_ratings_count")
    joined = join_lookup(join_lookup(rows, by_user, "user_id", heavy), by_book, "book_id", heavy)
    return joined.withColumns({
        name: F.coalesce(F.col(name), F.lit(0) if name.endswith("_count") else g) for name in RATING_COLUMNS
    })


def static_features_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The static feature rows with reader, book and author rating statistics."""
    return static_features(spark, data_dir, with_ratings=True)


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return fixed_folder(spark, f"features-{dataset_key(data_dir)}")


def read_features(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """The written feature table (only ``source`` rows if given; pruned to that partition)."""
    df = storage.read_table_at(spark, path)
    if source is not None:
        df = df.filter(F.col("source") == source)
    return df.select(*FEATURE_COLUMNS)


def prepare_features(
    spark: SparkSession, data_dir: str, path: str | None = None, interactions: DataFrame | None = None
) -> DataFrame:
    """Build the static features, write them split by source, and return the written table.

    With ``interactions`` in place of the stored log, give a ``path`` of its own.
    """
    target = path or feature_table_path(spark, data_dir)
    about = feature_manifest(spark, data_dir)
    storage.write_partitioned(static_features(spark, data_dir, interactions=interactions), target, about=about)
    return read_features(spark, target)


def feature_manifest(spark: SparkSession, data_dir: str) -> dict:
    return {
        "format": storage.TABLE_FORMAT,
        "inputs": storage.input_versions(spark, [table_path(data_dir, t) for t in FEATURE_INPUTS]),
    }


def ensure_features(spark: SparkSession, data_dir: str) -> str:
    """Path of an up-to-date feature table for ``data_dir``: the written one when its inputs
    are unchanged since it was written, otherwise a fresh write."""
    path = feature_table_path(spark, data_dir)
    saved = storage.latest_version(spark, path)
    if saved is None or saved["about"] != feature_manifest(spark, data_dir):
        prepare_features(spark, data_dir, path)
    return path


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The static feature table after a write and a read back."""
    return prepare_features(spark, data_dir)


def train_rows_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature table's interaction rows; the table is written first when missing."""
    return read_features(spark, ensure_features(spark, data_dir), source=R.SOURCE_TRAIN)


NARROWED_COLUMNS = [
    "row_id", "user_id", "book_id", "has_read", "author_id", "book_genres_count",
    "rating", "age", "publication_year", "avg_rating",
]


def ensure_narrowed(spark: SparkSession, data_dir: str) -> str:
    """Place of the feature table's interaction rows in the smallest column types that hold them.

    One pass profiles all columns, then the rows are written once for every later training run.
    """
    features = ensure_features(spark, data_dir)
    about = {"rows_of": storage.latest_version(spark, features)["folder"]}
    place = fixed_folder(spark, f"narrowed-{dataset_key(data_dir)}")
    saved = storage.latest_version(spark, place)
    if saved is None or saved["about"] != about:
        rows = read_features(spark, features, R.SOURCE_TRAIN)
        plan = narrowing_plan(spark, rows, NARROWED_COLUMNS).collect()
        storage.publish(spark, place, apply_narrowing(rows, plan).write.parquet, about)
    return place


def narrow_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type, row count and range of every numeric column of the narrowed training rows."""
    stored = storage.read_table_at(spark, ensure_narrowed(spark, data_dir))
    kinds = {name: stored.schema[name].dataType.simpleString().upper() for name in NARROWED_COLUMNS}
    ranges = [F.struct(
        F.lit(name).alias("column_name"), F.lit(kinds[name]).alias("stored_type"), F.count(F.lit(1)).alias("row_count"),
        F.min(name).cast("double").alias("min_value"), F.max(name).cast("double").alias("max_value"),
    ) for name in NARROWED_COLUMNS]
    return stored.agg(F.array(*ranges).alias("columns")).select(F.inline("columns"))


def load_and_merge(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The enriched table with the genre links, genre list and descriptions beside it."""
    inputs = load_inputs(spark, data_dir)
    return inputs.merged, inputs.book_genres, inputs.genres, inputs.descriptions


# The static feature rows without the TF-IDF map (whose weights the text tests check).
STATIC_FEATURES_WITHOUT_WEIGHTS_SQL = """
WITH interactions_typed AS (
    SELECT row_id, user_id, book_id, CAST(has_read AS INTEGER) AS has_read,
           CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN NULL ELSE CAST(rating AS DOUBLE) END AS rating, event_time
    FROM interactions
),
gm AS (SELECT avg(rating) AS g FROM interactions_typed WHERE has_read = 1),
stacked AS (
    SELECT 'train' AS source, * FROM interactions_typed
    UNION ALL
    SELECT 'test', row_id, user_id, book_id, NULL, NULL, NULL FROM test_pairs
),
joined AS (
    SELECT s.*, r.gender, CASE WHEN isnan(CAST(r.age AS DOUBLE)) THEN NULL ELSE CAST(r.age AS DOUBLE) END AS age
    FROM stacked s LEFT JOIN readers r ON r.user_id = s.user_id
),
med AS (SELECT median(age) AS m FROM joined),
first_books AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_id) AS rn FROM books) WHERE rn = 1
),
gc AS (SELECT book_id, count(genre_id) AS c FROM book_genres GROUP BY book_id)
SELECT j.source, j.row_id, j.user_id, j.book_id, j.has_read, j.rating, j.event_time,
       coalesce(j.gender, '-1') AS gender, coalesce(j.age, (SELECT m FROM med)) AS age,
       coalesce(b.author_id, -1) AS author_id,
       coalesce(CASE WHEN isnan(CAST(b.publication_year AS DOUBLE)) THEN NULL ELSE CAST(b.publication_year AS DOUBLE) END, -1)
           AS publication_year,
       coalesce(b.language, '-1') AS language, coalesce(b.publisher, '-1') AS publisher,
       coalesce(CASE WHEN isnan(CAST(b.avg_rating AS DOUBLE)) THEN NULL ELSE CAST(b.avg_rating AS DOUBLE) END,
                (SELECT g FROM gm)) AS avg_rating,
       coalesce(gc.c, 0) AS book_genres_count,
       list_resize(coalesce(v.vector, []::FLOAT[]), 32, 0::FLOAT) AS vector
FROM joined j
LEFT JOIN first_books b ON b.book_id = j.book_id
LEFT JOIN gc ON gc.book_id = j.book_id
LEFT JOIN book_vectors v ON v.book_id = j.book_id
"""

STATIC_FEATURES_WITH_RATINGS_SQL = f"""
WITH base AS ({STATIC_FEATURES_WITHOUT_WEIGHTS_SQL}),
h AS (SELECT user_id, book_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating FROM interactions WHERE has_read = 1),
gm AS (SELECT avg(rating) AS g FROM h),
us AS (SELECT user_id, avg(rating) AS m, count(rating) AS n FROM h GROUP BY user_id),
bs AS (SELECT book_id, avg(rating) AS m, count(rating) AS n FROM h GROUP BY book_id),
fb AS (SELECT book_id, min(row_id) AS first_row FROM books GROUP BY book_id),
au AS (SELECT fb.book_id, b.author_id FROM fb JOIN books b ON b.book_id = fb.book_id AND b.row_id = fb.first_row
       WHERE b.author_id IS NOT NULL),
aus AS (SELECT author_id, avg(rating) AS m FROM h JOIN au USING (book_id) GROUP BY author_id)
SELECT base.*, coalesce(us.m, g) AS user_mean_rating, coalesce(us.n, 0) AS user_ratings_count, coalesce(bs.m, g) AS book_mean_rating,
       coalesce(bs.n, 0) AS book_ratings_count, coalesce(aus.m, g) AS author_mean_rating
FROM base CROSS JOIN gm LEFT JOIN us ON us.user_id = base.user_id LEFT JOIN bs ON bs.book_id = base.book_id
LEFT JOIN au ON au.book_id = base.book_id LEFT JOIN aus ON aus.author_id = au.author_id
"""
