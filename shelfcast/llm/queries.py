"""Jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    byte_bpe,
    jaccard_join,
    line_spread,
    neighbours,
    packing,
    piece_bpe,
    private_spans,
    quality_forest,
    repeated_windows,
    target_sampling,
    toxicity,
    url_models,
)
from shelfcast.sources.tables import table_path

# Hosts with a path start, and what becomes of their pages; subdomains are included.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = byte_bpe.encode_documents(read_corpus(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count and digests of the ids and of the decoded text of every document."""
    encoded = piece_bpe.encode_pieces(read_corpus(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like the benchmark texts, and which are drawn for that."""
    return target_sampling.resample_towards(
        read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document's ids lies in the packed training sequences."""
    pieces = packing.pack_documents(read_corpus(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep or block every page, by its URL."""
    judged = url_models.judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    documents, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    judged = quality_forest.judge_documents(documents, labels)
    return judged.select("doc_id", *quality_forest.COUNTS, "base_failed", "kept", "anomaly")


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and label of every document, from a model of the labels outside a held-out fifth."""
    documents = read_corpus(spark, data_dir, "documents")
    return toxicity.score_documents(documents, toxicity.learn_toxicity(documents, read_corpus(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(read_corpus(spark, data_dir, "documents"))


def without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of what is left."""
    kept = repeated_windows.remove_repeated_windows(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_widespread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return line_spread.remove_widespread_lines(read_corpus(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, among all others."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, counted by kind."""
    documents = read_corpus(spark, data_dir, "documents")
    found = private_spans.find_spans(documents, private_spans.learn_tagger(documents))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in private_spans.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
