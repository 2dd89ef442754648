"""TF-IDF weights against a plain-Python computation over the same texts and vocabulary."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from shelfcast.operators import text as T
from shelfcast.plans import text_jobs as XJ

WORD = regex.compile(r"[\p{L}\p{N}_]{2,}")


def _weights(text, vocab):
    tokens = WORD.findall((text or "").lower())
    terms = tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
    counts = Counter(t for t in terms if t in vocab)
    raw = {vocab[t][0]: c * vocab[t][1] for t, c in counts.items()}
    norm = math.sqrt(sum(w * w for w in raw.values()))
    return {i: w / norm for i, w in raw.items()} if norm else {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tfidf_weights_equal_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    vocab = {r["term"]: (r["term_index"], r["idf"]) for r in XJ.tfidf_vocabulary(spark, data_dir).collect()}
    descriptions = spark.read.parquet(f"{data_dir}/book_descriptions.parquet").toPandas()
    last = descriptions.sort_values("row_id").groupby("book_id").tail(1)
    expected = {int(r.book_id): _weights(r.description, vocab) for r in last.itertuples()}
    got = {r["book_id"]: dict(r["tfidf"]) for r in XJ.tfidf_features(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for book, weights in got.items():
        assert set(weights) == set(expected[book]), book
        for i, w in weights.items():
            assert math.isclose(w, expected[book][i], rel_tol=1e-9, abs_tol=1e-12)
        total = sum(w * w for w in weights.values())
        assert weights == {} or math.isclose(total, 1.0, rel_tol=1e-9)


def test_terms_are_counted_in_small_tasks(spark, tmp_path, monkeypatch):
    texts = spark.range(1_000).select(F.col("id").alias("row_id"), F.concat(F.lit("one two one two "), "id").alias("description"))
    texts.write.parquet(f"{tmp_path}/texts")
    stored = spark.read.parquet(f"{tmp_path}/texts")
    monkeypatch.setattr(T, "COUNTED_BYTES", T.stored_bytes(stored) // 40)
    for frame in (stored, texts.union(texts)):
        found = T.description_terms(frame, ["row_id"]).withColumn("task", F.spark_partition_id())
        twice = 1 if frame is stored else 2
        assert {r.term: r.term_count for r in found.where("row_id = 7").collect()} == {
            "one": 2 * twice, "two": 2 * twice, "one two": 2 * twice, "two one": twice
        }
        if frame is stored:
            assert found.groupBy("task").agg(F.countDistinct("row_id").alias("n")).agg(F.max("n")).first()[0] < 100
