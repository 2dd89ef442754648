"""Every corpus operator on tables without rows."""

import pytest

import corpus_pipeline
from corpus import SCHEMA, documents
from shelfcast.llm import (
    byte_bpe, line_spread, neighbours, packing, private_spans, quality_forest, repeated_windows, toxicity, url_models,
)

LABELS = "doc_id long, quality int, toxic int"


def learned_toxicity(docs, labels):
    return toxicity.score_documents(docs, toxicity.learn_toxicity(docs, labels))


@pytest.mark.parametrize("run", [
    lambda docs, labels: byte_bpe.encode_documents(docs),
    lambda docs, labels: line_spread.remove_widespread_lines(docs),
    lambda docs, labels: packing.pack_documents(docs),
    learned_toxicity,
    lambda docs, labels: private_spans.find_spans(docs, private_spans.learn_tagger(docs)),
    lambda docs, labels: repeated_windows.remove_repeated_windows(docs),
    lambda docs, labels: quality_forest.judge_documents(docs, labels),
], ids=["bytes", "lines", "packing", "toxicity", "private", "windows", "quality"])
def test_documents_without_rows(spark, run):
    assert run(documents(spark, []), spark.createDataFrame([], LABELS)).count() == 0


def test_vectors_and_pages_without_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, score double, rank int")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    assert url_models.judge_urls(spark.createDataFrame([], "page_id long, url string, host string"), []).count() == 0


def test_pipeline_without_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
