"""The corpus pipeline on a small folder of tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_documents_without_labels_stay(spark):
    texts = ["Some words", "日本語", "12 + 3!", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert {row.text for row in corpus_pipeline.in_a_language(spark, docs, "").collect()} == {*texts[:2]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_stages(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    found = corpus_pipeline.run(spark, path)
    assert found.columns == [*docs.columns, "ids", "n_tokens", "intact"]
    assert found.where("not intact or n_tokens = 0").count() == 0
    assert 0.5 * docs.count() < found.count() == found.select("doc_id").distinct().count() <= docs.count()
