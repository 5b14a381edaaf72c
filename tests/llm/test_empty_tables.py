"""Each corpus operator gives an empty result, with its columns, for tables without rows."""

import os

import pytest

import corpus_pipeline
from feedscope.llm import  near_copies, search

DOCUMENTS = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_pipeline_on_no_documents(spark, documents, scratch_dir):
    documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == [*documents.columns, "shard"] and result.collect() == []
