import os

import pytest

from matchday.llm import queries


@pytest.mark.parametrize("name", ["document_secrets", "document_quality", "benchmark_leaks", "repeated_lines", "unigram_token_counts"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_row_for_each_document(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    documents = spark.read.parquet(f"{path}/documents.parquet")
    assert getattr(queries, name)(spark, path).count() == documents.count()
