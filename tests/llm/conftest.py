import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_documents(small_tables):
    return {r["doc_id"]: r["text"] for r in pq.read_table(f"{small_tables}/documents.parquet").to_pylist()}


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from a list of (doc_id, text), with columns whose names the operators use themselves."""

    def make(rows, partitions=3):
        rows = [(doc_id, text, "en", 1, "x") for doc_id, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, position int, key string").repartition(partitions)

    return make
