"""From raw documents to training tokens, in stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, the last one their tokens. Its
result is written as Parquet and read again before the next stage. A run in a folder that an earlier one was given goes on
after the last stage that finished there. Null texts, repeated rows and empty tables are treated as each stage's operator says.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, contamination, language, lines, near_duplicates
from tidemark.session import scratch_dir
from tidemark.streaming.replication import read_or_none

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A document whose best language has a lower mean probability than this is in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents have; texts without letters go.

    Without labelled documents to learn from, every document that has a letter is kept.
    """
    net = language.train_on(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify(docs, net, COLUMNS)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without long lines that at least five have; one of them keeps each line."""
    left = lines.drop_repeated_lines(docs, carry=("doc_id", "lang", "source"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all that have none."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    found = contamination.find_test_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), their number, and the text they decode to."""
    coded = bpe.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_shared_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    ``folder`` must be shared by all executors and serve one input only; without it, every run has a new one.
    """
    folder, docs = folder or scratch_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    finished = read_or_none(lambda: spark.read.schema("stage int, path string").json(f"{folder}/finished"))
    paths = {} if finished is None else dict(finished.collect())
    for number, (_, stage) in enumerate(STAGES):
        if number not in paths:
            paths[number] = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(paths[number])
            spark.createDataFrame([(number, paths[number])], "stage int, path string").coalesce(1).write.mode("append").json(f"{folder}/finished")
        docs = spark.read.parquet(paths[number])
    return docs
