"""The corpus jobs by name: functions of (spark, tables_dir) over ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, contamination, credentials, fingerprints, language, lines, near_duplicates, pages, personal_data, quality, repeats
from tidemark.llm.training import held_out


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, those in passages that an earlier document has, and a digest of what is left."""
    left = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in each document."""
    return credentials.secret_digests(credentials.scan_secrets(table(spark, tables_dir, "documents")))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train_on(docs, table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the ``lang`` of documents outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    found = language.identify(docs, language.train_on(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document and digests of the ids and of the text they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.token_digests(bpe.encode_decode(table(spark, tables_dir, "documents"), file))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(table(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), width=2)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, those dropped because many documents have them, and a digest of what is left."""
    left = lines.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how like they and the next document are."""
    return fingerprints.compare_with_next(table(spark, tables_dir, "documents"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items of the benchmark."""
    return contamination.find_test_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in each document, and the words that reveal it."""
    return personal_data.span_digests(personal_data.sanitise(table(spark, tables_dir, "documents")))
