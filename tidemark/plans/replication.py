"""Batch replication jobs over a dump of the change topics.

Each job takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_paths import path_in_valid_json
from tidemark.operators.envelope import change_events, distinct_messages, rejected
from tidemark.operators.latest import latest_rows, latest_rows_applying_deletes
from tidemark.plans.common import decoded, instant_literal, messages, parsed
from tidemark.sources.messages import raw_message_staging as stage_raw
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS, USERS, TableSpec


def current_table(spark: SparkSession, tables_dir: str, spec: TableSpec, key: list[str] | None = None) -> DataFrame:
    """Latest image per replace key (or per ``key``) of one table; deletes keep the last image."""
    return latest_rows(decoded(spark, tables_dir, spec), key or list(spec.replace_key), spec.column_names)


def upsert_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every bank account: latest image per (registration_dt, id)."""
    return current_table(spark, tables_dir, BANK_ACCOUNTS)


def upsert_bank_accounts_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every account keyed by id alone, so a corrected registration time replaces the old row."""
    return current_table(spark, tables_dir, BANK_ACCOUNTS, ["id"])


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest name and status of every user; only the offset orders versions."""
    return current_table(spark, tables_dir, USERS)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One warehouse row per transaction, however often it was delivered."""
    return current_table(spark, tables_dir, TRANSACTIONS)


def apply_deletes_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accounts with deletes applied: an account whose latest change is a delete is gone."""
    p = parsed(spark, tables_dir, [BANK_ACCOUNTS.topic])
    events = change_events(p, BANK_ACCOUNTS)
    return latest_rows_applying_deletes(events, list(BANK_ACCOUNTS.replace_key), BANK_ACCOUNTS.column_names)


def _decoded_distinct(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    cols = spec.column_names + ["month", "partition", "offset"]
    return distinct_messages(decoded(spark, tables_dir, spec).select(*cols), ("partition", "offset"))


def decode_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted account message as a typed row with its offset, repeats once."""
    return _decoded_distinct(spark, tables_dir, BANK_ACCOUNTS)


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted transaction message as a typed row with its offset, repeats once."""
    return _decoded_distinct(spark, tables_dir, TRANSACTIONS)


def decode_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted user message as a typed row with its offset, repeats once."""
    return _decoded_distinct(spark, tables_dir, USERS)


def raw_message_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as one unparsed UTF-8 string with topic, partition, offset and broker time."""
    return stage_raw(messages(spark, tables_dir))


def extract_after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation and after-image (as compact JSON) of every message of any table, parsed once."""
    p = parsed(spark, tables_dir, after_as_text=True)
    has_payload = (
        F.when(F.col("outcome").isin("tombstone", "malformed"), F.lit(None).cast("boolean"))
        .otherwise(F.col("outcome") != "no_payload")
    )
    out = p.select("topic", "partition", "offset", "op", has_payload.alias("has_payload"), F.col("after").alias("after_json"))
    return distinct_messages(out)


def drop_delete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with a value except deletes; unparsable ones pass for later steps to reject."""
    p = parsed(spark, tables_dir).where((F.col("outcome") != "tombstone") & ~F.col("op").eqNullSafe("d"))
    return distinct_messages(p.select("topic", "partition", "offset"))


def require_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose JSON object has a top-level payload key, whatever its value."""
    p = parsed(spark, tables_dir).where(F.col("outcome").isin("deleted", "no_after", "accepted"))
    return distinct_messages(p.select("topic", "partition", "offset"))


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot become a warehouse row, with the reason and its text."""
    return distinct_messages(rejected(parsed(spark, tables_dir)))


def json_path_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text at payload.after.status of every message with a value."""
    m = messages(spark, tables_dir).where(F.col("value").isNotNull())
    out = m.select("topic", "partition", "offset", path_in_valid_json(F.col("value").cast("string"), "payload", "after", "status").alias("value_text"))
    return distinct_messages(out)


def topic_routing(spark: SparkSession, tables_dir: str, prefix: str = "postgres", include: tuple[str, ...] = ("main.transactions", "main.users")) -> DataFrame:
    """Keep changes of the listed schema.table names and name their topic prefix.schema.table."""
    p = parsed(spark, tables_dir, after_as_text=True)
    qualified = F.concat_ws(".", F.col("source_schema"), F.col("source_table"))
    kept = p.where(F.col("source_schema").isNotNull() & F.col("source_table").isNotNull() & qualified.isin(*include))
    out = kept.select(F.concat_ws(".", F.lit(prefix), qualified).alias("routed_topic"), "topic", "partition", "offset")
    return distinct_messages(out)


def account_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-09-30T23:59:59.999999Z") -> DataFrame:
    """Accounts as the warehouse knew them at a past broker time."""
    m = messages(spark, tables_dir, [BANK_ACCOUNTS.topic]).where(F.col("timestamp") <= instant_literal(as_of))
    from tidemark.operators.envelope import decode_rows, parse_changes

    versions = decode_rows(parse_changes(m), BANK_ACCOUNTS)
    return latest_rows(versions, list(BANK_ACCOUNTS.replace_key), BANK_ACCOUNTS.column_names)
