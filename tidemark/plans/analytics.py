"""Reporting and monitoring jobs over the replicated tables and the raw change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timestamps as ts_fn
from tidemark.functions.timestamps import utc_date, utc_month
from tidemark.operators import reports
from tidemark.operators.envelope import distinct_messages
from tidemark.operators.history import version_history
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import decoded, messages, parsed, table_path
from tidemark.plans.replication import current_table
from tidemark.sources.dimension_files import bank_load, load_banks, load_currencies
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS, USERS

MONEY = "decimal(19,4)"


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_table(spark, tables_dir, TRANSACTIONS)


def daily_transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount per UTC day and status."""
    return reports.daily_transaction_totals(_transactions(spark, tables_dir))


def monthly_account_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money sent and received and transfers per account and month (successful transfers)."""
    return reports.monthly_account_turnover(_transactions(spark, tables_dir))


def top_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts that received the most in successful transfers."""
    return reports.top_beneficiaries(_transactions(spark, tables_dir), 10)


def self_transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions from an account to itself, any status."""
    return reports.self_transfer_report(_transactions(spark, tables_dir))


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC yyyymm partition value of every replicated transaction."""
    return _transactions(spark, tables_dir).select("id", "transaction_dt", utc_month(F.col("transaction_dt")).alias("month"))


def approx_distinct_payers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying accounts per beneficiary and month."""
    return reports.approx_distinct_payers(_transactions(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of successful amounts per month."""
    return reports.approx_amount_quantiles(_transactions(spark, tables_dir))


def end_of_day_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance per account and UTC day on which it changed."""
    versions = distinct_messages(decoded(spark, tables_dir, BANK_ACCOUNTS).select("id", "balance", "update_dt", "partition", "offset"), ("partition", "offset"))
    return reports.end_of_day_balances(versions)


def late_change_month_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse months touched by changes that arrived in a later month."""
    return reports.late_change_month_audit(decoded(spark, tables_dir, BANK_ACCOUNTS, with_broker_time=True))


def account_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted version of each account with its validity interval in offsets.

    Versions and deletes of one id are ordered by offset; a version is valid until the id's
    next accepted image or delete.
    """
    p = parsed(spark, tables_dir, [BANK_ACCOUNTS.topic])
    from tidemark.operators.envelope import decode_rows, deletes

    images = decode_rows(p, BANK_ACCOUNTS).select("id", "balance", "status", "update_dt", "registration_dt", "partition", "offset", F.lit(True).alias("_image"))
    dels = deletes(p, BANK_ACCOUNTS).select("id", F.lit(None).cast(MONEY).alias("balance"), F.lit(None).cast("string").alias("status"), F.lit(None).cast("timestamp").alias("update_dt"), F.lit(None).cast("timestamp").alias("registration_dt"), "partition", "offset", F.lit(False).alias("_image"))
    events = distinct_messages(images.unionByName(dels), ("partition", "offset"))
    linked = version_history(events, "id", ["offset", "partition"], "_image")
    return linked.where(F.col("_image")).select(
        "id", "version", "balance", "status", "update_dt", "registration_dt",
        F.col("offset").alias("valid_from_offset"), F.col("next_offset").alias("valid_to_offset"),
        F.coalesce(~F.col("next__image"), F.lit(False)).alias("is_deleted_after"),
    )


def replication_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker time minus source commit time, nearest-rank p50/p95/p99 and max per topic and day."""
    p = parsed(spark, tables_dir, after_as_text=True).where(F.col("source_ts_ms").isNotNull())
    lag = distinct_messages(p.select("topic", "partition", "offset", "timestamp", "source_ts_ms")).select(
        "topic",
        utc_date(F.col("timestamp")).alias("day"),
        (F.floor(F.unix_micros(F.col("timestamp")) / 1000) - F.col("source_ts_ms")).cast("long").alias("lag_ms"),
    )
    r = reports.nearest_rank_percentiles(lag, ["topic", "day"], "lag_ms", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    return r.select("topic", "day", F.col("messages").cast("long"), "p50_ms", "p95_ms", "p99_ms", F.col("max_lag_ms").alias("max_ms"))


def change_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events per topic, operation and broker month."""
    p = parsed(spark, tables_dir, after_as_text=True)
    op = (
        F.when(F.col("outcome") == "tombstone", F.lit("tombstone"))
        .when(F.col("outcome") == "malformed", F.lit("invalid"))
        .when(F.col("outcome") == "no_payload", F.coalesce(F.col("top_op"), F.lit("invalid")))
        .otherwise(F.coalesce(F.col("op"), F.lit("invalid")))
    )
    d = distinct_messages(p.select("topic", "partition", "offset", "timestamp", op.alias("op")))
    return d.groupBy("topic", "op", utc_month(F.col("timestamp")).alias("month")).agg(F.count(F.lit(1)).alias("messages"))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, distinct messages, exact copies, content re-sent under a new offset, keys."""
    m = messages(spark, tables_dir)
    # Exact copies collapse per position first (map-side), then each position counts once.
    pos = m.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"), F.first("key").alias("key"), F.first("value").alias("value"))
    # A message is re-sent when the same (key, value) sits at a lower offset of the same partition:
    # every position of a (key, value) group except its first counts.
    content = pos.where(F.col("key").isNotNull() & F.col("value").isNotNull()).groupBy(
        "topic", "partition", F.xxhash64("key", "value").alias("_h"), "key", "value"
    ).agg(F.count(F.lit(1)).alias("_n"))
    resent = content.groupBy("topic").agg(F.sum(F.col("_n") - 1).alias("resent"))
    keys = pos.groupBy("topic").agg(F.count_distinct("key").alias("keys"))
    base = pos.groupBy("topic").agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("messages"))
    out = base.join(resent, "topic", "left").join(keys, "topic", "left")
    return out.select(
        "topic", F.col("rows").cast("long"), F.col("messages").cast("long"), (F.col("rows") - F.col("messages")).cast("long").alias("exact_copies"),
        F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"), F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys"),
    )


def _instant_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidemark.functions.json_paths import json_path_string

    v = messages(spark, tables_dir).where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("t"))
    v = v.where(F.json_object_keys(F.col("t")).isNotNull())
    texts = v.select(F.explode(F.array(*[json_path_string(F.col("t"), "payload", "after", c) for c in ("update_dt", "registration_dt", "transaction_dt")])).alias("raw"))
    return texts.where(F.col("raw").isNotNull()).distinct()


def parse_timestamp_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct instant text in the messages, parsed leniently to UTC."""
    return _instant_texts(spark, tables_dir).select("raw", ts_fn.parse_timestamp_lenient(F.col("raw")).alias("parsed"))


def parse_timestamp_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct instant text, accepted only as ISO text with a fraction and a Z."""
    return _instant_texts(spark, tables_dir).select("raw", ts_fn.parse_timestamp_strict(F.col("raw")).alias("parsed"))


def money_to_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct money number text in the messages and its decimal(19,4) value (null beyond 15 integer digits)."""
    from tidemark.functions.json_paths import is_json_number, path_in_valid_json

    m = messages(spark, tables_dir, [TRANSACTIONS.topic, BANK_ACCOUNTS.topic]).where(F.col("value").isNotNull())
    t = F.col("value").cast("string")
    number = lambda column: F.when(is_json_number(t, "payload", "after", column), path_in_valid_json(t, "payload", "after", column))
    raw = F.when(F.col("topic") == TRANSACTIONS.topic, number("amount")).otherwise(number("balance"))
    # Behind a generator, so that the filter does not read the JSON a second time.
    texts = m.select(F.explode(F.array(raw)).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    # Parse the text as a JSON number into decimal(19,4): half-up rounding, exponents read, overflow null.
    return texts.select("raw", F.from_json(F.concat(F.lit('{"v":'), F.col("raw"), F.lit("}")), "v decimal(19,4)")["v"].alias("amount"))


def json_path_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text at payload.after.status of every message with a value."""
    from tidemark.plans.replication import json_path_status

    return json_path_status(spark, tables_dir)


def csv_load_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed currency list by column position, codes as text."""
    return load_currencies(spark.read.parquet(table_path(tables_dir, "dimension_files"))).select("line_no", "alpha_code", "numeric_code", "currency")


def csv_load_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bank list, one row per data line."""
    return load_banks(spark.read.parquet(table_path(tables_dir, "dimension_files")))


def upsert_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank loads merged on (mfo, name): the branch of the latest load holding each pair."""
    banks = load_banks(spark.read.parquet(table_path(tables_dir, "dimension_files")))
    return latest_rows(banks, ["mfo", "name"], ["mfo", "name", "branch"], order=("loaded_dt", "line_no"))


def accounts_per_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accounts and total balance per bank, named from the latest bank list."""
    accounts = current_table(spark, tables_dir, BANK_ACCOUNTS, ["id"])
    per_bank = accounts.groupBy("bank_id").agg(F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("_total"), F.sum("balance").cast(MONEY).alias("total_balance"))
    banks = bank_load(spark.read.parquet(table_path(tables_dir, "dimension_files")), "latest")
    names = latest_rows(banks, ["mfo"], ["mfo", "name"], order=("line_no",))
    j = per_bank.join(names, per_bank["bank_id"] == names["mfo"], "left")
    return j.select("bank_id", F.col("name").alias("bank_name"), "accounts", "total_balance")


def user_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: status, accounts, blocked accounts and total balance; account owners without a user row too."""
    users = current_table(spark, tables_dir, USERS, ["id"]).select(F.col("id").alias("user_id"), F.col("status").alias("user_status"))
    accounts = current_table(spark, tables_dir, BANK_ACCOUNTS, ["id"])
    per_user = accounts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("status") == "BLOCKED", 1)).alias("blocked_accounts"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("total_balance"),
    )
    j = users.join(per_user, users["user_id"].eqNullSafe(per_user["user_id"]), "full_outer")
    return j.select(
        F.coalesce(users["user_id"], per_user["user_id"]).alias("user_id"),
        "user_status",
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.col("blocked_accounts"), F.lit(0)).cast("long").alias("blocked_accounts"),
        F.coalesce(F.col("total_balance"), F.lit(0).cast(MONEY)).alias("total_balance"),
    )


def balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose replicated balance differs from earliest balance + successful credits - debits."""
    versions = decoded(spark, tables_dir, BANK_ACCOUNTS).where(F.col("id").isNotNull())
    # Opening (lowest offset) and current (highest offset) balance per id in one aggregation.
    order = F.struct("offset", "partition")
    ends = versions.groupBy("id").agg(F.min_by(F.col("balance"), order).alias("opening"), F.max_by(F.col("balance"), order).alias("actual"))
    legs = reports.transfer_legs(reports.successful(_transactions(spark, tables_dir)))
    net = legs.where(F.col("account_id").isNotNull()).groupBy(F.col("account_id").alias("id")).agg(
        (F.coalesce(F.sum("received"), F.lit(0)) - F.coalesce(F.sum("sent"), F.lit(0))).alias("net")
    )
    j = ends.join(net, "id", "left")
    expected = (F.col("opening") + F.coalesce(F.col("net"), F.lit(0))).cast(MONEY)
    out = j.select("id", expected.alias("expected"), F.col("actual").cast(MONEY).alias("actual"))
    out = out.withColumn("difference", (F.col("actual") - F.col("expected")).cast(MONEY))
    return out.where(F.col("difference").isNull() | (F.col("difference") != 0))


def registration_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each registration month still send money in each later month, and how often."""
    users, accounts = (current_table(spark, tables_dir, spec, ["id"]) for spec in (USERS, BANK_ACCOUNTS))
    return reports.cohort_retention(users, accounts, current_table(spark, tables_dir, TRANSACTIONS))
