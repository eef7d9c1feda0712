"""Model-backed jobs: customer segments, transfer failure risk and account blocking risk.

Features are stored once before a model is fitted, as fitting reads them many times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_month
from tidemark.operators import models
from tidemark.operators.envelope import decode_rows, distinct_messages, parse_changes
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import decoded, instant_literal, messages, table_path
from tidemark.plans.replication import current_table
from tidemark.session import shared_dir
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS


def _account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = decoded(spark, tables_dir, BANK_ACCOUNTS).select("id", "status", "balance", "update_dt", "partition", "offset")
    return distinct_messages(images, ("partition", "offset"))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """K-means segments of customers by transfer volume, frequency, counterparties and balance over all their accounts."""
    shared_dir(spark)
    tx = current_table(spark, tables_dir, TRANSACTIONS)
    accounts = current_table(spark, tables_dir, BANK_ACCOUNTS, ["id"])
    return models.customer_segments(models.customer_behaviour(tx, accounts).checkpoint(), k=k)


def failed_transfer_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train P(FAILED) on replicated transfers and score the pending transfer requests.

    Returns one row per distinct request with its failure probability and the model's AUC on
    a held-out fifth of the replicated transfers.
    """
    shared_dir(spark)
    tx = current_table(spark, tables_dir, TRANSACTIONS)
    requests = spark.read.parquet(table_path(tables_dir, "transfer_requests")).dropDuplicates(["request_id"])
    req = requests.select(F.col("request_id").cast("string").alias("id"), "originator", "beneficiary", "amount", F.col("requested_dt").alias("transaction_dt"))
    feats = models.transfer_features(tx, _account_versions(spark, tables_dir), req).checkpoint()
    model, auc = models.train_failure_model(feats.where("not is_request"))
    scored = models.score_failure(model, feats.where("is_request")).select(F.col("id").cast("long").alias("request_id"), "p_failed")
    return scored.join(requests.select("request_id", "originator", "beneficiary", "amount"), "request_id").select(
        "request_id", "originator", "beneficiary", "amount", "p_failed", F.lit(auc).cast("double").alias("heldout_auc")
    )


def account_block_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each account that is ACTIVE at the end of the latest month is BLOCKED or TERMINATED the month after."""
    shared_dir(spark)
    versions = _account_versions(spark, tables_dir).checkpoint()
    last = versions.agg(F.max(utc_month(F.col("update_dt")))).first()[0]
    if last is None:
        return versions.select("id", F.lit(0).alias("month"), F.lit(0.0).alias("p_block")).limit(0)
    states = models.monthly_account_states(versions, current_table(spark, tables_dir, TRANSACTIONS), int(last))
    return models.predict_blocking(models.block_training_rows(states).checkpoint(), int(last))


def predict_inactive_customers(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2025, 12, 1), months_learned: int = 6) -> DataFrame:
    """Probability that each customer sends no money in a month, learned from how customers went on in the months before it.

    The model and its features see only messages that had arrived when the month began, and of those only earlier
    transfers. ``last_sent_dt``, ``sent_90d`` and the outcome ``inactive`` come from all messages.
    """
    shared_dir(spark)
    begin = instant_literal(month.isoformat())
    arrived = parse_changes(messages(spark, tables_dir, [BANK_ACCOUNTS.topic, TRANSACTIONS.topic]).where(F.col("timestamp") < begin))
    known_accounts = latest_rows(decode_rows(arrived, BANK_ACCOUNTS), ["id"], BANK_ACCOUNTS.column_names)
    known_transfers = latest_rows(decode_rows(arrived, TRANSACTIONS), list(TRANSACTIONS.replace_key), TRANSACTIONS.column_names).where(F.col("transaction_dt") < begin)
    number = month.year * 12 + month.month - 1
    starts = [dt.date(n // 12, n % 12 + 1, 1) for n in range(number - months_learned, number + 1)]
    known = models.customer_months(known_accounts, known_transfers, starts).checkpoint()
    customers = models.customer_months(current_table(spark, tables_dir, BANK_ACCOUNTS, ["id"]), current_table(spark, tables_dir, TRANSACTIONS), [month]).checkpoint()
    # A customer whose first messages came late is scored as one who is new and has sent nothing.
    late = customers.join(known.where(F.col("start") == month), "user_id", "left_anti")
    late = late.select("user_id", "start", F.col("start").alias("known_since"), F.lit(0).alias("accounts"), F.lit(0).alias("sent"), F.lit(0).alias("sent_30d"), F.lit(0).alias("sent_90d"))
    asked = known.where(F.col("start") == month).unionByName(late, allowMissingColumns=True)
    scores = models.predict_inactivity(known.where(F.col("start") < month), asked)
    return customers.join(scores, "user_id").select(F.col("user_id").alias("customer_id"), "last_sent_dt", "sent_90d", "inactive", "probability")
