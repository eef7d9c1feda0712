"""Set-based ledger postings: debits, credits and transfer batches applied to an account table.

Each transfer becomes signed legs, legs are summed per account before the single join with the
accounts (so an account in many transfers - a merchant collecting a third of them - is one row
by then), and every account row comes out once. Amounts stay exact decimal(19,4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import uuid_v7

MONEY = "decimal(19,4)"


def _apply(accounts: DataFrame, deltas: DataFrame, now: Column) -> DataFrame:
    """accounts(id, balance, update_dt, ...) left-joined to deltas(id, delta, touches)."""
    j = accounts.join(deltas, "id", "left")
    touched = F.col("touches").isNotNull()
    return j.withColumn("balance", F.when(touched, (F.col("balance") + F.col("delta")).cast(MONEY)).otherwise(F.col("balance"))).withColumn(
        "update_dt", F.when(touched, now).otherwise(F.col("update_dt"))
    )


def _sum_by(transfers: DataFrame, account_col: str, sign: int) -> DataFrame:
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    return transfers.groupBy(F.col(account_col).alias("id")).agg(
        (F.sum(amount) * F.lit(sign)).cast(MONEY).alias("delta"), F.count(F.lit(1)).alias("touches")
    )


def debit_accounts(accounts: DataFrame, transfers: DataFrame, now: Column) -> DataFrame:
    """balance - sum(amount) for originators (null amounts count zero), update_dt = now; others unchanged."""
    return _apply(accounts, _sum_by(transfers, "originator", -1), now).select("id", "balance", "update_dt")


def credit_accounts(accounts: DataFrame, transfers: DataFrame, now: Column) -> DataFrame:
    """balance + sum(amount) for beneficiaries, update_dt = now; others unchanged."""
    return _apply(accounts, _sum_by(transfers, "beneficiary", 1), now).select("id", "balance", "update_dt")


UNKNOWN_BROADCAST_LIMIT = 1_000_000


def postable_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Transfers whose originator and beneficiary are both accounts and whose amount is set.

    Endpoints are checked as distinct values (partial aggregation collapses the merchant that
    receives a third of all transfers); the few unknown endpoints are then counted and, when
    bounded, broadcast so the transfers are filtered without a shuffle.
    """
    ids = accounts.select(F.col("id").alias("_acct")).where(F.col("_acct").isNotNull()).distinct()
    t = transfers.where(F.col("amount").isNotNull() & F.col("originator").isNotNull() & F.col("beneficiary").isNotNull())
    ends = t.select(F.col("originator").alias("_end")).unionByName(t.select(F.col("beneficiary").alias("_end"))).distinct()
    unknown = ends.join(ids, F.col("_end") == F.col("_acct"), "left_anti")
    side = F.broadcast(unknown) if unknown.count() <= UNKNOWN_BROADCAST_LIMIT else unknown
    t = t.join(side, F.col("originator") == F.col("_end"), "left_anti")
    return t.join(side, F.col("beneficiary") == F.col("_end"), "left_anti")


def post_transfers(accounts: DataFrame, transfers: DataFrame, now: Column, seed: int = 0, key: str = "request_id") -> tuple[DataFrame, DataFrame]:
    """Apply a batch of transfers; returns (accounts with balance, update_dt, posted; SUCCESSFUL transactions).

    Debits, credits and transaction rows all derive from the same posted set. A self-transfer
    debits and credits the same account (balance unchanged, update_dt stamped, counted once).
    The total balance over all accounts is unchanged.
    """
    posted = postable_transfers(accounts, transfers)
    legs = F.when(
        F.col("originator") == F.col("beneficiary"),
        F.array(F.struct(F.col("originator").alias("id"), F.lit(0).cast(MONEY).alias("delta"))),
    ).otherwise(
        F.array(
            F.struct(F.col("originator").alias("id"), (-F.col("amount")).cast(MONEY).alias("delta")),
            F.struct(F.col("beneficiary").alias("id"), F.col("amount").cast(MONEY).alias("delta")),
        )
    )
    deltas = posted.select(F.inline(legs)).groupBy("id").agg(F.sum("delta").cast(MONEY).alias("delta"), F.count(F.lit(1)).alias("touches"))
    balances = _apply(accounts, deltas, now).select("id", "balance", "update_dt", F.coalesce(F.col("touches"), F.lit(0)).cast("long").alias("posted"))
    transactions = posted.select(
        uuid_v7(now, seed, F.col(key)).alias("id"),
        "originator",
        "beneficiary",
        F.col("amount").cast(MONEY).alias("amount"),
        F.lit("SUCCESSFUL").alias("status"),
        now.alias("transaction_dt"),
        F.col(key),
    )
    return balances, transactions
