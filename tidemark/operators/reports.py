"""Reports over replicated tables and raw change messages.

All are grouped aggregations with partial (map-side) aggregation, so a hot account or a busy
day is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_date, utc_month

MONEY = "decimal(19,4)"


def daily_transaction_totals(transactions: DataFrame) -> DataFrame:
    """Transactions and amount per UTC day and status; null days and statuses are groups too."""
    return (
        transactions.groupBy(utc_date(F.col("transaction_dt")).alias("day"), F.col("status"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY).alias("amount_total"))
    )


def successful(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("status") == "SUCCESSFUL")


def transfer_legs(transactions: DataFrame) -> DataFrame:
    """Each transaction as one leg per account taking part: the originator's (sent) and the
    beneficiary's (received); a self-transfer is a single leg carrying both amounts."""
    amount, none = F.col("amount"), F.lit(None).cast(MONEY)

    def leg(acct, sent, received):
        return F.struct(acct.alias("account_id"), sent.alias("sent"), received.alias("received"))

    legs = F.when(
        F.col("originator").eqNullSafe(F.col("beneficiary")),
        F.array(leg(F.col("originator"), amount, amount)),
    ).otherwise(F.array(leg(F.col("originator"), amount, none), leg(F.col("beneficiary"), none, amount)))
    return transactions.select("id", "transaction_dt", "status", F.inline(legs))


def monthly_account_turnover(transactions: DataFrame) -> DataFrame:
    """Per account and UTC month: money sent, money received, transfers taken part in."""
    t = successful(transactions).where(F.col("transaction_dt").isNotNull())
    legs = transfer_legs(t).where(F.col("account_id").isNotNull()).withColumn("month", utc_month(F.col("transaction_dt")))
    return legs.groupBy("account_id", "month").agg(
        F.coalesce(F.sum("sent"), F.lit(0)).cast(MONEY).alias("sent"),
        F.coalesce(F.sum("received"), F.lit(0)).cast(MONEY).alias("received"),
        F.count(F.lit(1)).alias("transfers"),
    )


def top_beneficiaries(transactions: DataFrame, n: int = 10) -> DataFrame:
    """The n beneficiaries that received the most in successful transfers, ties by id."""
    per = (
        successful(transactions)
        .where(F.col("beneficiary").isNotNull())
        .groupBy("beneficiary")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("received"), F.count(F.lit(1)).alias("transfers"))
    )
    # Top-k: each task keeps its n best before one small final sort.
    top = per.orderBy(F.col("received").desc(), F.col("beneficiary").asc()).limit(n)
    w = Window.orderBy(F.col("received").desc(), F.col("beneficiary").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "beneficiary", "received", "transfers")


def self_transfer_report(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("originator").isNotNull() & (F.col("originator") == F.col("beneficiary")))
    return t.select("id", F.col("originator").alias("account_id"), "amount", "status", "transaction_dt")


def nearest_rank_percentiles(values: DataFrame, group: list[str], value: str, shares: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at least share% of the group at or below it.

    Values are first counted per (group, value), so the ordered pass per group runs over
    distinct values only; a busy group never has to sort all of its rows in one task.
    """
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy(*group)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.select(*group, value, F.sum("_n").over(w_cum).alias("_cum"), F.sum("_n").over(w_all).alias("_total"))
    aggs = [F.count(F.lit(1)).alias("_distinct")]
    for name, pct in shares.items():
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * pct, F.col(value))).alias(name))
    aggs += [F.max("_total").alias("messages"), F.max(value).alias(f"max_{value}")]
    return cum.groupBy(*group).agg(*aggs).drop("_distinct")


def end_of_day_balances(accounts: DataFrame) -> DataFrame:
    """Closing balance per account and UTC day of update_dt: the day's image of highest offset."""
    a = accounts.where(F.col("id").isNotNull() & F.col("update_dt").isNotNull())
    return a.groupBy("id", utc_date(F.col("update_dt")).alias("day")).agg(
        F.max_by(F.col("balance"), F.struct("offset", "partition")).alias("closing_balance"),
        F.count(F.lit(1)).alias("changes"),
    )


def late_change_month_audit(accounts_with_broker_time: DataFrame) -> DataFrame:
    """Changes whose row month (registration_dt) is older than the month the broker received them."""
    a = accounts_with_broker_time.where(F.col("registration_dt").isNotNull()).select(
        utc_month(F.col("registration_dt")).alias("row_month"),
        utc_month(F.col("timestamp")).alias("arrival_month"),
        "id",
        "partition",
        "offset",
    )
    late = a.where(F.col("row_month") < F.col("arrival_month"))
    return late.groupBy("row_month", "arrival_month").agg(
        F.count_distinct("partition", "offset").alias("changes"), F.count_distinct("id").alias("accounts")
    )


def approx_distinct_payers(transactions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct originators per (beneficiary, UTC month)."""
    t = successful(transactions).where(
        F.col("originator").isNotNull() & F.col("beneficiary").isNotNull() & F.col("transaction_dt").isNotNull()
    )
    return t.groupBy("beneficiary", utc_month(F.col("transaction_dt")).alias("month")).agg(
        F.approx_count_distinct("originator", rsd).cast("double").alias("payers")
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of successful amounts per month with a Greenwald-Khanna sketch (values come from the input)."""
    t = successful(transactions).where(F.col("amount").isNotNull() & F.col("transaction_dt").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy(utc_month(F.col("transaction_dt")).alias("month")).agg(F.count(F.lit(1)).alias("transfers"), q.alias("_q"))
    return g.select("month", "transfers", *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def cohort_retention(users: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per month of registration and month of transfer: users registered, those who sent money, and how many transfers they sent.

    ``users`` and ``accounts`` have one row per id. Transfers are counted per account and month before the owner is looked up, so
    a busy account joins with a few rows; each user then counts once a month, over all their accounts.
    """
    users = users.where("id IS NOT NULL AND registration_dt IS NOT NULL").select(F.col("id").alias("user_id"), utc_month(F.col("registration_dt")).alias("cohort"))
    sent = successful(transactions).where("transaction_dt IS NOT NULL").groupBy(F.col("originator").alias("id"), utc_month(F.col("transaction_dt")).alias("month")).agg(F.count(F.lit(1)).alias("sent"))
    active = sent.join(accounts.select("id", "user_id"), "id").groupBy("user_id", "month").agg(F.sum("sent").alias("sent")).join(users, "user_id")
    active = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"), F.sum("sent").alias("transfers"))
    sizes = users.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort").select("cohort", "month", "cohort_users", "active_users", "transfers")
