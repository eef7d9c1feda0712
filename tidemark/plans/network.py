"""Transfer-network jobs: components for fraud-ring analysis and money-flow ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.graph import connected_components, earliest_arrivals, weighted_pagerank
from tidemark.operators.reports import successful
from tidemark.plans.common import decoded
from tidemark.plans.replication import current_table
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS


def _successful(spark: SparkSession, tables_dir: str) -> DataFrame:
    return successful(current_table(spark, tables_dir, TRANSACTIONS))


def _vertices(t: DataFrame) -> DataFrame:
    ends = t.select(F.col("originator").alias("v")).unionByName(t.select(F.col("beneficiary").alias("v")))
    return ends.where(F.col("v").isNotNull()).distinct()


def transfer_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the successful-transfer graph: smallest member id and size per account."""
    t = _successful(spark, tables_dir)
    edges = t.where(F.col("originator").isNotNull() & F.col("beneficiary").isNotNull()).select(F.col("originator").alias("src"), F.col("beneficiary").alias("dst"))
    comp = connected_components(_vertices(t), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("v").alias("account_id"), "component", "component_size")


def money_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of accounts over successful transfers, weighted by total amount per edge."""
    t = _successful(spark, tables_dir).select("originator", "beneficiary", "amount").persist()
    pairs = t.where(F.col("originator").isNotNull() & F.col("beneficiary").isNotNull() & (F.col("originator") != F.col("beneficiary")))
    edges = pairs.groupBy(F.col("originator").alias("src"), F.col("beneficiary").alias("dst")).agg(F.sum("amount").cast("double").alias("w"))
    edges = edges.where(F.col("w").isNotNull() & (F.col("w") > 0))
    try:
        ranks = weighted_pagerank(_vertices(t), edges)
    finally:
        t.unpersist()
    return ranks.select(F.col("v").alias("account_id"), "rank")


def trace_money_from_blocked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that money of an account that was ever blocked may have reached: how soon, and over how few transfers."""
    t = _successful(spark, tables_dir).select(F.col("originator").alias("src"), F.col("beneficiary").alias("dst"), F.col("transaction_dt").alias("at"))
    blocked = decoded(spark, tables_dir, BANK_ACCOUNTS).where("status = 'BLOCKED'").select(F.col("id").alias("v"))
    return earliest_arrivals(t, blocked).select(F.col("v").alias("account_id"), F.col("at").alias("reached_dt"), "hops")
