"""Physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from tidemark.operators import sampling
from tidemark.plans import analytics, replication


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning (the initial plan is cut off)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_parses_once_prunes_and_aggregates_partially(spark, sf001):
    df = replication.upsert_bank_accounts(spark, sf001)
    plan = final_plan(df)
    assert plan.count("from_json(") == 1
    assert "partial_max_by" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan)
    assert read and "key:" not in read.group(1) and "timestamp:" not in read.group(1)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,postgres.main.bank_accounts\)", scan)


def test_decoding_filters_do_not_duplicate_the_parse(spark, sf001):
    for job in (replication.decode_transactions, replication.quarantine_rejected_messages, analytics.monthly_account_turnover, replication.apply_deletes_bank_accounts):
        assert final_plan(job(spark, sf001)).count("from_json(") == 1, job.__name__


def test_dimension_draw_broadcasts_only_a_checked_list(spark):
    rows = spark.range(0, 1000).select(F.col("id").alias("k"))
    choices = spark.range(0, 20).select(F.col("id").cast("string").alias("mfo"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # (dense numbering broadcasts its per-partition counts, one row per partition, in both)
        assert "SortMergeJoin" not in final_plan(sampling.assign_uniform(rows, ["k"], choices, "mfo", 1))
        assert "SortMergeJoin" in final_plan(sampling.assign_uniform(rows, ["k"], choices, "mfo", 1, max_choices=5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
