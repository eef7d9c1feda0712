"""Transactions with what was known at their time: the state of both accounts, and their earlier transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_month
from tidemark.operators.as_of import carry_forward, totals_before
from tidemark.operators.envelope import decode_rows
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import parsed, table_path
from tidemark.session import prepare_writes, scratch_dir
from tidemark.sources.dimension_files import load_banks, load_currencies
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS

SIDES = ("originator", "beneficiary")


def with_account_states(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Two rows per transaction, one for each ``side``, with the account's ``state`` at ``transaction_dt``.

    The state is the image with the latest ``update_dt`` at or before that time; of equal ones, that of the highest offset.
    """
    image = F.struct("user_id", "status", "balance", "bank_id", "currency_code")
    images = versions.where("id IS NOT NULL AND update_dt IS NOT NULL")
    images = images.select(F.col("id").alias("account_id"), F.col("update_dt").alias("at"), F.lit(0).alias("rank"), "offset", "partition", image.alias("state"))
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("account_id")) for side in SIDES))).alias("_side")
    asked = transactions.select(F.struct(*TRANSACTIONS.column_names).alias("transaction"), sides)
    asked = asked.select("transaction", F.col("_side.side"), F.col("_side.account_id"), F.col("transaction.transaction_dt").alias("at"), F.lit(1).alias("rank"))
    events = images.unionByName(asked, allowMissingColumns=True)
    return carry_forward(events, "account_id", ["at", "rank", "offset", "partition"], "state").where("rank = 1").select("transaction", "side", "state")


def transaction_facts(transactions: DataFrame, versions: DataFrame, banks: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per transaction with customer, status, balance, bank and currency of both accounts as they were at its time.

    The bank's name comes from the latest bank list at or before that time that has its code. What has no match is null.
    """
    listed = latest_rows(banks, ["mfo", "loaded_dt", "path"], ["mfo", "loaded_dt", "path", "name"], order=("line_no",))
    listed = listed.groupBy("mfo").agg(F.sort_array(F.collect_list(F.struct("loaded_dt", "path", "name")), asc=False).alias("names"))
    named = latest_rows(currencies, ["alpha_code"], ["alpha_code", "currency"], order=("loaded_dt", "path", "line_no"))
    sides = with_account_states(transactions, versions).join(listed, F.col("state.bank_id") == F.col("mfo"), "left").join(named, F.col("state.currency_code") == F.col("alpha_code"), "left")
    bank = F.get(F.filter("names", lambda load: load["loaded_dt"] <= F.col("transaction.transaction_dt")), F.lit(0))["name"]
    known = F.struct("state.user_id", "state.status", "state.balance", bank.alias("bank_name"), F.col("currency").alias("currency_name"))
    facts = sides.groupBy("transaction").agg(*(F.max(F.when(F.col("side") == side, known)).alias(side) for side in SIDES))
    columns = [F.col(side)[name].alias(f"{side}_{name}") for side in SIDES for name in ("user_id", "status", "balance", "bank_name", "currency_name")]
    return facts.select(*(F.col("transaction")[name].alias(name) for name in ("transaction_dt", "id", "amount", "status", "originator", "beneficiary")), *columns)


def build_transaction_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table of all transactions, partitioned by month, and read it back."""
    prepare_writes(spark)
    changes = parsed(spark, tables_dir, [TRANSACTIONS.topic, BANK_ACCOUNTS.topic])
    transactions = latest_rows(decode_rows(changes, TRANSACTIONS), list(TRANSACTIONS.replace_key), TRANSACTIONS.column_names)
    files = spark.read.parquet(table_path(tables_dir, "dimension_files"))
    facts = transaction_facts(transactions, decode_rows(changes, BANK_ACCOUNTS), load_banks(files), load_currencies(files))
    folder = scratch_dir(spark, "facts")
    facts.withColumn("month", utc_month(F.col("transaction_dt"))).write.partitionBy("month").parquet(folder)
    return spark.read.parquet(folder).select(*facts.columns)


def transfer_histories(transactions: DataFrame) -> DataFrame:
    """Each transaction with totals of what its accounts sent and received at strictly earlier times.

    Every transfer adds to the totals of its accounts at its time and is taken off again when a period ends, so one sum over the
    earlier changes answers all periods. A payee counts from its first payment until 30 days after its last one.
    """
    at, month, day = F.col("transaction_dt"), F.expr("INTERVAL 720 HOUR"), F.expr("INTERVAL 24 HOUR")
    sent, failed = F.col("status") == "SUCCESSFUL", F.col("status") == "FAILED"
    asks = F.explode(F.array(F.lit(True), F.lit(False))).alias("asks")
    pairs = transactions.select(*TRANSACTIONS.column_names, asks).where(F.col("asks") | (sent & at.isNotNull()))
    pairs = pairs.withColumns({"rank": F.when(F.col("asks"), 0).otherwise(1), "paid_before": F.when(~F.col("asks"), F.lit(1).cast("long")), "last_paid": F.when(~F.col("asks"), at)})
    pairs = totals_before(pairs, ["originator", "beneficiary"], ["transaction_dt", "rank", "id"], {"paid_before": F.sum, "last_paid": F.max})

    kinds = {"sent_before": "long", "sent_total": "decimal(29,4)", "last_sent_dt": "timestamp", "payees_30d": "long", "failed_30d": "long", "received_24h": "long"}
    known = F.struct(*TRANSACTIONS.column_names, F.when(F.col("originator").isNotNull() & F.col("beneficiary").isNotNull(), F.col("paid_before")).alias("paid_before"))

    def event(applies, account, when, side=None, **values):
        changes = (F.lit(values.get(name)).cast(kind).alias(name) for name, kind in kinds.items())
        return F.when(applies, F.struct(F.col(account).alias("account"), when.alias("at"), F.lit(side).cast("string").alias("side"), F.when(F.lit(side is not None), known).alias("transaction"), *changes))

    asked, done = F.col("asks"), ~F.col("asks")
    events = F.array(
        *(event(asked, side, at, side) for side in SIDES),
        event(asked & sent, "originator", at, sent_before=1, sent_total=F.col("amount"), last_sent_dt=at),
        event(asked & failed, "originator", at, failed_30d=1),
        event(asked & failed, "originator", at + month, failed_30d=-1),
        event(asked & sent, "beneficiary", at, received_24h=1),
        event(asked & sent, "beneficiary", at + day, received_24h=-1),
        event(done & F.col("beneficiary").isNotNull(), "originator", F.greatest(at, F.col("last_paid") + month), payees_30d=1),
        event(done & F.col("beneficiary").isNotNull(), "originator", at + month, payees_30d=-1),
    )
    events = pairs.select(F.inline(F.filter(events, lambda e: e.isNotNull()))).where("side IS NOT NULL OR (account IS NOT NULL AND at IS NOT NULL)")
    events = events.withColumn("rank", F.when(F.col("side").isNotNull(), 0).otherwise(1))
    totals = totals_before(events, ["account"], ["at", "rank"], {name: F.max if kind == "timestamp" else F.sum for name, kind in kinds.items()})
    asked = totals.where("side IS NOT NULL").withColumns({name: F.when(F.col("account").isNotNull() & F.col("at").isNotNull(), F.col(name)) for name in kinds})
    of = lambda name: F.max(F.when(F.col("side") == (SIDES[1] if name == "received_24h" else SIDES[0]), F.col(name)))
    rows = asked.groupBy("transaction").agg(*(of(name).alias(name) for name in kinds))
    count = lambda name: F.coalesce(name, F.lit(0)).cast(kinds.get(name, "long")).alias(name)
    return rows.select("transaction.*", *kinds).select(
        "transaction_dt", "id", "originator", "beneficiary", "amount", "status",
        count("sent_before"), count("sent_total"), "last_sent_dt", count("paid_before"), count("payees_30d"), count("failed_30d"), count("received_24h"),
    )


def build_transfer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table for fraud and risk models: every transaction with what was known of payer and payee just before it."""
    changes = parsed(spark, tables_dir, [TRANSACTIONS.topic])
    return transfer_histories(latest_rows(decode_rows(changes, TRANSACTIONS), list(TRANSACTIONS.replace_key), TRANSACTIONS.column_names))
