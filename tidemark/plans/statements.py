"""What accounts held and moved: monthly statements, money held per bank and day, and transfers that were posted in part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_date, utc_month
from tidemark.operators.as_of import totals_before
from tidemark.operators.envelope import decode_rows, distinct_messages
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import parsed, parsed_any_envelope
from tidemark.session import prepare_writes, scratch_dir
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS

TOTAL = "decimal(29,4)"
HELD_YEAR = 2025


def entries(transactions: DataFrame) -> DataFrame:
    """Two rows per successful transfer: what it takes from its originator and gives to its beneficiary."""
    side = lambda rank, account, other, sign: F.struct(F.lit(rank).alias("side"), F.col(account).alias("account_id"), F.col(other).alias("counterparty"), (sign * F.col("amount")).cast("decimal(20,4)").alias("entry"))
    sides = F.array(side(0, "originator", "beneficiary", -1), side(1, "beneficiary", "originator", 1))
    done = transactions.where("status = 'SUCCESSFUL' AND amount IS NOT NULL")
    return done.select("transaction_dt", F.col("id").alias("transaction_id"), F.inline(sides)).where("account_id IS NOT NULL")


def account_statements(transactions: DataFrame, images: DataFrame) -> DataFrame:
    """Each account's entries, numbered by month, with the balance after each.

    The balance starts from that of the account's first image (the lowest offset); without one it is null.
    """
    order = ["transaction_dt", "transaction_id", "side"]
    lines = entries(transactions).where("transaction_dt IS NOT NULL").withColumns({"month": utc_month(F.col("transaction_dt")), "before": F.col("entry"), "n": F.lit(1).cast("long")})
    lines = totals_before(lines, ["account_id"], order, {"before": F.sum, "n": F.sum}).fillna({"n": 0}).checkpoint()
    opening = images.groupBy(F.col("id").alias("account_id")).agg(F.min_by("balance", F.struct("offset", "partition")).alias("opening"))
    months = lines.groupBy("account_id", "month").agg(F.min("n").alias("first")).join(opening, "account_id", "left")
    after = F.col("opening") + F.coalesce("before", F.lit(0)) + F.col("entry")
    rows = lines.join(months, ["account_id", "month"])
    return rows.select("account_id", "month", (F.col("n") - F.col("first") + 1).alias("line"), "transaction_id", "transaction_dt", "counterparty", F.col("entry").cast("decimal(19,4)").alias("entry"), after.cast(TOTAL).alias("balance_after"))


def build_account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statements of all accounts, partitioned by month, and read them back."""
    prepare_writes(spark)
    changes = parsed_any_envelope(spark, tables_dir, [TRANSACTIONS.topic, BANK_ACCOUNTS.topic])
    transactions = latest_rows(decode_rows(changes, TRANSACTIONS), list(TRANSACTIONS.replace_key), TRANSACTIONS.column_names)
    statements = account_statements(transactions, decode_rows(changes, BANK_ACCOUNTS))
    folder = scratch_dir(spark, "statements")
    statements.repartitionByRange("month", "account_id", "line").sortWithinPartitions("month", "account_id", "line").write.partitionBy("month").parquet(folder)
    return spark.read.schema(statements.schema).parquet(folder).select(*statements.columns)


def funds_held(changes: DataFrame, year: int = HELD_YEAR) -> DataFrame:
    """Accounts and their total balance per bank and currency on every day of ``year``.

    ``changes(id, day, held, bank_id, currency_code, balance, offset, partition)``: ``held`` is false for a delete. The last change of a day is an
    account's state until its next day with a change. Each state is added on its first day and taken off on the next
    one's, so only these differences are summed, not a row for every account and day.
    """
    first, end = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    group = ["bank_id", "currency_code"]
    states = latest_rows(changes.where((F.col("day") < end) & F.col("id").isNotNull()), ["id", "day"], ["id", "day", "held", *group, "balance"])
    states = states.withColumn("until", F.coalesce(F.lead("day").over(Window.partitionBy("id").orderBy("day")), end)).where("held").where(F.col("until") > first)
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).cast("long").alias("accounts"), (sign * F.coalesce("balance", F.lit(0))).cast("decimal(20,4)").alias("balance"))
    steps = states.select(*group, F.inline(F.array(change(F.greatest("day", first), 1), change(F.col("until"), -1))))
    steps = steps.groupBy(*group, "day").agg(F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance"))
    by_day = Window.partitionBy(*group).orderBy("day")
    totals = steps.select(*group, "day", F.sum("accounts").over(by_day).alias("accounts"), F.sum("balance").over(by_day).cast(TOTAL).alias("balance_total"), F.lead("day").over(by_day).alias("next"))
    days = F.explode(F.sequence(F.col("day"), F.date_sub("next", 1)))
    return totals.where("accounts > 0").select(days.alias("day"), *group, "accounts", "balance_total")


def daily_funds_held(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money held at each bank on every day of 2025, from the account changes and deletes."""
    changes = parsed(spark, tables_dir, [BANK_ACCOUNTS.topic])
    position = ["offset", "partition"]
    images = decode_rows(changes, BANK_ACCOUNTS).select("id", utc_date(F.col("update_dt")).alias("day"), F.lit(True).alias("held"), "bank_id", "currency_code", "balance", *position)
    deleted = changes.where("outcome = 'deleted'").select(F.col("delete_id").alias("id"), utc_date(F.timestamp_millis("source_ts_ms")).alias("day"), F.lit(False).alias("held"), *position)
    return funds_held(images.unionByName(deleted, allowMissingColumns=True).where("day IS NOT NULL"))


def half_posted(transactions: DataFrame, images: DataFrame) -> DataFrame:
    """Changes of an account's balance that its images show more or less often than its successful transfers do."""
    known = distinct_messages(images.where("id IS NOT NULL AND balance IS NOT NULL").select("id", "balance", "offset", "partition"), ("partition", "offset"))
    known = known.withColumn("previous", F.struct("offset", "partition", "balance"))
    moved = totals_before(known, ["id"], ["offset", "partition"], {"previous": F.max})
    moved = moved.select(F.col("id").alias("account_id"), (F.col("balance") - F.col("previous.balance")).cast("decimal(20,4)").alias("change"), F.lit(1).alias("movement"), F.lit(0).alias("posted"))
    posted = entries(transactions).select("account_id", F.col("entry").alias("change"), F.lit(0).alias("movement"), F.lit(1).alias("posted"))
    counts = moved.unionByName(posted).where("change <> 0").groupBy("account_id", "change").agg(F.sum("movement").alias("movements"), F.sum("posted").alias("entries"))
    return counts.where("movements <> entries")


def find_half_posted_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and amounts whose balance movements and transfers don't match: the source commits debit, credit and transaction separately."""
    changes = parsed_any_envelope(spark, tables_dir, [TRANSACTIONS.topic, BANK_ACCOUNTS.topic])
    transactions = latest_rows(decode_rows(changes, TRANSACTIONS), list(TRANSACTIONS.replace_key), TRANSACTIONS.column_names)
    return half_posted(transactions, decode_rows(changes, BANK_ACCOUNTS))
