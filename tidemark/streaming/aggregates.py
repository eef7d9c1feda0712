"""Continuously maintained results on top of replication: daily totals and overdraft alerts."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.operators import reports
from tidemark.plans.warehouse import latest_view, read_versions
from tidemark.session import prepare_writes
from tidemark.specs import TRANSACTIONS
from tidemark.streaming.replication import live_dir, write_batch


# The per-account state function runs in Python workers, which need not have this package
# installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def totals_dir(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/daily_transaction_totals"


def refresh_daily_totals(spark: SparkSession, warehouse: str, days: list) -> None:
    """Recompute the totals of the months holding the given UTC days and replace those months.

    Only those months of the stored transactions are read (partition pruning); every version
    of a transaction lies in its own month, so the latest-row rule is exact on that subset.
    The totals table is partitioned by month too, so a batch rewrites a few folders.
    """
    prepare_writes(spark)
    known = [d for d in days if d is not None]
    months = sorted({d.year * 100 + d.month for d in known})
    versions = read_versions(spark, TRANSACTIONS, live_dir(spark, warehouse, TRANSACTIONS))
    cond = F.col("month").isin(*months) if months else F.lit(False)
    if None in days:
        cond = cond | F.col("month").isNull()
    current = latest_view(versions.where(cond), TRANSACTIONS)
    totals = reports.daily_transaction_totals(current).withColumn("month", F.date_format(F.col("day"), "yyyyMM").cast("int"))
    (
        totals.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("month").parquet(totals_dir(warehouse))
    )


def daily_totals_sink(warehouse: str):
    """foreachBatch: replicate the batch's transactions, then refresh the days it touched.

    A re-sent or days-late transaction lands in its own day, which is recomputed from all stored
    versions, so it is counted once. Replaying a batch rewrites the same folders.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        report = write_batch(batch, batch_id, TRANSACTIONS, warehouse, touched_days=True)
        if report and report.get("days"):
            refresh_daily_totals(batch.sparkSession, warehouse, report["days"])

    return sink


def read_daily_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    schema = "day date, status string, transactions bigint, amount_total decimal(19,4), month int"
    return spark.read.schema(schema).parquet(totals_dir(warehouse)).select("day", "status", "transactions", "amount_total")


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("balance", T.DecimalType(19, 4)),
        T.StructField("update_dt", T.TimestampType()),
    ]
)
_STATE_SCHEMA = T.StructType([T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType())])


def _lowest_of_each_account(batches):
    """Per Arrow batch: the row with the lowest position of each account."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by([(c, "ascending") for c in ("id", "offset", "partition")])
        ids = rows["id"].combine_chunks()
        if len(ids) > 1:
            rows = rows.filter(pa.concat_arrays([pa.array([True]), pc.not_equal(ids[1:], ids[:-1])]))
        yield from rows.to_batches()


def lowest_positions(images: DataFrame) -> DataFrame:
    """At most one image per account, the lowest, of each Arrow batch; shrinks what a busy account sends to its one state."""
    return images.mapInArrow(_lowest_of_each_account, images.schema)


def _lowest_negative(key, batches, state):
    """Per account: emit an alert when a negative image with a lower position than any seen arrives."""
    import pandas as pd

    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        row = pdf.sort_values(["offset", "partition"], kind="mergesort").iloc[0]
        if best is None or (row["offset"], row["partition"]) < (best["offset"], best["partition"]):
            best = row
    if best is None:
        return
    if state.exists:
        seen_offset, seen_partition = state.get
        if (best["offset"], best["partition"]) >= (seen_offset, seen_partition):
            return
    state.update((int(best["offset"]), int(best["partition"])))
    yield pd.DataFrame([best[[f.name for f in ALERT_SCHEMA.fields]]])


def overdraft_alerts(decoded_accounts: DataFrame) -> DataFrame:
    """Streaming alerts: the first (lowest-offset) image of each account with a negative balance.

    Only negative images reach the per-account state, which holds one position per account; before the shuffle, each
    task reduces them to the lowest of an account.
    A later but lower-offset image replaces the alert; readers keep the lowest per account.
    """
    negative = decoded_accounts.where(F.col("id").isNotNull() & (F.col("balance") < 0)).select(*[f.name for f in ALERT_SCHEMA.fields])
    return lowest_positions(negative).groupBy("id").applyInPandasWithState(
        _lowest_negative, ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def current_alerts(alert_log: DataFrame) -> DataFrame:
    """One alert per account: the lowest position ever emitted."""
    return alert_log.groupBy("id").agg(F.min_by(F.struct("offset", "balance", "update_dt"), F.struct("offset", "partition")).alias("a")).select(
        "id", "a.offset", "a.balance", "a.update_dt"
    )
