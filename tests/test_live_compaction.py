"""Compaction of tables that streams go on writing changes no result."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.test_replication import brute_rows, spark_rows
from tidemark.plans import streams, warehouse as storage
from tidemark.session import scratch_dir
from tidemark.sources.messages import land_messages
from tidemark.specs import BANK_ACCOUNTS
from tidemark.streaming import compaction
from tidemark.streaming.replication import live_dir, replicate_from_folder, replicated_table, table_dir


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rows_and_money_per_month(spark, folder, request):
    tables, expected = request.getfixturevalue(folder), {}
    for table in brute.TOPICS:
        versions, rows = defaultdict(int), defaultdict(list)
        for row in brute.decode(tables, table):
            versions[row["month"]] += 1
        for row in brute.current(tables, table):
            rows[brute.month_of(row[brute.TIME_COLUMN[table]])].append(row.get("balance", row.get("amount")))
        for month, money in rows.items():
            known = [x for x in money if x is not None]
            expected[table, month] = (versions[month], len(money), sum(known) if known else None)
    got = streams.compact_live_warehouse(spark, tables).collect()
    assert {(r.table_name, r.month): (r.versions, r.stored_rows, r.money_total) for r in got} == expected and len(got) == len(expected)


def test_a_stream_compacts_between_its_batches(spark, sf001):
    work = scratch_dir(spark, "test-live")
    landing, warehouse, checkpoint = f"{work}/landing", f"{work}/warehouse", f"{work}/checkpoint"
    dump = spark.read.parquet(f"{sf001}/cdc_messages.parquet").where(F.col("topic") == BANK_ACCOUNTS.topic)
    land_messages(dump, landing, 1_000)
    state, sink = {"failed": False}, compaction.compacting_sink(BANK_ACCOUNTS, warehouse, every=3)

    def failing_once(batch, batch_id):
        sink(batch, batch_id)
        if batch_id == 3 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("failure after the batch was written to the compacted table")

    with pytest.raises(Exception, match="failure after"):
        replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, checkpoint, 1, sink=failing_once).awaitTermination()
    assert live_dir(spark, warehouse, BANK_ACCOUNTS) != table_dir(warehouse, BANK_ACCOUNTS)
    replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, checkpoint, 1, sink=failing_once).awaitTermination()
    for deletes, expected in ((False, brute.current(sf001, "bank_accounts")), (True, brute.apply_deletes(sf001))):
        got = replicated_table(spark, BANK_ACCOUNTS, warehouse, checkpoint, apply_deletes=deletes)
        assert spark_rows(got) == brute_rows(expected, BANK_ACCOUNTS.column_names)


def test_a_failed_compaction_leaves_the_table_in_use(spark, sf001, monkeypatch):
    warehouse = f"{scratch_dir(spark, 'test-failed')}/warehouse"
    assert compaction.compact_live_table(spark, BANK_ACCOUNTS, warehouse) is None
    streams.backfill_warehouse(spark, sf001, warehouse)
    write = compaction.write_versions

    def fails(*args):
        write(*args)
        raise OSError("failure before the switch")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(compaction, "write_versions", fails)
        compaction.compact_live_table(spark, BANK_ACCOUNTS, warehouse)
    assert live_dir(spark, warehouse, BANK_ACCOUNTS) == table_dir(warehouse, BANK_ACCOUNTS)
    folder = compaction.compact_live_table(spark, BANK_ACCOUNTS, warehouse)
    assert live_dir(spark, warehouse, BANK_ACCOUNTS) == folder
    assert spark_rows(replicated_table(spark, BANK_ACCOUNTS, warehouse)) == brute_rows(brute.current(sf001, "bank_accounts"), BANK_ACCOUNTS.column_names)


def test_partitions_of_a_compacted_table_follow_its_rows(spark, sf001, monkeypatch):
    """The sample that goes to the driver grows with the partitions, so they must not depend on the session."""
    warehouse = f"{scratch_dir(spark, 'test-ranges')}/warehouse"
    streams.backfill_warehouse(spark, sf001, warehouse, (BANK_ACCOUNTS,))
    monkeypatch.setattr(storage, "ROWS_PER_PARTITION", 50)
    stored = storage.read_versions(spark, BANK_ACCOUNTS, compaction.compact_live_table(spark, BANK_ACCOUNTS, warehouse))
    assert len(stored.inputFiles()) > stored.select("month").distinct().count()
