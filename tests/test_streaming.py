"""Streaming replication equals the batch result, survives restarts and keeps its contracts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.test_envelope_edges import account, event, msgs
from tests.test_replication import brute_rows, spark_rows
from tidemark.plans import analytics, replication, streams
from tidemark.plans.warehouse import compact_months
from tidemark.session import scratch_dir
from tidemark.sources.messages import land_messages
from tidemark.specs import ALL_SPECS, BANK_ACCOUNTS
from tidemark.streaming.replication import batch_reports, committed_batch, replicate_from_folder, replicated_table, table_dir, write_batch


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.01"


def test_stream_equals_batch_for_every_table(spark, folder):
    warehouse, checkpoints = streams.replicate_tables(spark, folder)
    for spec in ALL_SPECS:
        streamed = replicated_table(spark, spec, warehouse, checkpoints[spec.name])
        assert spark_rows(streamed) == brute_rows(brute.current(folder, spec.name), spec.column_names)
        assert committed_batch(spark, checkpoints[spec.name]) is not None


def test_bounded_batches(spark, folder):
    rows = streams.stream_bounded_batches(spark, folder).collect()
    assert rows and all(0 < r.messages <= 10_000 and r.rows_written > 0 for r in rows)
    assert len({r.batch_id for r in rows}) == len(rows)
    topic_rows = brute.rows(folder, "cdc_messages")
    assert sum(r.messages for r in rows) == sum(1 for r in topic_rows if r["topic"] == BANK_ACCOUNTS.topic)


def test_batches_without_accepted_messages_are_reported(spark):
    """Made-up messages: a delete, a tombstone and a malformed text."""
    work = scratch_dir(spark, "test-deletes")
    messages = msgs(spark, [(event(None, op="d", before={"id": "a"}), "a"), (None, "a"), ("{bad", "b")])
    messages.write.parquet(f"{work}/cdc_messages.parquet")
    rows = streams.stream_bounded_batches(spark, work).collect()
    assert rows and sum(r.messages for r in rows) == 3 and all(r.rows_written == 0 for r in rows)


def test_restart_and_second_run_writes_nothing(spark, folder):
    work = scratch_dir(spark, "test-restart")
    dump = spark.read.parquet(f"{folder}/cdc_messages.parquet").where(F.col("topic") == BANK_ACCOUNTS.topic)
    first, second = dump.randomSplit([0.5, 0.5], seed=5)
    landing, warehouse, ckpt = f"{work}/landing", f"{work}/wh", f"{work}/ck"
    land_messages(first, landing, 2_000)
    replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, ckpt, 1).awaitTermination()
    mid = committed_batch(spark, ckpt)
    land_messages(second, landing, 2_000, append=True)
    replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, ckpt, 1).awaitTermination()
    last = committed_batch(spark, ckpt)
    assert last > mid
    before = batch_reports(spark, BANK_ACCOUNTS, warehouse).count()
    replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, ckpt, 1).awaitTermination()
    assert committed_batch(spark, ckpt) == last and batch_reports(spark, BANK_ACCOUNTS, warehouse).count() == before
    expected = brute_rows(brute.current(folder, "bank_accounts"), BANK_ACCOUNTS.column_names)
    assert spark_rows(replicated_table(spark, BANK_ACCOUNTS, warehouse, ckpt)) == expected


def test_replayed_batch_writes_once(spark, folder):
    """A batch whose files were written but which never committed is ignored by readers and rewritten on replay."""
    from tidemark.streaming.replication import write_batch

    work = scratch_dir(spark, "test-replay")
    landing, warehouse, ckpt = f"{work}/landing", f"{work}/wh", f"{work}/ck"
    land_messages(spark.read.parquet(f"{folder}/cdc_messages.parquet"), landing, 3_000)
    state = {"failed": False}

    def failing_sink(batch, batch_id):
        write_batch(batch, batch_id, BANK_ACCOUNTS, warehouse)
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("failure injected after the write")

    q = replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, ckpt, 1, sink=failing_sink)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert committed_batch(spark, ckpt) == 0
    visible = replicated_table(spark, BANK_ACCOUNTS, warehouse, ckpt).count()
    assert visible < replicated_table(spark, BANK_ACCOUNTS, warehouse).count()
    replicate_from_folder(spark, BANK_ACCOUNTS, landing, warehouse, ckpt, 1, sink=failing_sink).awaitTermination()
    expected = brute_rows(brute.current(folder, "bank_accounts"), BANK_ACCOUNTS.column_names)
    assert spark_rows(replicated_table(spark, BANK_ACCOUNTS, warehouse, ckpt)) == expected
    stored = spark.read.parquet(f"{warehouse}/bank_accounts")
    accepted_rows = sum(1 for r in brute.rows(folder, "cdc_messages") if r["topic"] == BANK_ACCOUNTS.topic and brute.classify(r["value"])[0] == "accepted")
    assert stored.count() == accepted_rows  # every accepted row once, the replayed batch included


def test_stream_daily_totals_equal_batch(spark, folder):
    assert spark_rows(streams.stream_daily_transaction_totals(spark, folder)) == spark_rows(analytics.daily_transaction_totals(spark, folder))


def test_overdraft_alerts(spark, folder):
    first = {}
    for v in brute.decode(folder, "bank_accounts"):
        if v["id"] is not None and v["balance"] is not None and v["balance"] < 0:
            pos = (v["offset"], v["partition"])
            if v["id"] not in first or pos < first[v["id"]][0]:
                first[v["id"]] = (pos, v)
    expected = Counter((i, p[0], v["balance"], v["update_dt"].replace(tzinfo=None) if v["update_dt"] else None) for i, (p, v) in first.items())
    assert spark_rows(streams.stream_overdraft_alerts(spark, folder), ["id", "offset", "balance", "update_dt"]) == expected


def test_backfill_compaction_and_range_scan(spark, folder):
    report = {(r.topic, r.outcome): (r.messages, r.copies) for r in streams.batch_backfill_warehouse(spark, folder).collect()}
    assert sum(c for _, c in report.values()) == len(brute.rows(folder, "cdc_messages"))
    compacted = streams.compact_partitions(spark, folder)
    assert spark_rows(compacted.select(*BANK_ACCOUNTS.column_names)) == spark_rows(replication.upsert_bank_accounts(spark, folder))
    scanned = streams.time_range_scan(spark, folder)
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202503" in plan and "202504" in plan
    import datetime as dt

    start, end = dt.datetime(2025, 3, 15), dt.datetime(2025, 5, 1)
    expected = [t for t in brute.current(folder, "transactions") if t["transaction_dt"] is not None and start <= t["transaction_dt"].replace(tzinfo=None) < end]
    assert spark_rows(scanned) == brute_rows(expected, brute.COLUMNS["transactions"])


def test_stream_applies_stored_deletes(spark, folder):
    warehouse, checkpoints = streams.replicate_tables(spark, folder, (BANK_ACCOUNTS,), max_files_per_trigger=None)
    got = replicated_table(spark, BANK_ACCOUNTS, warehouse, checkpoints["bank_accounts"], apply_deletes=True)
    assert spark_rows(got) == brute_rows(brute.apply_deletes(folder), BANK_ACCOUNTS.column_names)


def test_backfill_equals_latest_rows_and_stores_micros(spark, folder):
    import glob

    import pyarrow.parquet as pq

    from tidemark.plans.warehouse import latest_view, read_versions

    warehouse = f"{scratch_dir(spark, 'test-backfill')}/warehouse"
    streams.backfill_warehouse(spark, folder, warehouse)
    for spec in ALL_SPECS:
        stored = latest_view(read_versions(spark, spec, f"{warehouse}/{spec.name}"), spec)
        assert spark_rows(stored) == brute_rows(brute.current(folder, spec.name), spec.column_names)
    files = glob.glob(f"{warehouse.replace('file:', '')}/bank_accounts/month=*/run=*/batch_id=0/*.parquet")
    assert files
    meta = pq.ParquetFile(files[0]).schema_arrow
    assert str(meta.field("registration_dt").type).startswith("timestamp[us")
    stats = pq.ParquetFile(files[0]).metadata.row_group(0).column(pq.ParquetFile(files[0]).schema_arrow.get_field_index("registration_dt")).statistics
    assert stats is not None and stats.has_min_max


def test_compaction_of_chosen_months(spark, folder):
    from tidemark.plans.warehouse import compact_months, latest_view, read_versions

    warehouse = f"{scratch_dir(spark, 'test-compact')}/warehouse"
    streams.backfill_warehouse(spark, folder, warehouse)
    source = f"{warehouse}/bank_accounts"
    months = [r.month for r in read_versions(spark, BANK_ACCOUNTS, source).select("month").distinct().orderBy("month").limit(3).collect()]
    target = f"{warehouse}/bank_accounts_compacted"
    compact_months(spark, BANK_ACCOUNTS, source, target, months)
    before, after = read_versions(spark, BANK_ACCOUNTS, source), read_versions(spark, BANK_ACCOUNTS, target)
    untouched = ~F.col("month").isin(*months) | F.col("month").isNull()
    cols = BANK_ACCOUNTS.column_names + ["month", "offset"]
    assert spark_rows(before.where(untouched), cols) == spark_rows(after.where(untouched), cols)
    chosen = after.where(F.col("month").isin(*months))
    assert chosen.count() == chosen.dropDuplicates(["registration_dt", "id"]).count()
    assert spark_rows(latest_view(after, BANK_ACCOUNTS)) == spark_rows(latest_view(before, BANK_ACCOUNTS))


def test_stream_adds_to_a_backfilled_warehouse(spark, folder):
    """Neither a backfill nor a second checkpoint replaces rows that are stored already, also with deletes applied."""
    work = scratch_dir(spark, "test-runs")
    warehouse, dump = f"{work}/wh", spark.read.parquet(f"{folder}/cdc_messages.parquet")
    streams.backfill_warehouse(spark, folder, warehouse)
    stored = spark.read.parquet(f"{warehouse}/bank_accounts").count()
    land_messages(dump.where(F.col("topic") == BANK_ACCOUNTS.topic).orderBy("offset").limit(50), f"{work}/landing", 30)
    added = 0
    for checkpoint in ("one", "two"):
        replicate_from_folder(spark, BANK_ACCOUNTS, f"{work}/landing", warehouse, f"{work}/{checkpoint}", 1).awaitTermination()
        added = added or spark.read.parquet(f"{warehouse}/bank_accounts").count() - stored
    assert added > 0 and spark.read.parquet(f"{warehouse}/bank_accounts").count() == stored + 2 * added
    got = replicated_table(spark, BANK_ACCOUNTS, warehouse, f"{work}/two")
    assert spark_rows(got) == brute_rows(brute.current(folder, "bank_accounts"), BANK_ACCOUNTS.column_names)
    got = replicated_table(spark, BANK_ACCOUNTS, warehouse, f"{work}/two", apply_deletes=True)
    assert spark_rows(got) == brute_rows(brute.apply_deletes(folder), BANK_ACCOUNTS.column_names)


def test_unreadable_commits_are_an_error(spark):
    assert committed_batch(spark, scratch_dir(spark, "no-checkpoint")) is None
    with pytest.raises(Exception, match="nosuchscheme"):
        committed_batch(spark, "nosuchscheme://host/checkpoint")


def test_overdraft_alert_moves_to_a_lower_offset_arriving_later(spark):
    """Made-up account images: the lower-offset negative image lands in a later batch."""
    import datetime as dt
    import json

    from tidemark.operators.envelope import MESSAGE_SCHEMA, decode_rows, parse_changes
    from tidemark.sources.messages import read_message_stream
    from tidemark.streaming import aggregates

    def image(offset, balance):
        after = {"id": "acct-1", "balance": balance, "update_dt": f"2025-01-0{offset % 9 + 1}T00:00:00Z", "registration_dt": "2024-01-01T00:00:00Z"}
        value = json.dumps({"payload": {"op": "u", "after": after}}).encode()
        return (b'{"id":"acct-1"}', value, BANK_ACCOUNTS.topic, 0, offset, dt.datetime(2025, 1, 1))

    work = scratch_dir(spark, "test-alerts")
    landing, out, ckpt = f"{work}/landing", f"{work}/alerts", f"{work}/ck"
    first = spark.createDataFrame([image(10, 5.0), image(20, -3.0), image(20, -3.0)], MESSAGE_SCHEMA)
    second = spark.createDataFrame([image(15, -1.0), image(30, -9.0)], MESSAGE_SCHEMA)
    for i, batch in enumerate([first, second]):
        land_messages(batch, landing, 100, append=i > 0)
        stream = read_message_stream(spark, landing, [BANK_ACCOUNTS.topic], 1)
        alerts = aggregates.overdraft_alerts(decode_rows(parse_changes(stream), BANK_ACCOUNTS))
        alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out).awaitTermination()
        log = spark.read.schema(aggregates.ALERT_SCHEMA).parquet(out)
        got = [(r.id, r.offset, float(r.balance)) for r in aggregates.current_alerts(log).collect()]
        expected = [("acct-1", 20, -3.0)] if i == 0 else [("acct-1", 15, -1.0)]
        assert got == expected
    assert spark.read.schema(aggregates.ALERT_SCHEMA).parquet(out).count() == 2  # emitted once, then once more when lowered


def test_busy_account_sends_few_images_to_its_state(spark):
    """Made-up images: one account has nearly all of them."""
    from tidemark.streaming import aggregates

    rows = spark.range(0, 5000, 1, 4).selectExpr(
        "if(id % 1000 = 7, 'other', 'busy') as id", "5000 - id as offset", "0 as partition",
        "cast(-id - 1 as decimal(19,4)) as balance", "timestamp_micros(id) as update_dt",
    )
    sent = aggregates.lowest_positions(rows).collect()
    assert len(sent) <= 8
    for account in ("busy", "other"):
        assert min(r.offset for r in sent if r.id == account) == rows.where(F.col("id") == account).agg(F.min("offset")).first()[0]


def test_small_batch_is_stored_in_one_file_a_month(spark):
    """Made-up accounts. The session's shuffle partitions decide neither the files of a batch nor the keys sampled for it."""
    warehouse = f"{scratch_dir(spark, 'test-files')}/warehouse"
    batch = msgs(spark, [(event(account(f"a{n}")), f"a{n}") for n in range(40)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_batch(batch, 0, BANK_ACCOUNTS, warehouse)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    stored = spark.read.parquet(table_dir(warehouse, BANK_ACCOUNTS))
    assert stored.count() == 40 and len(stored.inputFiles()) == 1


def test_compacted_copy_has_few_files_for_many_batches(spark):
    """Made-up accounts of one month in four batches whose ids take turns."""
    warehouse = f"{scratch_dir(spark, 'test-compacted-files')}/warehouse"
    target = f"{warehouse}/compacted"
    for batch_id in range(4):
        ids = [f"a{n:03}" for n in range(batch_id, 160, 4)]
        write_batch(msgs(spark, [(event(account(id_)), id_) for id_ in ids]), batch_id, BANK_ACCOUNTS, warehouse)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        compact_months(spark, BANK_ACCOUNTS, table_dir(warehouse, BANK_ACCOUNTS), target)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    stored = spark.read.parquet(target)
    # Eight tasks and four folders: each further file is one that a task shares with the next.
    assert stored.count() == 160 and len(stored.inputFiles()) <= 8 + 4
