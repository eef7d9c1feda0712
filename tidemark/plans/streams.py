"""Streaming replication jobs and the warehouse storage jobs built on the same layout.

Each job lands the topic dump in a landing folder of bounded files (the stand-in for the
broker; with Kafka, ``sources.messages.read_kafka_stream`` gives the same columns), runs the
streaming queries until they have caught up, and returns what readers of the result see.
Working folders live under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_month
from tidemark.operators.capture import snapshot_reads
from tidemark.operators.envelope import decode_rows, deletes, distinct_messages, is_wrapped, parse_changes, rejected, wrap_bare_events
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import decoded, messages
from tidemark.plans.warehouse import compact_months, latest_view, read_versions, scan_time_range, write_batch_rows, write_versions
from tidemark.session import prepare_writes, scratch_dir
from tidemark.sources.messages import land_messages, read_message_stream
from tidemark.specs import ALL_SPECS, BANK_ACCOUNTS, MONEY, TRANSACTIONS, USERS, TableSpec
from tidemark.streaming import aggregates
from tidemark.streaming.compaction import compact_live_table
from tidemark.streaming.publication import append_changes, publish_changes
from tidemark.streaming.replication import (
    batch_reports,
    deletes_dir,
    live_dir,
    rejects_dir,
    replicated_table,
    replicated_versions,
    start_replication,
    table_dir,
)

BATCH_LIMIT = 10_000
#: Landed files in a micro-batch of a stream that has much to catch up with: up to a million messages, as every batch has
#: a fixed cost in time, in small files and in what is sent to the driver.
FILES_PER_BATCH = 100


def land_topic_dump(spark: SparkSession, tables_dir: str, work: str, topics: list[str], max_records_per_file: int = BATCH_LIMIT) -> str:
    """Archive the dump of these topics to ``work``/landing in files of at most ``max_records_per_file`` rows."""
    landing = f"{work}/landing"
    land_messages(messages(spark, tables_dir, topics), landing, max_records_per_file)
    return landing


def replicate_tables(spark: SparkSession, tables_dir: str, specs: tuple[TableSpec, ...] = ALL_SPECS, max_files_per_trigger: int | None = FILES_PER_BATCH, any_envelope: bool = False) -> tuple[str, dict]:
    """Run one replication query per table side by side until all have caught up.

    Returns (warehouse folder, {table: checkpoint}). Queries are independent: one failing does
    not roll back the others' committed batches. ``any_envelope`` also accepts events without the payload wrapper.
    """
    work = scratch_dir(spark, "replicate")
    landing = land_topic_dump(spark, tables_dir, work, [spec.topic for spec in specs])
    warehouse, checkpoints = f"{work}/warehouse", {spec.name: f"{work}/checkpoints/{spec.name}" for spec in specs}
    catch_up(spark, landing, warehouse, checkpoints, max_files_per_trigger, any_envelope)
    return warehouse, checkpoints


def catch_up(spark: SparkSession, landing: str, warehouse: str, checkpoints: dict[str, str], max_files_per_trigger: int | None = FILES_PER_BATCH, any_envelope: bool = False) -> None:
    """Run the replication of each table in ``checkpoints`` on from its checkpoint until it has read all that has landed."""
    queries = [start_table_replication(spark, name, landing, warehouse, checkpoint, max_files_per_trigger, any_envelope=any_envelope) for name, checkpoint in checkpoints.items()]
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]


def start_table_replication(spark: SparkSession, table: str, landing: str, warehouse: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True, any_envelope: bool = False):
    """Start the replication of one table by its name ('users', 'bank_accounts', 'transactions') or topic."""
    from tidemark.specs import spec_for

    spec = spec_for(table)
    stream = read_message_stream(spark, landing, [spec.topic], max_files_per_trigger)
    stream = wrap_bare_events(stream) if any_envelope else stream
    return start_replication(stream, spec, warehouse, checkpoint, available_now=available_now, processing_time=None if available_now else "10 seconds")


def _ingest(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    warehouse, checkpoints = replicate_tables(spark, tables_dir, (spec,))
    return replicated_table(spark, spec, warehouse, checkpoints[spec.name])


def stream_ingest_bank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the account topic as a stream; the latest image per (registration_dt, id)."""
    return _ingest(spark, tables_dir, BANK_ACCOUNTS)


def stream_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the transaction topic as a stream; one row per (transaction_dt, id)."""
    return _ingest(spark, tables_dir, TRANSACTIONS)


def stream_ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the user topic as a stream; the latest name and status per (registration_dt, id)."""
    return _ingest(spark, tables_dir, USERS)


def stream_replicate_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the three tables side by side; rows per table and month of the result."""
    warehouse, checkpoints = replicate_tables(spark, tables_dir)
    out = None
    for spec in ALL_SPECS:
        t = replicated_table(spark, spec, warehouse, checkpoints[spec.name])
        c = t.groupBy(utc_month(F.col(spec.time_column)).alias("month")).agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(spec.name).alias("table_name"), "month", "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def stream_replicate_any_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the three tables from messages with and without the payload wrapper; the latest rows and how each was sent."""
    warehouse, checkpoints = replicate_tables(spark, tables_dir, any_envelope=True)
    sent = messages(spark, tables_dir).select("topic", "partition", "offset", is_wrapped(F.col("value")).alias("wrapped"))
    out = None
    for spec in ALL_SPECS:
        rows = latest_rows(replicated_versions(spark, spec, warehouse, checkpoints[spec.name]), list(spec.replace_key), [*spec.column_names, "partition", "offset"])
        money = F.col(spec.money_column) if spec.money_column else F.lit(None).cast(MONEY)
        rows = rows.select(F.lit(spec.name).alias("table_name"), F.lit(spec.topic).alias("topic"), "id", F.col(spec.time_column).alias("row_dt"), "status", money.alias("money"), "partition", "offset")
        out = rows if out is None else out.unionByName(rows)
    return out.join(sent.distinct(), ["topic", "partition", "offset"]).select("table_name", "id", "row_dt", "status", "money", "offset", "wrapped")


def stream_catch_up_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process everything available now for the three tables, then stop; rows and last offset per table."""
    warehouse, checkpoints = replicate_tables(spark, tables_dir)
    summary = []
    for spec in ALL_SPECS:
        rows = replicated_table(spark, spec, warehouse, checkpoints[spec.name]).count()
        last = batch_reports(spark, spec, warehouse).agg(F.max("max_offset")).first()[0]
        summary.append((spec.name, rows, last))
    return spark.createDataFrame(summary, "table_name string, rows bigint, last_offset_max bigint")


def stream_bounded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the account topic in micro-batches of at most 10,000 messages; one report row per batch that read any.

    A batch starts every 10 seconds, as in a stream that runs on; this one is stopped once it has caught up.
    """
    work = scratch_dir(spark, "bounded")
    landing, warehouse = land_topic_dump(spark, tables_dir, work, [BANK_ACCOUNTS.topic]), f"{work}/warehouse"
    query = start_table_replication(spark, BANK_ACCOUNTS.name, landing, warehouse, f"{work}/checkpoint", 1, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    r = batch_reports(spark, BANK_ACCOUNTS, warehouse)
    return r.where("messages > 0").select("batch_id", "messages", "rows_written")


def change_stream_source(spark: SparkSession, tables_dir: str, topic: str = BANK_ACCOUNTS.topic) -> DataFrame:
    """Subscribe to one topic from the earliest position; its messages once each, as stored."""
    work = scratch_dir(spark, "subscribe")
    landing = land_topic_dump(spark, tables_dir, work, [topic])
    stream = read_message_stream(spark, landing, [topic])
    # The file sink keeps a commit log, so readers see only committed micro-batches.
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start(f"{work}/out")
    q.awaitTermination()
    return distinct_messages(spark.read.parquet(f"{work}/out"))


def stream_daily_transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day transaction counts and totals maintained batch by batch from the transaction stream."""
    work = scratch_dir(spark, "daily-totals")
    landing = land_topic_dump(spark, tables_dir, work, [TRANSACTIONS.topic])
    warehouse = f"{work}/warehouse"
    stream = read_message_stream(spark, landing, [TRANSACTIONS.topic], FILES_PER_BATCH)
    q = stream.writeStream.foreachBatch(aggregates.daily_totals_sink(warehouse)).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    return aggregates.read_daily_totals(spark, warehouse)


def stream_overdraft_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first negative-balance image of each account, kept in per-account streaming state."""
    work = scratch_dir(spark, "overdraft")
    landing = land_topic_dump(spark, tables_dir, work, [BANK_ACCOUNTS.topic])
    stream = read_message_stream(spark, landing, [BANK_ACCOUNTS.topic], FILES_PER_BATCH)
    accounts = decode_rows(parse_changes(stream), BANK_ACCOUNTS)
    alerts = aggregates.overdraft_alerts(accounts)
    q = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start(f"{work}/alerts")
    q.awaitTermination()
    return aggregates.current_alerts(spark.read.schema(aggregates.ALERT_SCHEMA).parquet(f"{work}/alerts"))


def backfill_warehouse(spark: SparkSession, tables_dir: str, warehouse: str, specs: tuple[TableSpec, ...] = ALL_SPECS) -> DataFrame:
    """Load a whole dump of the topics of these tables into the warehouse in one batch run.

    The dump is scanned and parsed once; the narrow parsed rows are persisted and feed the
    version tables, the delete markers, the rejected messages and the outcome report. What the
    warehouse holds already, from streams or earlier backfills, stays. Returns the report: per
    (topic, outcome), distinct messages and rows including repeats.
    """
    prepare_writes(spark)
    run = f"backfill-{uuid.uuid4().hex[:12]}"
    p = parse_changes(messages(spark, tables_dir, [spec.topic for spec in specs])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for spec in specs:
            write_versions(decode_rows(p, spec), spec, live_dir(spark, warehouse, spec), run, 0)
            write_batch_rows(deletes(p, spec), deletes_dir(warehouse, spec), run, 0)
            write_batch_rows(rejected(p.where(F.col("topic") == spec.topic)), rejects_dir(warehouse, spec), run, 0)
        per_position = p.groupBy("topic", "outcome", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
        report = per_position.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("messages"), F.sum("_copies").cast("long").alias("copies"))
        out = f"{warehouse.rstrip('/')}/_backfill_report"
        report.write.mode("overwrite").parquet(out)
    finally:
        p.unpersist()
    return spark.read.parquet(out)


def batch_backfill_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a fresh warehouse from the whole dump; what happened to every message."""
    return backfill_warehouse(spark, tables_dir, f"{scratch_dir(spark, 'backfill')}/warehouse")


def monthly_partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded account versions stored by UTC month, sorted by the replace key, read back."""
    work = scratch_dir(spark, "monthly-sink")
    from tidemark.plans.replication import decode_bank_accounts

    rows = decode_bank_accounts(spark, tables_dir).withColumn("money_raw", F.lit(None).cast("string"))
    write_versions(rows, BANK_ACCOUNTS, f"{work}/bank_accounts", "sink", 0)
    stored = read_versions(spark, BANK_ACCOUNTS, f"{work}/bank_accounts")
    return stored.select(*BANK_ACCOUNTS.column_names, "month", "partition", "offset")


def compact_partitions(spark: SparkSession, tables_dir: str, months: list[int] | None = None) -> DataFrame:
    """Replicate the account topic, then compact the chosen months (all by default) to a new copy."""
    warehouse, checkpoints = replicate_tables(spark, tables_dir, (BANK_ACCOUNTS,))
    target = f"{warehouse}/bank_accounts_compacted"
    compact_months(spark, BANK_ACCOUNTS, table_dir(warehouse, BANK_ACCOUNTS), target, months)
    stored = read_versions(spark, BANK_ACCOUNTS, target)
    return stored.select(*BANK_ACCOUNTS.column_names, "month", "offset")


def compact_live_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the three tables and compact them halfway and at the end; versions received and rows left per table and month.

    The streams stop once they have read the first half of the messages (by broker time), and go on from their
    checkpoints in the compacted tables.
    """
    work = scratch_dir(spark, "live")
    landing, warehouse = f"{work}/landing", f"{work}/warehouse"
    checkpoints = {spec.name: f"{work}/checkpoints/{spec.name}" for spec in ALL_SPECS}
    dump = messages(spark, tables_dir)
    first, last = dump.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    late = F.unix_micros("timestamp") > ((first or 0) + (last or 0)) // 2
    for half in (dump.where(~late), dump.where(late)):
        land_messages(half, landing, BATCH_LIMIT, append=True)
        landed = [row["topic"] for row in half.select("topic").distinct().collect()]  # one row per captured table
        catch_up(spark, landing, warehouse, {spec.name: checkpoints[spec.name] for spec in ALL_SPECS if spec.topic in landed}, FILES_PER_BATCH)
        for spec in ALL_SPECS:
            compact_live_table(spark, spec, warehouse, checkpoints[spec.name])
    return reduce(DataFrame.unionByName, [stored_months(spark, tables_dir, warehouse, spec) for spec in ALL_SPECS])


def stream_change_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the opening account dump and then its changes until mid-year to the account topic; the topic read back.

    The stream stops after the snapshot and goes on from its checkpoint once the changes are there.
    """
    from tidemark.plans.ledger_jobs import OPENING_DUMP, account_dump, table_diff_events

    work = scratch_dir(spark, "publish")
    feed, topics = f"{work}/feed", f"{work}/topics"
    for events in (snapshot_reads(account_dump(spark, tables_dir, OPENING_DUMP), BANK_ACCOUNTS), table_diff_events(spark, tables_dir)):
        append_changes(events, feed)
        publish_changes(spark, feed, BANK_ACCOUNTS, topics, f"{work}/checkpoint").awaitTermination()
    published = spark.read.parquet(f"{topics}/topic={BANK_ACCOUNTS.topic}")
    carried = [F.get_json_object(F.col(column).cast("string"), path).alias(name) for column, path, name in (("key", "$.id", "id"), ("value", "$.payload.op", "op"))]
    return published.select(F.lit(BANK_ACCOUNTS.topic).alias("topic"), "partition", "offset", "key", "value", *carried)


def stored_months(spark: SparkSession, tables_dir: str, warehouse: str, spec: TableSpec) -> DataFrame:
    """Per month of one table: distinct versions among the messages, rows stored in the warehouse and their money."""
    received = distinct_messages(decoded(spark, tables_dir, spec).select("month", "partition", "offset"), ("partition", "offset"))
    received = received.groupBy(F.col("month").alias("_month")).agg(F.count(F.lit(1)).alias("versions"))
    money = F.col(spec.money_column) if spec.money_column else F.lit(None).cast(MONEY)
    stored = replicated_versions(spark, spec, warehouse).groupBy("month").agg(F.count(F.lit(1)).alias("stored_rows"), F.sum(money).alias("money_total"))
    both = stored.join(received, F.col("month").eqNullSafe(F.col("_month")))
    return both.select(F.lit(spec.name).alias("table_name"), "month", "versions", "stored_rows", "money_total")


def time_range_scan(spark: SparkSession, tables_dir: str, start: str = "2025-03-15T00:00:00Z", end: str = "2025-05-01T00:00:00Z") -> DataFrame:
    """Current transactions with transaction_dt in [start, end), reading only the overlapping months."""
    warehouse = f"{scratch_dir(spark, 'range')}/warehouse"
    backfill_warehouse(spark, tables_dir, warehouse, (TRANSACTIONS,))
    versions = scan_time_range(spark, TRANSACTIONS, table_dir(warehouse, TRANSACTIONS), start, end)
    return latest_view(versions, TRANSACTIONS)
