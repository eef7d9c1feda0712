"""Checks of the replica against its source: lost or wrong accounts and their repair, and fields that the source changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_month
from tidemark.operators.capture import apply_changes, table_diff
from tidemark.operators.envelope import change_events
from tidemark.operators.latest import latest_rows
from tidemark.plans.common import parsed, utc_instant
from tidemark.plans.ledger_jobs import MID_YEAR_DUMP, OPENING_DUMP, account_dump
from tidemark.plans.streams import FILES_PER_BATCH, catch_up, land_topic_dump
from tidemark.session import scratch_dir, shared_dir
from tidemark.specs import ALL_SPECS, BANK_ACCOUNTS
from tidemark.streaming.compaction import replace_live_table
from tidemark.streaming.replication import replicated_versions

#: JSON type of a variant by the start of its SQL type; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def epoch_ms(instant: str) -> int:
    return int((utc_instant(instant) - utc_instant("1970-01-01T00:00:00Z")).total_seconds() * 1000)


def compare_accounts(source: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per id of either table: ``outcome``, the names of the ``differing`` columns, and both balances."""
    names = BANK_ACCOUNTS.column_names
    one, two = (table.select("id", F.struct(*names).alias(side)) for table, side in ((source, "source"), (replica, "replica")))
    differing = F.filter(F.array(*(F.when(~F.col("source")[name].eqNullSafe(F.col("replica")[name]), name) for name in names)), lambda name: name.isNotNull())
    both = one.join(two, "id", "full").withColumn("differing", F.when(F.col("source").isNotNull() & F.col("replica").isNotNull(), differing).otherwise(F.array().cast("array<string>")))
    outcome = F.when(F.col("replica").isNull(), "missing").when(F.col("source").isNull(), "extra").when(F.size("differing") > 0, "different").otherwise("match")
    return both.select("id", outcome.alias("outcome"), "differing", F.col("source.balance").alias("source_balance"), F.col("replica.balance").alias("replica_balance"))


def reconcile_replica_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts rebuilt from the changes committed before the mid-year dump, compared with that dump.

    The commit time at the source decides which changes count, so those that arrived late do and later ones don't.
    """
    until = epoch_ms(MID_YEAR_DUMP)
    changes = parsed(spark, tables_dir, [BANK_ACCOUNTS.topic]).where(F.col("source_ts_ms") < until)
    events = change_events(changes, BANK_ACCOUNTS).where("id IS NOT NULL")
    replica = latest_rows(events, ["id"], [*BANK_ACCOUNTS.column_names, "is_delete"]).where("NOT is_delete")
    return compare_accounts(account_dump(spark, tables_dir).dropDuplicates(["id"]), replica)


def repaired_accounts(events: DataFrame, dump: DataFrame, since: int) -> DataFrame:
    """Accounts as a dump has them, with the ``events`` that the source committed at ``since`` (epoch milliseconds) or later.

    ``origin`` is 'message' or 'dump'. A row of the dump takes the place right after the last older change of its id, so it
    outlives older images and deletes, and any later change replaces it.
    """
    columns, place, later = BANK_ACCOUNTS.column_names, F.struct("offset", "partition"), F.coalesce(F.col("source_ts_ms") >= since, F.lit(False))
    changed = events.where("id IS NOT NULL").groupBy("id").agg(
        F.max_by(F.struct(*columns, "offset", "partition", "is_delete"), F.when(later, place)).alias("last"), F.max(F.when(later, place)).alias("at"), F.max(F.when(~later, place)).alias("older")
    )
    both = changed.join(dump.dropDuplicates(["id"]).select("id", F.struct(*columns).alias("dumped")), "id", "full").withColumn("from_message", F.col("at").isNotNull())
    both = both.where(F.when(F.col("from_message"), ~F.col("last.is_delete")).otherwise(F.col("dumped").isNotNull()))
    row = [F.when(F.col("from_message"), F.col("last")[name]).otherwise(F.col("dumped")[name]).alias(name) for name in columns]
    offset = F.when(F.col("from_message"), F.col("at.offset")).otherwise(F.coalesce("older.offset", F.lit(-1))).alias("offset")
    partition = F.when(F.col("from_message"), F.col("at.partition")).otherwise(F.coalesce("older.partition", F.lit(-1)) + 1).alias("partition")
    return both.select(*row, offset, partition, F.when(F.col("from_message"), "message").otherwise("dump").alias("origin"))


def repair_live_accounts(spark: SparkSession, warehouse: str, events: DataFrame, dump: DataFrame, since: int) -> None:
    """Put the repaired accounts in place of the replicated table while its stream is stopped; the stream then goes on from its checkpoint."""
    shared_dir(spark)
    repaired = repaired_accounts(events, dump, since).withColumns({"month": utc_month(F.col("registration_dt")), "money_raw": F.lit(None).cast("string")}).checkpoint()
    replace_live_table(spark, BANK_ACCOUNTS, warehouse, {origin: repaired.where(F.col("origin") == origin) for origin in ("message", "dump")})


def resync_accounts_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the accounts as a stream, repair them from the mid-year dump, let the stream go on, and read the table."""
    work = scratch_dir(spark, "resync")
    landing, warehouse, checkpoints = land_topic_dump(spark, tables_dir, work, [BANK_ACCOUNTS.topic]), f"{work}/warehouse", {BANK_ACCOUNTS.name: f"{work}/checkpoint"}
    catch_up(spark, landing, warehouse, checkpoints, FILES_PER_BATCH)
    events = change_events(parsed(spark, tables_dir, [BANK_ACCOUNTS.topic]), BANK_ACCOUNTS)
    repair_live_accounts(spark, warehouse, events, account_dump(spark, tables_dir), epoch_ms(MID_YEAR_DUMP))
    catch_up(spark, landing, warehouse, checkpoints, FILES_PER_BATCH)
    versions = replicated_versions(spark, BANK_ACCOUNTS, warehouse, checkpoints[BANK_ACCOUNTS.name])
    newest = latest_rows(versions, ["id"], [*BANK_ACCOUNTS.column_names, "run"])
    return newest.select(*BANK_ACCOUNTS.column_names, F.when(F.col("run").startswith("dump-"), "dump").otherwise("message").alias("origin"))


def replay_changes_onto_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opening dump with the changes up to mid-year applied, and whether each account then equals the mid-year dump."""
    opening, wanted = (account_dump(spark, tables_dir, dump_dt).dropDuplicates(["id"]) for dump_dt in (OPENING_DUMP, MID_YEAR_DUMP))
    events = table_diff(opening, wanted, BANK_ACCOUNTS)
    replayed = apply_changes(opening, events, BANK_ACCOUNTS)
    compared = compare_accounts(wanted, replayed).select("id", (F.col("outcome") == "match").alias("matches"))
    rows = compared.join(replayed, "id", "left").join(events.select("id", "op"), "id", "left")
    return rows.select(*BANK_ACCOUNTS.column_names, "op", "matches")


def field_types(changes: DataFrame) -> DataFrame:
    """How often each field stood at the top level of the after-images, by topic and JSON type.

    ``changes`` are accepted messages with ``after`` as JSON text. Fields that no table declares are found too; a declared one
    that an image lacks counts as ``absent``. Most images have one of few schemas, so schemas are counted, and only one image of
    each is taken apart.
    """
    distinct = changes.select("topic", "partition", "offset", "timestamp", "after").dropDuplicates(["topic", "partition", "offset"])
    schemas = distinct.groupBy("topic", F.schema_of_variant(F.try_parse_json("after")).alias("schema")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.any_value("after").alias("after")
    )
    fields = F.try_variant_get(F.try_parse_json("after"), "$", "map<string, variant>")
    kind = lambda value: F.coalesce(*(F.when(F.schema_of_variant(value).startswith(start), name) for start, name in JSON_TYPES.items()), F.lit("number"))
    typed = F.transform(F.map_entries(fields), lambda field: F.struct(field["key"].alias("field"), kind(field["value"]).alias("json_type")))
    declared = F.coalesce(*(F.when(F.col("topic") == spec.topic, F.array(*map(F.lit, spec.column_names))) for spec in ALL_SPECS), F.array().cast("array<string>"))
    lacking = F.transform(F.array_except(declared, F.map_keys(fields)), lambda name: F.struct(name.alias("field"), F.lit("absent").alias("json_type")))
    each = schemas.where("schema IS NOT NULL").select("topic", declared.alias("declared"), "n", "first", "last", F.inline(F.concat(typed, lacking)))
    each = each.withColumn("declared", F.array_contains("declared", F.col("field")))
    return each.groupBy("topic", "field", "json_type", "declared").agg(F.sum("n").alias("messages"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the change messages by topic and type, to see what the source added, dropped or retyped."""
    accepted = parsed(spark, tables_dir, after_as_text=True).where(F.col("outcome") == "accepted")
    # The generator keeps the second condition from working out the text of every image twice.
    changes = accepted.select("topic", "partition", "offset", "timestamp", F.inline(F.array(F.struct("after")))).where(F.col("after").startswith("{"))
    return field_types(changes).select("topic", "field", "json_type", "declared", "messages", "first_seen", "last_seen")
