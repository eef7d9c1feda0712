"""Accounts repaired from a dump, against plain Python and with changes that arrive after the repair."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.operators.envelope import change_events, parse_changes
from tidemark.plans import reconciliation
from tidemark.specs import BANK_ACCOUNTS
from tidemark.streaming.replication import replicated_table, write_batch

MID_YEAR = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def plain(row):
    return tuple(value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value for value in row)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_from_the_dump(spark, folder, request):
    tables = request.getfixturevalue(folder)
    names = BANK_ACCOUNTS.column_names
    images = {(row["partition"], row["offset"]): row for row in brute.decode(tables, "bank_accounts")}
    expected = {row["id"]: plain([*(row[name] for name in names), "dump"]) for row in brute.rows(tables, "account_dumps") if plain([row["dump_dt"]]) == plain([MID_YEAR])}
    for message in sorted(brute.messages_distinct(tables), key=lambda message: message["offset"]):
        outcome, event = brute.classify(message["value"])
        if message["topic"] != BANK_ACCOUNTS.topic or outcome not in ("accepted", "deleted") or ((event["payload"].get("source") or {}).get("ts_ms") or 0) < MID_YEAR.timestamp() * 1000:
            continue
        image = images.get((message["partition"], message["offset"]))
        if image and image["id"] is not None:
            expected[image["id"]] = plain([*(image[name] for name in names), "message"])
        elif not image:
            expected.pop((event["payload"].get("before") or {}).get("id") or json.loads(message["key"])["id"], None)
    got = [plain(row) for row in reconciliation.resync_accounts_from_dump(spark, tables).collect()]
    assert {row[-1] for row in got} == {"dump", "message"}
    assert sorted(got, key=str) == sorted(expected.values(), key=str)


def test_changes_after_the_repair_win(spark, tmp_path):
    """Made-up accounts: one lost, one deleted too early, one changed after the dump; then a change of the restored one arrives."""
    warehouse = str(tmp_path)

    def message(offset, key, ts_ms, balance):
        after = None if balance is None else {"id": key, "balance": balance, "status": "ACTIVE", "registration_dt": "2025-01-01T00:00:00Z"}
        event = {"payload": {"before": {"id": key}, "after": after, "source": {"ts_ms": ts_ms}, "op": "u" if after else "d"}}
        return json.dumps({"id": key}).encode(), json.dumps(event).encode(), BANK_ACCOUNTS.topic, 0, offset, MID_YEAR

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    sent = spark.createDataFrame([message(1, "early", 10, 1.0), message(2, "early", 20, None), message(3, "late", 200, 7.0), message(4, "late", 30, 5.0)], schema)
    write_batch(sent, 0, BANK_ACCOUNTS, warehouse, run="first")
    dump = spark.createDataFrame([(key, 2) for key in ("lost", "early", "late")], "id string, b int")
    dump = dump.select(*(F.col("id") if name == "id" else F.lit(None).cast(kind).alias(name) if name != "balance" else F.col("b").cast(kind).alias(name) for name, kind in ((f.name, f.dataType) for f in BANK_ACCOUNTS.schema)))
    dump = dump.withColumn("registration_dt", F.lit("2025-01-01T00:00:00Z").cast("timestamp"))
    reconciliation.repair_live_accounts(spark, warehouse, change_events(parse_changes(sent), BANK_ACCOUNTS), dump, 100)
    balances = lambda: {row["id"]: int(row["balance"]) for row in replicated_table(spark, BANK_ACCOUNTS, warehouse, apply_deletes=True).collect()}
    assert balances() == {"lost": 2, "early": 2, "late": 7}
    write_batch(spark.createDataFrame([message(5, "early", 300, 9.0), message(6, "lost", 300, None)], schema), 1, BANK_ACCOUNTS, warehouse, run="first")
    assert balances() == {"early": 9, "late": 7}
