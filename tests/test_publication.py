"""Changes published to a topic give back the table they came from."""

import datetime as dt
import json

import pytest

from tests import brute
from tests.test_replication import brute_rows, spark_rows
from tidemark.operators.capture import snapshot_reads
from tidemark.plans import streams
from tidemark.session import scratch_dir
from tidemark.specs import BANK_ACCOUNTS
from tidemark.streaming.publication import append_changes, publish_changes
from tidemark.streaming.replication import replicate_from_folder, replicated_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_holds_the_snapshot_and_then_its_changes(spark, folder, request):
    tables = request.getfixturevalue(folder)
    dumps = {month: {r["id"]: r for r in brute.rows(tables, "account_dumps") if r["dump_dt"].replace(tzinfo=None) == dt.datetime(2025, month, 1)} for month in (1, 7)}
    changed = {key for key in dumps[1].keys() | dumps[7].keys() if {**dumps[1].get(key, {}), "dump_dt": 0} != {**dumps[7].get(key, {}), "dump_dt": 0}}
    got = sorted(streams.stream_change_feed_to_topic(spark, tables).collect(), key=lambda r: r.offset)
    assert len(got) == len({(r.partition, r.offset) for r in got}) == len(dumps[1]) + len(changed)
    assert {r.id for r in got if r.op == "r"} == dumps[1].keys() and {r.id for r in got if r.op != "r"} == changed
    assert len({(r.id, r.partition) for r in got}) == len({r.id for r in got})
    state = {}
    for r in got:  # in order of offset
        assert json.loads(r.key) == {"id": r.id} and (r.op != "r" or r.id not in state)
        payload = json.loads(r.value, parse_float=brute.Decimal)["payload"]
        assert payload["op"] == r.op
        state[r.id] = payload["after"]
    alive = {key: (row["status"], brute.to_money(row["balance"]), brute.parse_instant(row["update_dt"])) for key, row in state.items() if row is not None}
    assert alive == {key: (row["status"], row["balance"], row["update_dt"].replace(tzinfo=dt.timezone.utc)) for key, row in dumps[7].items()}


def test_replication_reads_a_published_topic_across_stops(spark, sf001):
    work = scratch_dir(spark, "test-publish")
    accounts = spark.createDataFrame([tuple(r[c] for c in BANK_ACCOUNTS.column_names) for r in brute.current(sf001, "bank_accounts", ["id"]) if r["id"]], BANK_ACCOUNTS.schema)
    for part in ("id < '8'", "id >= '8'"):
        append_changes(snapshot_reads(accounts.where(part), BANK_ACCOUNTS), f"{work}/feed")
        for _ in range(2):  # the second run finds nothing new
            publish_changes(spark, f"{work}/feed", BANK_ACCOUNTS, f"{work}/topics", f"{work}/published").awaitTermination()
        replicate_from_folder(spark, BANK_ACCOUNTS, f"{work}/topics", f"{work}/warehouse", f"{work}/replicated").awaitTermination()
    assert spark.read.parquet(f"{work}/topics/topic={BANK_ACCOUNTS.topic}").count() == accounts.count()
    assert spark_rows(replicated_table(spark, BANK_ACCOUNTS, f"{work}/warehouse")) == spark_rows(accounts)
