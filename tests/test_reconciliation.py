"""Fact table, replica checks and schema drift against plain Python over the same tables."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.operators.as_of import carry_forward
from tidemark.plans import catalog, facts, reconciliation, streams
from tidemark.specs import spec_for

MID_YEAR = dt.datetime(2025, 7, 1)


def plain(time):
    return time and time.replace(tzinfo=None)


def instants(row):
    return {name: plain(value) if isinstance(value, dt.datetime) else value for name, value in row.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transaction_facts(spark, folder, request):
    tables = request.getfixturevalue(folder)
    images = defaultdict(list)
    for row in map(instants, brute.decode(tables, "bank_accounts")):
        if row["id"] is not None and row["update_dt"] is not None:
            images[row["id"]].append(row)
    lists, currencies = defaultdict(dict), {}
    for file in sorted(brute.rows(tables, "dimension_files"), key=lambda f: (f["loaded_dt"], f["path"])):
        for line in brute.csv_rows(file["content"]):
            if "bank" in file["path"].rsplit("/", 1)[-1]:
                lists[line[0]][plain(file["loaded_dt"]), file["path"]] = line[1]
            else:
                currencies[line[1]] = line[0]
    expected = []
    for row in map(instants, brute.current(tables, "transactions")):
        result = [row[name] for name in ("transaction_dt", "id", "amount", "status", "originator", "beneficiary")]
        for side in ("originator", "beneficiary"):
            at = row["transaction_dt"]
            known = [image for image in images.get(row[side], ()) if at and image["update_dt"] <= at]
            state = max(known, key=lambda image: (image["update_dt"], image["offset"]), default={})
            loads = [load for load in lists.get(state.get("bank_id"), ()) if load[0] <= at]
            bank = lists[state["bank_id"]][max(loads)] if loads else None
            result += [state.get("user_id"), state.get("status"), state.get("balance"), bank, currencies.get(state.get("currency_code"))]
        expected.append(tuple(result))
    got = [tuple(map(lambda x: plain(x) if isinstance(x, dt.datetime) else x, row)) for row in facts.build_transaction_facts(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(row[9] is not None for row in got) > len(got) / 2


def test_a_hot_key_is_carried_over_segments(spark):
    rows = [("hot", i, i if i % 700 == 3 else None) for i in range(5000)] + [(None, 1, None), ("cold", 9, None), ("cold", 10, 1)]
    filled = carry_forward(spark.createDataFrame(rows, "k string, at long, v long"), "k", ["at"], "v").collect()
    assert len(filled) == len(rows)
    assert all(row["v"] == (row["at"] - (row["at"] - 3) % 700 if row["at"] > 2 else None) for row in filled if row["k"] == "hot")
    assert {(row["k"], row["v"]) for row in filled if row["k"] != "hot"} == {(None, None), ("cold", None), ("cold", 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replica_against_the_dump(spark, folder, request):
    tables = request.getfixturevalue(folder)
    columns = spec_for("bank_accounts").column_names
    source = {row["id"]: row for row in map(instants, brute.rows(tables, "account_dumps")) if row["dump_dt"] == MID_YEAR}
    images = {(row["partition"], row["offset"]): row for row in map(instants, brute.decode(tables, "bank_accounts"))}
    last = {}
    until = MID_YEAR.replace(tzinfo=dt.timezone.utc).timestamp() * 1000
    for message in brute.messages_distinct(tables):
        outcome, event = brute.classify(message["value"])
        if message["topic"] != "postgres.main.bank_accounts" or outcome not in ("accepted", "deleted") or event["payload"]["source"]["ts_ms"] >= until:
            continue
        image = images.get((message["partition"], message["offset"]))
        key = image["id"] if image else (event["payload"].get("before") or {}).get("id") or json.loads(message["key"])["id"]
        if key is not None and message["offset"] >= last.get(key, (-1, None))[0]:
            last[key] = message["offset"], image
    replica = {key: image for key, (_, image) in last.items() if image}
    expected = {}
    for key in source.keys() | replica.keys():
        one, two = source.get(key), replica.get(key)
        differing = [name for name in columns if one and two and one[name] != two[name]]
        outcome = "missing" if not two else "extra" if not one else "different" if differing else "match"
        expected[key] = (outcome, differing, one and one["balance"], two and two["balance"])
    got = reconciliation.reconcile_replica_with_source(spark, tables).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == expected and len(got) == len(expected)


def test_replayed_changes_give_the_mid_year_dump(spark, sf001):
    rows = reconciliation.replay_changes_onto_dump(spark, sf001).collect()
    dump = {row["id"]: row for row in brute.rows(sf001, "account_dumps") if plain(row["dump_dt"]) == MID_YEAR}
    assert all(row["matches"] for row in rows) and {row["id"]: row["balance"] for row in rows} == {key: row["balance"] for key, row in dump.items()}
    assert {row["op"] for row in rows} <= {None, "c", "u"}


def test_fields_that_changed(spark):
    """Made-up messages: one field renamed, one retyped, one absent, one in another case."""
    images = ['{"id":"1","status":"A","user_name":"x","user_surname":"y","registration_dt":"t"}', '{"id":2,"state":null,"Status":{},"user_name":"x","user_surname":[],"registration_dt":true}']
    rows = [("postgres.main.users", 0, i // 2, dt.datetime(2025, 1, 1 + i), image) for i, image in enumerate([images[0], images[0], images[1]])]
    found = reconciliation.field_types(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, after string"))
    got = {(row["field"], row["json_type"]): (row["declared"], row["messages"]) for row in found.collect()}
    both = {("user_name", "string"): (True, 2)}
    first = {(name, "string"): (True, 1) for name in ("id", "status", "user_surname", "registration_dt")}
    second = {("id", "number"): (True, 1), ("status", "absent"): (True, 1), ("state", "null"): (False, 1), ("Status", "object"): (False, 1), ("user_surname", "array"): (True, 1), ("registration_dt", "boolean"): (True, 1)}
    assert got == both | first | second


def test_drift_in_the_messages(spark, sf001):
    got = {(row["topic"].rsplit(".", 1)[-1], row["field"], row["json_type"]): row["messages"] for row in reconciliation.schema_drift_report(spark, sf001).collect()}
    kinds = {str: "string", int: "number", float: "number", Decimal: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    expected = defaultdict(int)
    for message in brute.messages_distinct(sf001):
        outcome, event = brute.classify(message["value"])
        if outcome == "accepted":
            table = message["topic"].rsplit(".", 1)[-1]
            after = event["payload"]["after"]
            for field, value in after.items():
                expected[table, field, kinds[type(value)]] += 1
            for field in set(spec_for(table).column_names) - after.keys():
                expected[table, field, "absent"] += 1
    assert got == expected


def test_dimension_tables_hold_the_loaded_rows(spark, sf001, tmp_path):
    catalog.fill_dimensions(spark, sf001, str(tmp_path))
    lines = [(file["path"], line) for file in brute.rows(sf001, "dimension_files") for line in brute.csv_rows(file["content"])]
    banks = {(line[0], line[1]) for path, line in lines if "bank" in path.rsplit("/", 1)[-1]}
    assert {(row["mfo"], row["name"]) for row in spark.read.parquet(f"{tmp_path}/banks").collect()} == banks
    assert spark.read.parquet(f"{tmp_path}/currencies").where(F.col("alpha_code").isNotNull()).count() == sum("bank" not in path.rsplit("/", 1)[-1] for path, _ in lines)


def test_messages_without_the_wrapper(spark, sf001, tmp_path):
    """The same messages with every second wrapper taken off or put on give the same rows."""
    columns = ["table_name", "id", "row_dt", "status", "money", "offset"]
    event = F.get_json_object(F.col("value").cast("string"), "$.payload")
    swapped = spark.read.parquet(f"{sf001}/cdc_messages.parquet")
    swapped.withColumn("value", F.when(event.isNotNull() & (F.col("offset") % 2 == 0), event.cast("binary")).otherwise(F.col("value"))).write.parquet(f"{tmp_path}/cdc_messages.parquet")
    one, two = (streams.stream_replicate_any_envelope(spark, tables).collect() for tables in (sf001, str(tmp_path)))
    assert sorted(tuple(row[name] for name in columns) for row in one) == sorted(tuple(row[name] for name in columns) for row in two)
    assert {row["wrapped"] for row in two} == {True, False}
    users = [row for row in one if row["table_name"] == "users" and row["wrapped"]]
    known = {(row["id"], row["status"]) for row in brute.current(sf001, "users")}
    assert users and {(row["id"], row["status"]) for row in users} <= known


def test_fields_named_like_a_schema_are_told_apart(spark):
    # Both after-images are made up for this test.
    images = ['{"a: STRING, b":"x"}', '{"a":"x","b":"y"}']
    rows = [("other", 0, offset, image) for offset, image in enumerate(images)]
    changes = spark.createDataFrame(rows, "topic string, partition int, offset bigint, after string").selectExpr("*", "timestamp_seconds(0) AS timestamp")
    found = {(row["field"], row["json_type"], row["messages"]) for row in reconciliation.field_types(changes).collect()}
    assert found == {("a: STRING, b", "string", 1), ("a", "string", 1), ("b", "string", 1)}
