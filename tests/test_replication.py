"""Replication jobs compared with the plain-Python models in brute.py, on a regular and an odd table set."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from tests import brute
from tidemark.plans import analytics, replication

FOLDERS = ["sf0.01", "odd"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.0001"))
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def brute_rows(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(params=FOLDERS)
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("table,job", [("bank_accounts", "decode_bank_accounts"), ("transactions", "decode_transactions"), ("users", "decode_users")])
def test_decode(spark, folder, table, job):
    df = getattr(replication, job)(spark, folder)
    cols = brute.COLUMNS[table] + ["month", "partition", "offset"]
    assert spark_rows(df, cols) == brute_rows(brute.decode(folder, table), cols)


@pytest.mark.parametrize(
    "table,job,key",
    [
        ("bank_accounts", "upsert_bank_accounts", None),
        ("bank_accounts", "upsert_bank_accounts_by_id", ["id"]),
        ("users", "upsert_users", None),
        ("transactions", "dedup_transactions", None),
    ],
)
def test_latest_rows(spark, folder, table, job, key):
    df = getattr(replication, job)(spark, folder)
    cols = brute.COLUMNS[table]
    assert df.columns == cols
    assert spark_rows(df) == brute_rows(brute.current(folder, table, key), cols)


def test_apply_deletes(spark, folder):
    df = replication.apply_deletes_bank_accounts(spark, folder)
    cols = brute.COLUMNS["bank_accounts"]
    assert spark_rows(df) == brute_rows(brute.apply_deletes(folder), cols)


def test_quarantine(spark, folder):
    df = replication.quarantine_rejected_messages(spark, folder)
    cols = ["topic", "partition", "offset", "reason", "raw"]
    assert spark_rows(df, cols) == brute_rows(brute.quarantine(folder), cols)


def test_message_filters(spark, folder):
    msgs = brute.messages_distinct(folder)
    outcomes = {(r["topic"], r["partition"], r["offset"]): brute.classify(r["value"]) for r in msgs}
    keep = Counter(k for k, (o, obj) in outcomes.items() if o != "tombstone" and not (isinstance(obj, dict) and isinstance(obj.get("payload"), dict) and obj["payload"].get("op") == "d"))
    assert spark_rows(replication.drop_delete_events(spark, folder)) == keep
    has_payload = Counter(k for k, (o, obj) in outcomes.items() if isinstance(obj, dict) and "payload" in obj)
    assert spark_rows(replication.require_payload(spark, folder)) == has_payload


def test_extract_after_image(spark, folder):
    got = {(r.topic, r.partition, r.offset): r for r in replication.extract_after_image(spark, folder).collect()}
    for r in brute.messages_distinct(folder):
        k = (r["topic"], r["partition"], r["offset"])
        outcome, obj = brute.classify(r["value"])
        g = got.pop(k)
        if outcome in ("tombstone", "malformed"):
            assert g.has_payload is None and g.after_json is None
            continue
        assert g.has_payload == ("payload" in obj)
        p = obj.get("payload")
        after = p.get("after") if isinstance(p, dict) else None
        assert g.op == (p.get("op") if isinstance(p, dict) else None)
        if after is None:
            assert g.after_json is None
        else:
            assert json.loads(g.after_json, parse_float=Decimal) == after
    assert not got


def test_daily_totals_and_turnover(spark, folder):
    tx = brute.current(folder, "transactions")
    cols = ["day", "status", "transactions", "amount_total"]
    assert spark_rows(analytics.daily_transaction_totals(spark, folder), cols) == brute_rows(brute.daily_totals(tx), cols)
    cols = ["account_id", "month", "sent", "received", "transfers"]
    assert spark_rows(analytics.monthly_account_turnover(spark, folder), cols) == brute_rows(brute.turnover(tx), cols)


def test_csv_loads(spark, folder):
    files = brute.rows(folder, "dimension_files")
    expected = Counter()
    for f in files:
        if f["path"].startswith("landing/banks/"):
            for i, fields in enumerate(brute.csv_rows(f["content"]), 1):
                expected[(f["path"], i, *[x if x != "" else None for x in fields])] += 1
    got = spark_rows(analytics.csv_load_banks(spark, folder), ["path", "line_no", "mfo", "name", "branch"])
    assert got == expected
    cur = [f for f in files if f["path"].startswith("landing/currencies/")][0]
    expected = Counter((i, fields[1] or None, fields[2] or None, fields[0] or None) for i, fields in enumerate(brute.csv_rows(cur["content"]), 1))
    assert spark_rows(analytics.csv_load_currencies(spark, folder)) == expected


def _valid_objects(folder):
    for r in brute.messages_distinct(folder):
        if r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8"), parse_float=Decimal)
        except (UnicodeDecodeError, ValueError):
            yield r, None
            continue
        yield r, obj if isinstance(obj, dict) else None


def _path(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def test_json_path_and_routing(spark, folder):
    expected, routed = Counter(), Counter()
    for r, obj in _valid_objects(folder):
        v = _path(obj, "payload", "after", "status") if obj is not None else None
        text = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
        expected[(r["topic"], r["partition"], r["offset"], text)] += 1
        schema, table = _path(obj, "payload", "source", "schema"), _path(obj, "payload", "source", "table")
        if isinstance(schema, str) and isinstance(table, str) and f"{schema}.{table}" in ("main.transactions", "main.users"):
            routed[(f"postgres.{schema}.{table}", r["topic"], r["partition"], r["offset"])] += 1
    assert spark_rows(analytics.json_path_string(spark, folder), ["topic", "partition", "offset", "value_text"]) == expected
    assert spark_rows(replication.topic_routing(spark, folder), ["routed_topic", "topic", "partition", "offset"]) == routed


def test_instant_and_money_texts(spark, folder):
    instants, money = set(), set()
    for r, obj in _valid_objects(folder):
        if obj is None:
            continue
        for c in ("update_dt", "registration_dt", "transaction_dt"):
            v = _path(obj, "payload", "after", c)
            if isinstance(v, str):
                instants.add(v)
        field = {"postgres.main.transactions": "amount", "postgres.main.bank_accounts": "balance"}.get(r["topic"])
        v = _path(obj, "payload", "after", field) if field else None
        if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
            money.add(v)
    got = {r.raw: r.parsed for r in analytics.parse_timestamp_lenient(spark, folder).collect()}
    assert set(got) == instants
    for text, parsed in got.items():
        want = brute.parse_instant(text)
        assert norm(parsed) == (want.replace(tzinfo=None) if want else None), text
    got = {Decimal(r.raw): r.amount for r in analytics.money_to_decimal(spark, folder).collect()}
    assert set(got) == money
    for value, amount in got.items():
        assert amount == brute.to_money(value)
