"""Reports, checks, capture and network jobs against plain-Python results on the given tables."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests import brute
from tests.test_replication import norm, spark_rows
from tidemark.operators.capture import apply_changes
from tidemark.operators.envelope import decode_rows, parse_changes
from tidemark.operators.latest import latest_rows
from tidemark.plans import analytics, ledger_jobs, network, quality
from tidemark.session import scratch_dir
from tidemark.specs import BANK_ACCOUNTS


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def successful(tx):
    return [t for t in tx if t["status"] == "SUCCESSFUL"]


def test_top_beneficiaries_and_self_transfers(spark, folder):
    tx = brute.current(folder, "transactions")
    rec = defaultdict(lambda: [Decimal(0), 0])
    for t in successful(tx):
        if t["beneficiary"] is not None:
            rec[t["beneficiary"]][0] += t["amount"] or Decimal(0)
            rec[t["beneficiary"]][1] += 1
    ranked = sorted(rec.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))[:10]
    expected = [(i + 1, k, v[0], v[1]) for i, (k, v) in enumerate(ranked)]
    got = sorted((r.rank, r.beneficiary, r.received, r.transfers) for r in analytics.top_beneficiaries(spark, folder).collect())
    assert got == expected
    selfs = Counter((t["id"], t["originator"], t["transaction_dt"].replace(tzinfo=None) if t["transaction_dt"] else None) for t in tx if t["originator"] is not None and t["originator"] == t["beneficiary"])
    assert Counter((r.id, r.account_id, r.transaction_dt) for r in analytics.self_transfer_report(spark, folder).collect()) == selfs


def test_end_of_day_and_late_changes(spark, folder):
    v = brute.decode(folder, "bank_accounts")
    eod = {}
    for r in v:
        if r["id"] is None or r["update_dt"] is None:
            continue
        k = (r["id"], r["update_dt"].date())
        pos = (r["offset"], r["partition"])
        best = eod.get(k)
        eod[k] = (max(best[0], (pos, r["balance"])) if best else (pos, r["balance"]), (best[1] + 1) if best else 1)
    expected = Counter((k[0], k[1], b[0][1], b[1]) for k, b in eod.items())
    assert spark_rows(analytics.end_of_day_balances(spark, folder), ["id", "day", "closing_balance", "changes"]) == expected
    late = defaultdict(lambda: [0, set()])
    for r in v:
        if r["registration_dt"] is None:
            continue
        rm, am = brute.month_of(r["registration_dt"]), brute.month_of(r["timestamp"])
        if rm < am:
            late[(rm, am)][0] += 1
            late[(rm, am)][1].add(r["id"])
    expected = Counter((k[0], k[1], c, len(ids)) for k, (c, ids) in late.items())
    assert spark_rows(analytics.late_change_month_audit(spark, folder), ["row_month", "arrival_month", "changes", "accounts"]) == expected


def test_change_counts_duplicates_and_lag(spark, folder):
    msgs = brute.messages_distinct(folder)
    counts, lags = Counter(), defaultdict(list)
    for r in msgs:
        outcome, obj = brute.classify(r["value"])
        if outcome == "tombstone":
            op = "tombstone"
        elif obj is None:
            op = "invalid"
        else:
            p = obj.get("payload")
            op = (p.get("op") if isinstance(p, dict) else None) if "payload" in obj else obj.get("op")
            op = op if isinstance(op, str) else "invalid"
            src = p.get("source") if isinstance(p, dict) else None
            if isinstance(src, dict) and src.get("ts_ms") is not None:
                broker_ms = int(r["timestamp"].timestamp() * 1_000_000) // 1000
                lags[(r["topic"], r["timestamp"].date())].append(broker_ms - int(src["ts_ms"]))
        counts[(r["topic"], op, brute.month_of(r["timestamp"]))] += 1
    got = {(r.topic, r.op, r.month): r.messages for r in analytics.change_event_counts(spark, folder).collect()}
    assert got == dict(counts)
    def nearest_rank(xs, q):
        return xs[math.ceil(q * len(xs)) - 1]

    expected = Counter()
    for k, xs in lags.items():
        xs.sort()
        expected[(k[0], k[1], len(xs), nearest_rank(xs, 0.5), nearest_rank(xs, 0.95), nearest_rank(xs, 0.99), xs[-1])] += 1
    assert spark_rows(analytics.replication_lag_percentiles(spark, folder), ["topic", "day", "messages", "p50_ms", "p95_ms", "p99_ms", "max_ms"]) == expected
    all_rows = brute.rows(folder, "cdc_messages")
    dup = {}
    for topic in {r["topic"] for r in all_rows}:
        t_rows = [r for r in all_rows if r["topic"] == topic]
        t_msgs = [r for r in msgs if r["topic"] == topic]
        groups = Counter((r["partition"], r["key"], r["value"]) for r in t_msgs if r["key"] is not None and r["value"] is not None)
        dup[topic] = (len(t_rows), len(t_msgs), len(t_rows) - len(t_msgs), sum(c - 1 for c in groups.values()), len({r["key"] for r in t_rows}))
    got = {r.topic: (r.rows, r.messages, r.exact_copies, r.resent, r.keys) for r in analytics.duplicate_delivery_report(spark, folder).collect()}
    assert got == dup


def test_dimension_joins(spark, folder):
    acc = brute.current(folder, "bank_accounts", ["id"])
    users = brute.latest(brute.decode(folder, "users"), ["id"], brute.COLUMNS["users"])
    summary = {}
    status = {u["id"]: u["status"] for u in users}
    for u in users:
        summary[u["id"]] = [u["status"], 0, 0, Decimal(0)]
    for a in acc:
        e = summary.setdefault(a["user_id"], [status.get(a["user_id"]), 0, 0, Decimal(0)])
        e[1] += 1
        e[2] += a["status"] == "BLOCKED"
        e[3] += a["balance"] or Decimal(0)
    got = {r.user_id: [r.user_status, r.accounts, r.blocked_accounts, r.total_balance] for r in analytics.user_account_summary(spark, folder).collect()}
    assert got == summary


def test_balance_reconciliation(spark, folder):
    versions = [v for v in brute.decode(folder, "bank_accounts") if v["id"] is not None]
    opening = {}
    for v in sorted(versions, key=lambda v: (v["offset"], v["partition"]), reverse=True):
        opening[v["id"]] = v["balance"]
    actual = {a["id"]: a["balance"] for a in brute.current(folder, "bank_accounts", ["id"]) if a["id"] is not None}
    net = defaultdict(Decimal)
    for t in successful(brute.current(folder, "transactions")):
        amt = t["amount"] or Decimal(0)
        if t["beneficiary"] is not None:
            net[t["beneficiary"]] += amt
        if t["originator"] is not None:
            net[t["originator"]] -= amt
    expected = {}
    for i in opening:
        e = None if opening[i] is None else opening[i] + net.get(i, Decimal(0))
        a = actual.get(i)
        if e is None or a is None or e != a:
            expected[i] = (e, a, None if (e is None or a is None) else a - e)
    got = {r.id: (r.expected, r.actual, r.difference) for r in analytics.balance_reconciliation(spark, folder).collect()}
    assert got == expected


def test_checks(spark, folder):
    tables = {t: brute.current(folder, t) for t in ("users", "bank_accounts", "transactions")}
    nn = Counter()
    for t, rows in tables.items():
        for r in rows:
            for c in brute.COLUMNS[t]:
                if r[c] is None:
                    nn[(t, r["id"] if r["id"] is not None else "<null>", c)] += 1
    got = {(r.table_name, r.row_key, r.column_name): r.violations for r in quality.check_not_null(spark, folder).collect()}
    assert got == dict(nn)
    enums = {"users": {"ACTIVE", "BLOCKED", "TERMINATED"}, "bank_accounts": {"ACTIVE", "BLOCKED", "TERMINATED"}, "transactions": {"SUCCESSFUL", "FAILED"}}
    bad = Counter((t, r["id"], norm(r[brute.TIME_COLUMN[t]]), r["status"]) for t, rows in tables.items() for r in rows if r["status"] is not None and r["status"] not in enums[t])
    assert spark_rows(quality.check_enum_domain(spark, folder), ["table_name", "id", "row_time", "status"]) == bad
    neg = Counter((r["id"], norm(r["transaction_dt"]), r["amount"]) for r in tables["transactions"] if r["amount"] is not None and r["amount"] < 0)
    assert spark_rows(quality.check_amount_non_negative(spark, folder), ["id", "transaction_dt", "amount"]) == neg
    uniq = Counter()
    for t, key in [("users", "id"), ("bank_accounts", "id"), ("bank_accounts", "account"), ("transactions", "id")]:
        c = Counter(r[key] for r in tables[t] if r[key] is not None)
        uniq.update({(t, key, k, n): 1 for k, n in c.items() if n > 1})
    got = Counter((r.table_name, r.key_name, r.key_value, r.rows) for r in quality.check_unique_keys(spark, folder).collect() if r.table_name not in ("banks", "currencies"))
    assert got == uniq
    ids = {a["id"] for a in tables["bank_accounts"]}
    users = {u["id"] for u in tables["users"]}
    fk = Counter()
    for a in tables["bank_accounts"]:
        if a["user_id"] is not None and a["user_id"] not in users:
            fk[("bank_accounts.user_id", a["id"], a["user_id"])] = 1
    for t in tables["transactions"]:
        for c in ("originator", "beneficiary"):
            if t[c] is not None and t[c] not in ids:
                fk[(f"transactions.{c}", t["id"], t[c])] = 1
    got = Counter((r.fk_name, r.child_id, r.missing_value) for r in quality.check_foreign_keys(spark, folder).collect() if r.fk_name in ("bank_accounts.user_id", "transactions.originator", "transactions.beneficiary"))
    assert got == fk
    summary = {(r.check_name, r.table_name): r.violations for r in quality.validate_warehouse(spark, folder).collect()}
    assert summary.get(("check_not_null", "users"), 0) == sum(v for k, v in Counter((k[0], k[1], k[2]) for k in nn).items() if k[0] == "users")


def test_validation_names_failed_checks(spark, folder, monkeypatch):
    def broken(tables):
        raise ValueError("no executor left")

    monkeypatch.setattr(quality, "_enum", broken)
    out = scratch_dir(spark, "test-validation")
    with pytest.raises(RuntimeError, match="check_enum_domain.*no executor left"):
        quality.validate_warehouse(spark, folder, out)
    assert "fk_name" in spark.read.parquet(f"{out}/check_foreign_keys").columns


def test_table_diff_round_trip_and_encoding(spark, folder):
    old = ledger_jobs.account_dump(spark, folder, ledger_jobs.OPENING_DUMP)
    new = ledger_jobs.account_dump(spark, folder, ledger_jobs.MID_YEAR_DUMP)
    events = ledger_jobs.table_diff_events(spark, folder)
    assert spark_rows(apply_changes(old, events, BANK_ACCOUNTS)) == spark_rows(new)
    msgs = ledger_jobs.encode_changes(spark, folder)
    for r in msgs.limit(50).collect():
        body = json.loads(r.value)["payload"]
        assert body["op"] == r.op and json.loads(r.key) == {"id": r.id}
        if r.op == "d":
            assert body["after"] is None and body["before"]["id"] == r.id
    from pyspark.sql import functions as F

    decoded = decode_rows(parse_changes(msgs.select("key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))), BANK_ACCOUNTS)
    after = events.where(F.col("op") != "d").select("after.*")
    assert spark_rows(decoded.select(*BANK_ACCOUNTS.column_names)) == spark_rows(after)
    snap = ledger_jobs.snapshot_to_changes(spark, folder)
    assert sorted(r.seq for r in snap.collect()) == list(range(1, old.count() + 1))
    assert spark_rows(latest_rows(snap.withColumn("offset", F.col("seq")).withColumn("partition", F.lit(0)), ["registration_dt", "id"], BANK_ACCOUNTS.column_names)) == spark_rows(old)


def test_components_and_pagerank(spark, folder):
    tx = [t for t in successful(brute.current(folder, "transactions"))]
    vertices = {x for t in tx for x in (t["originator"], t["beneficiary"]) if x is not None}
    edges = [(t["originator"], t["beneficiary"]) for t in tx if t["originator"] is not None and t["beneficiary"] is not None]
    comp = brute.union_find_components(edges, vertices)
    sizes = Counter(comp.values())
    expected = {v: (c, sizes[c]) for v, c in comp.items()}
    got = {r.account_id: (r.component, r.component_size) for r in network.transfer_graph_components(spark, folder).collect()}
    assert got == expected
    idx = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(idx)
    w = np.zeros((n, n))
    for t in tx:
        o, b = t["originator"], t["beneficiary"]
        if o is not None and b is not None and o != b and t["amount"] is not None:
            w[idx[o], idx[b]] += float(t["amount"])
    w[w < 0] = 0
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out <= 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r_new = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.abs(r_new - r).sum() < 1e-14:
            r = r_new
            break
        r = r_new
    got = {row.account_id: row.rank for row in network.money_flow_rank(spark, folder).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - r[i]) < 1e-9 * max(1.0, r[i] * n)


def test_account_version_history(spark, folder):
    events = []
    for r in brute.messages_distinct(folder):
        if r["topic"] != brute.TOPICS["bank_accounts"]:
            continue
        outcome, obj = brute.classify(r["value"])
        if outcome == "accepted":
            a = obj["payload"]["after"]
            events.append((a.get("id"), r["offset"], r["partition"], True, brute.to_money(a.get("balance"))))
        elif outcome == "deleted":
            before = obj["payload"].get("before")
            i = before.get("id") if isinstance(before, dict) else None
            events.append((i if i is not None else json.loads(r["key"])["id"], r["offset"], r["partition"], False, None))
    by_id = defaultdict(list)
    for e in events:
        by_id[e[0]].append(e)
    expected = Counter()
    for i, evs in by_id.items():
        evs.sort(key=lambda e: (e[1], e[2]))
        version = 0
        for j, e in enumerate(evs):
            if not e[3]:
                continue
            version += 1
            nxt = evs[j + 1] if j + 1 < len(evs) else None
            expected[(i, version, e[4], e[1], nxt[1] if nxt else None, (not nxt[3]) if nxt else False)] += 1
    got = spark_rows(analytics.account_version_history(spark, folder), ["id", "version", "balance", "valid_from_offset", "valid_to_offset", "is_deleted_after"])
    assert got == expected


def test_version_history_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.history import version_history

    # one key holds most rows; every fifth row is a delete marker
    rows = spark.range(0, 5000, 1, 8).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k"),
        F.col("id").alias("offset"),
        (F.col("id") % 5 != 0).alias("img"),
    )
    got = {(r.k, r.offset): (r.version, r.next_offset, r.next_img) for r in version_history(rows, "k", ["offset"], "img", segments=6).collect()}
    per = defaultdict(list)
    for i in range(5000):
        k = "hot" if i % 10 < 8 else f"k{i % 7}"
        per[k].append((i, i % 5 != 0))
    for k, evs in per.items():
        v = 0
        for j, (off, img) in enumerate(evs):
            v += img
            nxt = evs[j + 1] if j + 1 < len(evs) else (None, None)
            assert got[(k, off)] == (v, nxt[0], nxt[1])
