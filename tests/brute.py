"""Plain-Python models of the jobs, written independently of Spark, for comparing results.

They load whole (small) tables with pyarrow and compute row by row with json, decimal and
datetime; nothing here is meant to scale.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TOPICS = {
    "users": "postgres.main.users",
    "bank_accounts": "postgres.main.bank_accounts",
    "transactions": "postgres.main.transactions",
}
COLUMNS = {
    "users": ["id", "user_name", "user_surname", "status", "registration_dt"],
    "bank_accounts": ["id", "bank_id", "user_id", "currency_code", "account", "balance", "status", "update_dt", "registration_dt"],
    "transactions": ["id", "originator", "beneficiary", "amount", "status", "transaction_dt"],
}
INSTANTS = {"registration_dt", "update_dt", "transaction_dt"}
MONEY = {"balance", "amount"}
TIME_COLUMN = {"users": "registration_dt", "bank_accounts": "registration_dt", "transactions": "transaction_dt"}
_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))?$", re.ASCII)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = _TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(8) or ""
    micros = int(frac.ljust(6, "0")) if frac else 0
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=UTC)
    except ValueError:
        return None
    if m.group(10):
        sign = 1 if m.group(10) == "+" else -1
        t = t - sign * dt.timedelta(hours=int(m.group(11)), minutes=int(m.group(12)))
    return t


def to_money(x):
    if isinstance(x, bool) or not isinstance(x, (int, float, Decimal)):
        return None
    try:
        q = Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(q) >= Decimal(10) ** 15:
        return None
    return q


def classify(value):
    """(outcome, parsed object or None)."""
    if value is None:
        return "tombstone", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if "payload" not in obj:
        return "no_payload", obj
    p = obj["payload"]
    if not isinstance(p, dict):
        return "no_after", obj
    if p.get("op") == "d":
        return "deleted", obj
    if not isinstance(p.get("after"), dict):
        return "no_after", obj
    return "accepted", obj


def month_of(t):
    return None if t is None else t.year * 100 + t.month


def decode(folder: str, table: str) -> list[dict]:
    """Accepted images of one table, one per distinct (partition, offset), with month, partition, offset."""
    out, seen = [], set()
    for r in rows(folder, "cdc_messages"):
        if r["topic"] != TOPICS[table] or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        outcome, obj = classify(r["value"])
        if outcome != "accepted":
            continue
        a = obj["payload"]["after"]
        row = {}
        for c in COLUMNS[table]:
            v = a.get(c)
            if c in INSTANTS:
                row[c] = parse_instant(v)
            elif c in MONEY:
                row[c] = to_money(v)
            else:
                row[c] = v if (v is None or isinstance(v, str)) else json.dumps(v, separators=(",", ":"))
        row["month"] = month_of(row[TIME_COLUMN[table]])
        row["partition"], row["offset"], row["timestamp"] = r["partition"], r["offset"], r["timestamp"]
        out.append(row)
    return out


def latest(versions: list[dict], key: list[str], columns: list[str]) -> list[dict]:
    best = {}
    for v in versions:
        k = tuple(v[c] for c in key)
        if k not in best or (v["offset"], v["partition"]) > (best[k]["offset"], best[k]["partition"]):
            best[k] = v
    return [{c: b[c] for c in columns} for b in best.values()]


def current(folder: str, table: str, key: list[str] | None = None) -> list[dict]:
    key = key or [TIME_COLUMN[table], "id"]
    return latest(decode(folder, table), key, COLUMNS[table])


def messages_distinct(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in rows(folder, "cdc_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def quarantine(folder: str) -> list[dict]:
    out = []
    for r in messages_distinct(folder):
        outcome, _ = classify(r["value"])
        if outcome in ("malformed", "no_payload", "no_after"):
            raw = r["value"].decode("utf-8", errors="replace")
            out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "reason": outcome, "raw": raw})
    return out


def apply_deletes(folder: str) -> list[dict]:
    versions = decode(folder, "bank_accounts")
    last_delete = {}
    for r in messages_distinct(folder):
        if r["topic"] != TOPICS["bank_accounts"]:
            continue
        outcome, obj = classify(r["value"])
        if outcome != "deleted":
            continue
        before = obj["payload"].get("before") or {}
        i = before.get("id") if isinstance(before, dict) else None
        if i is None:
            i = json.loads(r["key"].decode())["id"]
        pos = (r["offset"], r["partition"])
        last_delete[i] = max(last_delete.get(i, pos), pos)
    alive = [v for v in versions if v["id"] not in last_delete or (v["offset"], v["partition"]) > last_delete[v["id"]]]
    return latest(alive, ["registration_dt", "id"], COLUMNS["bank_accounts"])


def daily_totals(tx: list[dict]) -> list[dict]:
    g = defaultdict(lambda: [0, None])
    for t in tx:
        day = t["transaction_dt"].date() if t["transaction_dt"] else None
        e = g[(day, t["status"])]
        e[0] += 1
        if t["amount"] is not None:
            e[1] = (e[1] or Decimal(0)) + t["amount"]
    return [{"day": k[0], "status": k[1], "transactions": v[0], "amount_total": v[1]} for k, v in g.items()]


def turnover(tx: list[dict]) -> list[dict]:
    g = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    for t in tx:
        if t["status"] != "SUCCESSFUL" or t["transaction_dt"] is None:
            continue
        m = month_of(t["transaction_dt"])
        amt = t["amount"] if t["amount"] is not None else Decimal(0)
        parts = {t["originator"], t["beneficiary"]} - {None}
        for acct in parts:
            e = g[(acct, m)]
            if acct == t["originator"]:
                e[0] += amt
            if acct == t["beneficiary"]:
                e[1] += amt
            e[2] += 1
    return [{"account_id": k[0], "month": k[1], "sent": v[0], "received": v[1], "transfers": v[2]} for k, v in g.items()]


def csv_rows(content: bytes) -> list[list[str | None]]:
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = [ln for ln in re.split(r"\r?\n", text)][1:]
    out = []
    for ln in lines:
        if ln == "":
            continue
        fields = next(csv.reader(io.StringIO(ln)))
        out.append(fields)
    return out


def union_find_components(edges: list[tuple[str, str]], vertices: set[str]) -> dict[str, str]:
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if ra < rb:
                parent[rb] = ra
            else:
                parent[ra] = rb
    comp = {v: find(v) for v in vertices}
    mins = {}
    for v, r in comp.items():
        mins[r] = min(mins.get(r, v), v)
    return {v: mins[r] for v, r in comp.items()}


def counter(rows_: list[dict], cols: list[str]) -> Counter:
    return Counter(tuple(r[c] for c in cols) for r in rows_)
