"""Statements, money held per day, half-posted transfers and transfer histories against plain Python over the same tables."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.operators.as_of import totals_before
from tidemark.plans import facts, statements


def plain(row):
    return tuple(value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value for value in row)


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def any_envelope(monkeypatch):
    """Lets the plain models accept events without the payload wrapper."""
    strict = brute.classify

    def classify(value):
        outcome, event = strict(value)
        return strict(json.dumps({"payload": event}, default=float).encode()) if outcome == "no_payload" else (outcome, event)

    monkeypatch.setattr(brute, "classify", classify)


def entries(tables):
    for row in brute.current(tables, "transactions"):
        if row["status"] == "SUCCESSFUL" and row["amount"] is not None:
            yield row, 0, row["originator"], row["beneficiary"], -row["amount"]
            yield row, 1, row["beneficiary"], row["originator"], row["amount"]


def images_by_id(tables):
    images = defaultdict(list)
    for row in sorted(brute.decode(tables, "bank_accounts"), key=lambda row: row["offset"]):
        if row["id"] is not None:
            images[row["id"]].append(row)
    return images


def test_totals_of_a_hot_key(spark):
    rows = [("hot", i, 1, i) for i in range(3000)] + [(None, 1, 5, 5), (None, 2, None, 1), (None, 3, 1, 1)]
    got = totals_before(spark.createDataFrame(rows, "k string, at long, n long, top long"), ["k"], ["at"], {"n": F.sum, "top": F.max}).collect()
    assert sorted((tuple(row) for row in got), key=str) == sorted([("hot", i, i or None, i - 1 if i else None) for i in range(3000)] + [(None, 1, None, None), (None, 2, 5, 5), (None, 3, 5, 5)], key=str)


def test_account_statements(spark, tables, any_envelope):
    images, lines = images_by_id(tables), defaultdict(list)
    for row, side, account, other, entry in entries(tables):
        if account is not None and row["transaction_dt"] is not None:
            lines[account].append(((row["transaction_dt"], (row["id"] or "").encode(), side), row, other, entry))
    expected = []
    for account, own in lines.items():
        balance, numbers = images[account][0]["balance"] if images.get(account) else None, Counter()
        for _, row, other, entry in sorted(own, key=lambda line: line[0]):
            month = brute.month_of(row["transaction_dt"])
            numbers[month] += 1
            balance = None if balance is None else balance + entry
            expected.append(plain((account, month, numbers[month], row["id"], row["transaction_dt"], other, entry, balance)))
    got = [plain(row) for row in statements.build_account_statements(spark, tables).collect()]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_half_posted_transfers(spark, tables, any_envelope):
    moved, posted = Counter(), Counter()
    for account, images in images_by_id(tables).items():
        balances = [image["balance"] for image in images if image["balance"] is not None]
        moved.update((account, new - old) for old, new in zip(balances, balances[1:]) if new != old)
    posted.update((account, entry) for _, _, account, _, entry in entries(tables) if account is not None and entry)
    expected = {(*key, moved[key], posted[key]) for key in moved.keys() | posted.keys() if moved[key] != posted[key]}
    got = [tuple(row) for row in statements.find_half_posted_transfers(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_daily_funds_held(spark, tables):
    changes = defaultdict(dict)
    found = [(row["id"], row["update_dt"] and row["update_dt"].date(), row["offset"], row) for row in brute.decode(tables, "bank_accounts")]
    for message in brute.messages_distinct(tables):
        outcome, event = brute.classify(message["value"])
        if outcome == "deleted" and message["topic"] == brute.TOPICS["bank_accounts"]:
            payload = event["payload"]
            at = (payload.get("source") or {}).get("ts_ms")
            day = None if at is None else dt.datetime.fromtimestamp(int(at) / 1000, dt.timezone.utc).date()
            found.append(((payload.get("before") or {}).get("id") or json.loads(message["key"])["id"], day, message["offset"], None))
    for account, day, offset, state in found:
        if account is not None and day is not None and offset >= changes[account].get(day, (-1,))[0]:
            changes[account][day] = offset, state
    expected = defaultdict(lambda: [0, Decimal(0)])
    for own in changes.values():
        days = sorted(own)
        for i in range(365):
            day = dt.date(2025, 1, 1) + dt.timedelta(i)
            state = next((own[known][1] for known in reversed(days) if known <= day), None)
            if state:
                held = expected[day, state["bank_id"], state["currency_code"]]
                held[0] += 1
                held[1] += state["balance"] or 0
    got = statements.daily_funds_held(spark, tables).collect()
    assert len(got) == len(expected) and {tuple(row[:3]): list(row[3:]) for row in got} == expected


def expected_histories(transactions):
    sent, received = defaultdict(list), defaultdict(list)
    for row in transactions:
        if row["transaction_dt"] is not None:
            sent[row["originator"]].append(row)
            received[row["beneficiary"]].append(row)
    for row in transactions:
        at, payer, payee = row["transaction_dt"], row["originator"], row["beneficiary"]
        earlier = lambda rows, account, hours=None: [r for r in rows[account] if r["transaction_dt"] < at and (hours is None or r["transaction_dt"] >= at - dt.timedelta(hours=hours))] if at and account else []
        done = lambda rows: [r for r in rows if r["status"] == "SUCCESSFUL"]
        before, recent = done(earlier(sent, payer)), earlier(sent, payer, 720)
        yield plain((
            at, row["id"], payer, payee, row["amount"], row["status"], len(before), sum((r["amount"] or Decimal(0) for r in before), Decimal(0)),
            max((r["transaction_dt"] for r in before), default=None), sum(payee is not None and r["beneficiary"] == payee for r in before),
            len({r["beneficiary"] for r in done(recent)} - {None}), sum(r["status"] == "FAILED" for r in recent), len(done(earlier(received, payee, 24))),
        ))


def test_transfer_features(spark, tables):
    got = [plain(row) for row in facts.build_transfer_features(spark, tables).collect()]
    assert set(got) == set(expected_histories(brute.current(tables, "transactions"))) and len(got) == len(set(got))


def test_histories_with_ties_and_period_limits(spark):
    """Made-up transfers among three accounts, many at the same time or exactly a period apart."""
    start, names = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), ["a", "b", "c", None]
    rows = [
        {"id": str(i), "originator": names[i % 4], "beneficiary": names[i // 3 % 4], "amount": Decimal(i), "status": ("SUCCESSFUL", "SUCCESSFUL", "FAILED")[i % 3], "transaction_dt": start + dt.timedelta(hours=24 * (i * 7 % 65)) if i % 11 else None}
        for i in range(240)
    ]
    table = spark.createDataFrame([tuple(row.values()) for row in rows], "id string, originator string, beneficiary string, amount decimal(19,4), status string, transaction_dt timestamp")
    got = [plain(row) for row in facts.transfer_histories(table).collect()]
    assert sorted(got, key=str) == sorted((tuple(Decimal(f"{v:.4f}") if isinstance(v, Decimal) else v for v in row) for row in expected_histories(rows)), key=str)
