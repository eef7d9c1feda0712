"""Inactive customers: exact past and outcome, and probabilities that know nothing of the future."""

import datetime as dt

from pyspark.sql import functions as F

from tests import brute
from tidemark.plans import models
from tidemark.session import scratch_dir

BEGIN, END = dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1)


def test_customers_and_probabilities(spark, sf001):
    plain = lambda time: time and time.replace(tzinfo=None)
    accounts = brute.current(sf001, "bank_accounts", ["id"])
    owner = {a["id"]: a["user_id"] for a in accounts if a["id"] is not None}
    customers = {a["user_id"] for a in accounts if a["user_id"] and a["registration_dt"] and plain(a["registration_dt"]) < BEGIN}
    sent = {customer: [] for customer in customers}
    for t in brute.current(sf001, "transactions"):
        if t["status"] == "SUCCESSFUL" and t["transaction_dt"] and owner.get(t["originator"]) in sent:
            sent[owner[t["originator"]]].append(plain(t["transaction_dt"]))
    expected = {}
    for customer, times in sent.items():
        before = [t for t in times if t < BEGIN]
        expected[customer] = (max(before, default=None), sum(t >= BEGIN - dt.timedelta(days=90) for t in before), not any(BEGIN <= t < END for t in times))
    rows = models.predict_inactive_customers(spark, sf001).collect()
    assert {r.customer_id: (plain(r.last_sent_dt), r.sent_90d, r.inactive) for r in rows} == expected and len(rows) == len(expected)
    assert all(0 <= r.probability <= 1 for r in rows)
    groups = [[r.probability for r in rows if r.inactive == inactive] for inactive in (True, False)]
    above = sum((a > b) + (a == b) / 2 for a in groups[0] for b in groups[1]) / (len(groups[0]) * len(groups[1]))
    assert above > 0.55

    # Made up: the same messages without any that arrived in or after the month.
    folder = scratch_dir(spark, "test-earlier")
    spark.read.parquet(f"{sf001}/cdc_messages.parquet").where(F.col("timestamp") < F.lit("2025-12-01T00:00:00Z").cast("timestamp")).write.parquet(f"{folder}/cdc_messages.parquet")
    known = {r.customer_id: r.probability for r in models.predict_inactive_customers(spark, folder).collect()}
    shared = [(known[r.customer_id], r.probability) for r in rows if r.customer_id in known]
    assert len(shared) > 0.9 * len(rows) and all(abs(a - b) < 1e-9 for a, b in shared)
