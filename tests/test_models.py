"""The model jobs cover every customer, request and active account, and learn from the past only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.operators.models import transfer_features
from tidemark.plans import models


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.01"


def latest_accounts(folder):
    latest = {}
    for v in brute.decode(folder, "bank_accounts"):
        if v["id"] is not None and (v["id"] not in latest or v["offset"] > latest[v["id"]]["offset"]):
            latest[v["id"]] = v
    return latest.values()


def test_every_customer_has_one_segment(spark, folder):
    rows = models.customer_segments(spark, folder).collect()
    owners = {a["user_id"] for a in latest_accounts(folder)} - {None}
    assert sorted(r.user_id for r in rows) == sorted(owners)
    balance = sum(float(a["balance"] or 0) for a in latest_accounts(folder) if a["user_id"] is not None)
    assert sum(r.balance for r in rows) == pytest.approx(balance) and len({r.segment for r in rows}) > 1


def test_every_request_is_scored(spark, folder):
    rows = models.failed_transfer_risk_model(spark, folder).collect()
    assert sorted(r.request_id for r in rows) == sorted({r["request_id"] for r in brute.rows(folder, "transfer_requests")})
    assert all(0 <= r.p_failed <= 1 for r in rows)


def test_every_active_account_is_scored(spark, folder):
    rows = models.account_block_prediction(spark, folder).collect()
    active = {a["id"] for a in latest_accounts(folder) if a["status"] == "ACTIVE"}
    assert {r.id for r in rows} == active and len(rows) == len(active)


def test_features_know_only_earlier_days(spark):
    """Made-up transfers and balances of two accounts."""
    day = lambda d, hour=12: dt.datetime(2025, 1, d, hour)
    schema = "id string, originator string, beneficiary string, amount decimal(19,4), transaction_dt timestamp"
    past = spark.createDataFrame([("1", "a", "b", None, day(1), "FAILED"), ("2", "a", "b", None, day(3, 1), "FAILED"), ("3", "a", "b", None, day(3, 5), "SUCCESSFUL")], schema + ", status string")
    asked = spark.createDataFrame([("9", "a", "b", None, day(9)), ("10", None, "b", None, None)], schema)
    versions = spark.createDataFrame([("a", 10.0, day(2), 0, 1), ("a", 20.0, day(2), 0, 2), ("a", 99.0, day(3), 0, 3)], "id string, balance double, update_dt timestamp, partition int, offset long")
    rows = transfer_features(past, versions, asked).select("id", F.round(F.expm1("orig_prior")).alias("sent"), F.round(F.expm1("orig_log_balance")).alias("balance"), F.round(F.expm1("benef_prior")).alias("received"), "hour").collect()
    assert {r.id: tuple(r)[1:] for r in rows} == {"1": (0, 0, 0, 12), "2": (1, 20, 1, 1), "3": (1, 20, 1, 5), "9": (3, 99, 3, 12), "10": (0, 0, 0, 0)}
