"""Catalog declaration, and properties that must hold for any input: round trips and invariance."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tests.test_replication import spark_rows
from tidemark.operators.capture import encode_changes
from tidemark.operators.envelope import MESSAGE_SCHEMA, decode_rows, parse_changes
from tidemark.operators.latest import latest_rows
from tidemark.plans import catalog
from tidemark.sources.messages import kafka_stream_options
from tidemark.specs import BANK_ACCOUNTS, USERS


def test_catalog_tables(spark, sf001):
    rows = {r.table_name: (r.rows, r.months) for r in catalog.warehouse_catalog(spark, sf001).collect()}
    for spec in (USERS, BANK_ACCOUNTS):
        name = f"warehouse.{spec.name}_versions"
        accepted = sum(1 for r in brute.rows(sf001, "cdc_messages") if r["topic"] == spec.topic and brute.classify(r["value"])[0] == "accepted")
        assert rows[name][0] == accepted
        assert catalog.check_schema(spark, spec, name)


def test_kafka_options():
    opts = kafka_stream_options("broker:9092", "postgres.main.users", 10_000)
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "true" and opts["maxOffsetsPerTrigger"] == "10000"


# Made-up account rows for the properties below.
_money = st.decimals(min_value=Decimal("-999999999.9999"), max_value=Decimal("999999999999.9999"), places=4, allow_nan=False, allow_infinity=False)
_instant = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(lambda t: t.replace(tzinfo=dt.timezone.utc))
_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
_account = st.fixed_dictionaries(
    {
        "id": st.sampled_from(["a", "b", "c", "d"]),
        "bank_id": _text,
        "user_id": _text,
        "currency_code": st.sampled_from(["UZS", "usd", "XAU"]),
        "account": _text,
        "balance": st.one_of(st.none(), _money),
        "status": st.sampled_from(["ACTIVE", "BLOCKED", "PENDING"]),
        "update_dt": _instant,
        "registration_dt": st.sampled_from([dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)]),
    }
)


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(_account, min_size=1, max_size=12), data=st.data())
def test_encode_then_decode_and_replay_invariance(spark, rows, data):
    cols = BANK_ACCOUNTS.column_names
    events = spark.createDataFrame(
        [("u", r["id"], None, tuple(r[c] for c in cols)) for r in rows],
        "op string, id string, before {row}, after {row}".format(row="struct<" + ",".join(f"{c}:{BANK_ACCOUNTS.spark_type(c).simpleString()}" for c in cols) + ">"),
    )
    encoded = encode_changes(events, BANK_ACCOUNTS).collect()
    messages = [(m.key, m.value, BANK_ACCOUNTS.topic, 0, i, dt.datetime(2025, 1, 1)) for i, m in enumerate(encoded)]
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA)
    decoded = decode_rows(parse_changes(df), BANK_ACCOUNTS).orderBy("offset").collect()
    for r, d in zip(rows, decoded):
        for c in cols:
            want = r[c].replace(tzinfo=None) if isinstance(r[c], dt.datetime) else r[c]
            assert d[c] == want, (c, r[c], d[c])
    for m in encoded:
        json.loads(m.value)
    # duplicating and reordering messages does not change the latest rows
    shuffled = data.draw(st.permutations(messages))
    copies = shuffled + shuffled[: data.draw(st.integers(0, len(shuffled)))]
    again = spark.createDataFrame(copies, MESSAGE_SCHEMA).repartition(3)
    base = latest_rows(decode_rows(parse_changes(df), BANK_ACCOUNTS), ["registration_dt", "id"], cols)
    other = latest_rows(decode_rows(parse_changes(again), BANK_ACCOUNTS), ["registration_dt", "id"], cols)
    assert spark_rows(base) == spark_rows(other)
    assert base.count() == len({(r["registration_dt"], r["id"]) for r in rows})
    assert other.where(F.col("id").isNull()).count() == 0
