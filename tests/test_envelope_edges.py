"""Edge cases of the change-event envelope on hand-built messages (all made up for the test)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.json_paths import json_path_string
from tidemark.functions.timestamps import parse_timestamp_lenient, parse_timestamp_strict, utc_month
from tidemark.operators.constraints import check_column_formats
from tidemark.operators.envelope import MESSAGE_SCHEMA, decode_rows, deletes, is_wrapped, parse_changes, wrap_bare_events
from tidemark.operators.latest import latest_rows, latest_rows_after_deletes
from tidemark.specs import BANK_ACCOUNTS, TRANSACTIONS

TOPIC = BANK_ACCOUNTS.topic
BROKER = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def account(id_, balance=10.5, status="ACTIVE", reg="2025-01-01T00:00:00.000001Z", upd="2025-02-01T00:00:00Z", **extra):
    row = {"id": id_, "bank_id": "00104", "user_id": "u-" + id_, "currency_code": "UZS", "account": "20208100000000001001", "balance": balance, "status": status, "update_dt": upd, "registration_dt": reg}
    row.update(extra)
    return row


def event(after, op="u", before=None, wrap=True):
    body = {"before": before, "after": after, "source": {"schema": "main", "table": "bank_accounts", "ts_ms": 1}, "op": op}
    return json.dumps({"payload": body} if wrap else body)


def msgs(spark, items):
    rows = []
    for offset, (value, key_id) in enumerate(items):
        raw = None if value is None else (value if isinstance(value, bytes) else value.encode())
        rows.append((json.dumps({"id": key_id}).encode(), raw, TOPIC, 0, offset, BROKER))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def outcomes(spark, items):
    return [r.outcome for r in parse_changes(msgs(spark, items)).orderBy("offset").collect()]


def test_outcomes(spark):
    items = [
        (event(account("a")), "a"),
        (None, "a"),
        (event(None, op="d", before={"id": "a"}), "a"),
        (event(account("b"), wrap=False), "b"),
        ('{"payload":null}', "c"),
        ("{bad", "d"),
        ("", "e"),
        ("[1, 2]", "f"),
        (json.dumps({"payload": {"after": account("g")}}), "g"),
        (b'{"payload":{"op":"c","after":{"id":"\xff"}}}', "h"),
        (json.dumps({"payload": {"op": "c", "after": None}}), "i"),
        (json.dumps({"payload": {"op": "c"}}), "j"),
        (json.dumps({"Payload": {"op": "c", "after": account("k")}}), "k"),
    ]
    assert outcomes(spark, items) == [
        "accepted", "tombstone", "deleted", "no_payload", "no_after", "malformed", "malformed",
        "malformed", "accepted", "malformed", "no_after", "no_after", "no_payload",
    ]


def test_only_whole_valid_json_objects_count(spark):
    good = event(account("a"), op="d")
    broken = [good + " trailing", good + "," + good, good + "]", good + "]}", good.replace('"', "'"), '{"payload":{"op":"d","after":{"balance":NaN}}}', "null", "5"]
    broken.append(good.encode()[:-3] + b"\xff" + good.encode()[-3:])
    parsed = parse_changes(msgs(spark, [(text, "a") for text in broken]))
    assert {(r.outcome, r.op, r.source_table) for r in parsed.collect()} == {("malformed", None, None)}
    badly_typed = '{"payload":{"op":"c","source":3,"after":{"id":"a","balance":{"x":1}}}}'
    assert outcomes(spark, [(" " + good + "\n", "a"), (badly_typed, "a"), ('{"payload":5}', "a"), ("{}", "a")]) == ["deleted", "accepted", "no_after", "no_payload"]


def test_numbers_keep_their_digits(spark):
    text = '{"payload":{"op":"c","after":{"id":"1, 2: 3","s":"\\"7\\" 8.50","n":10.10,"long":123456789012345.6789,"e":-1.50E+3,"list":[1.50,true]}}}'
    row = spark.createDataFrame([(text,)], "t string").select(*[json_path_string(F.col("t"), "payload", "after", k).alias(k) for k in ("id", "s", "n", "long", "e", "list", "none")]).first()
    assert (row.id, row.s, row.n, row.long, row.e, row.none) == ("1, 2: 3", '"7" 8.50', "10.10", "123456789012345.6789", "-1.50E+3", None)
    assert json.loads(row.list) == [1.5, True]
    after = parse_changes(msgs(spark, [(text, "a")]), after_as_text=True).first().after
    assert json.loads(after, parse_float=Decimal) == json.loads(text, parse_float=Decimal)["payload"]["after"]


def test_money_sent_as_text_is_no_money(spark):
    items = [(event(account(i, balance=b)), i) for i, b in (("a", "12.5"), ("b", "abc"), ("c", 12.5), ("d", 1e20), ("e", None))]
    rows = decode_rows(parse_changes(msgs(spark, items)), BANK_ACCOUNTS).orderBy("id").collect()
    assert [r.balance for r in rows] == [None, None, Decimal("12.5000"), None, None]
    assert [r.money_raw for r in rows] == [None, None, None, "1e+20", None]


def test_one_format_violation_per_id_column_and_rule(spark):
    items = [(event(account("a", reg=f"2025-01-0{day}T00:00:00Z", bank_id=bank, balance="abc")), "a") for day, bank in ((1, "22"), (2, "1"), (3, "00104"))]
    found = check_column_formats(decode_rows(parse_changes(msgs(spark, items)), BANK_ACCOUNTS), BANK_ACCOUNTS).where("rule <> 'uuid'").collect()
    assert [tuple(r) for r in found] == [("bank_accounts", "a", "bank_id", "bank_id_width", "1")]


def test_latest_image_wins_by_offset_not_time(spark):
    items = [
        (event(account("a", balance=1, upd="2025-03-01T00:00:00Z"), op="c"), "a"),
        (event(account("a", balance=2, upd="2025-01-01T00:00:00Z")), "a"),  # higher offset, older update_dt
        (event(account("a", balance=2, upd="2025-01-01T00:00:00Z")), "a"),
    ]
    df = msgs(spark, items)
    # the same message redelivered at the same offset counts once
    df = df.unionByName(df.where(F.col("offset") == 1))
    rows = latest_rows(decode_rows(parse_changes(df), BANK_ACCOUNTS), ["registration_dt", "id"], BANK_ACCOUNTS.column_names).collect()
    assert len(rows) == 1 and rows[0].balance == Decimal("2.0000")


def test_corrected_registration_gives_two_rows_unless_keyed_by_id(spark):
    items = [(event(account("a", reg="2025-01-01T00:00:00Z")), "a"), (event(account("a", reg="2025-01-01T05:00:00Z")), "a")]
    v = decode_rows(parse_changes(msgs(spark, items)), BANK_ACCOUNTS)
    assert latest_rows(v, ["registration_dt", "id"], BANK_ACCOUNTS.column_names).count() == 2
    one = latest_rows(v, ["id"], BANK_ACCOUNTS.column_names).collect()
    assert len(one) == 1 and one[0].registration_dt == dt.datetime(2025, 1, 1, 5, 0)


def test_deletes_kept_or_applied(spark):
    items = [
        (event(account("a", balance=1), op="c"), "a"),
        (event(None, op="d", before={"id": "a"}), "a"),
        (event(account("b", balance=1), op="c"), "b"),
        (event(None, op="d", before=None), "b"),  # the id comes from the message key
        (event(account("b", balance=3), op="c"), "b"),  # created again under the same id
    ]
    p = parse_changes(msgs(spark, items))
    v = decode_rows(p, BANK_ACCOUNTS)
    kept = {r.id: r.balance for r in latest_rows(v, ["registration_dt", "id"], BANK_ACCOUNTS.column_names).collect()}
    assert kept == {"a": Decimal("1.0000"), "b": Decimal("3.0000")}
    applied = {r.id: r.balance for r in latest_rows_after_deletes(v, deletes(p, BANK_ACCOUNTS), ["registration_dt", "id"], BANK_ACCOUNTS.column_names).collect()}
    assert applied == {"b": Decimal("3.0000")}


def test_fields_by_name_missing_and_unknown(spark):
    a = account("a", overdraft_limit=0.0)
    del a["status"]
    rows = decode_rows(parse_changes(msgs(spark, [(event(a), "a")])), BANK_ACCOUNTS).collect()
    assert rows[0].status is None and rows[0].bank_id == "00104"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1.999999999E7", Decimal("19999999.9900")),
        ("12.34565", Decimal("12.3457")),
        ("-0.00005", Decimal("-0.0001")),
        ("1e15", None),
        ("999999999999999.9999", Decimal("999999999999999.9999")),
        ("0.0", Decimal("0.0000")),
        ("-0.01", Decimal("-0.0100")),
    ],
)
def test_money(spark, raw, expected):
    value = '{"payload":{"op":"c","after":{"id":"x","amount":%s,"transaction_dt":"2025-01-01T00:00:00Z"}}}' % raw
    df = spark.createDataFrame([(b'{"id":"x"}', value.encode(), TRANSACTIONS.topic, 0, 1, BROKER)], MESSAGE_SCHEMA)
    rows = decode_rows(parse_changes(df), TRANSACTIONS).collect()
    assert rows[0].amount == expected
    if expected is None:
        assert rows[0].money_raw is not None


@pytest.mark.parametrize(
    "text,lenient,strict",
    [
        ("2025-02-22T10:00:00.824425Z", dt.datetime(2025, 2, 22, 10, 0, 0, 824425), dt.datetime(2025, 2, 22, 10, 0, 0, 824425)),
        ("2025-02-22T10:00:00.8244Z", dt.datetime(2025, 2, 22, 10, 0, 0, 824400), dt.datetime(2025, 2, 22, 10, 0, 0, 824400)),
        ("2026-02-22T10:00:00Z", dt.datetime(2026, 2, 22, 10, 0), None),
        ("2026-03-01T02:00:00+05:00", dt.datetime(2026, 2, 28, 21, 0), None),
        ("2025-05-12 20:36:51.883735", dt.datetime(2025, 5, 12, 20, 36, 51, 883735), None),
        ("2025-05-12 20:36:51", dt.datetime(2025, 5, 12, 20, 36, 51), None),
        ("2025-02-30T00:00:00Z", None, None),
        (" 2025-02-22T10:00:00Z", None, None),
        ("2025-02-22", None, None),
        ("1740218400", None, None),
        ("2025-02-22T10:00:00.1234567Z", None, None),
    ],
)
def test_instants(spark, text, lenient, strict):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tashkent")
    try:
        r = spark.createDataFrame([(text,)], "t string").select(
            parse_timestamp_lenient(F.col("t")).alias("l"), parse_timestamp_strict(F.col("t")).alias("s"), utc_month(parse_timestamp_lenient(F.col("t"))).alias("m")
        ).first()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        got_l = r.l.replace(tzinfo=None) if r.l else None
        # collected instants are shown in the process zone, which the tests pin to UTC
        assert (got_l is None) == (lenient is None)
        if lenient is not None:
            assert r.m == lenient.year * 100 + lenient.month
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    r = spark.createDataFrame([(text,)], "t string").select(parse_timestamp_lenient(F.col("t")).alias("l"), parse_timestamp_strict(F.col("t")).alias("s")).first()
    assert r.l == lenient and r.s == strict


def test_only_bare_events_are_wrapped(spark):
    """Made-up messages: wrapped, wrapped with the key further on, bare, broken after the key, no object, a tombstone."""
    values = ['{"payload":{"op":"u"}}', '{"schema":null, "payload":null}', '{"op":"u"}', '{"payload":{', "[1]", None]
    sent = msgs(spark, [(value, "a") for value in values])
    assert [r[0] for r in sent.orderBy("offset").select(is_wrapped(F.col("value"))).collect()] == [True, True, False, True, None, None]
    wrapped = wrap_bare_events(sent).orderBy("offset").select(F.col("value").cast("string")).collect()
    assert [r[0] for r in wrapped] == [*values[:2], '{"payload":{"op":"u"}}', *values[3:]]


def test_long_parsing_code_is_split_for_the_compiler(spark, sf001):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    assert parse_changes(spark.read.parquet(f"{sf001}/cdc_messages.parquet")).count() and int(spark.conf.get(limit)) <= 8000
