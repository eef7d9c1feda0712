"""Change-event envelope: parse each message once, classify it, and decode typed rows.

A message is a Kafka-shaped row (key, value, topic, partition, offset, timestamp). Its value is
JSON ``{"payload": {"before", "after", "source", "op", "ts_ms"}}``. Every message gets exactly one
outcome:

* ``tombstone``  - the value is null (the broker's marker after a delete);
* ``malformed``  - empty text, invalid UTF-8, text that is not valid JSON as a whole, or not an object;
* ``no_payload`` - an object without a ``payload`` key;
* ``deleted``    - ``payload.op`` is ``'d'``;
* ``no_after``   - otherwise, when the payload or its after-image is null or absent;
* ``accepted``   - a row image the warehouse stores.

The value is parsed with one declared schema (the union of all captured tables' fields), so a
mixed dump of all topics costs one JSON pass. Only the rare messages whose payload came back
null are looked at a second time, to tell a missing payload key from a null payload.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json_paths import is_json_number, json_path_string, only_object, read_objects
from tidemark.functions.timestamps import parse_timestamp_lenient, utc_month
from tidemark.session import compile_long_methods
from tidemark.specs import ALL_SPECS, TableSpec, envelope_after_fields

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

OUTCOMES = ("tombstone", "malformed", "no_payload", "deleted", "no_after", "accepted")
REJECTED = ("malformed", "no_payload", "no_after")


def _after_type(after_as_text: bool) -> T.DataType:
    if after_as_text:
        return T.StringType()
    return T.StructType([T.StructField(n, t) for n, t in envelope_after_fields()])


def envelope_schema(after_as_text: bool = False) -> T.StructType:
    payload = T.StructType(
        [
            T.StructField("before", T.StructType([T.StructField("id", T.StringType())])),
            T.StructField("after", _after_type(after_as_text)),
            T.StructField(
                "source",
                T.StructType(
                    [
                        T.StructField("schema", T.StringType()),
                        T.StructField("table", T.StringType()),
                        T.StructField("ts_ms", T.LongType()),
                    ]
                ),
            ),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload), T.StructField("op", T.StringType())])


def _money_raw(text: Column, after: Column) -> Column:
    """Source text of a money number that did not fit decimal(19,4) (null when it did or there is no number)."""
    branches = None
    for spec in ALL_SPECS:
        if spec.money_column is None:
            continue
        cond = (F.col("topic") == spec.topic) & after[spec.money_column].isNull()
        path = ("payload", "after", spec.money_column)
        raw = F.when(is_json_number(text, *path), json_path_string(text, *path))
        branches = F.when(cond, raw) if branches is None else branches.when(cond, raw)
    return F.when(after.isNotNull(), branches)


def _without_money_texts(text: Column, after: Column) -> Column:
    """The after-image with money only where the message has a number; a text such as "12.5" is none.

    The parser reads both alike. Few messages have a text there, and only those are looked at again and get a new image.
    """
    columns = [spec.money_column for spec in ALL_SPECS if spec.money_column]
    # One pattern per column: each starts with plain text, which is searched for several times faster than alternatives.
    suspect = reduce(Column.__or__, (text.rlike(f'"{column}"\\s*:\\s*"') for column in columns))
    checked = after
    for column in columns:
        checked = checked.withField(column, F.when(is_json_number(text, "payload", "after", column), after[column]))
    return F.when(suspect, checked).otherwise(after)


def _exact_after_text(text: Column) -> Column:
    """The after-image as compact JSON with all digits of its numbers."""
    return F.to_json(F.try_variant_get(F.try_parse_json(text), "$.payload.after", "variant"))


def is_wrapped(value: Column) -> Column:
    """Whether a message is a JSON object with a ``payload`` key; null if it is no object.

    A text that begins with this key counts as wrapped without a look at the rest, which ``parse_changes`` checks.
    """
    text = value.cast("string")
    return F.when(text.startswith('{"payload":'), True).otherwise(F.array_contains(F.json_object_keys(text), "payload"))


def wrap_bare_events(messages: DataFrame) -> DataFrame:
    """Messages with every bare event, an object without a ``payload`` key, put under that key.

    Connectors leave the wrapper out when they send JSON without schemas. Rejected events keep the wrapper in their ``raw`` text.
    """
    bare = F.concat(F.lit('{"payload":'), F.col("value").cast("string"), F.lit("}")).cast("binary")
    return messages.withColumn("value", F.when(~is_wrapped(F.col("value")), bare).otherwise(F.col("value")))


def parse_changes(messages: DataFrame, after_as_text: bool = False) -> DataFrame:
    """One row per input message with its outcome and parsed envelope fields.

    Columns: topic, partition, offset, timestamp, outcome, op, top_op, delete_id, source_schema,
    source_table, source_ts_ms, after (struct of typed fields, or compact JSON text when
    ``after_as_text``), money_raw, raw (the text of rejected messages only).
    """
    compile_long_methods(messages.sparkSession)
    text = F.col("value").cast("string")
    parsed = read_objects(text, envelope_schema(after_as_text))
    # The parse sits behind a generator so later filters on its fields cannot be pushed below
    # it and evaluate the JSON a second time.
    staged = messages.select(
        "key",
        "topic",
        "partition",
        "offset",
        "timestamp",
        text.alias("_text"),
        F.inline(F.array(F.struct(parsed.alias("_objects")))),
    )
    j = only_object(F.col("_objects"))
    payload = j["payload"]
    op = payload["op"]
    keys = F.json_object_keys(F.col("_text"))
    outcome = (
        F.when(F.col("_text").isNull(), F.lit("tombstone"))
        .when(j.isNull(), F.lit("malformed"))
        .when(
            payload.isNotNull(),
            F.when(op.eqNullSafe("d"), F.lit("deleted"))
            .when(payload["after"].isNull(), F.lit("no_after"))
            .otherwise(F.lit("accepted")),
        )
        .when(F.array_contains(keys, "payload"), F.lit("no_after"))
        .otherwise(F.lit("no_payload"))
    )
    if after_as_text:
        # Texts with a repeated key have no exact form; the parser's own text stands in for them.
        after = F.when(payload["after"].isNotNull(), F.coalesce(_exact_after_text(F.col("_text")), payload["after"]))
    else:
        after = _without_money_texts(F.col("_text"), payload["after"])
    classified = staged.select(
        "key",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "_text",
        outcome.alias("outcome"),
        op.alias("op"),
        j["op"].alias("top_op"),
        payload["before"]["id"].alias("_before_id"),
        payload["source"]["schema"].alias("source_schema"),
        payload["source"]["table"].alias("source_table"),
        payload["source"]["ts_ms"].alias("source_ts_ms"),
        after.alias("after"),
    )
    key_id = json_path_string(F.col("key").cast("string"), "id")
    money = F.lit(None).cast("string") if after_as_text else _money_raw(F.col("_text"), F.col("after"))
    return classified.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "outcome",
        "op",
        "top_op",
        F.when(F.col("outcome") == "deleted", F.coalesce(F.col("_before_id"), key_id)).alias("delete_id"),
        "source_schema",
        "source_table",
        "source_ts_ms",
        "after",
        money.alias("money_raw"),
        F.when(F.col("outcome").isin(*REJECTED), F.col("_text")).alias("raw"),
    )


def decode_rows(parsed: DataFrame, spec: TableSpec, with_broker_time: bool = False) -> DataFrame:
    """Typed rows of one table from parsed changes: accepted messages of its topic only.

    Columns: the spec's columns in table order, month (UTC yyyymm of the time column),
    partition, offset, money_raw (when the spec has money) and, on request, timestamp.
    Exact repeats are still present; they carry the same (partition, offset).
    """
    after = F.col("after")
    cols = []
    for name, kind in spec.columns:
        field = after[name]
        cols.append((parse_timestamp_lenient(field) if kind == "instant" else field).alias(name))
    rows = parsed.where((F.col("topic") == spec.topic) & (F.col("outcome") == "accepted")).select(
        *cols, "partition", "offset", "money_raw", "timestamp"
    )
    rows = rows.withColumn("month", utc_month(F.col(spec.time_column)))
    out = spec.column_names + ["month", "partition", "offset"]
    if spec.money_column is not None:
        out.append("money_raw")
    if with_broker_time:
        out.append("timestamp")
    return rows.select(*out)


def change_events(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted images and delete markers of one table in one frame, with ``is_delete``.

    Images carry the decoded columns; a marker carries only the id (from ``before.id`` or the
    message key), its position and its commit time at the source.
    """
    after = F.col("after")
    is_delete = F.col("outcome") == "deleted"
    cols = []
    for name, kind in spec.columns:
        field = after[name]
        value = parse_timestamp_lenient(field) if kind == "instant" else field
        if name == "id":
            value = F.when(is_delete, F.col("delete_id")).otherwise(field)
        cols.append(value.alias(name))
    rows = parsed.where((F.col("topic") == spec.topic) & F.col("outcome").isin("accepted", "deleted"))
    return rows.select(*cols, "partition", "offset", is_delete.alias("is_delete"), "source_ts_ms")


def deletes(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Delete events of one table: (id, partition, offset)."""
    return parsed.where((F.col("topic") == spec.topic) & (F.col("outcome") == "deleted")).select(
        F.col("delete_id").alias("id"), "partition", "offset"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Messages that cannot become a row, with the reason and their text."""
    return parsed.where(F.col("outcome").isin(*REJECTED)).select(
        "topic", "partition", "offset", F.col("outcome").alias("reason"), "raw"
    )


def distinct_messages(df: DataFrame, keys: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Exact repeats once: copies share (topic, partition, offset)."""
    return df.dropDuplicates(list(keys))
