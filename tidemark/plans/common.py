"""Shared inputs of the named jobs: the tables folder and the parsed change dump."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.envelope import decode_rows, parse_changes, wrap_bare_events
from tidemark.sources.messages import read_messages
from tidemark.specs import TableSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "cdc_messages"), topics)


def parsed(spark: SparkSession, tables_dir: str, topics: list[str] | None = None, after_as_text: bool = False) -> DataFrame:
    return parse_changes(messages(spark, tables_dir, topics), after_as_text=after_as_text)


def parsed_any_envelope(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """As ``parsed``, but events without the payload wrapper count too."""
    return parse_changes(wrap_bare_events(messages(spark, tables_dir, topics)))


def decoded(spark: SparkSession, tables_dir: str, spec: TableSpec, with_broker_time: bool = False) -> DataFrame:
    """Accepted versions of one table, repeats still present (they share partition and offset)."""
    return decode_rows(parsed(spark, tables_dir, [spec.topic]), spec, with_broker_time)


def utc_instant(text: str) -> dt.datetime:
    """Parse an ISO instant; a zone-less text is UTC. Returns a naive UTC datetime."""
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def instant_literal(text: str):
    """A timestamp literal for a UTC instant text, independent of the session zone."""
    return F.lit(utc_instant(text).isoformat(sep="T") + "Z").cast("timestamp")
