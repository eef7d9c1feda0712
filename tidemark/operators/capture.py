"""Change capture from table versions: snapshot events, diffs of two dumps, and the JSON wire format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sampling import dense_index
from tidemark.specs import TableSpec

# Instants on the wire: ISO-8601 UTC with microseconds.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def snapshot_to_changes(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row as a snapshot read event (op 'r') with a gap-free sequence number."""
    events = rows.select(F.lit("r").alias("op"), *spec.column_names)
    numbered = dense_index(events, [*spec.replace_key], name="seq")
    return numbered.select("op", "seq", *spec.column_names)


def table_diff(old: DataFrame, new: DataFrame, spec: TableSpec, key: str = "id") -> DataFrame:
    """Insert ('c'), update ('u') and delete ('d') events that turn ``old`` into ``new``, keyed by ``key``.

    Rows compare on all columns with null equal to null. Unchanged keys give no event.
    Result columns: op, id, before (struct), after (struct).
    """
    cols = spec.column_names
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("before"))
    n = new.select(F.col(key).alias("_k"), F.struct(*cols).alias("after"))
    j = o.join(n, "_k", "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    return j.select(op.alias("op"), F.col("_k").alias(key), "before", "after").where(F.col("op").isNotNull())


def snapshot_reads(rows: DataFrame, spec: TableSpec, key: str = "id") -> DataFrame:
    """Every row as a snapshot read event ('r') with the columns of ``table_diff``."""
    row = F.struct(*spec.column_names)
    return rows.select(F.lit("r").alias("op"), F.col(key), F.when(F.lit(False), row).alias("before"), row.alias("after"))


def encode_changes(events: DataFrame, spec: TableSpec, key: str = "id", carry: Sequence[str] = ()) -> DataFrame:
    """Change events (op, before, after structs) as Kafka key/value messages in the capture format.

    Money goes out as a JSON number, instants as ISO-8601 UTC text with microseconds, and nulls
    are written rather than omitted. A delete's before-image holds at least the key. Columns in ``carry`` are kept.
    """
    opts = {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "ignoreNullFields": "false", "timeZone": "UTC"}
    before = F.when(F.col("op") == "d", F.coalesce(F.col("before"), F.struct(*[F.col(key).alias(c) if c == key else F.lit(None).cast(spec.spark_type(c)).alias(c) for c in spec.column_names]))).otherwise(F.col("before"))
    payload = F.struct(F.col("op").alias("op"), before.alias("before"), F.col("after").alias("after"))
    value = F.to_json(F.struct(payload.alias("payload")), opts)
    return events.select(
        F.to_json(F.struct(F.col(key).alias("id")), opts).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(spec.topic).alias("topic"),
        F.col(key).alias("id"),
        "op",
        *carry,
    )


def apply_changes(old: DataFrame, events: DataFrame, spec: TableSpec, key: str = "id") -> DataFrame:
    """Replay diff events onto the old version: the inverse of ``table_diff``."""
    cols: Sequence[str] = spec.column_names
    changed = events.select(F.col(key).alias("_k"))
    kept = old.join(changed, old[key] == changed["_k"], "left_anti")
    upserts = events.where(F.col("op").isin("c", "u")).select("after.*")
    return kept.select(*cols).unionByName(upserts.select(*cols))
