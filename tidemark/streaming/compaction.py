"""Compaction of replicated tables that streams go on writing and readers go on reading.

A compacted copy holds the latest version of every row, in few files. It is written to a new folder, and becomes the table
when one small file that names it appears: from then on ``live_dir`` leads readers and writers there. If anything fails
before, the old folder stays in use. Offsets are kept, so later versions still win, and delete markers are stored apart.

Old copies stay on disk for readers that have begun; remove them once those have ended. Only one writer may be at work on a
table while it is compacted: call ``compact_live_table`` while its stream is stopped, or let the stream compact between two of
its own batches with ``compacting_sink``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_rows
from tidemark.plans.warehouse import read_versions, version_schema, write_versions
from tidemark.specs import TableSpec
from tidemark.streaming.replication import MOVE_SCHEMA, committed_only, last_move, live_dir, moves_dir, read_or_none, write_batch


def compact_live_table(spark: SparkSession, spec: TableSpec, warehouse: str, checkpoint: str | None = None, before: tuple[str, int] | None = None) -> str | None:
    """Replace a table by a copy with one stored row per replace key; returns its folder, or None if nothing is stored.

    A batch that its stream has written but not committed is left out, as the stream writes it again: ``checkpoint`` tells which
    are committed, or ``before`` names the run and the number of the batch that comes next.
    """
    stored = read_or_none(lambda: read_versions(spark, spec, live_dir(spark, warehouse, spec)))
    if stored is None:
        return None
    stored = committed_only(spark, stored, checkpoint)
    if before is not None:
        stored = stored.where((F.col("run") != before[0]) | (F.col("batch_id") < before[1]))
    newest = latest_rows(stored, [*spec.replace_key, "month"], version_schema(spec).names, order=("offset", "partition", "run", "batch_id"))
    return replace_live_table(spark, spec, warehouse, {"compacted": newest})


def replace_live_table(spark: SparkSession, spec: TableSpec, warehouse: str, parts: Mapping[str, DataFrame]) -> str:
    """Store ``parts`` in a new folder, each as a run of its name, and make that folder the table."""
    number = last_move(spark, warehouse, spec)[0] + 1
    folder = f"_compacted/{spec.name}/{number}-{uuid.uuid4().hex[:12]}"
    target = f"{warehouse.rstrip('/')}/{folder}"
    for name, rows in parts.items():
        write_versions(rows, spec, target, f"{name}-{number}", 0)
    # A single task writes a single file, which appears whole: this is the switch.
    spark.createDataFrame([(number, folder)], MOVE_SCHEMA).coalesce(1).write.mode("append").json(moves_dir(warehouse, spec))
    return target


def compacting_sink(spec: TableSpec, warehouse: str, every: int = 100) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function that replicates ``spec``'s topic and compacts the table before each ``every``-th batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % every == 0:
            compact_live_table(spark, spec, warehouse, before=(spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id))
        write_batch(batch, batch_id, spec, warehouse)

    return sink
