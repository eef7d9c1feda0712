"""Structured Streaming replication of change topics into the month-partitioned warehouse.

One streaming query per table, each with its own checkpoint. Every micro-batch is parsed
once and persisted; accepted versions, rejected messages and a one-row batch report are then
written under the batch's own folders, replacing them if the batch is replayed after a failure;
the folders are named after the query too, so a new checkpoint never replaces older rows. An empty batch writes nothing. No watermark is used: an update to a row of a
long-past month is stored in that month like any other version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.envelope import decode_rows, deletes, parse_changes, rejected
from tidemark.operators.latest import latest_rows_after_deletes
from pyspark.errors import AnalysisException

from tidemark.plans.warehouse import latest_view, read_versions, version_schema, write_batch_rows, write_versions
from tidemark.functions.timestamps import utc_date
from tidemark.session import prepare_writes
from tidemark.sources.messages import read_message_stream
from tidemark.specs import TableSpec

REPORT_SCHEMA = "run string, batch_id bigint, messages bigint, rows_written bigint, rejected bigint, max_offset bigint"
MOVE_SCHEMA = "number bigint, folder string"


def table_dir(warehouse: str, spec: TableSpec) -> str:
    """Where a table is stored before its first compaction; ``live_dir`` says where it is now."""
    return f"{warehouse.rstrip('/')}/{spec.name}"


def moves_dir(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_moves/{spec.name}"


def last_move(spark: SparkSession, warehouse: str, spec: TableSpec) -> tuple[int, str | None]:
    """Number and folder (relative to the warehouse) of the table's newest compacted copy; (0, None) without one."""
    moves = read_or_none(lambda: spark.read.schema(MOVE_SCHEMA).json(moves_dir(warehouse, spec)))
    newest = None if moves is None else moves.agg(F.max(F.struct("number", "folder")).alias("move")).first()["move"]
    return (0, None) if newest is None else (newest["number"], newest["folder"])


def live_dir(spark: SparkSession, warehouse: str, spec: TableSpec) -> str:
    """The folder that readers read and writers write now."""
    _, folder = last_move(spark, warehouse, spec)
    return table_dir(warehouse, spec) if folder is None else f"{warehouse.rstrip('/')}/{folder}"


def rejects_dir(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_rejected/{spec.name}"


def deletes_dir(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_deletes/{spec.name}"


def reports_dir(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_batches/{spec.name}"


def write_batch(messages: DataFrame, batch_id: int, spec: TableSpec, warehouse: str, touched_days: bool = False, run: str | None = None) -> dict | None:
    """Replicate one batch of one table's messages; returns the batch report, or None when empty.

    ``run`` tells batches of different sources with the same number apart; inside a streaming
    query it is the query's id, which a restart from the same checkpoint keeps.
    The parsed batch is persisted so the source is read once; the report's counts come from
    one aggregate over the persisted rows.
    """
    spark = messages.sparkSession
    prepare_writes(spark)
    run = run or spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    parsed = parse_changes(messages.where(F.col("topic") == spec.topic)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = parsed.agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("outcome") == "accepted", 1)).alias("rows_written"),
            F.count(F.when(F.col("raw").isNotNull(), 1)).alias("rejected"),
            F.count(F.when(F.col("outcome") == "deleted", 1)).alias("deleted"),
            F.max("offset").alias("max_offset"),
        ).first()
        if not stats["messages"]:
            return None  # an empty batch writes nothing
        report = {"run": run, "batch_id": int(batch_id), **stats.asDict()}
        deleted = report.pop("deleted")
        if report["rows_written"]:
            rows = decode_rows(parsed, spec)
            write_versions(rows, spec, live_dir(spark, warehouse, spec), run, batch_id, report["rows_written"])
            if touched_days:
                # The distinct UTC days of one batch: a calendar-bounded handful of values.
                day = utc_date(F.col(spec.time_column))
                report["days"] = [r[0] for r in rows.select(day).distinct().collect()]
        if deleted:
            # Delete markers are kept so readers can apply deletes and a replay cannot revive a row.
            write_batch_rows(deletes(parsed, spec), deletes_dir(warehouse, spec), run, batch_id)
        if report["rejected"]:
            write_batch_rows(rejected(parsed), rejects_dir(warehouse, spec), run, batch_id)
        write_batch_rows(spark.createDataFrame([report], REPORT_SCHEMA).coalesce(1), reports_dir(warehouse, spec), run, batch_id)
        return report
    finally:
        parsed.unpersist()


def replication_sink(spec: TableSpec, warehouse: str) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function replicating ``spec``'s topic into ``warehouse``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, spec, warehouse)

    return sink


def start_replication(
    source: DataFrame,
    spec: TableSpec,
    warehouse: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start one table's replication from a message stream.

    ``available_now`` processes what is there (honouring the source's batch limits) and stops;
    otherwise the query runs on a ``processing_time`` trigger until stopped. The checkpoint
    records consumed positions, so a restart resumes after the last committed batch.
    """
    writer = source.where(F.col("topic") == spec.topic).writeStream.foreachBatch(sink or replication_sink(spec, warehouse))
    writer = writer.option("checkpointLocation", checkpoint).queryName(query_name or f"replicate_{spec.name}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def replicate_from_folder(
    spark: SparkSession,
    spec: TableSpec,
    landing: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Replicate one table from a landing folder of topic files, catching up and stopping."""
    stream = read_message_stream(spark, landing, [spec.topic], max_files_per_trigger)
    return start_replication(stream, spec, warehouse, checkpoint, sink=sink)


def read_or_none(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` finds, or None if its folder does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The highest micro-batch id the checkpoint has committed, or None before the first commit."""
    commits = read_or_none(lambda: spark.read.text(f"{checkpoint.rstrip('/')}/commits"))
    if commits is None:
        return None
    ids = commits.select(F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)$", 1).alias("b")).where("b <> ''")
    return ids.agg(F.max(F.col("b").cast("long"))).first()[0]


def committed_only(spark: SparkSession, stored: DataFrame, checkpoint: str | None) -> DataFrame:
    """Stored rows without those of batches that the checkpoint's query wrote but did not commit."""
    query = read_or_none(lambda: spark.read.json(f"{checkpoint.rstrip('/')}/metadata", "id string")) if checkpoint else None
    if query is None:
        return stored
    last = committed_batch(spark, checkpoint)
    return stored.where((F.col("run") != query.first()["id"]) | (F.col("batch_id") <= (-1 if last is None else last)))


def replicated_versions(spark: SparkSession, spec: TableSpec, warehouse: str, checkpoint: str | None = None) -> DataFrame:
    """Stored versions of all runs; with a checkpoint, its uncommitted batches are left out."""
    stored = read_or_none(lambda: read_versions(spark, spec, live_dir(spark, warehouse, spec)))
    return spark.createDataFrame([], version_schema(spec)) if stored is None else committed_only(spark, stored, checkpoint)


def replicated_table(spark: SparkSession, spec: TableSpec, warehouse: str, checkpoint: str | None = None, apply_deletes: bool = False) -> DataFrame:
    """The replicated table as readers see it: latest version per replace key.

    By default a deleted row keeps its last image; with ``apply_deletes`` the stored delete
    markers remove every row whose id was deleted after its latest version.
    """
    versions = replicated_versions(spark, spec, warehouse, checkpoint)
    if not apply_deletes:
        return latest_view(versions, spec)
    schema = "id string, partition int, offset bigint, run string, batch_id bigint"
    markers = read_or_none(lambda: spark.read.schema(schema).parquet(deletes_dir(warehouse, spec)))
    markers = spark.createDataFrame([], schema) if markers is None else committed_only(spark, markers, checkpoint)
    return latest_rows_after_deletes(versions, markers.select("id", "partition", "offset"), list(spec.replace_key), spec.column_names)


def batch_reports(spark: SparkSession, spec: TableSpec, warehouse: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(reports_dir(warehouse, spec))
