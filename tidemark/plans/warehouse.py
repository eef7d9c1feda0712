"""Month-partitioned version storage and the latest-row view over it.

Layout: ``<table>/month=<yyyymm>/run=<id>/batch_id=<n>/part-*.parquet``. Every accepted version is
appended with its offset; readers resolve the latest version per replace key. Each backfill and
each streaming checkpoint is a run of its own, as their batches are all numbered from 0. A batch
owns its folders and replaces them on a replay, so writing the same batch twice stores it once. Parquet has no in-place merge, so compaction writes a new
copy and never rewrites the live one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.latest import latest_rows
from tidemark.session import prepare_writes
from tidemark.specs import TableSpec

#: Versions of a batch that one task sorts and writes.
ROWS_PER_PARTITION = 100_000


def version_schema(spec: TableSpec) -> T.StructType:
    fields = list(spec.schema.fields) + [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
    if spec.money_column is not None:
        fields.append(T.StructField("money_raw", T.StringType()))
    fields += [T.StructField("month", T.IntegerType()), T.StructField("run", T.StringType()), T.StructField("batch_id", T.LongType())]
    return T.StructType(fields)


def write_batch_rows(rows: DataFrame, folder: str, run: str, batch_id: int, partitions: Sequence[str] = ()) -> None:
    """Write one batch of a run under its own folders, replacing only what the same batch wrote before."""
    rows = rows.withColumns({"run": F.lit(run), "batch_id": F.lit(int(batch_id)).cast("long")})
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions, "run", "batch_id").parquet(folder)


@contextmanager
def sorted_ranges(rows: DataFrame, order: Sequence[str], n_rows: int | None = None) -> Iterator[DataFrame]:
    """Rows in ranges of ``order``, sorted, with about ``ROWS_PER_PARTITION`` rows in each partition.

    Spark finds the ranges from a sample that it sends to the driver, about 300 rows for each partition. So the samples grow
    with the rows and not with the session's shuffle partitions. Without ``n_rows`` the rows are kept while they are counted,
    sampled and written, so that they are worked out once.
    """
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK) if n_rows is None else rows
    try:
        n = kept.count() if n_rows is None else n_rows
        yield kept.repartitionByRange(-(-max(n, 1) // ROWS_PER_PARTITION), *order).sortWithinPartitions(*order)
    finally:
        if n_rows is None:
            kept.unpersist()


def write_versions(versions: DataFrame, spec: TableSpec, table_dir: str, run: str, batch_id: int, n_rows: int | None = None) -> None:
    """Append one batch of decoded versions, sorted by (replace key, offset) inside each month.

    Rows are range-partitioned on (month, key, offset), so a large month is spread over many tasks,
    a small batch gives few files, and each file covers a contiguous key range whose min/max
    statistics let time filters skip row groups. ``n_rows`` is their number, if it is known.
    """
    prepare_writes(versions.sparkSession)
    cols = [f.name for f in version_schema(spec).fields if f.name not in ("run", "batch_id")]
    with sorted_ranges(versions.select(*cols), ["month", *spec.replace_key, "offset"], n_rows) as rows:
        write_batch_rows(rows, table_dir, run, batch_id, ["month"])


def read_versions(spark: SparkSession, spec: TableSpec, table_dir: str, months: Sequence[int] | None = None) -> DataFrame:
    """Stored versions; ``months`` prunes folders before any file is opened."""
    df = spark.read.schema(version_schema(spec)).parquet(table_dir)
    if months is not None:
        df = df.where(F.col("month").isin(*[int(m) for m in months]))
    return df


def latest_view(versions: DataFrame, spec: TableSpec, key: Sequence[str] | None = None) -> DataFrame:
    """The warehouse as readers see it: the latest version per replace key."""
    return latest_rows(versions, list(key or spec.replace_key), spec.column_names)


def compact_months(spark: SparkSession, spec: TableSpec, table_dir: str, target_dir: str, months: Sequence[int] | None = None) -> None:
    """Write a compacted copy of a version table to ``target_dir``.

    Chosen months keep one stored row per replace key (the latest, with its offset); other
    months are copied unchanged. Offsets survive, so versions appended later still win.
    """
    prepare_writes(spark)
    stored = read_versions(spark, spec, table_dir)
    keep_cols = [f.name for f in version_schema(spec).fields]
    if months is None:
        chosen, rest = stored, None
    else:
        in_months = F.col("month").isin(*[int(m) for m in months])
        chosen, rest = stored.where(in_months), stored.where(~in_months | F.col("month").isNull())
    # A compacted row stays in the run and batch that wrote it.
    reduced = latest_rows(chosen, list(spec.replace_key) + ["month"], keep_cols, order=("offset", "partition", "run", "batch_id"))
    out = reduced if rest is None else reduced.unionByName(rest)
    # In the order of the folders, each task writes to few of them, however many batches there were.
    with sorted_ranges(out, ["month", "run", "batch_id", *spec.replace_key, "offset"]) as rows:
        rows.write.mode("errorifexists").partitionBy("month", "run", "batch_id").parquet(target_dir)


def scan_time_range(spark: SparkSession, spec: TableSpec, table_dir: str, start: str, end: str) -> DataFrame:
    """Versions whose time lies in [start, end), reading only the months the range overlaps.

    The month list is derived from the bounds on the driver (a few integers), so the scan's
    partition filter is a literal set and Parquet prunes folders before listing files.
    """
    from tidemark.plans.common import instant_literal, utc_instant

    s, e = utc_instant(start), utc_instant(end)
    months, y, m = [], s.year, s.month
    last = e - dt.timedelta(microseconds=1)
    while (y, m) <= (last.year, last.month):
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    ts = F.col(spec.time_column)
    return read_versions(spark, spec, table_dir, months=months).where(
        (ts >= instant_literal(start)) & (ts < instant_literal(end))
    )
