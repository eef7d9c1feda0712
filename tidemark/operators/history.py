"""Per-key version histories that stay balanced when one key holds a large share of the rows.

A plain window partitioned by key sends every version of a key to one task. Here the rows are
range-partitioned on (key, order), so a hot key is spread over several segments; each segment
numbers its rows locally, and one small table with a row per (segment, key) carries the counts
and the first row of each segment, from which the global version numbers and the links to
the next version are completed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def version_history(events: DataFrame, key: str, order: Sequence[str], is_version: str, segments: int | None = None) -> DataFrame:
    """Number the versions of each key and link each row to the next row of the same key.

    ``events`` holds rows of one or more kinds ordered by ``order`` within ``key``;
    ``is_version`` marks the rows that count as versions (others, such as deletes, only end the
    previous version). Adds ``version`` (1, 2, ... over version rows up to and including this
    row), ``next_<order[0]>`` and ``next_<is_version>`` (of the following row of the key, null
    at the end). Null keys form one group.
    """
    spark = events.sparkSession
    first, n = order[0], segments or max(1, spark.sparkContext.defaultParallelism)
    ranged = events.repartitionByRange(n, key, *order).withColumn("_seg", F.spark_partition_id())
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)  # freezes the segment of every row
    flag = F.col(is_version).cast("long")
    local = Window.partitionBy("_seg", key).orderBy(*order)
    rows = ranged.select(
        "*",
        F.sum(flag).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_version"),
        F.lead(first).over(local).alias("_lead_first"),
        F.lead(is_version).over(local).alias("_lead_flag"),
    )
    summary = ranged.groupBy("_seg", key).agg(
        F.sum(flag).alias("_count"),
        F.min_by(F.struct(F.col(first).alias("f"), F.col(is_version).alias("v")), F.struct(*order)).alias("_head"),
    )
    across = Window.partitionBy(key).orderBy("_seg")
    carried = summary.select(
        F.col("_seg").alias("_s"),
        F.col(key).alias("_k"),
        F.coalesce(F.sum("_count").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_head").over(across).alias("_next_head"),
    )
    joined = rows.join(carried, (rows["_seg"] == carried["_s"]) & rows[key].eqNullSafe(carried["_k"]))
    return joined.select(
        *[c for c in events.columns],
        (F.col("_before") + F.col("_local_version")).cast("int").alias("version"),
        F.coalesce(F.col("_lead_first"), F.col("_next_head.f")).alias(f"next_{first}"),
        F.when(F.col("_lead_first").isNotNull(), F.col("_lead_flag")).otherwise(F.col("_next_head.v")).alias(f"next_{is_version}"),
    )
