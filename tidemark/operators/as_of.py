"""As-of lookups: the latest earlier row of a key or totals of all earlier ones, also if one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def carry_forward(events: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """``events`` with null ``value`` replaced by the last one before it, in ``order``, among the rows of the same ``key``.

    Rows are range-partitioned by key and order, so a hot key is spread over many segments. Each segment fills its own
    gaps; what stands before its first value comes from a small table with the last value of every segment and key.
    """
    shared_dir(events.sparkSession)
    ranged = events.repartitionByRange(key, *order).withColumn("_segment", F.spark_partition_id()).checkpoint()
    last = ranged.where(F.col(value).isNotNull()).groupBy("_segment", key).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    every = ranged.select("_segment", key).distinct().join(last, ["_segment", key], "left")
    earlier = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.select("_segment", key, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy("_segment", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.withColumn(value, F.last(value, ignorenulls=True).over(within)).join(carried, ["_segment", key], "left")
    return filled.withColumn(value, F.coalesce(value, "_carried")).select(*events.columns)


def totals_before(events: DataFrame, key: Sequence[str], order: Sequence[str], totals: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """``events`` with each column of ``totals`` replaced by its ``F.sum`` or ``F.max`` over the earlier rows of the same ``key``.

    Null if there is none with a value. Null keys are equal. Hot keys are spread over segments as in ``carry_forward``; each segment adds
    what a small table holds of the segments before it.
    """
    shared_dir(events.sparkSession)
    ranged = events.repartitionByRange(*key, *order).withColumn("_segment", F.spark_partition_id()).checkpoint()
    each = ranged.groupBy("_segment", *key).agg(*(total(name).alias(name) for name, total in totals.items()))
    until_now = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = until_now(Window.partitionBy(*key).orderBy("_segment"))
    carried = each.select(F.col("_segment").alias("_of"), *(F.col(name).alias(f"_key_{name}") for name in key), *(total(name).over(earlier).alias(f"_carried_{name}") for name, total in totals.items()))
    within = until_now(Window.partitionBy("_segment", *key).orderBy(*order))
    local = ranged.select(*(name for name in ranged.columns if name not in totals), *(total(name).over(within).alias(name) for name, total in totals.items()))
    same = F.col("_segment") == F.col("_of")
    for name in key:
        same &= F.col(name).eqNullSafe(F.col(f"_key_{name}"))
    both = {name: (F.col(name), F.col(f"_carried_{name}")) for name in totals}
    joined = {name: F.greatest(*both[name]) if total is F.max else F.coalesce(both[name][0] + both[name][1], *both[name]) for name, total in totals.items()}
    return local.join(carried, same).withColumns(joined).select(*events.columns)
