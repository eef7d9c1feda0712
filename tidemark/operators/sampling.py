"""Seeded sampling, shuffling and positional pairing, independent of partitioning.

Randomness is a hash of (seed, row key), never ``rand()``, so the same seed and input give the
same rows however the data is split. Dense positions are computed without a single-partition
window: rows are range-partitioned on the order, numbered inside each partition, and shifted
by the running count of earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import seeded_bits, seeded_below

_LOCAL_BITS = 33


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense position following ``order`` (which must be a total order).

    The numbered rows are checkpointed to the session's checkpoint folder, so the per-partition
    counts and the rows they shift are the same data even if an executor is lost.
    """
    spark = df.sparkSession
    # Without a given number, Spark sizes the partitions by the data.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    from tidemark.session import shared_dir

    shared_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    with_part = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_start"))
    out = with_part.join(F.broadcast(starts), "_part")
    return out.withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("long")).drop("_mid", "_part", "_local", "_start")


def random_order_key(seed: int, purpose: str, *key: Column) -> Column:
    return seeded_bits(seed, purpose, *key)


TOP_N_LIMIT = 100_000


def sample_n(df: DataFrame, n: int, seed: int, key: Sequence[str], purpose: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows without replacement; each row equally likely.

    The n smallest hash values win, ties broken by the key. A small n runs as a top-n per task
    and one merge; a large n numbers the rows in hash order across partitions and keeps the
    first n, so no task ever holds the whole sample.
    """
    h = random_order_key(seed, purpose, *[F.col(k) for k in key])
    hashed = df.withColumn("_h", h)
    if n <= TOP_N_LIMIT:
        return hashed.orderBy("_h", *key).limit(int(n)).drop("_h")
    numbered = dense_index(hashed, ["_h", *key], name="_pos")
    return numbered.where(F.col("_pos") <= int(n)).drop("_h", "_pos")


def shuffle_with_position(df: DataFrame, seed: int, key: Sequence[str], purpose: str = "shuffle") -> DataFrame:
    """Every row once, with position 1..rows in a seeded uniformly random order."""
    h = random_order_key(seed, purpose, *[F.col(k) for k in key])
    return dense_index(df.withColumn("_h", h), ["_h", *key]).drop("_h")


def pair_by_position(left: DataFrame, left_order: Sequence[str], right: DataFrame, right_order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Number both sides densely; joining them on position pairs row i with row i, stopping at the shorter."""
    return dense_index(left, list(left_order)), dense_index(right, list(right_order))


def assign_uniform(rows: DataFrame, row_key: Sequence[str], choices: DataFrame, value: str, seed: int, max_choices: int = 1_000_000) -> DataFrame:
    """Give each row one value drawn uniformly with replacement from the distinct ``choices[value]``.

    Choices get dense positions; each row draws a position from a seeded hash of its key.
    The numbered choices are broadcast only after their count is checked against
    ``max_choices``; a longer list is joined with a shuffle instead.
    """
    distinct = choices.select(value).where(F.col(value).isNotNull()).distinct()
    numbered = dense_index(distinct, [value], name="_pick")
    total = numbered.count()
    if total == 0:
        raise ValueError("no values to choose from")
    pick = (seeded_below(F.lit(total), seed, "assign", *[F.col(k) for k in row_key]) + 1).cast("long")
    drawn = rows.withColumn("_pick", pick)
    side = F.broadcast(numbered) if total <= max_choices else numbered
    return drawn.join(side, "_pick").drop("_pick")
