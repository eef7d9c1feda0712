"""Latest row per replace key: the warehouse's last-write-wins rule, resolved at read time.

The winner is the version with the highest (offset, partition). Resolution is a grouped
``max_by``, which Spark aggregates partially before the shuffle: a hot key (one account may
hold a tenth of all versions) reaches the reducer as one row per map task, never as one huge
group. Null key parts group together, as the warehouse compares them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("offset", "partition")


def latest_rows(
    versions: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """One row per ``key`` holding the version with the greatest ``order``.

    ``columns`` are the columns to return (default: all); order columns may be among them.
    """
    columns = list(columns or versions.columns)
    carried = [c for c in dict.fromkeys(list(columns) + list(order)) if c not in key]
    win = F.max_by(F.struct(*carried), F.struct(*order)).alias("_win")
    grouped = versions.groupBy(*key).agg(win)
    return grouped.select(*[F.col(c) if c in key else F.col("_win")[c].alias(c) for c in columns])


def latest_rows_after_deletes(
    versions: DataFrame,
    delete_events: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    id_column: str = "id",
) -> DataFrame:
    """Latest rows with deletes applied by source primary key.

    A delete carries only the id, so it removes every replace key of that id whose latest
    version is older than the id's last delete. Versions are reduced to one row per key first,
    so the join after it sees no hot key.
    """
    newest = latest_rows(versions, key, list(columns) + [c for c in ORDER if c not in columns])
    last_delete = delete_events.groupBy(id_column).agg(F.max(F.struct(*ORDER)).alias("_del"))
    joined = newest.join(last_delete, on=newest[id_column].eqNullSafe(last_delete[id_column]), how="left")
    alive = joined.where(
        F.col("_del").isNull() | (F.struct(*[newest[c] for c in ORDER]) > F.col("_del"))
    )
    return alive.select(*[newest[c] for c in columns])


def latest_rows_applying_deletes(
    events: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    is_delete: str = "is_delete",
    id_column: str = "id",
) -> DataFrame:
    """Latest rows with deletes applied, from one stream of images and delete markers.

    ``events`` carries both kinds (``is_delete`` true for markers, whose other key columns are
    null). One grouped ``max_by`` keeps the newest image per key and the newest marker per id;
    a window per id (a handful of rows: one per replace key plus one marker) then drops the
    images older than the id's last delete. The input is read once.
    """
    carried = [c for c in dict.fromkeys(list(columns) + list(ORDER)) if c not in key]
    newest = events.groupBy(*key, is_delete).agg(F.max_by(F.struct(*carried), F.struct(*ORDER)).alias("_win"))
    flat = newest.select(*key, is_delete, *[F.col("_win")[c].alias(c) for c in carried])
    last_delete = F.max(F.when(F.col(is_delete), F.struct(*ORDER))).over(Window.partitionBy(id_column))
    marked = flat.withColumn("_del", last_delete)
    alive = marked.where(~F.col(is_delete) & (F.col("_del").isNull() | (F.struct(*ORDER) > F.col("_del"))))
    return alive.select(*columns)
