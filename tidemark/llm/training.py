"""Bounded samples of labelled rows, which the classifiers here are trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every fourth document by this remainder of its id's CRC-32 is kept out of training.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if there are fewer), chosen by a hash of their ``doc_id``."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # one row a label
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_label / n))])
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * shares[F.col(label)])
