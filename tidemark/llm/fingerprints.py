"""Threshold-scaled fingerprints: every shingle hash below a fixed fraction of the hash range is kept.

The size of a fingerprint follows the size of its text, so the share of a short text inside a very long one
can be estimated, and the fingerprint of joined texts is (but for shingles across the joint) the union of
theirs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import MULTIPLIER, mixed

#: A shingle is 16 bytes of UTF-8; one in 8 shingle hashes is kept.
SHINGLE_BYTES = 16
KEPT_SHARE = 8
BLOCK_BYTES = 1 << 20


def sketch(data: bytes) -> np.ndarray:
    """Sorted 32-bit hashes below the threshold, and always the smallest one. Empty for an empty text."""
    kept, lowest = [], None
    for start in range(0, max(1, len(data) - SHINGLE_BYTES + 1), BLOCK_BYTES):
        h = np.frombuffer(data[start : start + BLOCK_BYTES + SHINGLE_BYTES - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        step, power = 1, int(MULTIPLIER)
        while step < SHINGLE_BYTES and len(h) > step:
            h = h[:-step] * np.uint64(power) + h[step:]
            step, power = 2 * step, power * power % 2**64
        h = mixed(h)
        if len(h):
            lowest = h.min() if lowest is None else min(lowest, h.min())
            kept.append(h[h < np.uint64(2**64 // KEPT_SHARE)])
    if lowest is None:
        return np.empty(0, np.uint32)
    return np.unique((np.append(np.concatenate(kept), lowest) >> np.uint64(29)).astype(np.uint32))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of both fingerprints that they have in common, 0 to 1; two empty ones are equal."""
    return 2 * shared(a, b) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text that the second one holds; an empty text is in every other."""
    return shared(a, b) / len(a) if len(a) else 1.0


def packed(a: np.ndarray) -> str:
    """A fingerprint as text: base64 of its little-endian 32-bit hashes in rising order."""
    return base64.b64encode(a.astype("<u4").tobytes()).decode()


def unpacked(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text; null counts as empty, and an empty text's is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [packed(sketch((x.as_py() or "").encode())) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Every document in blocks of neighbouring ids, and after each block the document that follows it.

    Ids are cut at their quantiles into blocks of about equal size. The first document of a block is also
    sent, marked ``follows``, to the block before it, so neighbours meet without a global sort and each text is
    moved about once. Order: descending ``doc_id``, after the last the first again.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 10 * blocks)).first()[0]
    cuts = F.array(*[F.lit(x) for x in sorted(set(cuts or []))]) if cuts else F.array().cast("array<bigint>")
    numbered = docs.withColumn("block", F.size(F.filter(cuts, lambda x: x < F.col("doc_id"))))
    firsts = sorted(tuple(x) for x in numbered.groupBy("block").agg(F.max("doc_id")).collect())  # one row a block
    before = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    before = spark.createDataFrame(before, "first long, before int")
    placed = numbered.join(F.broadcast(before), F.col("doc_id") == F.col("first"), "left")
    places = F.array(F.struct("block", F.lit(False).alias("follows")), F.struct(F.col("before").alias("block"), F.lit(True).alias("follows")))
    places = F.explode(F.filter(places, lambda x: x["block"].isNotNull()))
    placed = placed.select("doc_id", "text", places.alias("place")).select("place.*", "doc_id", "text")
    return placed.repartition(blocks // 4, "block").sortWithinPartitions("block", "follows", F.desc("doc_id"), F.xxhash64("text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how like they are to each other and to the next text.

    The edited text is the text with its last third (rounded down, in code points) replaced by as much of the
    beginning of the next document, or all of it if it is shorter. The next document is that with the next
    smaller ``doc_id``; after the smallest comes the largest, so a single document follows itself. Rows without
    ``doc_id`` have no place in that order and are left out; of rows with one id, the order is that of a hash of
    their texts.
    """

    def row(doc_id: int, text: str, following: str) -> tuple:
        cut = len(text) // 3
        edited = (text[: len(text) - cut] + following[:cut]).encode()
        own, changed, other = sketch(text.encode()), sketch(edited), sketch(following.encode())
        digest = hashlib.sha256(edited).hexdigest()
        return doc_id, len(text), digest, packed(own), packed(changed), likeness(own, changed), likeness(own, other), containment(own, other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                rows = []
                for block, follows, doc_id, text in zip(*(whole.slice(at, 1000).column(i).to_pylist() for i in range(4)), strict=True):
                    text = text or ""
                    if held and held[0] == block:
                        rows.append(row(*held[1:], text))
                    held = None if follows else (block, doc_id, text)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "contained_in_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 3]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, contained_in_next double"
    return with_next(docs).mapInArrow(run, schema)
