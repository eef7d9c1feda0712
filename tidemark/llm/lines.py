"""Removal of lines that many documents share.

Long lines are hashed, range-partitioned by (hash, document) and sorted by hash, document and position, so one pass
over each partition meets the occurrences of a line in order. The first document of a line keeps it. What comes
back per document is a compressed bitmap of the lines to keep, never text. A line with very many occurrences is
spread over several partitions; a short table of what stands at the partitions' edges joins its parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.llm.words import texts
from tidemark.session import shared_dir

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
BLANK = b" \t\n\x0b\x0c\r"


def line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row per long line: ``key`` (128-bit hash), ``doc_id``, ``text_hash`` and ``position``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, positions = [], [], []
            for row, text in enumerate(texts(batch)):
                for position, line in enumerate(text.split(b"\n")):
                    if len(line) >= least_chars:
                        key = line.strip(BLANK).lower()
                        if len(key) >= least_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= least_chars):
                            keys.append(xxhash.xxh3_128_digest(key))
                            rows.append(row)
                            positions.append(position)
            taken = [batch.column(i).take(pa.array(rows, pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *taken, pa.array(positions, pa.int32())], ["key", "doc_id", "text_hash", "position"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, f"key binary, doc_id {kind}, text_hash long, position int")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def edge_counts(sorted_lines: DataFrame) -> dict[bytes, list[tuple[int, int]]]:
    """For the first and the last line of each partition: (partition, number of documents in it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list] = []
        last = None
        for key, doc_id in rows_of(batches):
            if not runs or runs[-1][0] != key:
                del runs[1:]
                runs.append([key, 0])
                last = None
            if doc_id != last:
                runs[-1][1] += 1
                last = doc_id
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(runs), pa.int32()), pa.array([x[0] for x in runs], pa.binary()), pa.array([x[1] for x in runs], pa.int64())], ["part", "key", "docs"])

    edges: dict[bytes, list[tuple[int, int]]] = {}
    for part, key, docs in sorted_lines.select("key", "doc_id").mapInArrow(run, "part int, key binary, docs long").collect():  # two rows a partition
        edges.setdefault(bytes(key), []).append((part, docs))
    return {key: found for key, found in edges.items() if len(found) > 1}


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which lines stay, for every document that loses any.

    A line's key is the line without white space at its ends, A-Z in lower case. Keys of at least
    ``least_chars`` code points in at least ``least_documents`` documents stay only in the document with the
    largest ``doc_id`` (all their lines there). Returns ``doc_id``, ``text_hash`` (xxhash64 of the text, which tells
    rows of one id apart) and ``keep``: a deflated bitmap, first line first; lines beyond its end stay.
    """
    shared_dir(docs.sparkSession)
    ranged = line_keys(docs, least_chars).repartitionByRange("key", F.desc("doc_id"))
    ranged = ranged.sortWithinPartitions("key", F.desc("doc_id"), "position").checkpoint()  # both passes must see the same partitions
    edges = edge_counts(ranged)

    def surplus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        run = last = None
        found = after = 0
        held: list[tuple] = []  # lines of the few documents seen before it is sure that they are enough
        for batch in batches:
            out: list[tuple] = []
            for key, doc_id, text_hash, position in rows_of(iter([batch])):
                if key != run:
                    run, last, held = key, None, []
                    found = sum(n for p, n in edges.get(key, ()) if p < part)
                    after = sum(n for p, n in edges.get(key, ()) if p > part)
                if doc_id != last:
                    found, last = found + 1, doc_id
                if found > 1:
                    held.append((doc_id, text_hash, position))
                    if found + after >= least_documents:
                        out += held
                        held = []
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], batch.schema.types[i + 1]) for i in range(3)], ["doc_id", "text_hash", "position"])

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for positions in batch.column(2).to_pylist():
                keep = np.ones(max(positions) + 1, bool)
                keep[positions] = False
                maps.append(zlib.compress(np.packbits(np.append(keep, np.ones(-len(keep) % 8, bool))).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], ["doc_id", "text_hash", "keep"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    dropped = ranged.mapInArrow(surplus, f"doc_id {kind}, text_hash long, position int")
    per_document = dropped.groupBy("doc_id", "text_hash").agg(F.collect_list("position"))  # no more than a document has lines
    return per_document.mapInArrow(bitmaps, f"doc_id {kind}, text_hash long, keep binary")


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``carry``, the ``text`` that is left, ``n_lines`` before and ``n_dropped``, for every document.

    A null or empty text is one empty line. Rows of one ``doc_id`` count as one document and all keep or lose their
    lines alike; a row without ``doc_id`` loses nothing.
    """
    kept = keep_bitmaps(docs, least_chars, least_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, totals, dropped = [], [], []
            for text, keep in zip(texts(batch, "whole_text"), batch.column("keep").to_pylist(), strict=True):
                lines = text.split(b"\n")
                stay = lines
                if keep is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
                    stay = [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits) :]
                left.append(b"\n".join(stay))
                totals.append(len(lines))
                dropped.append(len(lines) - len(stay))
            found = [pa.array(left, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *found], [*carry, "text", "n_lines", "n_dropped"])

    keyed = docs.select(F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"), F.col("text").alias("whole_text"), *carry)
    joined = keyed.join(kept.toDF("own_id", "own_hash", "keep"), ["own_id", "own_hash"], "left")
    found = [StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return joined.select("whole_text", "keep", *carry).mapInArrow(run, StructType([*docs.select(*carry).schema, *found]))
