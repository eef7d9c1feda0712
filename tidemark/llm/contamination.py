"""Search for test items of benchmarks inside documents.

A test item is a few dozen words, a document may have thousands, so their sets of shingles are hardly alike even if
the item stands in the document word for word. Items are therefore partitioned by size, and a document is
compared with each partition in windows of about its items' size: MinHash signatures of blocks of shingles, two
neighbouring blocks a window. An item that shares a minimum with a window is a candidate, and the share of the
item's shingles that the document holds is then counted exactly. Items of few shingles, which would often share no
minimum with their window, are candidates wherever one of their shingles stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.words import LOWER_PLAIN, rolling, texts, word_hashes

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
#: With 64 minima, a window at the worst place still shows an item of 80 % with a probability above 0.99999.
MINIMA = 64
SMALLEST_BLOCK = 16
#: Items of up to this many shingles are looked up by the shingles themselves.
FEW_SHINGLES = 8
CHUNK = SMALLEST_BLOCK << 10
#: Test items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000
_random = np.random.default_rng(20)
FLIPS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None, None]
FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32)[:, None, None] * np.uint32(2) + np.uint32(1)
ROWS = np.arange(MINIMA, dtype=np.uint64)[:, None] << np.uint64(32)


def block_minima(shingles: np.ndarray, size: int) -> np.ndarray:
    """Minima of every block of ``size`` shingles: (MINIMA, blocks)."""
    found = []
    for start in range(0, len(shingles), CHUNK):
        part = (shingles[start : start + CHUNK] >> np.uint64(32)).astype(np.uint32)
        part = np.append(part, np.full(-len(part) % size, part[-1]))
        part = np.ascontiguousarray(part.reshape(-1, size).T)
        found.append(((part[None] ^ FLIPS) * FACTORS).min(1))
    return np.concatenate(found, 1)


@dataclass
class SizePartition:
    """Items of one size range: their minima in order, whose they are, and a table that most other values miss."""

    block: int
    values: np.ndarray
    owners: np.ndarray
    seen: np.ndarray

    def candidates(self, minima: np.ndarray) -> np.ndarray:
        values = (minima.astype(np.uint64) | ROWS).ravel()
        values = values[self.seen[slots(values, len(self.seen))]]
        low, high = np.searchsorted(self.values, values), np.searchsorted(self.values, values, "right")
        hit = high > low
        return np.unique(np.concatenate([self.owners[a:b] for a, b in set(zip(low[hit].tolist(), high[hit].tolist(), strict=True))] or [self.owners[:0]]))


def slots(values: np.ndarray, size: int) -> np.ndarray:
    return ((values ^ (values >> np.uint64(27))) & np.uint64(size - 1)).astype(np.int64)


class ItemIndex:
    """The shingles of a bounded number of test items and their size partitions."""

    def __init__(self, items: list[tuple[object, bytes]]):
        self.ids: list = []
        self.sets: list[np.ndarray] = []
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words, then by hash: items too short for a shingle
        self.few: dict[int, list[int]] = {}  # by shingle: items of few shingles
        by_size: dict[int, list[int]] = {}
        for item_id, text in items:
            words = word_hashes(text.translate(LOWER_PLAIN))
            if not len(words):
                continue
            found = np.unique(rolling(words, min(SHINGLE_WORDS, len(words))))
            if len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(found[0]), []).append(len(self.ids))
            elif len(found) <= FEW_SHINGLES:
                for key in found.tolist():
                    self.few.setdefault(key, []).append(len(self.ids))
            else:
                by_size.setdefault(max(SMALLEST_BLOCK, 1 << (len(found) - 1).bit_length()), []).append(len(self.ids))
            self.ids.append(item_id)
            self.sets.append(found)
        self.partitions = []
        for block, owners in sorted(by_size.items()):
            minima = np.concatenate([block_minima(self.sets[i], SMALLEST_BLOCK).min(1, keepdims=True) for i in owners], 1)
            values = (minima.astype(np.uint64) | ROWS).ravel()
            order = np.argsort(values, kind="stable")
            seen = np.zeros(1 << (64 * len(values)).bit_length(), bool)
            seen[slots(values, len(seen))] = True
            self.partitions.append(SizePartition(block, values[order], np.tile(np.array(owners), MINIMA)[order], seen))

    def search(self, text: bytes) -> list[tuple[object, float]]:
        """(item, share of its shingles in the text) for the items that the text holds."""
        words = word_hashes(text.translate(LOWER_PLAIN))
        hits = [(self.ids[i], 1.0) for length, held in self.short.items() for key in set(rolling(words, length).tolist()) & held.keys() for i in held[key]]
        shingles = rolling(words, SHINGLE_WORDS)
        if not len(shingles):
            return hits
        few = {i for key in set(shingles.tolist()) & self.few.keys() for i in self.few[key]} if self.few else ()
        found = [np.array(sorted(few), np.int64)]
        if self.partitions:
            minima, size = block_minima(shingles, SMALLEST_BLOCK), SMALLEST_BLOCK
        for part in self.partitions:
            while size < part.block:
                if minima.shape[1] % 2:
                    minima = np.append(minima, minima[:, -1:], 1)
                minima, size = np.minimum(minima[:, ::2], minima[:, 1::2]), 2 * size
            found.append(part.candidates(np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima))
        if any(map(len, found)):
            shingles = np.unique(shingles)
            for i in np.concatenate(found):
                share = float(np.isin(self.sets[i], shingles, assume_unique=True).mean())
                if share >= LEAST_SHARE:
                    hits.append((self.ids[i], share))
        return hits


def find_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each test item of which a document holds at least 80 %.

    The share is that of the item's distinct shingles of five words, without case and ASCII punctuation. A shorter item
    must stand in the document as a whole. Items without words are found nowhere, null texts hold nothing. Items are
    looked for in blocks of bounded number, each in one pass over all documents, so no document is moved.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() * 5 // (4 * ITEMS_PER_PASS)))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, share double"

    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, item, share) for row, text in enumerate(texts(batch)) for item, share in index.value.search(text)]
                rows, items, shares = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(items, item_kind), pa.array(shares, pa.float64())], ["doc_id", "item_id", "share"])

        return docs.select("doc_id", "text").mapInArrow(run, kinds)

    item_kind = to_arrow_type(items.schema["item_id"].dataType)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about ITEMS_PER_PASS at most
        part = search(spark.sparkContext.broadcast(ItemIndex(sorted(((r[0], r[1].encode()) for r in rows), key=repr))))
        found = part if found is None else found.unionByName(part)
    return found
