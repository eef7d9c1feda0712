"""Removal of passages that repeat an earlier document.

Fixed-block anchors: every document is cut into non-overlapping reference blocks of seven words, and every rolling
window of seven words probes them. Any passage of thirteen words or more that two documents share holds a whole
reference block of either. So windows around a hit, and only those, are extended: their runs of thirteen words
are compared exactly, and neighbouring ones join to maximal repeats.

Documents travel in packs of about two megabytes. A pack sends each distinct window hash once to the task that compares
that part of the hash range, and gets back one bit per hash, so what moves between tasks is a few bytes a word,
and a passage found in very many documents counts once a pack.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mask_covered, rolling, texts, word_hashes
from tidemark.session import shared_dir

WINDOW_WORDS = 13
#: Any run of 13 words holds a whole block of 7 that begins at a multiple of 7.
BLOCK_WORDS = 7
PACK_BYTES = 2 << 20
#: Text whose hashes one task compares; larger inputs have more tasks.
PART_BYTES = 64 << 20
REPLY = "pack long, part int, hits binary"


def packs(docs: DataFrame) -> DataFrame:
    """Documents in compressed packs: ``ids``, ``sizes`` in bytes, and the texts one after the other."""

    def packed(ids: list, held: list[bytes]) -> pa.RecordBatch:
        body, sizes = b"".join(held), [len(x) for x in held]
        name = xxhash.xxh3_64_intdigest(body, seed=xxhash.xxh32_intdigest(np.array([*ids, *sizes], np.int64).tobytes())) >> 1
        return pa.RecordBatch.from_pylist([{"pack": name, "ids": ids, "sizes": sizes, "body": zstandard.compress(body)}], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch), strict=True):
                ids.append(doc_id)
                held.append(text)
                size += len(text)
                if size >= PACK_BYTES:
                    yield packed(ids, held)
                    ids, held, size = [], [], 0
        if ids:
            yield packed(ids, held)

    schema = pa.schema([("pack", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("body", pa.binary())])
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "pack long, ids array<long>, sizes array<int>, body binary")


class Pack:
    """One pack, unpacked: texts, word hashes, and where the words of each document begin."""

    def __init__(self, ids, sizes, body: bytes):
        body = zstandard.decompress(body)
        ends = np.cumsum(sizes)
        self.ids = np.array(ids, np.int64)
        self.texts = [body[end - size : end] for end, size in zip(ends.tolist(), list(sizes), strict=True)]
        self.words = [word_hashes(text) for text in self.texts]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document (as a row of the pack) and position of all runs of ``width`` words."""
        found = [rolling(words, width) for words in self.words]
        counts = [len(x) for x in found]
        places = [np.arange(n) for n in counts]
        return np.concatenate(found), np.repeat(np.arange(len(found)), counts), np.concatenate(places)


def parted(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each hash is compared in, by its leading bits; and for sorted hashes where each part begins."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return part, np.searchsorted(part, np.arange(parts + 1))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, for each input its place among them, the input in that order, and where each begins there."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, order, np.flatnonzero(new)


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unbits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8))[:n].astype(bool)


def hit_flags(replies: pd.DataFrame, hashes: np.ndarray, parts: int) -> np.ndarray:
    """The replies of all parts as one flag per distinct hash."""
    _, begins = parted(hashes, parts)
    flags = np.zeros(len(hashes), bool)
    for part, hits in zip(replies["part"].astype(int), replies["hits"], strict=True):
        low, high = begins[part], begins[part + 1]
        flags[low:high] |= unbits(hits, high - low)
    return flags


def anchor_rows(pack: Pack, parts: int) -> Iterator[dict]:
    """Per part: 32 bits of each distinct 7-word window, and whether it is a reference block and in two documents here."""
    hashes, doc, place = pack.windows(BLOCK_WORDS)
    if not len(hashes):
        return
    found, _, order, begins = distinct(hashes)
    block = np.maximum.reduceat((place % BLOCK_WORDS == 0)[order], begins)
    many = np.minimum.reduceat(doc[order], begins) != np.maximum.reduceat(doc[order], begins)
    _, starts = parted(found, parts)
    for part in np.flatnonzero(np.diff(starts)).tolist():
        here = slice(starts[part], starts[part + 1])
        yield {"part": part, "hashes": found[here].astype("<u4").tobytes(), "marks": bits(np.concatenate([block[here], many[here]]))}


def match_anchors(group: pd.DataFrame) -> pd.DataFrame:
    """Hits: windows that are a reference block in some document and occur in at least two."""
    arrays = [np.frombuffer(x, "<u4") for x in group["hashes"]]
    marks = [unbits(x, 2 * len(a)).reshape(2, -1) for x, a in zip(group["marks"], arrays, strict=True)]
    block, many = np.concatenate(marks, 1)
    found, place, order, begins = distinct(np.concatenate(arrays))
    hit = np.maximum.reduceat(block[order], begins) & (np.maximum.reduceat(many[order], begins) | (np.diff(np.append(begins, len(order))) > 1))
    return replies_of(group, arrays, hit[place])


def replies_of(group: pd.DataFrame, arrays: list[np.ndarray], hits: np.ndarray) -> pd.DataFrame:
    cuts = np.cumsum([len(a) for a in arrays])[:-1]
    rows = [(pack, part, bits(x)) for pack, part, x in zip(group["pack"], group["part"], np.split(hits, cuts), strict=True) if x.any()]
    return pd.DataFrame(rows, columns=["pack", "part", "hits"])


def candidates(pack: Pack, anchors: pd.DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and position of the 13-word runs that hold an anchor hit."""
    hashes, doc, place = pack.windows(BLOCK_WORDS)
    found, where, _, _ = distinct(hashes) if len(hashes) else (hashes, np.empty(0, np.int64), None, None)
    hit = hit_flags(anchors, found, parts)[where] if len(anchors) else np.zeros(len(hashes), bool)
    runs, run_doc, run_place = pack.windows(WINDOW_WORDS)
    # A document with n runs of 13 words has n + 6 windows of 7, so both lists are walked by document and position.
    before = np.concatenate([[0], np.cumsum(hit)])
    first = np.searchsorted(doc, np.arange(len(pack.ids)))[run_doc] + run_place
    held = before[first + WINDOW_WORDS - BLOCK_WORDS + 1] > before[first]
    return runs[held], run_doc[held], run_place[held]


def run_rows(pack: Pack, anchors: pd.DataFrame, parts: int) -> Iterator[dict]:
    """Per part: each distinct candidate run with the smallest document id that has it here."""
    hashes, doc, _ = candidates(pack, anchors, parts)
    if not len(hashes):
        return
    found, _, order, begins = distinct(hashes)
    lowest = np.minimum.reduceat(pack.ids[doc][order], begins)
    _, starts = parted(found, parts)
    for part in np.flatnonzero(np.diff(starts)).tolist():
        here = slice(starts[part], starts[part + 1])
        base = int(lowest[here].min())
        above = (lowest[here] - base).astype(np.uint64)
        above = above.astype(np.min_scalar_type(int(above.max())))
        yield {"part": part, "first_id": base, "hashes": found[here].tobytes(), "marks": above.tobytes()}


def match_runs(group: pd.DataFrame) -> pd.DataFrame:
    """Hits: runs that a document with a smaller id in another pack has too."""
    arrays = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
    ids = [base + np.frombuffer(x, f"u{len(x) // len(a)}").astype(np.int64) for base, x, a in zip(group["first_id"], group["marks"], arrays, strict=True)]
    ids = np.concatenate(ids)
    _, place, order, begins = distinct(np.concatenate(arrays))
    return replies_of(group, arrays, np.minimum.reduceat(ids[order], begins)[place] < ids)


def kept_texts(pack: Pack, anchors: pd.DataFrame, runs: pd.DataFrame, parts: int) -> Iterator[tuple[int, int, int, str]]:
    """Every document of a pack without the words of repeated runs: id, words, words removed, text."""
    hashes, doc, place = candidates(pack, anchors, parts)
    repeated = np.zeros(len(hashes), bool)
    if len(hashes):
        found, where, order, begins = distinct(hashes)
        earlier = np.minimum.reduceat(pack.ids[doc][order], begins)[where] < pack.ids[doc]
        repeated = earlier | (hit_flags(runs, found, parts)[where] if len(runs) else False)
    bounds = np.searchsorted(doc, np.arange(len(pack.ids) + 1))
    for row, (doc_id, text) in enumerate(zip(pack.ids.tolist(), pack.texts, strict=True)):
        words, low, high = text.split(), bounds[row], bounds[row + 1]
        kept = words
        if repeated[low:high].any():
            starts = np.zeros(len(words) - WINDOW_WORDS + 1, bool)
            starts[place[low:high][repeated[low:high]]] = True
            covered = mask_covered(starts, WINDOW_WORDS).tolist()
            kept = [word for word, gone in zip(words, covered, strict=True) if not gone]
        yield doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_words`` before and ``n_removed``.

    A word goes if it is in a run of 13 consecutive words that also stands in a document with a smaller ``doc_id``;
    what counts is the input, not what is left. Words are runs of bytes other than white space, and the rest is
    joined by single spaces. A null text is empty. Rows of one ``doc_id`` don't remove each other's words; rows
    without ``doc_id`` are left out, as they have no place in the order.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    stored = packs(docs).checkpoint()  # all steps must see the same packs
    size = stored.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, one: total + one))).first()[0] or 0
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, ids, sizes, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = [{"pack": name} | row for row in anchor_rows(Pack(ids, sizes, body), parts)]
                yield pa.RecordBatch.from_pylist(rows, sent)

    def with_replies(*replies: DataFrame) -> DataFrame:
        """Packs and what came back for them, to be grouped by pack; ``kind`` tells the replies apart."""
        both = stored.withColumns({"kind": F.lit(-1), "part": F.lit(None).cast("int"), "hits": F.lit(None).cast("binary")})
        for kind, reply in enumerate(replies):
            both = both.unionByName(reply.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
        return both.groupBy("pack")

    def opened(group: pd.DataFrame) -> Iterator[Pack]:
        for row in group[group["kind"] == -1].itertuples():
            yield Pack(row.ids, row.sizes, row.body)

    def extend(group: pd.DataFrame) -> pd.DataFrame:
        rows = [{"pack": group["pack"].iloc[0]} | row for pack in opened(group) for row in run_rows(pack, group[group["kind"] == 0], parts)]
        return pd.DataFrame(rows, columns=["pack", "part", "first_id", "hashes", "marks"])

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        rows = [row for pack in opened(group) for row in kept_texts(pack, group[group["kind"] == 0], group[group["kind"] == 1], parts)]
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    sent = pa.schema([("pack", pa.int64()), ("part", pa.int32()), ("hashes", pa.binary()), ("marks", pa.binary())])
    anchors = stored.mapInArrow(anchors_of, "pack long, part int, hashes binary, marks binary")
    anchors = anchors.groupBy("part").applyInPandas(match_anchors, REPLY).checkpoint()
    runs = with_replies(anchors).applyInPandas(extend, "pack long, part int, first_id long, hashes binary, marks binary")
    runs = runs.groupBy("part").applyInPandas(match_runs, REPLY)
    return with_replies(anchors, runs).applyInPandas(finish, "doc_id long, n_words long, n_removed long, text string")
