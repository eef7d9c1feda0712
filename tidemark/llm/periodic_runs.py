"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of words with period q (words q apart are equal, and q is the smallest such number) that holds at
least four periods and can't be made longer. Runs are found by multi-scale minimizers:

1. Scale s looks for periods from 2^s to below 2^(s+1). A gram of 2^(s+1) words inside such a run comes again exactly
   one period later and nowhere in between.
2. Of each window of 2^s grams, the gram with the smallest hash is selected. Windows one period apart select the same
   gram, so each run has two selected equal grams with no other between them that are one period apart. These pairs are
   extended to both sides as long as words one period apart are equal.
3. Periods below the first scale are found by comparing all words with those so many places on.

Every text takes time in proportion to its length times the number of scales, runs that are very long included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mixed, rolling, texts, word_hashes, word_pieces

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Periods below 2 to the power of this are found by direct comparison.
FIRST_SCALE = 3
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    so_far, still_to_come = np.minimum.accumulate(blocks, 1).ravel(), np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(still_to_come[: len(values) - width + 1], so_far[width - 1 : len(values)])


def minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of grams that have the smallest hash of some window of ``width`` grams."""
    lowest = np.pad(window_minima(grams, width), width - 1)
    return np.flatnonzero(~window_minima(~lowest, width) == grams)


def equal_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going up (step 1) or down (-1), equal the word ``lag`` places after them."""
    count, block = 0, 64
    while True:
        low, high = (at + count, at + count + block) if step > 0 else (at - count - block + 1, at - count + 1)
        low, high = max(low, 0), min(high, len(words) - lag)
        differ = np.flatnonzero(words[low:high] != words[low + lag : high + lag])
        if len(differ):
            return count + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        count += max(0, high - low)
        if high - low < block:
            return count
        block *= 2


def is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run with this period has no smaller one, which would divide it."""
    rest, factor, one = period, 2, words[start : start + 2 * period]
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        part = period // factor
        if np.array_equal(one[:period], one[part : part + period]):
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word hashes, by start and then period."""
    found = set()

    def keep(start: int, length: int, period: int) -> None:
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period) and is_smallest(words, start, period):
            found.add((start, length, period))

    for period in range(1, min(2**FIRST_SCALE, len(words) // LEAST_PERIODS + 1)):
        equal = words[period:] == words[:-period]
        if np.count_nonzero(equal) < max(LEAST_WORDS, LEAST_PERIODS * period) - period:
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).view(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            keep(start, end - start + period, period)

    width, grams = 2**FIRST_SCALE, rolling(words, 2**FIRST_SCALE)
    while LEAST_PERIODS * width <= len(words):
        grams = mixed(grams[:-width] * np.uint64(3) + mixed(grams[width:]))  # now of 2 * width words
        ordered = np.sort(grams)
        if not (ordered[1:] == ordered[:-1]).any():  # no gram comes again, and no longer one does
            break
        chosen = minimizers(grams, width)
        order = chosen[np.argsort(grams[chosen], kind="stable")]
        apart = np.diff(order)
        pairs = (grams[order[1:]] == grams[order[:-1]]) & (apart >= width) & (apart < 2 * width)
        ends: dict[int, int] = {}  # of the last stretch looked at, by period
        for at, period in sorted(zip(order[:-1][pairs].tolist(), apart[pairs].tolist(), strict=True)):
            if at >= ends.get(period, 0):
                after, before = equal_words(words, at, period, 1), equal_words(words, at - 1, period, -1)
                ends[period] = at + after
                keep(at - before, before + after + period, period)
        width *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(data: bytes, runs: list[tuple[int, int, int]], n_words: int) -> str:
    """The words of a text joined by one space, each run shortened to its first period."""
    if not runs:
        return b" ".join(b" ".join(piece) for piece in word_pieces(data) if piece).decode()
    edges = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    stays = np.cumsum(edges)[:n_words] == 0
    every = (word for piece in word_pieces(data) for word in piece)
    return b" ".join(word for word, stay in zip(every, stays, strict=True) if stay).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start and then period) and the ``text`` without repeats.

    Words are runs of bytes other than white space; in ``text`` they are joined by one space. A null or empty text has no
    runs and an empty text. Each row counts on its own, also if its id is null or not the only one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, left = [], []
            for data in texts(batch):
                words = word_hashes(data)
                runs.append(find_runs(words))
                left.append(without_repeats(data, runs[-1], len(words)))
            named = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in found] for found in runs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, kind), pa.array(left, pa.string())], ["doc_id", "runs", "text"])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUN_TYPE}, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one (ties: the first, then the smallest period; null without runs), and digests of all runs and of the text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period"),
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"),
        digest(F.col("text")).alias("collapsed_sha256"),
    )
