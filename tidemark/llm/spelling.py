"""Spelling variants: words of a corpus that one inserted, deleted or replaced letter turns into each other.

1. Spark counts the words of all texts; only frequent ones go on.
2. Each word becomes a vector of letter counts. One edit adds one letter, takes one away, or does both, so near words have
   vectors at an L1 distance of two at most.
3. K-d trees over these vectors hold the words of one length. A word searches the trees of its own length, one less and one
   more. It follows every branch that an allowed edit can reach: of each kind of change, one letter at most.
4. Words whose vectors are close enough are compared letter by letter.

The upper levels of the trees are built on Spark's driver from a bounded sample and split the words into cells; each cell of
one length is a task of its own with a tree of its own. The sample only decides how even the cells are, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters are counted in this many bins, by the low bits of their code points.
BINS = 32
#: Words in a cell, words in a leaf of its tree, and words that the cells are learned from (about as many, at most).
CELL_WORDS, LEAF_WORDS, SAMPLE_WORDS = 50_000, 200, 50_000
#: A change that is still allowed, and one that is not. Other values name the bin that has been changed.
OPEN, SHUT = -1, -2


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of letter counts for each word."""
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    codes = np.frombuffer(b"".join(words), np.uint8)
    return np.bincount(rows * BINS + codes % BINS, minlength=len(words) * BINS).reshape(-1, BINS).astype(np.int32)


def packed(counts: np.ndarray) -> np.ndarray:
    """Two bits for each bin: whether it has a letter, and whether it has more. They differ in no more bits than the L1 distance."""
    bits = np.arange(BINS, dtype=np.uint64) * np.uint64(2)
    return ((counts > 0).astype(np.uint64) << bits | (counts > 1).astype(np.uint64) << (bits + np.uint64(1))).sum(1, dtype=np.uint64)


def build_tree(counts: np.ndarray, rows: np.ndarray, leaf_size: int):
    """(bin, largest count on the left, left, right); a leaf is an array of rows."""
    if len(rows) > leaf_size:
        own = counts[rows]
        for bin in np.argsort(-own.var(0), kind="stable"):
            values = own[:, bin]
            most = min(int(np.median(values)), int(values.max()) - 1)
            left = values <= most
            if not left.any():
                break  # all vectors are equal
            return int(bin), most, build_tree(counts, rows[left], leaf_size), build_tree(counts, rows[~left], leaf_size)
    return rows


def reach(tree, counts: np.ndarray, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """Each leaf with the rows that can reach it; ``more`` and ``fewer`` hold the bin that a row has changed, or OPEN or SHUT."""
    if not len(rows):
        return
    if not isinstance(tree, tuple):
        yield tree, rows
        return
    bin, most, left, right = tree
    values = counts[rows, bin] + (more == bin) - (fewer == bin)
    low, up, down = values <= most, (values == most) & (more == OPEN), (values == most + 1) & (fewer == OPEN)
    both = lambda array, one, other: np.concatenate((array[one], array[other]))
    changed = lambda array, one, other: np.concatenate((array[one], np.full(np.count_nonzero(other), bin)))
    yield from reach(left, counts, both(rows, low, down), both(more, low, down), changed(fewer, low, down))
    yield from reach(right, counts, both(rows, ~low, up), changed(more, ~low, up), both(fewer, ~low, up))


def search(tree, counts: np.ndarray, step: int) -> Iterator[tuple[object, np.ndarray]]:
    """Leaves for words of one letter more (1), fewer (-1) or as many (0) as the rows of ``counts`` have."""
    marks = lambda shut: np.full(len(counts), SHUT if shut else OPEN)
    return reach(tree, counts, np.arange(len(counts)), marks(step < 0), marks(step > 0))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by exactly one edit; ``b`` is as wide as ``a`` or one letter wider."""
    if a.shape[1] == b.shape[1]:
        return np.count_nonzero(a != b, axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= a.shape[1]


def code_points(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def near_in_cell(indexed: list[bytes], n: np.ndarray, asking: list[bytes]) -> Iterator[tuple[bytes, int, int, bytes]]:
    """(word, number of near words, n of the most frequent one, that word) for each asking word with near words in the cell.

    Words are in Latin-1. The indexed ones have one length; the asking ones may be one letter shorter or longer.
    """
    codes = code_points(indexed)
    counts = letter_counts(indexed)
    tree, bits = build_tree(counts, np.arange(len(indexed)), LEAF_WORDS), packed(counts)
    place = np.empty(len(indexed), np.int64)  # by frequency, then in the order of code points
    place[np.lexsort((np.argsort(np.argsort(np.array(indexed))), -n))] = np.arange(len(indexed))
    by_place = np.argsort(place)
    for step in (-1, 0, 1):
        own = [word for word in asking if len(word) + step == codes.shape[1]]
        if not own:
            continue
        own_codes, own_counts = code_points(own), letter_counts(own)
        own_bits = packed(own_counts)
        near, best = np.zeros(len(own), np.int64), np.full(len(own), len(indexed))
        for leaf, rows in search(tree, own_counts, step):
            for start in range(0, len(rows), 4096):
                block = rows[start : start + 4096]
                a, b = np.nonzero(np.bitwise_count(own_bits[block][:, None] ^ bits[leaf]) <= 2)
                a, b = block[a], leaf[b]
                alike = one_edit(codes[b], own_codes[a]) if step < 0 else one_edit(own_codes[a], codes[b])
                np.add.at(near, a[alike], 1)
                np.minimum.at(best, a[alike], place[b[alike]])
        for i in np.flatnonzero(near):
            found = by_place[best[i]]
            yield own[i], int(near[i]), int(n[found]), indexed[found]


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` over all texts: runs of Latin letters, A-Z in lower case, null texts without any."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best_n`` and ``best`` for all words (``word``, ``n``) that have others one edit away.

    ``best`` is the most frequent of them; of equally frequent ones, the first in the order of code points.
    """
    total = words.count()
    sampled = F.pmod(F.xxhash64("word"), F.lit(ceil(total / SAMPLE_WORDS) or 1)) == 0
    sample = sorted(row["word"].encode("latin-1") for row in words.where(sampled).select("word").collect())
    upper = build_tree(letter_counts(sample), np.arange(len(sample)), ceil(len(sample) / max(1, ceil(total / CELL_WORDS))))
    cells = iter(range(len(sample) + 1))
    numbered = lambda tree: (*tree[:2], numbered(tree[2]), numbered(tree[3])) if isinstance(tree, tuple) else next(cells)
    upper = numbered(upper)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with its count to its own cell, and without to all cells that it searches."""
        for batch in batches:
            words = [word.encode("latin-1") for word in batch.column(0).to_pylist()]
            counts, lengths = letter_counts(words), np.array([len(word) for word in words], np.int32)
            shut = np.full(len(words), SHUT)
            dealt = [(0, True, cell, rows) for cell, rows in reach(upper, counts, np.arange(len(words)), shut, shut)]
            dealt += [(step, False, cell, rows) for step in (-1, 0, 1) for cell, rows in search(upper, counts, step)]
            for step, own, cell, rows in dealt:
                n = batch.column(1).take(pa.array(rows)) if own else pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(lengths[rows] + step), pa.array(np.full(len(rows), cell, np.int32)), batch.column(0).take(pa.array(rows)), n], ["length", "cell", "word", "n"])

    def link(table: pa.Table) -> pa.Table:
        indexed = table.filter(table["n"].is_valid())
        asking = table.filter(table["n"].is_null())
        found = []
        if len(indexed) and len(asking):
            latin = lambda column: [word.encode("latin-1") for word in column.to_pylist()]
            found = [(word.decode("latin-1"), n_near, n, best.decode("latin-1")) for word, n_near, n, best in near_in_cell(latin(indexed["word"]), indexed["n"].to_numpy(), latin(asking["word"]))]
        return pa.Table.from_pylist([dict(zip(linked.names, row, strict=True)) for row in found], linked)

    linked = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, word string, n long")
    links = dealt.groupBy("length", "cell").applyInArrow(link, "word string, n_near long, best_n long, best string")
    first = F.min(F.struct((-F.col("best_n")).alias("rare"), "best"))
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select("word", "n_near", (-F.col("first.rare")).alias("best_n"), "first.best")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps from ``word`` to ``form`` end. The steps of all words double in each round."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, least_ratio: int = 5) -> DataFrame:
    """Frequent words of all texts and what each is probably a variant of.

    Returns ``word``, ``form`` (its most frequent near word if that is ``least_ratio`` times as frequent, else null), ``root``
    (where the forms lead to; the word itself if it has none), ``n``, ``n_near`` and ``form_n``. Only ``text`` is read; null
    and empty texts have no words, and a repeated row counts again. Without frequent words, the result is empty.
    """
    shared_dir(docs.sparkSession)
    words = count_words(docs, least_letters, least_count).checkpoint()
    near = words.join(near_words(words), "word", "left")
    known = F.col("best_n") >= least_ratio * F.col("n")
    near = near.select("word", F.when(known, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best_n")).alias("form_n")).checkpoint()
    rooted = near.join(follow(near.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
