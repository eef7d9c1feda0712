"""Words, shingles and their 64-bit hashes, computed batch by batch with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Upper and lower case A-Z; bytes of other letters stay as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The same, with ASCII punctuation turned into spaces.
LOWER_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Texts are split in pieces of about this many bytes, so a huge text needs no huge list of words.
PIECE_BYTES = 1 << 20


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of one column, one row at a time; null as empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def word_pieces(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text (runs of bytes other than space and 0x09-0x0D), a bounded piece at a time."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        if end < len(data):
            found = [p for p in (data.find(b, end) for b in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) if p >= 0]
            end = min(found, default=len(data))
        yield data[start:end].split()
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    pieces = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in word_pieces(data)]
    return np.concatenate(pieces) if pieces else np.empty(0, np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; empty if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total *= MULTIPLIER
        total += words[i : i + n]
    return mixed(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle, an empty one has none."""
    return np.unique(rolling(words, min(width, max(1, len(words)))))


def mask_covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Positions covered by runs of ``width`` that begin where ``starts`` is true (result: width - 1 longer)."""
    edges = np.zeros(len(starts) + width, np.int64)
    edges[: len(starts)] += starts
    edges[width:] -= starts
    return np.cumsum(edges)[: len(starts) + width - 1] > 0
