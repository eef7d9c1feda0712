"""Byte-level BPE encoding by walking a trie of distinct words, and decoding back to text.

The BPE encoding of a string is fixed by the last token of each of its prefixes: if the last token of
``s`` is ``t``, the rest of the encoding is that of ``s`` without ``t``. A token can be last only if it
stays apart from the token before it, which the merge ranks decide for each pair of tokens alone. So the
distinct words of a batch go into a trie, one depth-first walk finds the last token at each node, and
beginnings shared by many words are worked out once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import texts

#: How a text falls into words before merging: the published split pattern of byte-level BPE vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between two visible characters always begins a word, so a long text can be cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
#: White space beside a space, where this does not hold.
ODD_SPACES = re.compile(r"\s | \s|^ | $")
BYTES = [bytes([b]) for b in range(256)]
#: Encoded words that a Python worker remembers before it starts afresh, and rows encoded together.
REMEMBERED_WORDS = 300_000
ROWS_TOGETHER = 1000
#: A trie takes many times the memory of its words. In sorted order, neighbours share their beginnings in small tries too.
WORDS_PER_TRIE = 4000
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """Encodes words with the vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = byte_alphabet()
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {name: i.to_bytes(4, "little") for name, i in special.items()}
        self.text_of = [b""] * (1 + max([*self.ids.values(), *special.values()]))
        for token, i in [*self.ids.items(), *((name.encode(), i) for name, i in special.items())]:
            self.text_of[i] = token
        self.reach: dict[bytes, int] = {}  # length of the longest token that ends in these three bytes
        for token in self.ids:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.longest = max(map(len, self.ids))
        self.merge_rank: dict[tuple[bytes, bytes], int] = {}
        self.formed: dict[bytes, int] = {}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(raw, merge if isinstance(merge, list) else merge.split(" "))
            self.merge_rank[left, right] = rank
            if left + right not in self.formed:
                self.formed[left + right], self.parts[left + right] = rank, (left, right)
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, bytes] = {"": b""}
        self.splitter = regex.compile("(" + ("|".join(map(regex.escape, special)) or "(?!)") + ")")

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one edge of ``token`` while it is built, each with the rank that ends it."""
        chain, ends = [], NEVER
        while True:
            chain.append((token, ends))
            if token not in self.parts:
                return chain[::-1]
            ends, token = self.formed[token], self.parts[token][side]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens across their border, in order of merge ranks."""
        known = self.apart.get((left, right))
        if known is None:
            a, b, i, j, known = self._edge(left, 1), self._edge(right, 0), 0, 0, True
            while True:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                across = self.merge_rank.get((x, y), NEVER)
                if across < x_ends and across <= y_ends and across < NEVER:
                    known = False  # of equal ranks the leftmost pair merges first
                    break
                if x_ends == y_ends == NEVER:
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = known
        return known

    def learn(self, words: list[str]) -> None:
        """Encode new words by one depth-first walk over their trie."""
        trie: dict = {}
        for word in words:
            node = trie
            for byte in word.encode():
                node = node.get(byte) or node.setdefault(byte, {})
            node[-1] = word
        ids, apart, reach = self.ids, self.apart, self.reach
        last, todo = [b""], [(b"", 0, trie)]  # last[n]: the last token of the first n bytes on the way to this node
        while todo:
            path, depth, node = todo.pop()
            if depth:
                del last[depth:]
                for size in range(min(depth, reach.get(path[-3:], 2)), 0, -1):
                    token = path[-size:]
                    if token in ids:
                        if size == depth:
                            break
                        pair = last[depth - size], token
                        if apart[pair] if pair in apart else self.stay_apart(*pair):
                            break
                last.append(token)
            path = path[-self.longest :]  # no token reaches further back
            for key, child in node.items():
                if key >= 0:
                    todo.append((path + BYTES[key], depth + 1, child))
                    continue
                found, n = [], depth
                while n:
                    found.append(ids[last[n]])
                    n -= len(last[n])
                self.known[child] = array("I", found[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:  # the words met first are the most frequent ones
            self.known = known = dict(islice(known.items(), REMEMBERED_WORDS // 2))
            self.apart.clear()
        rows = [[self.chunks(part) if not i % 2 else part for i, part in enumerate(self.splitter.split(text))] for text in texts]
        new = {chunk for row in rows for chunks in row[::2] for chunk in chunks if chunk not in known}
        words_of = {chunk: WORD.findall(chunk) for chunk in new}
        unknown = sorted({word for words in words_of.values() for word in words if word not in known})
        for at in range(0, len(unknown), WORDS_PER_TRIE):
            self.learn(unknown[at : at + WORDS_PER_TRIE])
        for chunk, words in words_of.items():
            if len(words) != 1:
                known[chunk] = b"".join([known[word] for word in words])
        return [b"".join([b"".join(map(known.__getitem__, x)) if not i % 2 else self.special[x] for i, x in enumerate(row)]) for row in rows]

    @staticmethod
    def chunks(text: str) -> list[str]:
        """A text cut before each single space between visible characters, where a word always begins."""
        first, *others = CUT.split(text) if ODD_SPACES.search(text) else text.split(" ")
        return [first, *[" " + chunk for chunk in others]]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the tokens in a row."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> PrefixEncoder:
    """One encoder per file and Python worker, so tasks share the words that it remembers."""
    return PrefixEncoder(path)


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded``. A null or
    empty text has no ids and decodes to an empty text. The names of special tokens in a text give their
    ids. ``tokenizer_file`` is a byte-level BPE vocabulary that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_TOGETHER):
                batch = whole.slice(at, ROWS_TOGETHER)
                ids = coder.encode([text.decode("utf-8", "replace") for text in texts(batch)])
                decoded = [coder.decode(x).decode("utf-8", "replace") for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
