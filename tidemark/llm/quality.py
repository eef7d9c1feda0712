"""Text quality from learned subword embeddings.

Words and the character n-grams inside them are hashed to buckets, each with a learned vector. A document is the
mean of its word vectors plus the mean of its n-gram vectors, and a softmax layer turns that into the
probability of good quality. One extra bucket counts words that repeat the word before them. Trained with
stochastic gradient descent in numpy. As the layers are linear up to the softmax, scoring needs one number per
bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.training import balanced_sample, held_out
from tidemark.llm.words import texts, word_hashes

BUCKETS = 1 << 17
REPEAT = BUCKETS
NGRAMS = (3, 4, 5)
DIMENSIONS = 8
#: Training documents per label. All learn from their whole texts; those longer than SHORT_BYTES are counted where they are stored.
DOCUMENTS_PER_LABEL = 3000
SHORT_BYTES = 20_000
BLOCK_BYTES = 1 << 19
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_buckets(data: bytes) -> np.ndarray:
    words = word_hashes(data)
    return np.append((words % np.uint64(BUCKETS)).astype(np.int64), np.full(int((words[1:] == words[:-1]).sum()), REPEAT))


def ngram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """N-grams of bytes that do not reach over a space; a space at either end marks a word's edge.

    They come in blocks of bounded size: each has those that begin in one stretch of the text, also if they end in the next.
    """
    text = np.frombuffer(b" " + data + b" ", np.uint8)
    for start in range(0, len(text), BLOCK_BYTES):
        for n in NGRAMS:
            x = text[start : start + BLOCK_BYTES + n - 1]
            size = len(x) - n + 1
            if size <= 0:
                continue
            space, h, across = SPACE[x], np.full(size, n, np.uint32), np.zeros(size, bool)
            for i in range(n):
                h = h * np.uint32(0x01000193) ^ x[i : i + size]
                if 0 < i < n - 1:
                    across |= space[i : i + size]
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (h[~across] >> np.uint32(15)).astype(np.int64)


def mean_buckets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text and the weight of each in the mean of its words plus the mean of its n-grams."""
    weights = np.zeros(BUCKETS + 1)
    for blocks in ((word_buckets(data),), ngram_buckets(data)):
        counts = np.zeros(BUCKETS + 1)
        for buckets in blocks:
            counts += np.bincount(buckets, minlength=BUCKETS + 1)
        weights += counts / max(1, counts.sum())
    found = np.flatnonzero(weights)
    return found.astype(np.int32), weights[found].astype(np.float32)


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of good quality, and the constant part."""

    weights: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        """Probability of good quality; a text without words gets that of the constant part alone."""
        logit = self.bias
        for blocks in ((word_buckets(data),), ngram_buckets(data)):
            total = count = 0
            for buckets in blocks:
                total += float(self.weights[buckets].sum())
                count += len(buckets)
            logit += total / max(1, count)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], share_good: float, seed: int = 1, epochs: int = 6, rate: float = 4.0) -> QualityModel:
    """Gradient descent one document (see ``mean_buckets``) at a time. ``share_good`` is that of all labelled rows, for a balanced sample."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, weights = rows[i]
            now, step = rate * (1 - step / steps), step + 1
            mean = weights @ vectors[ids]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= 0.05 * now * np.outer(mean, error)
            bias -= 0.01 * now * error
            vectors[ids] -= now * weights[:, None] * back[None, :]
    difference = output[:, 1] - output[:, 0]
    good = sum(labels) / len(labels)
    prior = np.log(share_good / (1 - share_good)) - np.log(good / (1 - good)) if 0 < good < 1 and 0 < share_good < 1 else 0.0
    return QualityModel(vectors @ difference, float(bias[1] - bias[0] + prior))


def train_on(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from a bounded, balanced sample of labelled documents outside the held-out fold; None without any."""
    labels = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r[0]: r[1] for r in labels.groupBy("quality").count().collect()}
    if not counts:
        return None
    chosen = balanced_sample(labels, "quality", DOCUMENTS_PER_LABEL)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample's size
    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = sample.mapInArrow(packed, f"doc_id {kind}, quality int, short binary, buckets array<int>, weights array<float>").collect()
    sample = sorted(sample, key=lambda row: (row["doc_id"], row["quality"], row["short"] or b"", row["buckets"] or []))
    if not sample:
        return None
    rows = [mean_buckets(bytes(row["short"])) if row["buckets"] is None else (np.array(row["buckets"], np.int32), np.array(row["weights"], np.float32)) for row in sample]
    return train(rows, [row["quality"] for row in sample], counts.get(1, 0) / sum(counts.values()))


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training documents in a form of bounded size that stands for the whole text: itself if short, else its buckets."""
    for batch in batches:
        whole = list(texts(batch))
        means = [mean_buckets(text) if len(text) > SHORT_BYTES else (None, None) for text in whole]
        columns = [pa.array([text if len(text) <= SHORT_BYTES else None for text in whole], pa.binary())]
        columns += [pa.array([mean[i] for mean in means], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], *columns], ["doc_id", "quality", "short", "buckets", "weights"])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null counts as empty, and 0.5 if nothing was learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score((x.as_py() or "").encode()) if model else 0.5 for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
