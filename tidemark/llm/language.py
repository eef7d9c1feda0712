"""Language identification with a small convolutional network over bytes, written and trained in numpy.

Filters of several widths slide over the UTF-8 bytes of a window, each filter keeps its strongest response in the
window, and a softmax layer turns these into languages. As the input is one-hot bytes, a filter is a table
with one row per byte value and offset. A document is cut into windows of fixed length, all of them are scored,
and their probabilities are averaged by the bytes they hold and by how certain they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.training import balanced_sample, held_out

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Training windows per language, and how many one document may give.
WINDOWS_PER_LANGUAGE = 2500
WINDOWS_PER_DOCUMENT = 8
LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"
BLOCK_WINDOWS = 2048
#: Rows returned at a time, so that a Python worker does not hold a large batch twice.
ROWS_TOGETHER = 1000


@dataclass
class ByteNetwork:
    """Filter tables by width and offset, their biases and the output layer."""

    languages: list[str]
    tables: dict[int, list[np.ndarray]]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, (windows, positions, filters)."""
        for width, tables in self.tables.items():
            n = WINDOW - width + 1
            total = tables[0][windows[:, :n]]
            for offset in range(1, width):
                total += tables[offset][windows[:, offset : offset + n]]
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(1) for r in self.responses(windows)], 1)
        return softmax(np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def certainty(probabilities: np.ndarray) -> np.ndarray:
    """Near 1 for a window that is clearly in one language, near 0 for one that says nothing (a word over and over)."""
    if probabilities.shape[1] == 1:
        return np.ones(len(probabilities))
    entropy = -(probabilities * np.log(probabilities + 1e-12)).sum(1) / np.log(probabilities.shape[1])
    return np.maximum(1 - entropy, 1e-3)


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased bytes of a text as rows of one window each, the last one filled with spaces; bytes in each."""
    data = text.lower().encode("utf-8", "replace")
    rows = max(1, -(-len(data) // WINDOW))
    filled = np.frombuffer(data.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)
    return filled, np.minimum(WINDOW, len(data) - WINDOW * np.arange(rows))


def train(texts: list[str], labels: list[str], seed: int = 1, epochs: int = 8, rate: float = 0.02) -> ByteNetwork:
    """Adam on the cross-entropy; the gradient of a pooled response goes to the position that gave it."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows = np.concatenate([windows_of(text)[0][:1] for text in texts])
    target = np.array([languages.index(x) for x in labels])
    n_features = FILTERS * len(WIDTHS)
    tables = {w: [rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS}
    net = ByteNetwork(languages, tables, np.zeros(n_features, np.float32), rng.normal(0, 0.3, (n_features, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    params = [*[t for w in WIDTHS for t in tables[w]], net.bias, net.output, net.output_bias]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            x, count = windows[rows], np.arange(len(rows))
            found = list(net.responses(x))
            where = [r.argmax(1) for r in found]
            hidden = np.maximum(np.concatenate([r.max(1) for r in found], 1) + net.bias, 0)
            error = softmax(hidden @ net.output + net.output_bias)
            error[count, target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (hidden > 0)
            grads = []
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for offset in range(width):
                    grad = np.zeros((256, FILTERS), np.float32)
                    np.add.at(grad, (x[count[:, None], where[i] + offset], np.arange(FILTERS)[None, :]), part)
                    grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(params, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def train_on(docs: DataFrame, labelled: Column | None = None) -> ByteNetwork | None:
    """A network from the text and non-null ``lang`` of a bounded, balanced sample of windows; None without any.

    ``labelled`` limits the rows to learn from; by default the held-out fold is left out.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (~held_out() if labelled is None else labelled))
    rows = balanced_sample(rows.select("doc_id", "text", "lang"), "lang", WINDOWS_PER_LANGUAGE)
    rows = rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.lit(WINDOWS_PER_DOCUMENT), F.ceil(F.length("text") / WINDOW).cast("int")))))
    rows = balanced_sample(rows.withColumn("doc_id", F.xxhash64("doc_id", "n")), "lang", WINDOWS_PER_LANGUAGE)
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - WINDOW + 1, F.lit(1)))
    sample = sorted(tuple(r) for r in rows.select("lang", F.substring(F.col("text"), start.cast("int"), F.lit(WINDOW))).collect())
    return train([text for _, text in sample], [lang for lang, _ in sample]) if sample else None


def identify(docs: DataFrame, net: ByteNetwork | None, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``carry``, ``lang_pred`` and ``score`` (mean probability of that language) of every whole text.

    ``und`` with score 0 if the text is null or has no letter, or if there was nothing to learn from.
    """

    def predict(text: str | None) -> tuple[str, float]:
        if net is None or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        total, size = np.zeros(len(net.languages)), 0.0
        for start in range(0, len(text), WINDOW * BLOCK_WINDOWS):
            windows, held = windows_of(text[start : start + WINDOW * BLOCK_WINDOWS])
            for at in range(0, len(windows), 64):
                found = net.probabilities(windows[at : at + 64])
                weight = held[at : at + 64] * certainty(found)
                total += weight @ found
                size += weight.sum()
        best = int(total.argmax())
        return net.languages[best], float(min(1.0, total[best] / size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_TOGETHER):
                batch = whole.slice(at, ROWS_TOGETHER)
                found = [predict(text.as_py()) for text in batch.column(sent.index("text"))]
                langs, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], langs, scores], [*carry, "lang_pred", "score"])

    schema = StructType([*docs.select(*carry).schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    sent = [*carry] if "text" in carry else [*carry, "text"]
    return docs.select(*sent).mapInArrow(run, schema)
