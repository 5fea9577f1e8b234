"""A text quality classifier on random-indexing vectors.

Every feature of a word, its byte trigrams, its whole form and the pair it makes with the
word before it, owns a sparse random vector of -1, 0 and 1.  A word's vector is the sum
over its features, and a document's the mean over its words, so no vocabulary is kept and
unseen words still resemble their kin.  A network of two layers turns the document's vector
into a probability, whose temperature is fitted on examples that the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import rolling
from ledgerlens.llm.text import body

FEATURES, SIZE = 4096, 96
_U = np.uint64


def index_vectors(seed: int = 11) -> np.ndarray:
    """One sparse ternary vector per feature."""
    draw = np.random.default_rng(seed).integers(0, 12, (FEATURES, SIZE))
    return ((draw == 0).astype(np.float32) - (draw == 1)).astype(np.float32)


def document_vectors(texts: pa.Array, index: np.ndarray) -> np.ndarray:
    """The mean word vector of every text, with its log word count and its shares of words
    that repeat the one before; all 0 for a text without words."""
    out = np.zeros((len(texts), SIZE + 2), np.float32)
    for first, data, bounds in rolling.slices(texts, 1 << 20):
        n = len(bounds) - 1
        starts, ends, text = rolling.word_spans(data, bounds)
        if not len(starts):
            continue
        words = rolling.mix(rolling.Substrings(data).hash(starts, ends))
        follows = np.flatnonzero(text[1:] == text[:-1]) + 1
        pairs = rolling.mix(words[follows] + words[follows - 1] * _U(3))
        wide = np.concatenate([data, np.full(2, 32, np.uint8)]).astype(_U)
        trigrams = rolling.mix(wide[:-2] | (wide[1:-1] << _U(8)) | (wide[2:] << _U(16)))
        owner = np.repeat(np.arange(n), np.diff(bounds))
        feature = np.concatenate([words, pairs, trigrams]) % _U(FEATURES)
        place = np.concatenate([text, text[follows], owner]) * FEATURES + feature.astype(np.int64)
        count = np.bincount(text, minlength=n)
        for low in range(0, n, 256):  # keeps the table of counts small
            high = min(n, low + 256)
            mine = place[(place >= low * FEATURES) & (place < high * FEATURES)] - low * FEATURES
            sums = np.bincount(mine, minlength=(high - low) * FEATURES).reshape(-1, FEATURES).astype(np.float32) @ index
            out[first + low : first + high, :SIZE] = sums / np.maximum(count[low:high], 1)[:, None]
        out[first : first + n, SIZE] = np.log1p(count)
        again = np.bincount(text[follows], words[follows] == words[follows - 1], minlength=n)
        out[first : first + n, SIZE + 1] = again / np.maximum(count, 1)
        out[first : first + n][count == 0] = 0
    return out


@dataclass
class QualityModel:
    """A fitted network: inputs are standardised, then a hidden ReLU layer and a sigmoid."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def _layer(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        z = np.concatenate([z, np.ones((len(z), 1), z.dtype)], axis=1)
        h = np.maximum(z @ self.hidden, 0)
        return z, np.concatenate([h, np.ones((len(h), 1), h.dtype)], axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._layer(x)[1] @ self.out

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x).astype(np.float64) / self.temperature, -60, 60)))


def fit(
    x: np.ndarray, y: np.ndarray, *, width: int = 32, epochs: int = 60, decay: float = 1e-3, seed: int = 5
) -> QualityModel:
    """Train on labelled vectors with Adam; a fifth of them only sets the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, train = order[: len(y) // 5], order[len(y) // 5 :]
    model = QualityModel(
        x[train].mean(0), x[train].std(0) + 1e-6,
        rng.normal(0, (2 / (x.shape[1] + 1)) ** 0.5, (x.shape[1] + 1, width)), np.zeros(width + 1),
    )
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (model.hidden, model.out)]
    step = 0
    for epoch in range(epochs):
        rate = 3e-3 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            z, h = model._layer(x[batch])
            error = (1 / (1 + np.exp(-np.clip(h @ model.out, -60, 60))) - y[batch]) / len(batch)
            back = np.outer(error, model.out[:-1]) * (h[:, :-1] > 0)
            step += 1
            for (p, m, v), slope in zip(state, (z.T @ back + decay * model.hidden, h.T @ error + decay * model.out)):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return model


def train(labelled: DataFrame, *, sample_rows: int = 20_000) -> QualityModel:
    """Fit on (id, text, label) rows with labels 0 and 1; others are ignored.

    Of more than ``sample_rows`` rows, those whose ids hash lowest are used: only their
    vectors reach the driver.  Without any rows every score is 0.5."""
    rows = labelled.filter("label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    index = index_vectors()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v.tobytes() for v in document_vectors(batch.column(0), index)]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["vector", "label"])

    texts = rows.select(body("text").alias("text"), F.col("label").cast("int"))
    got = texts.mapInArrow(vectors, "vector binary, label int").toPandas()
    x = np.frombuffer(b"".join(got["vector"]), np.float32).reshape(-1, SIZE + 2)
    if not len(x):
        x, y = np.zeros((2, SIZE + 2), np.float32), np.array([0.0, 1.0])
        return fit(x, y, epochs=0)
    return fit(x, got["label"].to_numpy(np.float64))


def score(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``score``, the probability of label 1, for every document.  NULL and empty
    texts share one score."""
    index = index_vectors()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(document_vectors(batch.column(1), index))
            yield pa.record_batch([batch.column(0), pa.array(found)], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), body(text_col).alias("text"))
    return rows.mapInArrow(scored, "id long, score double").withColumnRenamed("id", id_col)
