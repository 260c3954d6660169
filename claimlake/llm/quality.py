"""Quality classifier: logistic regression on hashed word n-grams.

Words are runs of letters and digits, and runs of other signs. Every single
word and every pair of neighbours is a feature, hashed into a fixed number of
weights; all pairs of a word with itself share one, so stuttering text shows
whatever it repeats. A text's vector holds the share of each feature. Weights are learned
with follow-the-regularised-leader updates (per-weight learning rates and an
L1 term that keeps most weights zero), and a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.labelled import training_sample
from claimlake.llm.text_hash import mix, text_slices, words

HASH_BITS = 18
SCALE = 20.0
#: The feature of any word that follows itself.
REPEATED = 1


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features and the bias."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text, and each text's offset into them: its words, then its pairs."""
    hashes, at, _, _ = words(data, offsets, lower=False, split_signs=True)
    shift = np.uint64(64 - HASH_BITS)
    single = (hashes >> shift).astype(np.int32)
    pairs = np.zeros(len(hashes), np.int32)
    if len(hashes) > 1:
        pairs[:-1] = (mix(hashes[:-1] * np.uint64(3) + hashes[1:], 7) >> shift).astype(np.int32)
        pairs[:-1][hashes[:-1] == hashes[1:]] = REPEATED
    last = at[1:][at[1:] > at[:-1]] - 1
    pairs[last] = single[last]  # a text's last word has no partner and counts twice
    return np.stack([single, pairs], axis=1).ravel(), at * 2


def train(sample: pa.Table, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Learn from ``text, label`` rows; without both labels, every text scores 0.5."""
    labels = sample["label"].to_numpy()
    size = 1 << HASH_BITS
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(size, np.float32), 0.0)
    rows = []
    for chunk in sample["text"].chunks:
        for _, _, data, offsets in text_slices(chunk):
            ids, at = _features(data, offsets)
            for a, b in zip(at[:-1], at[1:], strict=True):
                index, counts = np.unique(ids[a:b], return_counts=True)
                rows.append((index, counts * (SCALE / max(b - a, 1))))
    z, n, weights = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    order, random = np.arange(len(rows)), np.random.default_rng(7)
    share = {0: 0.5 / (labels == 0).mean(), 1: 0.5 / (labels == 1).mean()}
    for _ in range(epochs):
        random.shuffle(order)
        for i in order:
            index, value = rows[i]
            index, value = np.append(index, size), np.append(value, 1.0)
            kept = np.abs(z[index]) > l1
            w = np.where(kept, (np.sign(z[index]) * l1 - z[index]) / ((beta + np.sqrt(n[index])) / alpha + l2), 0.0)
            weights[index] = w
            p = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
            g = (p - labels[i]) * value * share[int(labels[i])]
            sigma = (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / alpha
            z[index] += g - sigma * w
            n[index] += g * g
    kept = np.abs(z) > l1
    weights = np.where(kept, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    return QualityModel(weights[:size].astype(np.float32), float(weights[size]))


def score_texts(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text; an empty or NULL text gets the bias alone."""
    out = np.zeros(len(column))
    for lo, hi, data, offsets in text_slices(column):
        ids, at = _features(data, offsets)
        sums = np.append(0.0, np.cumsum(model.weights[ids], dtype=np.float64))
        total = (sums[at[1:]] - sums[at[:-1]]) * SCALE / np.maximum(at[1:] - at[:-1], 1)
        out[lo:hi] = 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))
    return out


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 50_000) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents outside the held-out third."""
    return train(training_sample(documents, labels, "quality", max_rows, max_chars))


def with_quality(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """Every row of ``documents`` with its score added (replacing a column of that name).

    Only the text is scored. NULL and empty texts get a score too; repeated
    rows get equal scores; an empty table stays empty.
    """
    rest = documents.drop(column)
    schema = T.StructType([*rest.schema.fields, T.StructField(column, T.DoubleType(), False)])
    at = rest.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array(score_texts(model, b.column(at)))
            yield pa.RecordBatch.from_arrays([*b.columns, scores], names=[*b.schema.names, column])

    return rest.mapInArrow(run, schema)


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    name = "_quality"
    while name in documents.columns:
        name += "_"
    return with_quality(documents, model, name).filter(F.col(name) >= threshold).drop(name)
