"""Toxicity scores from a linear classifier over character n-grams.

A document's features are the hashed n-grams it holds at least once.  Each is
scaled by its naive Bayes log-count ratio between toxic and other labelled
texts, and a logistic regression weighs the scaled features.  Only n-grams
that tell the classes apart get a weight, so scoring is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm import wordscan
from sparkmill.llm.shared import labelled_sample

GRAM_SIZES = (4, 6)
BUCKET_BITS = 20
#: N-grams that get a weight.
FEATURES = 4096
#: Labelled documents used for fitting, at most.
SAMPLE_ROWS = 20_000
_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[[9, 10, 11, 12, 13]] = 32
_BLANK[65:91] += 32


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For rows [a, b): the hash buckets of all n-grams and the row each lies in (from a)."""
    data, offsets = wordscan.text_bytes(column)
    for a, b in wordscan.runs(offsets):
        text = _BLANK[data[offsets[a] : offsets[b]]].astype(np.uint64)
        edges = offsets[a : b + 1] - offsets[a]
        row = np.repeat(np.arange(b - a), np.diff(edges))
        buckets, rows = [], []
        for size in GRAM_SIZES:
            n = max(0, len(text) - size + 1)
            packed = np.full(n, size, dtype=np.uint64)
            for i in range(size):
                packed = (packed << np.uint64(8)) | text[i : i + n]
            inside = row[:n] == row[size - 1 : size - 1 + n]
            hashed = (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            buckets.append(hashed[inside].astype(np.int64))
            rows.append(row[:n][inside])
        yield a, b, np.concatenate(buckets), np.concatenate(rows)


def _present(column: pa.Array, useful: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct useful buckets, as (row, bucket) in order."""
    found = [np.zeros(0, dtype=np.int64)]
    for a, _, bucket, row in _grams(column):
        keep = useful[bucket]
        found.append(np.unique(((row[keep] + a) << BUCKET_BITS) | bucket[keep]))
    pairs = np.concatenate(found)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """A weight for every hash bucket (most are 0) and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, column: pa.Array) -> np.ndarray:
        row, bucket = _present(column, self.weights != 0)
        total = np.bincount(row, self.weights[bucket], minlength=len(column)) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _class_counts(sample: DataFrame) -> np.ndarray:
    """In how many texts of class 0 and 1 each bucket occurs; the last column counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.ones(1 << BUCKET_BITS, dtype=bool)
        for batch in batches:
            label = batch.column(1).to_numpy()
            row, bucket = _present(batch.column(0), every)
            # Each text also counts under a bucket of its own beyond the last.
            bucket, label = np.append(bucket, np.full(len(label), 1 << BUCKET_BITS)), np.append(label[row], label)
            texts = np.bincount(bucket)
            held = np.flatnonzero(texts)
            ones = np.bincount(bucket, label)[held].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(texts[held] - ones), pa.array(ones)], names=["bucket", "zeros", "ones"])

    # At most one row per bucket reaches the driver.
    counted = sample.mapInArrow(count, "bucket long, zeros long, ones long").groupBy("bucket")
    table = counted.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    total = np.zeros((2, (1 << BUCKET_BITS) + 1), dtype=np.int64)
    total[:, table["bucket"].to_numpy()] = table["zeros"].to_numpy(), table["ones"].to_numpy()
    return total


def _regress(row: np.ndarray, feature: np.ndarray, ratio: np.ndarray, label: np.ndarray, steps: int = 300, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows with value ``ratio[feature]``, by Adam steps over all rows."""
    value, weight = ratio[feature], np.zeros(len(ratio) + 1)
    first, second = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):
        margin = np.bincount(row, value * weight[feature], minlength=len(label)) + weight[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label
        gradient = np.append(np.bincount(feature, value * error[row], minlength=len(ratio)), error.sum()) / len(label)
        gradient[:-1] += decay * weight[:-1]
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        weight -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return weight[:-1], float(weight[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents.

    With no labelled text, or only one class, every text gets the share of
    toxic ones (0 without any).
    """
    sample = labelled_sample(docs, labels, label, rows)
    counts = _class_counts(sample)
    texts, counts = counts[:, -1], counts[:, :-1]
    if not texts.all():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 500.0 if texts[1] else -500.0)
    rate = (counts + 1) / (texts[:, None] + 2)
    ratio = np.log(rate[1] / rate[0])
    # How surprising a bucket's split is, so that neither rare nor common n-grams crowd out telling ones.
    telling = np.abs(ratio) * np.sqrt(counts.sum(axis=0)) * (counts.sum(axis=0) >= 3)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:FEATURES])
    useful = np.zeros(1 << BUCKET_BITS, dtype=bool)
    useful[chosen] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket = _present(batch.column(0), useful)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))]).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([held, batch.column(1)], names=["held", "label"])

    table = sample.mapInArrow(features, "held array<int>, label int").toArrow()
    held = table["held"].combine_chunks()
    row = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
    feature = np.searchsorted(chosen, held.flatten().to_numpy())
    weight, constant = _regress(row, feature, ratio[chosen], table["label"].to_numpy().astype(float))
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[chosen] = weight * ratio[chosen]
    return ToxicityModel(weights, constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every whole text; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text]).mapInArrow(score, f"`{key}` {kind}, score double")
