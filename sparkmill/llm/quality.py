"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features, those of the lines
beside it, and the labels beside it.  Forward-backward gives each line's
probability of being good; their mean, weighted by line length, is the
document's quality, calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm import wordscan
from sparkmill.llm.shared import labelled_sample, set_aside

#: Labelled documents used for fitting, at most.
SAMPLE_ROWS = 6_000
STEPS = 150
#: Bytes counted in each line, one share per group.
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"|", b"#$%&*+<=>@[\\]^_`{}~/", b".,;:'\"()?-")
_MEMBER = np.zeros((len(_GROUPS), 256), dtype=np.int32)
for _i, _group in enumerate(_GROUPS):
    _MEMBER[_i, list(_group)] = 1
OWN = len(_GROUPS) + 6
WIDTH = 3 * OWN + 1


def _sums(flags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[end] - total[begin]


def line_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run by run: lines of each text (at least one), each line's bytes, and its features."""
    data, offsets = wordscan.text_bytes(column)
    for a, b in wordscan.runs(offsets):
        words = wordscan.Words(data, offsets, a, b, wordscan.SPACED)
        raw = data[offsets[a] : offsets[b]]
        edges = offsets[a : b + 1] - offsets[a]
        breaks = np.flatnonzero(raw == 10)
        lines = np.diff(np.searchsorted(breaks, edges)) + 1
        first = np.cumsum(lines) - lines
        begin = np.empty(int(lines.sum()), dtype=np.int64)
        later = np.ones(len(begin), dtype=bool)
        later[first] = False
        begin[first], begin[later] = edges[:-1], breaks + 1
        end = np.append(begin[1:], len(raw))
        end[np.append(first[1:], len(begin)) - 1] = edges[1:]
        size = end - begin

        hashes = words.windows(1)[0] if len(words) else np.zeros(0, np.uint64)
        low, high = np.searchsorted(words.start, begin), np.searchsorted(words.start, end)
        count = high - low
        same = np.zeros((2, len(hashes)), dtype=np.int32)
        same[0, 1:], same[1, 2:] = hashes[1:] == hashes[:-1], hashes[2:] == hashes[:-2]
        own = np.zeros((len(begin), OWN))
        for i, member in enumerate(_MEMBER):
            own[:, i] = _sums(member[raw], begin, end) / np.maximum(size, 1)
        own[:, -6] = _sums(same[0], low, high) / np.maximum(count, 1)
        own[:, -5] = _sums(same[1], low, high) / np.maximum(count, 1)
        own[:, -4] = np.minimum(size / np.maximum(count, 1), 40) / 10
        own[:, -3] = np.log1p(count) / 5
        own[:, -2] = count == 0
        # A line that the same text holds more than once.
        row = np.repeat(np.arange(b - a), lines).astype(np.uint64)
        full = np.flatnonzero(count)
        line = words.hashes(low[full], high[full]) ^ wordscan.mix(row[full] + np.uint64(1)) if len(full) else hashes
        _, which, times = np.unique(line, return_inverse=True, return_counts=True)
        own[full, -1] = times[which] > 1

        x = np.zeros((len(begin), WIDTH))
        x[:, 0] = 1
        x[:, 1 : OWN + 1] = own
        x[1:, OWN + 1 : 2 * OWN + 1] = own[:-1]
        x[:-1, 2 * OWN + 1 :] = own[1:]
        x[first, OWN + 1 : 2 * OWN + 1] = 0
        x[np.append(first[1:], len(begin)) - 1, 2 * OWN + 1 :] = 0
        yield lines, size, x


def marginals(lines: np.ndarray, good: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``good`` is each line's evidence (log-odds) for being good; ``stay`` holds
    the 2 x 2 transition scores.  Returns every line's probability of being
    good and the expected number of each transition.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    size = lines[order]
    evidence = np.stack([np.zeros_like(good), np.clip(good, -30, 30)], axis=1)
    evidence = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    move = np.exp(stay - stay.max())
    forward, backward = np.empty_like(evidence), np.ones_like(evidence)
    # Documents are sorted by their number of lines, so those with a line t come first.
    active = np.searchsorted(-size, -np.arange(int(size.max(initial=0)))).tolist()
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            p = forward[at - 1]
            p = np.stack([p[:, 0] * move[0, 0] + p[:, 1] * move[1, 0], p[:, 0] * move[0, 1] + p[:, 1] * move[1, 1]], axis=1)
            p *= evidence[at]
        else:
            p = evidence[at]
        forward[at] = p / p.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        q = evidence[at] * backward[at]
        pair = forward[at - 1][:, :, None] * move[None] * q[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        p = np.stack([move[0, 0] * q[:, 0] + move[0, 1] * q[:, 1], move[1, 0] * q[:, 0] + move[1, 1] * q[:, 1]], axis=1)
        backward[at - 1] = p / p.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


@dataclass
class QualityModel:
    """Line weights, transition scores, and the calibration of a document's mean."""

    weights: np.ndarray
    stay: np.ndarray
    slope: float = 1.0
    constant: float = 0.0

    def mean_good(self, lines: np.ndarray, size: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Each document's share of good text: line probabilities weighted by length."""
        good, _ = marginals(lines, np.einsum("ij,j->i", x, self.weights), self.stay)
        row = np.repeat(np.arange(len(lines)), lines)
        weight = size + 1.0
        return np.bincount(row, good * weight, minlength=len(lines)) / np.bincount(row, weight, minlength=len(lines))

    def score(self, column: pa.Array) -> np.ndarray:
        means = [self.mean_good(*run) for run in line_features(column)]
        return _logistic(self.slope * np.concatenate([np.zeros(0), *means]) + self.constant)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _adam(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    x, first, second = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        first += 0.1 * (g - first)
        second += 0.001 * (g**2 - second)
        x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return x


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, whose lines all carry their document's label.

    With no labelled text, or only one class, every text gets that class's
    score (1 without any label, so that nothing is rejected).
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, at = batch.column(1).to_numpy(), 0
            for lines, size, x in line_features(batch.column(0)):
                ends = np.concatenate([[0], np.cumsum(lines)])
                rows = [(lines[i], size[ends[i] : ends[i + 1]].astype("<f4").tobytes(), x[ends[i] : ends[i + 1]].astype("<f4").tobytes(), label[at + i]) for i in range(len(lines))]
                at += len(lines)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["lines", "size", "x", "label"])

    sample = labelled_sample(docs, labels, label, rows).mapInArrow(features, "lines long, size binary, x binary, label int").toArrow()
    lines, y = sample["lines"].to_numpy(), sample["label"].to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(WIDTH), np.zeros((2, 2)), 0.0, -500.0 if len(y) and y[0] == 0 else 500.0)
    size = np.frombuffer(b"".join(sample["size"].to_pylist()), "<f4")
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), "<f4").reshape(-1, WIDTH).astype(float)
    row = np.repeat(np.arange(len(lines)), lines)
    # A document counts once, however many lines it has.
    share = 1 / lines[row]
    truth = y[row]
    same = truth[1:][row[1:] == row[:-1]]
    seen = np.diag([(same == 0).sum(), (same == 1).sum()]).astype(float)

    def gradient(p: np.ndarray) -> np.ndarray:
        good, expected = marginals(lines, np.einsum("ij,j->i", x, p[:WIDTH]), p[WIDTH:].reshape(2, 2))
        error = (good - truth) * share / len(lines)
        moves = (expected - seen) / max(1, len(same)) * 0.1
        return np.concatenate([np.einsum("ij,i->j", x, error), moves.ravel()]) + 1e-4 * p

    fitted = _adam(np.zeros(WIDTH + 4), gradient, STEPS, 0.1)
    model = QualityModel(fitted[:WIDTH], fitted[WIDTH:].reshape(2, 2))
    mean = model.mean_good(lines, size, x)

    def calibrate(p: np.ndarray) -> np.ndarray:
        error = _logistic(p[0] * mean + p[1]) - y
        return np.array([(error * mean).mean(), error.mean()]) + 1e-5 * p

    model.slope, model.constant = (float(v) for v in _adam(np.array([1.0, 0.0]), calibrate, 2000, 0.05))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents with a new column ``quality_score`` (0 to 1); a null text counts as empty."""
    if "quality_score" in docs.columns:
        raise ValueError("documents already have a column named quality_score")
    scored = docs.withColumn("quality_score", F.lit(0.0))
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(batch.column(at)))], names=batch.schema.names)

    return scored.mapInArrow(score, scored.schema)


def good_documents(docs: DataFrame, model: QualityModel, least: float, text: str = "text") -> DataFrame:
    """The documents with a quality of at least ``least``, with their own columns."""
    docs, names = set_aside(docs, {"quality_score"})
    return score_quality(docs, model, text).filter(F.col("quality_score") >= least).select(*docs.columns).withColumnsRenamed(names)
