"""Pack tokenised documents into sequences of fixed length.

Packing is a cutting-stock problem over the histogram of piece lengths, which
has at most one entry per token of a sequence, however large the corpus.  The
driver solves it with a linear program over patterns (which lengths share a
sequence): knapsack dynamic programming prices new patterns, and the rounded
patterns say which ranks of each length go where.  Spark tokenises, ranks and
places the pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from sparkmill.llm.shared import written

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Turns every ASCII blank into a space.
_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f", b" " * 9)
#: How the blanks beyond ASCII begin in UTF-8.
_WIDE_BLANKS = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")
#: The linear program stops within this share of its proven lower bound.
LP_GAP = 0.0005
LP_ROUNDS = 300
END_ID = 0


class RankTokenizer:
    """Byte-pair token ids of texts, from a rank file.

    The look-ahead for runs of white space takes a third of the time.  A text
    without two blanks in a row gives the same tokens without it.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        name = os.path.basename(rank_file)
        self._any, self._plain = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (SPLIT_PATTERN, SPLIT_PATTERN.replace(r"|\s+(?!\S)", ""))
        )

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        data = text.encode().translate(_BLANKS)
        plain = b"  " not in data and not any(x in data for x in _WIDE_BLANKS)
        return np.array((self._plain if plain else self._any)(text), dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def tokenizer(rank_file: str) -> RankTokenizer:
    """The tokenizer of a rank file, loaded once in each Python worker."""
    return RankTokenizer(rank_file)


def _cutter(rank_file: str, length: int, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of keys and texts into batches of pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, starts, sizes, totals, ids = [], [], [], [], []
                for i, value in enumerate(part.column(1).to_pylist()):
                    data = tokenizer(rank_file).encode(value or "") + end
                    total = len(data) // 4
                    for start in range(0, total, length):
                        piece = data[4 * start : 4 * (start + length)]
                        rows.append(i)
                        starts.append(start)
                        sizes.append(len(piece) // 4)
                        totals.append(total)
                        ids.append(piece)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "start", "length", "doc_tokens", "ids"],
                )

    return cut


def _piece_schema(docs: DataFrame, key: str) -> StructType:
    numbers = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens")]
    return StructType([StructField(key, docs.schema[key].dataType), *numbers, StructField("ids", BinaryType())])


def token_pieces(docs: DataFrame, rank_file: str, length: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise every document, end it with id 0 and cut it into pieces of at most ``length`` ids.

    Returns ``key``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (binary,
    little-endian 32-bit).  All pieces of a document but its last are full, so
    a document that fits a sequence is never cut.  A null text is empty and
    gives one piece with the end id alone.
    """
    return docs.select(docs[key], docs[text]).mapInArrow(_cutter(rank_file, length, key), _piece_schema(docs, key))


def packed_texts(docs: DataFrame, rank_file: str, capacity: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``pack`` of the ``token_pieces`` of every document.

    One Python worker of a task cuts and numbers the pieces; the two functions
    by themselves take two, and twice the memory.
    """
    cut, schema = _cutter(rank_file, capacity, key), _piece_schema(docs, key)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = cut(batches)
        return _numbered(pa.RecordBatch.from_arrays([x.to_struct_array(), x.column("length")], names=["piece", "length"]) for x in pieces)

    return _placed(docs.select(docs[key], docs[text]).mapInArrow(numbered, _numbered_schema(schema)), schema.names, capacity)


def _fill(lengths: np.ndarray, most: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern filled from the longest piece down, with at most ``most`` pieces of each length."""
    pattern = np.zeros(len(lengths), dtype=np.int64)
    open_ = np.flatnonzero(most)
    room = capacity
    while len(open_):
        open_ = open_[: np.searchsorted(lengths[open_], room, side="right")]
        if not len(open_):
            break
        i = open_[-1]
        pattern[i] = min(room // lengths[i], most[i])
        room -= pattern[i] * lengths[i]
        open_ = open_[:-1]
    return pattern


def _price(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern (an unbounded knapsack) and its value."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        value[c], choice[c] = value[c - 1], -1
        if fits[c]:
            gains = value[c - lengths[: fits[c]]] + worth[: fits[c]]
            best = int(gains.argmax())
            if gains[best] > value[c]:
                value[c], choice[c] = gains[best], best
    pattern, c = np.zeros(len(lengths), dtype=np.int64), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= lengths[choice[c]]
    return float(value[capacity]), pattern


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Matrix times vector without BLAS, whose threads can hang after PySpark has forked its JVM."""
    return np.einsum("ij,j->i", matrix, vector.astype(float))


def _inverse(basis: np.ndarray, order: list[int]) -> np.ndarray:
    """Inverse of a basis that is lower triangular when its rows are taken in ``order``."""
    rows = basis[order]
    solved = np.zeros_like(rows)
    for k, row in enumerate(rows):
        solved[k, k] = 1
        for j in np.flatnonzero(row[:k]):
            solved[k] -= row[j] * solved[j]
        solved[k] /= row[k]
    inverse = np.empty_like(solved)
    inverse[:, order] = solved
    return inverse


def cutting_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length in one sequence) and how often to use each.

    Every piece of the histogram is used exactly once.  The linear program
    begins with patterns filled from the longest piece down and takes in priced
    patterns until it is within ``LP_GAP`` of its lower bound; the pieces that
    rounding down leaves over are filled in the same way.
    """
    lengths = np.array(sorted(n for n, count in histogram.items() if count), dtype=np.int64)
    if not len(lengths):
        return []
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError("piece lengths must lie between 1 and the capacity")
    demand = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)

    # Each first pattern uses up one length that no later one holds, so together they form a basis.
    left, open_, columns, order = demand.astype(float), np.full(len(lengths), capacity), [], []
    while open_.any():
        pattern = _fill(lengths, open_, capacity)
        used = np.flatnonzero(pattern)
        times = left[used] / pattern[used]
        left[used] = np.maximum(left[used] - times.min() * pattern[used], 0)
        order.append(used[times.argmin()])
        open_[order[-1]] = 0
        columns.append(pattern)
    basis = np.array(columns, dtype=float).T
    inverse = _inverse(basis, order)
    amounts = np.maximum(_times(inverse, demand), 0)
    fewest = float(lengths @ demand) / capacity
    for _ in range(LP_ROUNDS):
        if amounts.sum() <= fewest * (1 + LP_GAP):
            break
        best, pattern = _price(lengths, inverse.sum(axis=0), capacity)
        if best <= 1 + LP_GAP:
            break
        direction = _times(inverse, pattern)
        able = np.flatnonzero(direction > 1e-9)
        ratios = amounts[able] / direction[able]
        row = able[ratios.argmin()]
        step = ratios.min()
        amounts -= step * direction
        amounts[row] = step
        np.maximum(amounts, 0, out=amounts)
        pivot = inverse[row] / direction[row]
        inverse -= np.outer(direction, pivot)
        inverse[row] = pivot
        basis[:, row] = pattern

    plan, left = [], demand.copy()
    for column, amount in zip(basis.T.round().astype(np.int64), amounts, strict=True):
        used = np.flatnonzero(column)
        times = min(int(amount + 1e-6), int((left[used] // column[used]).min()))
        if times > 0:
            left[used] -= times * column[used]
            plan.append((column, times))
    while left.any():
        pattern = _fill(lengths, left, capacity)
        used = np.flatnonzero(pattern)
        times = int((left[used] // pattern[used]).min())
        left[used] -= times * pattern[used]
        plan.append((pattern, times))
    return [({int(lengths[i]): int(p[i]) for i in np.flatnonzero(p)}, times) for p, times in plan]


def _rank_table(plan: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, the ranks at which a pattern begins, its first sequence, pieces a sequence and offset."""
    taken: dict[int, int] = {}
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for n in sorted(pattern, reverse=True):
            rows.setdefault(n, []).append((taken.get(n, 0), sequence, pattern[n], offset))
            taken[n] = taken.get(n, 0) + times * pattern[n]
            offset += n * pattern[n]
        sequence += times
    return {n: tuple(np.array(x, dtype=np.int64) for x in zip(*r, strict=True)) for n, r in rows.items()}


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within this task, in their order."""
    part, seen = TaskContext.get().partitionId(), np.zeros(1, dtype=np.int64)
    for batch in batches:
        length = batch.column(1).to_numpy()
        if not len(length):
            continue
        seen = np.pad(seen, (0, max(0, int(length.max()) + 1 - len(seen))))
        order = np.argsort(length, kind="stable")
        count = np.bincount(length, minlength=len(seen))
        nth = np.empty(len(length), dtype=np.int64)
        nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count)
        nth += seen[length]
        seen += count
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part, dtype=np.int32)), pa.array(nth)], names=["piece", "length", "part", "nth"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence and an offset there, with little padding.

    ``pieces`` needs a ``length`` (1 to ``capacity``); all other columns are
    carried along.  Adds ``sequence_id`` (from 0) and ``offset`` (gapless from 0
    in each sequence), in place of columns with these names.  Equal pieces,
    repeated rows and rows without a key are packed like any other.

    Pieces are written once, numbered by length within the tasks that make them;
    one count for each task and length then makes the numbers run through.
    """
    # Under one name, no column of the pieces can clash with those added here.
    rows = pieces.select(F.struct("*").alias("piece"), F.col("length").cast("long"))
    return _placed(rows.mapInArrow(_numbered, _numbered_schema(pieces.schema)), pieces.columns, capacity)


def _numbered_schema(piece: StructType) -> StructType:
    return StructType([StructField("piece", piece), StructField("length", LongType()), StructField("part", IntegerType()), StructField("nth", LongType())])


def _placed(numbered: DataFrame, columns: list[str], capacity: int) -> DataFrame:
    """Solve the packing of numbered pieces and give each its place, beside its own ``columns``."""
    numbered = written(numbered, "packing")
    counts = written(numbered.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "packing")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = _rank_table(cutting_patterns(histogram, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(), rank.to_numpy()
        out = np.zeros((2, len(n)), dtype=np.int64)
        for value in np.unique(n):
            rows = np.flatnonzero(n == value)
            first, sequence, per, offset = table[int(value)]
            at = np.searchsorted(first, r[rows], side="right") - 1
            nth = r[rows] - first[at]
            out[0, rows] = sequence[at] + nth // per[at]
            out[1, rows] = offset[at] + nth % per[at] * value
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    spots = numbered.join(counts, ["part", "length"]).withColumn("spot", placed("length", F.col("nth") + F.col("before")))
    own = [F.col("piece")[c].alias(c) for c in columns if c.lower() not in ("sequence_id", "offset")]
    return spots.select(*own, "spot.sequence_id", "spot.offset")
