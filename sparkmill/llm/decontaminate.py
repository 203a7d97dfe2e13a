"""Find benchmark passages in training documents and remove what they spoil.

Each run of documents is a shard with its own suffix array: the word positions
ordered by an identifier of the ``window`` words that begin there.  Every
suffix of every benchmark item is looked up in every shard by binary search.
Hits on neighbouring positions join into longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.llm import wordscan
from sparkmill.llm.shared import set_aside

WINDOW = 13
SHARD_BYTES = 1 << 20
#: Benchmark texts go to the executors in blocks of about so many bytes.
BLOCK_BYTES = 16 << 20

MATCHES = "array<struct<item_id string, item_word int, doc_word int, n_words int>>"
_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])


class TestSuffixes:
    """The benchmark suffixes of one block, by window size (an item shorter than a window is one)."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        self.ids = ids
        sizes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for a, _, words in wordscan.scan(pa.array(texts, pa.string()), wordscan.ALNUM):
            for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                size = min(window, int(high - low))
                if size:
                    begin = np.arange(low, high - size + 1)
                    sizes.setdefault(size, []).append((words.hashes(begin, begin + size), np.full(len(begin), a + row), begin - low))
        self.by_size = {size: tuple(np.concatenate(x) for x in zip(*parts, strict=True)) for size, parts in sizes.items()}

    def find(self, words: wordscan.Words) -> tuple[np.ndarray, ...]:
        """All places of the suffixes' windows: row, item, item word, word in the shard, size."""
        found = [np.zeros((5, 0), dtype=np.int64)]
        for size, (hashes, item, at) in self.by_size.items():
            suffixes, begin = words.windows(size)
            order = np.argsort(suffixes)
            suffixes = suffixes[order]
            low = np.searchsorted(suffixes, hashes, side="left")
            count = np.searchsorted(suffixes, hashes, side="right") - low
            hit = np.flatnonzero(count)
            if len(hit):
                count = count[hit]
                test = np.repeat(hit, count)
                place = np.arange(len(test)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[hit], count)
                word = begin[order[place]]
                row = np.searchsorted(words.first, word, side="right") - 1
                found.append(np.stack([row, item[test], at[test], word, np.full(len(test), size)]))
        return tuple(np.concatenate(found, axis=1))


def _longest(row, item, at, word, size) -> np.ndarray:
    """Join hits on neighbouring words of one item and one document."""
    order = np.lexsort((word, word - at, item, row))
    row, item, at, word, size = (x[order] for x in (row, item, at, word, size))
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(word - at) != 0) | (np.diff(word) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(first) else first
    return np.stack([row[first], item[first], at[first], word[first], word[last] - word[first] + size[first]])


def _search(column: pa.Array, suffixes: TestSuffixes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words, hit words and longest matches of every text in a column."""
    n_words, n_hit, per_row, parts = [], [], [], []
    data, offsets = wordscan.text_bytes(column)
    for a, b in wordscan.runs(offsets, SHARD_BYTES):
        words = wordscan.Words(data, offsets, a, b, wordscan.ALNUM)
        row, item, at, word, n = _longest(*suffixes.find(words))
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, word, 1)
        np.add.at(edge, word + n, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
        n_words.append(np.diff(words.first))
        n_hit.append(np.diff(covered[words.first]))
        per_row.append(np.bincount(row, minlength=b - a))
        parts.append(np.stack([item, at, word - words.first[row], n]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.list_(_MATCH))
    item, at, word, n = np.concatenate(parts, axis=1)
    ends = np.concatenate([[0], np.cumsum(np.concatenate(per_row))]).astype(np.int32)
    names = pa.array(suffixes.ids, pa.string()).take(pa.array(item))
    fields = [names, *(pa.array(x.astype(np.int32)) for x in (at, word, n))]
    matches = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(_MATCH)))
    return np.concatenate(n_words), np.concatenate(n_hit), matches


def _blocks(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[TestSuffixes]:
    ids, texts, size = [], [], 0
    for r in benchmark.select(benchmark[item].cast("string"), benchmark[text]).toLocalIterator():
        ids.append(r[0])
        texts.append(r[1])
        size += len(r[1] or "")
        if size >= BLOCK_BYTES:
            yield TestSuffixes(ids, texts, window)
            ids, texts, size = [], [], 0
    yield TestSuffixes(ids, texts, window)


#: Columns that ``find_passages`` adds.
ADDED = {"n_words", "n_hit", "matches"}


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """The rule for removal: benchmark words make up at least a twentieth of the document."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Every document with the benchmark passages it repeats.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A passage is ``window`` consecutive words of an item, or a
    whole shorter item.  Adds ``n_words``, ``n_hit`` (words inside a passage)
    and ``matches`` (item, its first word, the document's first word, length).
    A null or empty text has no words; an empty benchmark matches nothing.
    Benchmark texts are sent in blocks of bounded size; a large benchmark takes
    several searches of the same rows, whose matches are joined.
    """
    if clash := ADDED & {c.lower() for c in docs.columns}:
        raise ValueError(f"documents already have columns named {sorted(clash)}")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)})
    schema, at = found.schema, docs.columns.index(text)

    def searched(suffixes: TestSuffixes):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, n_hit, matches = _search(batch.column(at), suffixes)
                *rest, _, before, earlier = batch.columns
                if len(earlier.flatten()):
                    joined = [[*x, *y] for x, y in zip(earlier.to_pylist(), matches.to_pylist(), strict=True)]
                    n_hit = np.array([_covered(x) for x in joined], dtype=np.int64)
                    matches = pa.array(joined, pa.list_(_MATCH))
                else:
                    n_hit = np.maximum(n_hit, before.to_numpy())
                yield pa.RecordBatch.from_arrays([*rest, pa.array(n_words.astype(np.int64)), pa.array(n_hit.astype(np.int64)), matches], names=batch.schema.names)

        return search

    for suffixes in _blocks(benchmark, item, item_text, window):
        found = found.mapInArrow(searched(suffixes), schema)
    return found


def _covered(matches: list[dict]) -> int:
    """Words inside any of the matches of one document."""
    total = end = 0
    for m in sorted(matches, key=lambda m: m["doc_word"]):
        stop = m["doc_word"] + m["n_words"]
        total += max(0, stop - max(end, m["doc_word"]))
        end = max(end, stop)
    return total


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    docs, names = set_aside(docs, ADDED)
    found = find_passages(docs, benchmark, text)
    return found.filter(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select(*docs.columns).withColumnsRenamed(names)
