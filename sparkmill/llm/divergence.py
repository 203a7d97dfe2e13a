"""How the word use of the sources of a language differs.

Terms are counted inside the tasks that read the texts, packed by length: up to
8 bytes make one 64-bit word and up to 16 make two, which a radix sort brings
together and one scan counts; longer terms are sorted as bytes, apart for each
length.  Spark then adds up one row per language, source and term and task.

Shares are whole numbers, so all results are exact: with ``n`` occurrences of a
term among ``total`` in a group, and ``v`` kept terms, the share is
1 + floor(10**9 (n + 2) / (total + 2 v)).  Two shares p and q of a term differ by
floor((p - q)**2 / (p + q)).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm import wordscan
from sparkmill.llm.shared import finished, written
from sparkmill.operators.relational import top_k_per_group

#: Term bytes, after A-Z became a-z: ASCII letters and every non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True
#: Bytes of text that are sorted together; more bytes give fewer rows to Spark.
RUN_BYTES = 1 << 22
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: 10**9 as two factors, so that counts up to 10**14 stay within 64 bits.
SCALE = 31250, 32000

COUNTS = "lang string, source string, term string, n long, docs long"


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by the last key first, equal rows staying as they were.

    Keys are sorted 16 bits at a time, for which numpy's stable sort is a radix sort.
    """
    order = np.arange(len(keys[0]))
    for key in keys:
        digits = key.astype("<u8").view("<u2").reshape(-1, 4)
        for place in range(4):
            digit = digits[:, place]
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _run_counts(keys: list[np.ndarray], order: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of documents of every run of equal keys in ``order``."""
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    changed = new.copy()
    changed[1:] |= doc[order[1:]] != doc[order[:-1]]
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(changed.astype(np.int64), first)


def _buckets(text: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Terms of one packing: their places, the keys that tell them and their groups apart, and a sorted order."""
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    word_at = np.ndarray(len(text) + 9, "<u8", padded, strides=(1,))
    masks = np.array([(1 << (8 * i)) - 1 for i in range(9)], dtype=np.uint64)
    for low, high in ((0, 8), (8, 16)):
        at = np.flatnonzero((length > low) & (length <= high))
        if len(at):
            packed = [word_at[start[at] + 8 * i] & masks[np.clip(length[at] - 8 * i, 0, 8)] for i in range(high // 8)]
            keys = [*packed, group[at]]
            yield at, keys, _radix_order(keys)
    for size in np.unique(length[length > 16]).tolist():
        at = np.flatnonzero(length == size)
        letters = np.lib.stride_tricks.sliding_window_view(text, size)[start[at]]
        words = np.ascontiguousarray(letters).view(f"S{size}").ravel()
        by_word = np.argsort(words, kind="stable")
        yield at, [words, group[at]], by_word[np.argsort(group[at][by_word], kind="stable")]


def _strings(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The given stretches of a text's bytes as an Arrow array."""
    ends = np.concatenate([[0], np.cumsum(length)])
    data = text[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; an empty term stands for the group itself."""
    for batch in batches:
        lang, source = (batch.column(i).fill_null("").dictionary_encode() for i in (1, 2))
        pairs = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        groups, group_of = np.unique(pairs, return_inverse=True)

        def rows(group, terms, n, docs, lang=lang, source=source, groups=groups):
            names = [d.dictionary.take(pa.array(i)) for d, i in ((lang, groups[group] // len(source.dictionary)), (source, groups[group] % len(source.dictionary)))]
            return pa.RecordBatch.from_arrays([*names, terms, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])

        none = np.zeros(len(groups), dtype=np.int64)
        if len(groups):
            yield rows(np.arange(len(groups)), pa.array([""] * len(groups)), none, none)
        data, offsets = wordscan.text_bytes(batch.column(0))
        for a, b in wordscan.runs(offsets, RUN_BYTES):
            found = wordscan.Words(data, offsets, a, b, LETTERS)
            if not len(found):
                continue
            doc = np.repeat(np.arange(a, b), np.diff(found.first))
            group, length = group_of[doc], found.end - found.start
            for at, keys, order in _buckets(found.text, found.start, length, group):
                first, n, docs = _run_counts(keys, order, doc[at])
                first = at[first]
                yield rows(group[first], _strings(found.text, found.start[first], length[first]), n, docs)


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n, docs`` of all documents; a null column counts as an empty string.

    Every group that occurs also has a row with an empty term and a count of 0.
    A term may be as long as a text; the terms of one text must fit a task's memory.
    """
    counted = docs.select(docs[text], docs[lang], docs[source]).mapInArrow(_counted, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 (n + 2) / (total + 2 terms)), divided in two steps."""
    below, first = total + 2 * terms, (n + 2) * SCALE[0]
    return 1 + _whole(first, below) * SCALE[1] + _whole(F.pmod(first, below) * SCALE[1], below)


def _difference(p, q):
    """floor((p - q)**2 / (p + q)) of two shares, as Spark columns or as numpy arrays."""
    return _whole((p - q) * (p - q), p + q) if isinstance(p, Column) else (p - q) ** 2 // (p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of all pairs of sources over the terms of one task."""
    names: dict[str, pa.Array] = {}
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        code = lang.indices.to_numpy()
        for c, name in enumerate(lang.dictionary.to_pylist()):
            rows = batch.filter(pa.array(code == c))
            group = rows.column("groups")[0].values
            names[name], total = group.field("source"), group.field("total").to_numpy()
            below = total + 2 * rows.column("terms")[0].as_py()
            matrix = sums.setdefault(name, np.zeros((len(total), len(total)), dtype=np.int64))
            # A million shares at a time, whatever the number of sources.
            step = max(1, (1 << 20) // len(total))
            for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                held = part.column("held")
                seen = held.flatten()
                at = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
                n = np.zeros((len(part), len(total)), dtype=np.int64)
                n[at, pc.index_in(seen.field("source"), names[name]).to_numpy()] = seen.field("n").to_numpy()
                first = (n + 2) * SCALE[0]
                share = 1 + first // below * SCALE[1] + first % below * SCALE[1] // below
                for i in range(len(total) - 1):
                    matrix[i, i + 1 :] += _difference(share[:, i : i + 1], share[:, i + 1 :]).sum(axis=0)
    for name, matrix in sums.items():
        matrix += matrix.T
        for i, source in enumerate(names[name]):
            other = np.flatnonzero(np.arange(len(matrix)) != i)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * len(other), pa.string()) for x in (name, source.as_py())] + [names[name].take(pa.array(other)), pa.array(matrix[i, other])],
                names=["lang", "source", "item", "value"],
            )


@finished
def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
) -> DataFrame:
    """How far the sources of a language lie apart, and the terms that set each one off.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item
    is every other source of the language and the value sums the differences of
    all kept terms.  In part ``term`` the items are the ``top`` terms that the
    source uses more than its whole language does.  A language keeps the terms of
    at least ``least_documents`` documents; without any, its pairs have value 0.
    Null texts, languages and sources count as empty strings, repeated rows each
    count, and an empty table gives no rows.  The result grows with the square of
    the number of sources of a language, as does the memory of a task.
    """
    counts = written(term_counts(docs, text, lang, source), "divergence")
    terms = counts.filter("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("held")
    )
    terms = written(terms.filter(F.col("docs") >= least_documents).drop("docs"), "divergence")
    uses = terms.select("lang", "term", "n_lang", F.inline("held"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = written(groups.join(sizes, "lang", "left").fillna(0, ["terms", "total_lang"]), "divergence")

    # Spark broadcasts the groups if their size allows.
    by_lang = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"), F.first("terms").alias("terms"))
    sums = terms.select("lang", "held").join(by_lang, "lang").mapInArrow(_pair_sums, "lang string, source string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.union(sums).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    p, q = (_share(F.col(n), F.col(total), F.col("terms")) for n, total in (("n", "total"), ("n_lang", "total_lang")))
    shares = uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    typical = top_k_per_group(shares.withColumn("value", _difference(F.col("p"), F.col("q"))).drop("p", "q"), ["lang", "source"], order, top)
    both = pairs.withColumn("part", F.lit("pair")).unionByName(typical.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
