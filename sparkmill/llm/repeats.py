"""Find long strings that repeat anywhere in a corpus, byte by byte.

This is suffix sorting by bucket refinement, kept to the suffixes that matter.
Every string of ``length`` bytes holds an anchor: the q-gram with the smallest
hash in it, which depends on the string alone, so equal strings have equal
anchors.  Anchors with one q-gram form a bucket.  A suffix whose q-gram occurs
once cannot begin a repeat and drops out.  The others carry their surroundings,
and a bucket is refined by the identifiers of its strings at every later
offset, until equal identifiers mean equal strings.  A bucket too large for one
task is split by the identifier of the part that half of its strings share, and
its halves again in the same way.

Equal surroundings are compared once, however many copies a text has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm import wordscan
from sparkmill.llm.shared import finished, written

LENGTH = 400
GRAM = 32
#: Surroundings compared in one task at most; larger buckets are refined first.
BUCKET_ROWS = 4096
#: Surroundings compared in one step.
STEP_ROWS = 1024


class _Bytes:
    """Hashes of any stretch of a byte array from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = wordscan.powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(wordscan.byte_values(data) * up[: len(data)], out=self._sums[1:])

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position."""
        n = max(0, len(self._sums) - size)
        return wordscan.mix((self._sums[size:] - self._sums[:n]) * self._down[:n])

    def at(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return wordscan.mix((self._sums[end] - self._sums[begin]) * self._down[begin])


def _anchors(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings inside texts with these edges.

    Strings with one anchor begin side by side: returns the first begin, their
    number, the anchor's distance from the first begin and its q-gram hash.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64)
    grams = _Bytes(data).every(GRAM)
    # The position in the low bits makes the leftmost of equal q-grams the smallest.
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(least) + 1, dtype=np.int64)
    low, high = edges[:-1], np.maximum(edges[1:] - length + 1, edges[:-1])
    np.add.at(inside, np.minimum(low, len(least)), 1)
    np.add.at(inside, np.minimum(high, len(least)), -1)
    begin = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(begin):
        return none, none, none, none.view(np.uint64)
    least = least[begin]
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return begin[first], np.diff(np.append(first, len(begin))), place - begin[first], grams[place]


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = wordscan.text_bytes(batch.column(2))
            counts, grams, places = [], [np.zeros(0, np.uint64)], [np.zeros((3, 0), np.int64)]
            for a, b in wordscan.runs(offsets):
                edges = offsets[a : b + 1] - offsets[a]
                begin, strings, phase, gram = _anchors(data[offsets[a] : offsets[b]], edges, length)
                row = np.searchsorted(edges, begin, side="right") - 1
                counts.append(np.bincount(row, minlength=b - a))
                grams.append(gram)
                places.append(np.stack([begin - edges[row], strings, phase]))
            ends = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int32)
            fields = [np.concatenate(grams).view(np.int64), *np.concatenate(places, axis=1)]
            anchor = pa.StructArray.from_arrays([pa.array(x) for x in fields], names=["gram", "begin", "strings", "phase"])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends), anchor)], names=["u1", "u2", "anchors"])

    return find


def _cut_surroundings(length: int):
    """One row per anchor: the bytes that its strings cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows, grams, begins, phases, around = [], [], [], [], []
                for i, (text, anchors) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                    data = text.encode()
                    for anchor in anchors:
                        rows.append(i)
                        grams.append(anchor["gram"])
                        begins.append(anchor["begin"])
                        phases.append(anchor["phase"])
                        around.append(data[anchor["begin"] : anchor["begin"] + anchor["strings"] - 1 + length])
                take = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(take), part.column(1).take(take), pa.array(grams, pa.int64()), pa.array(begins, pa.int64()), pa.array(phases, pa.int64()), pa.array(around, pa.binary())],
                    names=["u1", "u2", "gram", "begin", "phase", "around"],
                )

    return cut


def _repeated_parts(length: int):
    """For each surrounding, the part covered by strings that another one of its bucket also holds."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        data, offsets = wordscan.text_bytes(table["around"])
        starts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(starts)), starts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        begin = offsets[row] + nth
        names = _Bytes(data).at(begin, begin + length) ^ wordscan.mix(table["bucket"].to_numpy().view(np.uint64))[row]
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        again = np.zeros(len(names), dtype=bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        again |= (table["copies"].to_numpy() > 1)[row]
        hit, which = row[again], nth[again]
        first = np.flatnonzero(np.concatenate([[True], hit[1:] != hit[:-1]])) if len(hit) else hit
        last = np.append(first[1:], len(hit)) - 1 if len(first) else first
        rows = table.select(["gram", "name"]).take(pa.array(hit[first]))
        shift = table["shift"].to_numpy()[hit[first]]
        columns = [rows["gram"].combine_chunks(), rows["name"].combine_chunks(), pa.array(shift + which[first]), pa.array(shift + which[last] + length)]
        return pa.RecordBatch.from_arrays(columns, names=["gram", "name", "from", "to"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                held.append(batch.slice(at, STEP_ROWS))
                table = pa.Table.from_batches(held)
                bucket = table["bucket"].to_numpy()
                cut = int(np.searchsorted(bucket, bucket[-1]))
                if cut >= STEP_ROWS:
                    yield compare(table.slice(0, cut).combine_chunks())
                    held = table.slice(cut).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return parts


def _refine(length: int, width: int):
    """Split surroundings into strings whose distances to the anchor lie in one range of ``width``.

    All strings of a range share some bytes, whose hash names the new bucket.
    Ranges count from the anchor, so equal strings of any two texts stay together.
    """

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                last = r["phase"] - (len(r["around"]) - length)
                for k in range(last // width, r["phase"] // width + 1):
                    far = min(r["phase"], (k + 1) * width - 1)
                    near = max(last, k * width)
                    shared = r["around"][r["phase"] - k * width : r["phase"] - (k + 1) * width + 1 + length]
                    name = hashlib.blake2b(shared, digest_size=8, salt=b"%d" % k).digest()
                    begin = r["phase"] - far
                    around = r["around"][begin : r["phase"] - near + length]
                    rows.append(r | {"bucket": int.from_bytes(name, "little", signed=True), "shift": r["shift"] + begin, "phase": far, "around": around})
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return refine


def _repeats_in_buckets(around: DataFrame, length: int) -> DataFrame:
    """``from`` and ``to`` of the repeated part of every distinct surrounding."""
    found, rest = None, around.withColumns({"bucket": F.col("gram"), "shift": F.lit(0).cast("long")})
    schema = "gram long, name long, `from` long, `to` long"
    width = 1 << (length - GRAM).bit_length()
    while True:
        sizes = rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
        large = written(sizes.filter(F.col("rows") > BUCKET_ROWS).select("bucket"), "repeats")
        final = large.isEmpty()
        small = rest if final else rest.join(large, "bucket", "left_anti").select(rest.columns)
        ready = small.repartition("bucket").sortWithinPartitions("bucket")
        parts = ready.mapInArrow(_repeated_parts(length), schema)
        found = parts if found is None else found.unionByName(parts)
        if not final:
            rest = rest.join(large, "bucket", "left_semi").select(rest.columns)
            if width == 1:
                # Strings of a bucket refined to the end are all equal, so every one of a large bucket repeats.
                found = found.unionByName(rest.select("gram", "name", F.col("shift").alias("from"), (F.col("shift") + length).alias("to")))
                final = True
        if final:
            return found.groupBy("gram", "name").agg(F.min("from").alias("from"), F.max("to").alias("to"))
        width //= 2
        rest = written(rest.mapInArrow(_refine(length, width), rest.schema), "repeats")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's repeated parts into spans and hash what is left."""
    for batch in batches:
        spans, digests = [], []
        for text, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            data, joined = text.encode(), []
            for begin, end in sorted((p["from"], p["to"]) for p in parts):
                if joined and begin <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], end)
                else:
                    joined.append([begin, end])
            kept, at = hashlib.sha256(), 0
            for begin, end in joined:
                kept.update(data[at:begin])
                at = end
            kept.update(data[at:])
            spans.append([{"from": a, "to": b} for a, b in joined])
            digests.append(kept.hexdigest())
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, kind), pa.array(digests, pa.string())], names=["u1", "u2", "spans", "left_sha256"])


@finished
def repeated_spans(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The bytes of every document that lie in a string of ``length`` bytes which also starts elsewhere.

    "Elsewhere" is any other place of the corpus, in the same document too, and
    both places count.  Returns one row per input row: ``key``, ``n_bytes``,
    ``spans`` (``from`` and ``to`` of the maximal removed runs, in UTF-8 bytes)
    and ``kept_sha256`` of the bytes left over.  A null text is empty; a text
    shorter than ``length`` keeps all its bytes; repeated rows lose all theirs.
    """
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM} bytes")
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[key].alias("id"), body.alias("text"))
    # Two hashes name a row, so that keys may be null or repeated.
    rows = rows.withColumns({"u1": F.xxhash64("id", "text"), "u2": F.xxhash64(F.lit(1), "text", "id")})
    long_rows = rows.filter(F.octet_length("text") >= length).select("u1", "u2", "text")
    anchors = long_rows.mapInArrow(_find_anchors(length), "u1 long, u2 long, anchors array<struct<gram long, begin long, strings long, phase long>>")
    anchors = written(anchors.select("u1", "u2", F.explode("anchors").alias("a")).select("u1", "u2", "a.gram", "a.begin", "a.strings", "a.phase"), "repeats")
    again = anchors.groupBy("gram").count().filter("count > 1").select("gram")
    wanted = anchors.join(again, "gram", "left_semi").groupBy("u1", "u2").agg(F.collect_set(F.struct("gram", "begin", "strings", "phase")).alias("anchors"))
    candidates = written(long_rows.join(wanted, ["u1", "u2"]), "repeats")

    around = candidates.mapInArrow(_cut_surroundings(length), "u1 long, u2 long, gram long, begin long, phase long, around binary").withColumn("name", F.xxhash64("around"))
    around = written(around, "repeats")
    distinct = around.groupBy("gram", "name").agg(F.first("around").alias("around"), F.first("phase").alias("phase"), F.count(F.lit(1)).alias("copies"))
    repeats = _repeats_in_buckets(written(distinct, "repeats"), length)
    parts = around.select("u1", "u2", "gram", "name", "begin").join(repeats, ["gram", "name"])
    parts = parts.select("u1", "u2", F.struct((F.col("begin") + F.col("from")).alias("from"), (F.col("begin") + F.col("to")).alias("to")).alias("part"))
    parts = parts.groupBy("u1", "u2").agg(F.collect_set("part").alias("parts"))
    cut = candidates.select("u1", "u2", "text").join(parts, ["u1", "u2"])
    cut = cut.mapInArrow(_remove, "u1 long, u2 long, spans array<struct<`from`: long, `to`: long>>, left_sha256 string").dropDuplicates(["u1", "u2"])

    measured = rows.select("id", "u1", "u2", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"))
    return measured.join(cut, ["u1", "u2"], "left").select(
        F.col("id").alias(key), "n_bytes", F.coalesce("spans", F.array().cast("array<struct<`from`: long, `to`: long>>")).alias("spans"),
        F.coalesce("left_sha256", "text_sha256").alias("kept_sha256"),
    )
