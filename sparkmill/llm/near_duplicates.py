"""Near duplicates by word shingles, joined with a token-group matrix.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.  The join has two levels that use one method:

1. Sketches.  A document is known by its 128 smallest shingle hashes.  Linked
   documents share at least one of their first 20, but for a chance of
   0.25 ** 20, so documents meet in buckets of these.  Buckets connect
   documents whose sketches could belong to a linked pair, and so form
   clusters.
2. Whole sets.  Inside each cluster the exact sets are compared.

A bucket or cluster is compared through its token-group matrix: documents are
sorted into small groups of similar ones, each group stores the union of its
tokens, the overlap of a document with a union bounds its overlap with every
member, and only groups that can qualify are opened.

Equal sets count once from the start.  A token that very many documents hold
(from a widespread passage) is no use as a bucket: documents that hold one meet
by all their other sketch tokens instead.  Documents that consist mostly of such
tokens form one cluster without a comparison.  A large cluster is compared in
blocks with common anchors, and then only where that left rows unconnected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm import wordscan
from sparkmill.llm.components import connected_components
from sparkmill.llm.shared import discard, finished, split_by_keys, without_keys, written

SHINGLE_WORDS = 5
SKETCH = 128
FIRST = 20
#: Fewest common sketch tokens of a linked pair; fewer have a chance below 1e-7 at similarity 0.75.
SKETCH_OVERLAP = 69
#: Rows compared together, about; larger clusters are split into blocks.
BLOCK = 512
#: Rows of a large cluster that all its blocks hold, about.
ANCHORS = 64
GROUP = 32
TOKEN_CHUNK = 8192


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, ascending."""
    for a, b, words in wordscan.scan(column, wordscan.SPACED):
        hashes, begin = words.windows(SHINGLE_WORDS)
        ends = np.searchsorted(begin, words.first)
        for i in range(b - a):
            low, high = words.first[i], words.first[i + 1]
            if 0 < high - low < SHINGLE_WORDS:
                yield words.hashes(np.array([low]), np.array([high]))
            else:
                yield np.unique(hashes[ends[i] : ends[i + 1]])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, one, two, firsts = [], [], [], []
        for s in _shingle_sets(batch.column(1)):
            n.append(len(s))
            one.append(int(s.sum(dtype=np.uint64)))
            two.append(int(np.bitwise_xor.reduce(wordscan.mix(s), initial=np.uint64(0))))
            firsts.append(s[:SKETCH].view(np.int64))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32)
        tokens = np.concatenate([np.zeros(0, np.int64), *firsts])
        digests = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (one, two)]
        sketch = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *digests, sketch], names=["id", "n", "d1", "d2", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in _shingle_sets(batch.column(1))]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.diff(ends).astype(np.int64)), tokens], names=["id", "buckets", "n", "tokens"])


def _could_link(overlap: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether sketches with this overlap can belong to linked sets of these sizes."""
    larger = np.maximum(n, m)
    return (overlap >= np.minimum(SKETCH_OVERLAP, np.ceil(0.75 * larger))) & (100 * np.minimum(n, m) >= 75 * larger)


def _links(overlap: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes with this overlap have a similarity of 0.75 or more."""
    return (overlap > 0) & (100 * overlap >= 75 * (n + m - overlap))


def linked_roots(tokens: np.ndarray, ends: np.ndarray, n: np.ndarray, linked: Callable, most_need: int) -> np.ndarray:
    """For every row, the first row it is connected with, by a token-group matrix.

    Row i holds ``tokens[ends[i]:ends[i + 1]]``; ``linked`` decides from an
    overlap and two set sizes.
    """
    rows = len(n)
    row = np.repeat(np.arange(rows), np.diff(ends))
    values, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column, width = row[keep], shared[column[keep]], int((count > 1).sum())
    n = n.astype(np.int64)
    if rows == 2:
        joined = bool(linked(np.int64(width), n[0], n[1]))
        return np.array([0, 0 if joined else 1])
    need = np.minimum(most_need, np.ceil(0.75 * n))
    groups = np.arange(rows) // GROUP
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]

    def chunks() -> Iterator[np.ndarray]:
        for low in range(0, width, TOKEN_CHUNK):
            a, b = np.searchsorted(column, [low, low + TOKEN_CHUNK])
            matrix = np.zeros((rows, min(TOKEN_CHUNK, width - low)), dtype=np.float32)
            matrix[row[a:b], column[a:b] - low] = 1
            yield matrix

    bound = np.zeros((rows, int(groups[-1]) + 1), dtype=np.float32)
    starts = np.arange(0, rows, GROUP)
    for matrix in chunks():
        bound += matrix @ np.maximum.reduceat(matrix, starts, axis=0).T
    opened = bound >= need[:, None]
    overlap = np.zeros((rows, rows), dtype=np.float32)
    for matrix in chunks():
        for g, start in enumerate(starts):
            query = np.flatnonzero(opened[:, g])
            if len(query):
                overlap[query, start : start + GROUP] += matrix[query] @ matrix[start : start + GROUP].T
    a, b = np.nonzero(linked(overlap.astype(np.int64), n[:, None], n[None, :]))
    root = np.arange(rows)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _compare(linked: Callable, most_need: int) -> Callable:
    """Connect the rows of each bucket, which arrive one after the other."""

    def roots(ids: pa.Array, n: np.ndarray, lists: pa.Array) -> tuple[pa.Array, pa.Array]:
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        root = linked_roots(lists.flatten().to_numpy(), ends, n, linked, most_need)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return ids.take(pa.array(moved)), ids.take(pa.array(root[moved]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finished(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            bucket = table["bucket"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
            stop = len(cuts) - 1 if last else len(cuts) - 2
            ids, n, lists = table["id"].combine_chunks(), table["n"].to_numpy(), table["tokens"].combine_chunks()
            found = [roots(ids[a:b], n[a:b], lists[a:b]) for a, b in zip(cuts[:stop], cuts[1 : stop + 1], strict=True) if b - a > 1]
            held[:] = [] if last else table.slice(int(cuts[stop])).to_batches()
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([x[k] for x in found]) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                yield from finished(False)
        if held:
            yield from finished(True)

    return compare


def _in_blocks(clusters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal clusters (``id``, ``root``) out to ``buckets``; one above ``BLOCK`` rows fills several that share some anchors.

    Near copies are linked with an anchor, so one pass connects nearly all of them.
    """
    sized = clusters.join(sizes, "root").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    anchor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(5)), F.col("size")) < ANCHORS)
    own = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    blocks = F.when(anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return sized.select("id", F.transform(blocks, lambda block: F.xxhash64("root", block)).alias("buckets"))


def _not_connected(clusters: DataFrame, sizes: DataFrame, links: DataFrame) -> DataFrame:
    """Buckets for all pairs of a large cluster that ``links`` leave open.

    Rows outside the cluster's largest component meet every row; two rows inside
    it are connected already.  So the work grows with the cluster times the rows
    outside, in cells of ``BLOCK`` by ``BLOCK`` rows, and a cluster of near copies
    costs one more pass at most.
    """
    known = connected_components(links).withColumnRenamed("root", "part")
    rows = clusters.join(sizes.filter(F.col("size") > BLOCK), "root").join(known, "id", "left")
    rows = rows.withColumn("part", F.coalesce("part", "id"))
    parts = rows.groupBy("root", "part").agg(F.count(F.lit(1)).alias("held"))
    main = parts.groupBy("root").agg(F.max(F.struct("held", "part")).alias("main"), F.sum("held").alias("all"))
    rest = F.col("all") - F.col("main.held")
    main = main.filter(rest > 0).select("root", F.col("main.part").alias("main"), F.ceil(rest / BLOCK).cast("int").alias("down"), F.ceil(F.col("all") / BLOCK).cast("int").alias("across"))
    rows = rows.join(main, "root").withColumn("row", F.pmod(F.xxhash64("id", F.lit(7)), F.col("down")).cast("int"))
    rows = rows.withColumn("column", F.pmod(F.xxhash64("id", F.lit(9)), F.col("across")).cast("int"))
    met = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda k: F.xxhash64("root", k, "column"))
    meets = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda k: F.xxhash64("root", "row", k))
    cells = F.when(F.col("part") == F.col("main"), met).otherwise(F.array_union(met, meets))
    return rows.select("id", F.explode(cells).alias("bucket"))


def _common(tokens: DataFrame) -> DataFrame:
    """The tokens that several rows hold, with the number of these rows (``size``) and the smallest id (``b``)."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("b")).filter("size > 1")


def _widespread(common: DataFrame) -> DataFrame:
    """The tokens that more than ``BLOCK`` rows hold."""
    return common.filter(F.col("size") > BLOCK).select("token", F.lit(True).alias("wide"))


def _holders(tokens: DataFrame, wide: DataFrame) -> DataFrame:
    """The ids with a widespread token, stored so that Spark knows their size when it joins them."""
    marked = tokens.join(wide, "token", "left").groupBy("id").agg(F.max("wide").alias("wide"))
    return written(marked.filter("wide").select("id"), "near-duplicates")


def _holding(sets: DataFrame, ids: DataFrame) -> DataFrame:
    return split_by_keys(sets, ids, "id")[0].join(ids, "id", "left_semi")


def _distinct_sets(sketched: DataFrame) -> DataFrame:
    """One row, that of the smallest id, for every set that is not empty.

    Only sets that come several times are brought together with their sketches.
    """
    same, held = ["n", "d1", "d2"], sketched.filter("n > 0 and id is not null")
    several = written(held.groupBy(*same).count().filter("count > 1").select(*same), "near-duplicates")
    copies, single = split_by_keys(held, several, *same)
    copies = copies.groupBy(*same).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    return copies.unionByName(single)


def _buckets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (``id``, ``bucket``) that meet, and links (``a``, ``b``) between those that widespread tokens join.

    Rows meet by their first tokens, or by all others where one of these is widespread.
    """
    first = sets.select("id", F.explode(F.slice("sketch", 1, FIRST)).alias("token"))
    common = written(_common(first), "near-duplicates")
    wide = written(_widespread(common), "near-duplicates")
    if not wide.isEmpty():
        all_tokens = _holding(sets, _holders(first, wide)).select("id", F.explode("sketch").alias("token"))
        wide = written(wide.union(_widespread(_common(all_tokens))).distinct(), "near-duplicates")
        hit = _holders(first, wide)
        marked = _holding(sets, hit).select("id", F.posexplode("sketch").alias("place", "token")).join(wide, "token", "left")
        marked = marked.groupBy("id").agg(F.collect_list(F.struct("place", "token", "wide")).alias("tokens"))
        n_wide = F.size(F.filter("tokens", lambda t: t["wide"].isNotNull()))
        # With fewer widespread tokens than a linked pair must share, another common token remains.
        mostly = n_wide >= F.least(F.lit(SKETCH_OVERLAP), F.ceil(0.75 * F.size("tokens")))
        marked = marked.withColumn("mostly", mostly)
        others = F.filter("tokens", lambda t: t["wide"].isNull() | (F.col("mostly") & (t["place"] < FIRST)))
        others = marked.select("id", F.explode(F.transform(others, lambda t: t["token"])).alias("token"))
        first = written(without_keys(first, hit, "id").unionByName(others), "near-duplicates")
        common = written(_common(first), "near-duplicates")
    shared = written(first.join(common, "token"), "near-duplicates")
    small = shared.filter(F.col("size") <= BLOCK).groupBy("token").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    # Near copies meet in many buckets with the same members, which are compared once.
    small = small.select("ids").distinct().select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("id"))
    joined = shared.filter(F.col("size") > BLOCK).select(F.col("id").alias("a"), "b").distinct()
    return small, joined


@finished
def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents that are linked by near-equal shingle sets, directly or through others.

    Words are split at white space, with A-Z in lower case; a text of one to
    four words is one shingle.  Returns one row per input row: ``key``,
    ``n_shingles`` and ``component_id``, the smallest key reachable.  A null,
    empty or blank text has no shingles and links with nothing, nor does a row
    without a key.  Repeated rows share their component.
    """
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    sketched = written(rows.mapInArrow(_sketches, "id long, n long, d1 long, d2 long, sketch array<long>"), "near-duplicates")
    same = ["n", "d1", "d2"]
    sets = written(_distinct_sets(sketched), "near-duplicates")
    digests = written(sketched.drop("sketch"), "near-duplicates")
    discard(sketched)

    met, joined = _buckets(sets)
    met = written(met, "near-duplicates")
    ids = written(met.select("id").distinct(), "near-duplicates")
    # Within a bucket, 31 bits tell the tokens apart: two that fall together matter less than SKETCH_OVERLAP allows for.
    short = F.transform("sketch", lambda token: token.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    met = met.join(split_by_keys(sets, ids, "id")[0].select("id", "n", short.alias("tokens")), "id")
    could = _compared(met, _could_link, SKETCH_OVERLAP).unionByName(joined)
    clusters = written(connected_components(could), "near-duplicates")
    firsts = written(sets.select(*same, F.col("id").alias("first")), "near-duplicates")
    discard(sets)

    sizes = written(clusters.groupBy("root").agg(F.count(F.lit(1)).alias("size")), "near-duplicates")
    placed = written(_in_blocks(clusters, sizes), "near-duplicates")
    # Repeated keys with different texts take part with each text; the cluster holds them all.
    whole = split_by_keys(rows, placed, "id")[0].join(placed, "id").select("id", "text", "buckets").mapInArrow(_whole_sets, "id long, buckets array<long>, n long, tokens array<long>")
    whole = written(whole, "near-duplicates")
    links = written(_compared(whole.withColumn("bucket", F.explode("buckets")), _links, 1 << 40), "near-duplicates")
    if not sizes.filter(F.col("size") > BLOCK).isEmpty():
        left = whole.join(written(_not_connected(clusters, sizes, links), "near-duplicates"), "id")
        links = links.unionByName(written(_compared(left, _links, 1 << 40), "near-duplicates"))
    roots = connected_components(links)

    named = firsts.join(roots.withColumnRenamed("id", "first"), "first", "left")
    named = named.select(*same, F.coalesce("root", "first").alias("root"))
    return digests.join(named, same, "left").select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).cast(docs.schema[key].dataType).alias("component_id"),
    )


def _compared(rows: DataFrame, linked: Callable, most_need: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the linked rows of each bucket."""
    sorted_rows = rows.select("bucket", "id", "n", "tokens").repartition("bucket").sortWithinPartitions("bucket", "id")
    return sorted_rows.mapInArrow(_compare(linked, most_need), "a long, b long")


def first_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest key."""
    grouped = near_duplicates(docs, text, key)
    gone = grouped.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    return without_keys(docs, gone, key)
