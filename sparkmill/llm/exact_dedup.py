"""Exact duplicates by a distributed sort of the texts themselves.

Spark samples splitters, range-partitions the texts and sorts each partition
externally, so equal texts lie next to each other and a window over the
normalised text compares neighbours in full.  Splitters are cut from the
beginning of a text and a hash of its length and both its ends, because whole
texts as splitters would not fit the driver; many texts with one beginning are
thereby still spread evenly.

A text with very many copies would fill one task.  Texts are therefore counted
first (by that hash, and where very many rows share it, by a hash of the whole
text), and the few that hold more than one part in ``MOST_HEAVY`` of the rows
are sorted in ``SLICES`` slices each, whose results a second, tiny aggregate
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.shared import finished, fold_ascii, written

#: At most so many texts can be heavy, whatever the input's size.
MOST_HEAVY = 10_000
#: A text with no more copies than this is never sliced.
WHOLE_RUN = 1_000
SLICES = 256
PREFIX_CHARS = 24
HASHED_CHARS = 200


def _runs(docs: DataFrame, text: str, key: str, keep: str) -> DataFrame:
    """Sort the documents and compare neighbours.

    Returns each document as a struct ``doc``, its ``id``, its ``slice`` (-1
    unless its text is heavy), and for its run of equal texts the row's
    ``place``, the ``best`` id and the ``size``.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), docs[key].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    ends = [fold_ascii(F.substring("text", at, HASHED_CHARS)) for at in (1, -HASHED_CHARS)]
    rows = rows.withColumn("hash", F.xxhash64(F.octet_length("text"), *ends))

    limit = max(WHOLE_RUN, docs.count() // MOST_HEAVY)
    # Fewer than MOST_HEAVY hashes can pass the limit, so both broadcast sides are always small.
    common = written(rows.groupBy("hash").count().filter(F.col("count") > limit).select("hash"), "exact-dedup")
    # Pages of one source can share length, header and footer: only the whole text tells them apart.
    whole = F.xxhash64(fold_ascii(F.col("text")))
    heavy = rows.join(F.broadcast(common), "hash").select(whole.alias("hash")).groupBy("hash").count()
    heavy = heavy.filter(F.col("count") > limit).select("hash", F.lit(True).alias("heavy"))
    rows = rows.join(F.broadcast(common.withColumn("common", F.lit(True))), "hash", "left")
    rows = rows.withColumn("hash", F.when(F.col("common"), whole).otherwise(F.col("hash"))).drop("common")
    slice_ = F.when(F.col("heavy"), F.pmod(F.xxhash64("id"), F.lit(SLICES))).otherwise(F.lit(-1))
    rows = rows.join(F.broadcast(heavy), "hash", "left").withColumn("slice", slice_).drop("heavy")
    rows = rows.withColumn("prefix", fold_ascii(F.substring("text", 1, PREFIX_CHARS)))

    order = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    run = Window.partitionBy("prefix", "hash", "slice", "norm")
    return (
        rows.repartitionByRange("prefix", "hash", "slice")
        .withColumn("norm", fold_ascii(F.col("text")))
        .drop("text")
        .withColumn("place", F.row_number().over(run.orderBy(order)))
        .withColumn("best", F.first("id").over(run.orderBy(order)))
        .withColumn("size", F.count(F.lit(1)).over(run))
        .select("doc", "id", "slice", "place", "best", "size", F.sha2("norm", 256).alias("text_sha256"))
    )


def _joined_slices(runs: DataFrame, keep: str) -> tuple[DataFrame, Column]:
    """Join the slices of heavy texts; returns the rows and whether each is the one that stays."""
    best = F.max("best") if keep == "largest" else F.min("best")
    whole = runs.filter("slice >= 0 and place = 1").groupBy("text_sha256")
    whole = whole.agg(best.alias("whole_best"), F.sum("size").alias("whole_size"), F.min("slice").alias("first_slice"))
    merged = runs.join(F.broadcast(whole), "text_sha256", "left")
    # Without any key in a heavy group, the first row of its first slice stays.
    stays = (F.col("place") == 1) & (
        (F.col("slice") < 0)
        | (F.col("id") == F.col("whole_best"))
        | (F.col("whole_best").isNull() & (F.col("slice") == F.col("first_slice")))
    )
    return merged, F.coalesce(stays, F.lit(False))


@finished
def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """Group equal texts and choose the row of each group that stays.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty.  Returns one row per input row: ``key``,
    ``keep_id`` (key of the row that stays: the ``largest`` or ``smallest``
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Rows without a key lose against rows with one; of rows
    that repeat both key and text, exactly one is kept.  An empty table gives
    an empty result.  Other columns are ignored, whatever their names.
    """
    runs = written(_runs(docs.select(key, text), text, key, keep).drop("doc"), "exact-dedup")
    rows, stays = _joined_slices(runs, keep)
    return rows.select(
        F.col("id").alias(key),
        F.when(F.col("slice") >= 0, F.col("whole_best")).otherwise(F.col("best")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        stays.alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns."""
    firsts = written(_runs(docs, text, key, keep).filter("place = 1"), "exact-dedup")
    rows, stays = _joined_slices(firsts, keep)
    return rows.filter(stays).select("doc.*")
