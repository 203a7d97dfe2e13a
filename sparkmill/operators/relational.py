"""Projections, filters, counting and ranking."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.functions.parse import integer_text
from sparkmill.session import reliable_checkpoint

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_key_values(lines: DataFrame, col: str = "value", sep: str = " ") -> DataFrame:
    """``key, value`` from ``<key><sep><integer>[<sep>...]`` lines.

    The line is split at every single ``sep``; the key is the first field
    as written and the value the second field as a 64-bit integer (null
    when it is not one, or when the key is empty).  Further fields are
    ignored.
    """
    parts = F.split(F.col(col), _quote(sep), -1)
    key = F.get(parts, 0)
    value = integer_text(F.get(parts, 1), "bigint", " \t\r")
    ok = (F.size(parts) >= 2) & (key != F.lit("")) & value.isNotNull()
    return lines.select(F.when(ok, key).alias("key"), F.when(ok, value).alias("value"))


def _quote(sep: str) -> str:
    """``sep`` as a literal regular expression for ``split``."""
    return re.escape(sep)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep and reorder columns.  Unused columns never reach the scan."""
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place, e.g. ``{"duration": "int"}``."""
    return df.withColumns({name: F.col(name).cast(t) for name, t in types.items()})


def binary_label(df: DataFrame, col: str, positive: str, out: str = "new_label") -> DataFrame:
    """1 where ``col`` equals ``positive`` exactly, else 0 (null included)."""
    return df.withColumn(out, F.when(F.col(col) == F.lit(positive), 1).otherwise(0))


def filter_parity(df: DataFrame, col: str, parity: int) -> DataFrame:
    """Keep even (``parity=0``) or odd (``parity=1``) integers.

    ``pmod`` keeps the sign out of it: -3 is odd, -2 even.
    """
    return df.filter(F.pmod(F.col(col), F.lit(2)) == F.lit(parity))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose ``col`` equals ``value``."""
    return df.filter(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values`` (case-sensitive)."""
    return df.filter(F.col(col).isin(list(values)))


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is the empty string."""
    return df.filter(F.col(col) != F.lit(""))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those are merged, so no full sort
    or shuffle of the input happens.  Numbering runs over the k rows only.
    ``order`` must end in a unique key so that ties are broken the same way
    every time.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within the group.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a very large group sends at most k rows per
    input partition to its final task instead of all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` in ``order`` with ``rank_col`` = 1, 2, 3, ... across all rows.

    A window ordered over the whole frame would move every row into one
    task.  Instead the frame is range-partitioned and sorted, each row takes
    its position within its partition, and each partition's offset comes
    from the row counts of the partitions before it (one small collect of
    at most one row per partition).  The positioned rows are checkpointed
    to the session's shared checkpoint folder first, so the counts and the
    final read see the same partitions even if an executor is lost.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        pid.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)).alias("_pos"),
    )
    tagged = reliable_checkpoint(tagged)
    sizes = sorted((r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets += [F.lit(part), F.lit(running)]
        running += n
    offset = F.element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(0)
    numbered = tagged.withColumn(rank_col, (offset + F.col("_pos") + 1).cast("int"))
    return numbered.drop("_part", "_pos")


def value_counts(
    df: DataFrame,
    col: str,
    where: Column | None = None,
    rank_col: str = "rank",
    nulls_first: bool = True,
) -> DataFrame:
    """Rows per distinct value of ``col``, in ascending order of count.

    Returns ``rank, <col>, n``, ordered by ``n`` ascending and then the
    value ascending (nulls first), with ``rank`` that position from 1.  The
    aggregation is partial-then-final, so a value holding a large share of
    rows costs nothing extra, and the numbering is distributed
    (``number_rows``), so many distinct values are fine too.
    """
    rows = df if where is None else df.filter(where)
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    value_order = F.col(col).asc_nulls_first() if nulls_first else F.col(col).asc_nulls_last()
    numbered = number_rows(counts, [F.col("n").asc(), value_order], rank_col)
    return numbered.select(rank_col, col, "n")


def head_rows(df: DataFrame, n: int = 10, order_by: Sequence[ColumnLike] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given (a top-n, not a sort)."""
    if order_by:
        return df.orderBy(*[_col(c) for c in order_by]).limit(n)
    return df.limit(n)
