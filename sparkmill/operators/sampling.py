"""Train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.hashing import key_hash_fraction


def train_test_split(
    df: DataFrame,
    weights: Sequence[float],
    seed: int,
    keys: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Disjoint parts of ``df`` with sizes in proportion to ``weights``.

    With ``keys`` each row goes to the part its key-hash fraction falls in
    (MD5 of ``seed|key...``): repeatable, independent of partitioning, and
    nested, so the first part at 0.7 lies inside the first part at 0.9.
    Without ``keys`` this is ``randomSplit``, whose parts also depend on
    how the rows are partitioned.
    """
    if not keys:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    h = key_hash_fraction(seed, *[F.col(k) for k in keys])
    parts, low = [], 0.0
    for i, high in enumerate(bounds):
        cond = h >= F.lit(low)
        if i < len(bounds) - 1:
            cond = cond & (h < F.lit(high))
        parts.append(df.filter(cond))
        low = high
    return parts
