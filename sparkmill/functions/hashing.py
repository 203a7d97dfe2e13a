"""Repeatable key-hash sampling.

``randomSplit`` depends on how rows are spread over partitions, so the
same seed can give different sets on a different cluster or after a
retry.  Hashing the row's key instead gives a split that depends on the
key and the seed alone: it survives repartitioning, executor loss and
reruns, and splits at nested fractions are nested (every row below 0.7 is
also below 0.9).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_hash_fraction(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key values.

    It is the first 8 hex digits of the MD5 of the text
    ``'<seed>|<key1>|<key2>...'`` (keys written in decimal), read as an
    unsigned 32-bit number and divided by 2^32.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)
