"""Timestamps as exact, ordered numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def epoch_micros(col: Column, dtype: DataType) -> Column:
    """Microseconds since 1970-01-01 00:00, in the column's own terms.

    An instant (``timestamp``) counts from the UTC epoch; a wall-clock time
    without zone (``timestamp_ntz``) is counted from its calendar fields,
    so no session time zone, and no daylight-saving gap or overlap, can
    reorder two values.
    """
    if isinstance(dtype, TimestampNTZType):
        day = F.unix_date(col.cast("date")).cast("bigint") * F.lit(86_400_000_000)
        clock = (F.hour(col) * 3600 + F.minute(col) * 60).cast("bigint") * F.lit(1_000_000)
        seconds = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
        return day + clock + seconds
    return F.unix_micros(col)
