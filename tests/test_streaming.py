"""Streaming jobs stopped and restarted between arrivals end where the
batch jobs do."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

import pytest
from sparkmill.sources.tables import ChangeLog


def _arrive(df, source, order, n_files, mode):
    df.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.mode(mode).parquet(source)


def test_change_log_compaction_keeps_the_latest_row_per_key(spark, scratch):
    log = ChangeLog(spark, os.path.join(scratch, f"log-{uuid.uuid4().hex[:8]}"), ["k"], "k string, n bigint", compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("c", 6)], [("a", 9)]]
    for i, rows in enumerate(batches):
        log.append(spark.createDataFrame(rows, "k string, n bigint"), i)
    log.append(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)  # a replayed batch is not logged twice
    assert {tuple(r) for r in log.view().collect()} == {("a", 9), ("b", 7), ("c", 6)}
    assert {tuple(r) for r in log.view(as_of=3).collect()} == {("a", 2), ("b", 1), ("c", 5)}
