"""What the writing jobs leave behind: quarantines, tables, and reruns
that write nothing twice."""

from __future__ import annotations

import os
import uuid

from sparkmill.plans import connections, ratings
from sparkmill.sources.tables import committed_versions


def _out(scratch: str) -> str:
    return os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")


def test_ingest_ratings_writes_table_and_quarantine(spark, odd, scratch):
    out = _out(scratch)
    table = ratings.ingest_ratings(spark, odd, out_dir=out)
    assert table.count() == table.select("user_id", "movie_id").distinct().count()
    assert sorted(committed_versions(spark, out + "/current_ratings")) == [1]
    raw = spark.read.parquet(f"{odd}/ratings.parquet")
    assert spark.read.parquet(out + "/quarantine").count() == raw.filter(ratings.is_invalid_rating()).count()


def test_connection_ingest_rerun_writes_nothing_twice(spark, odd, scratch):
    out = _out(scratch)
    first = connections.ingest_connection_log(spark, odd, out_dir=out).count()
    again = connections.ingest_connection_log(spark, odd, out_dir=out).count()
    assert first == again
    versions = committed_versions(spark, out + "/records")
    assert sorted(versions) == [1, 2]
    assert {spark.read.parquet(folder).select("line_no").distinct().count() for folder in versions.values()} == {first}
    lines = spark.read.parquet(f"{odd}/conn_log.parquet").count()
    quarantined = spark.read.parquet(committed_versions(spark, out + "/quarantine")[1]).count()
    assert first + quarantined == lines


def test_feature_table_and_its_quarantine(spark, sf001, scratch):
    out = _out(scratch)
    features = connections.connection_features(spark, sf001, out_dir=out)
    bad = spark.read.parquet(committed_versions(spark, out + "/quarantine")[1])
    assert set(r["reason"] for r in bad.collect()) <= {"bad_number"}
    assert features.filter("duration is null or src_bytes is null or dst_bytes is null").count() == 0


def test_connection_jobs_rerun_over_a_grown_log(spark, sf001, sf01, scratch):
    for job in (connections.ingest_connection_log, connections.connection_features):
        out = os.path.join(scratch, f"grown-{job.__name__}")
        job(spark, sf001, out_dir=out)
        assert job(spark, sf01, out_dir=out).count() == job(spark, sf01).count()
