"""The command line runs a job by name."""

from __future__ import annotations

import os

import pytest

from sparkmill import __main__ as cli


def test_every_job_is_listed():
    names = cli.jobs()
    assert "words.top_words" in names and "ratings.top_movies" in names and "connections.svm_fit" in names
    assert all(key.split(".")[0] in cli.MODULES for key in names)


def test_runs_a_job_and_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "cli_top_words")
    assert cli.main(["top_words", sf001, "--out", out], spark=spark) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 16))


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.resolve("no_such_job")
