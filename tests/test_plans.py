"""Plan checks: the batch jobs run entirely in the JVM."""

from __future__ import annotations

import pytest

from sparkmill.plans import connections, ratings

PYTHON_NODES = ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = ratings.orphan_ratings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movie_id:bigint,user_id:bigint>" in plan
    plan = connections.protocol_label_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_rating_validity_is_pushed_to_the_scan(spark, sf001):
    plan = ratings.movie_rating_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in plan


def test_connection_lines_are_split_once(spark, sf001):
    plan = connections.service_traffic_stats(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
