"""Point parsing and k-means: edge cases and a brute-force comparison."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from sparkmill.operators import clustering


def _pts(spark, xy):
    return spark.createDataFrame([(float(x), float(y)) for x, y in xy], "x double, y double")


def test_tied_point_joins_lowest_cluster_and_run_stops_after_two_passes(spark):
    df = _pts(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)])
    first = clustering.kmeans_step(df, [(0.0, 1.0), (10.0, 1.0)]).collect()
    assert [r["n"] for r in first] == [3, 2]
    assert math.isclose(first[0]["shift"], 5 / 3)
    fit = clustering.kmeans_fit(df, 2, init=[(0.0, 1.0), (10.0, 1.0)])
    assert fit.passes == 2 and fit.converged
    assert np.allclose(fit.centroids, [(5 / 3, 1.0), (10.0, 1.0)])


def test_empty_cluster_keeps_its_centroid(spark):
    df = _pts(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)])
    step = clustering.kmeans_step(df, [(0.0, 1.0), (10.0, 1.0), (99.0, 99.0)]).collect()
    assert (step[2]["x"], step[2]["y"], step[2]["n"], step[2]["shift"]) == (99.0, 99.0, 0, 0.0)
    fit = clustering.kmeans_fit(df, 3, init=[(0.0, 1.0), (10.0, 1.0), (99.0, 99.0)])
    assert fit.centroids[2] == (99.0, 99.0) and fit.sizes[2] == 0


def test_distinct_points_used_as_starts_keep_their_ids(spark):
    xy = [(i * 7.0, (i * 13) % 11 * 3.0) for i in range(12)]
    fit = clustering.kmeans_fit(_pts(spark, xy), 12, init=xy)
    assert fit.centroids == [tuple(map(float, p)) for p in xy] and fit.passes == 1 and fit.converged


def test_nan_coordinate_fails_instead_of_converging(spark):
    df = _pts(spark, [(0, 0), (float("nan"), 1), (10, 0)])
    with pytest.raises(ValueError):
        clustering.kmeans_fit(df, 2, init=[(0.0, 0.0), (10.0, 0.0)])


def _numpy_kmeans(xy: np.ndarray, k: int, max_iter=15, tol=0.1):
    c = np.array(clustering.fixed_starts(k))
    passes, converged = 0, False
    while passes < max_iter:
        d2 = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d2.argmin(axis=1)
        new = c.copy()
        for i in range(k):
            if (a == i).any():
                new[i] = xy[a == i].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).sum()
        c, passes = new, passes + 1
        if shift < tol:
            converged = True
            break
    return c, np.bincount(a, minlength=k), passes, converged


def test_spread_starts_are_distinct_points_whatever_the_row_order(spark):
    # Two far clusters of repeated points: the second start always comes from the other one.
    rows = [(i, float(i % 3), 0.0) for i in range(60)] + [(60 + i, 1000.0 + i % 2, 5.0) for i in range(6)]
    table = spark.createDataFrame(rows, "point_id long, x double, y double")
    starts = clustering.spread_starts(table, 5, list(range(8)))
    assert starts == clustering.spread_starts(table.repartition(7).orderBy("y", "x"), 5, list(range(8)))
    for found in starts.values():
        assert len(set(found)) == 5 and set(found) <= {(x, y) for _, x, y in rows}
        assert (found[0][0] < 500) != (found[1][0] < 500)
    assert len({tuple(s) for s in starts.values()}) > 1
    with pytest.raises(ValueError, match="distinct"):
        clustering.spread_starts(table, 6, [0])
