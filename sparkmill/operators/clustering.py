"""Lloyd's k-means on 2-D points with fixed starting centroids.

Assignment is a projection, not a join: the k centroids are literals in
the expression, so every task labels its own points with no shuffle and no
broadcast of data.  A pass is then one partial-then-final aggregate whose
result is k rows; only those k rows reach the driver, which computes the
next centroids and the convergence test.  The points are persisted once
and each pass is planned afresh from them, so the plan does not grow with
the number of passes.

Each finished pass can be saved (``state_dir``) as a small JSON file of
k centroids; a rerun with the same ``state_dir`` resumes after the last
saved pass instead of starting over.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import re

from sparkmill.sources.tables import list_names, read_small_json, write_small_json

Centroid = tuple[float, float]

_PASS_FILE = re.compile(r"^pass-(\d{8})\.json$")


def _last_saved_pass(spark, state_dir: str):
    passes = [int(m.group(1)) for m in map(_PASS_FILE.match, list_names(spark, state_dir)) if m]
    if not passes:
        return None
    return read_small_json(spark, f"{state_dir}/pass-{max(passes):08d}.json")


def fixed_starts(k: int) -> list[Centroid]:
    """Starting centroid i = ((10 + 37 i) mod 100, (20 + 61 i) mod 100)."""
    return [(float((10 + 37 * i) % 100), float((20 + 61 * i) % 100)) for i in range(k)]


def spread_starts(points: DataFrame, k: int, seeds: list[int], key: str = "point_id") -> dict[int, list[Centroid]]:
    """For every seed, k distinct points, each likelier the greater its squared
    distance to the nearest point drawn before (k-means++).

    Each point draws a waiting time from its key, the seed and the number of the
    draw, shorter the greater its weight; the first to arrive is taken.  That
    makes a draw one small aggregate for all seeds, and the row order has no
    influence.  The first points of a longer series are those of a shorter one.
    """
    starts: dict[int, list[Centroid]] = {seed: [] for seed in seeds}
    for i in range(k):
        firsts = []
        for seed in seeds:
            hashed = F.xxhash64(F.lit(seed), F.lit(i), F.col(key))
            # A number above 0 and at most 1.
            chance = (F.shiftrightunsigned(hashed, 11) + 1) / F.lit(float(1 << 53))
            weight = F.expr(nearest_sql(starts[seed])).getField("d2") if i else F.lit(1.0)
            arrival = F.when(weight > 0, F.struct((-F.ln(chance) / weight).alias("t"), "x", "y"))
            firsts.append(F.min(arrival).alias(str(seed)))
        found = points.agg(*firsts).first()
        for seed in seeds:
            if found[str(seed)] is None:
                raise ValueError(f"there are fewer than {k} distinct points")
            starts[seed].append((found[str(seed)]["x"], found[str(seed)]["y"]))
    return starts


def _double(v: float) -> str:
    """An exact SQL double literal (``repr`` round-trips every float)."""
    return f"CAST({float(v)!r} AS DOUBLE)" if not float(v).is_integer() else f"{float(v)!r}D"


def nearest_sql(centroids: list[Centroid], x: str = "x", y: str = "y") -> str:
    """SQL for ``named_struct(d2, cluster_id)`` of the nearest centroid.

    Ties go to the lowest id because structs compare field by field.  The
    expression is built as one SQL text so that it costs a single call to
    the JVM however many centroids there are.
    """
    options = []
    for i, (cx, cy) in enumerate(centroids):
        dx = f"({x} - {_double(cx)})"
        dy = f"({y} - {_double(cy)})"
        options.append(f"named_struct('d2', {dx} * {dx} + {dy} * {dy}, 'cluster_id', {i})")
    return f"array_min(array({', '.join(options)}))"


def assign_clusters(points: DataFrame, centroids: list[Centroid], x: str = "x", y: str = "y") -> DataFrame:
    """Add ``cluster_id`` and ``d2`` (squared distance to that centroid)."""
    if not centroids:
        raise ValueError("at least one centroid is needed")
    best = points.withColumn("_best", F.expr(nearest_sql(centroids, x, y)))
    return best.withColumns({"cluster_id": F.col("_best.cluster_id"), "d2": F.col("_best.d2")}).drop("_best")


def _pass_sums(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """One assignment pass folded straight into per-cluster sums."""
    best = F.expr(nearest_sql(centroids)).getField("cluster_id")
    return points.groupBy(best.alias("cluster_id")).agg(
        F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.count(F.lit(1)).alias("n")
    )


def cluster_sums(assigned: DataFrame) -> DataFrame:
    """``cluster_id, sx, sy, n`` of every non-empty cluster."""
    return assigned.groupBy("cluster_id").agg(
        F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.count(F.lit(1)).alias("n")
    )


def centroid_table(spark, centroids: list[Centroid]) -> DataFrame:
    rows = [(i, float(cx), float(cy)) for i, (cx, cy) in enumerate(centroids)]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double")


def kmeans_step(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """One pass: ``cluster_id, x, y, n, shift`` for every centroid.

    A cluster without points keeps its centroid with ``n = 0`` and
    ``shift = 0``.  The k-row centroid table joins the k-row sums.
    """
    sums = cluster_sums(assign_clusters(points, centroids))
    old = centroid_table(points.sparkSession, centroids).withColumnsRenamed({"x": "ox", "y": "oy"})
    joined = old.join(F.broadcast(sums), "cluster_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    nx = F.when(n > 0, F.col("sx") / n).otherwise(F.col("ox"))
    ny = F.when(n > 0, F.col("sy") / n).otherwise(F.col("oy"))
    out = joined.select("cluster_id", nx.alias("x"), ny.alias("y"), n.alias("n"), "ox", "oy")
    shift = F.sqrt((F.col("x") - F.col("ox")) ** 2 + (F.col("y") - F.col("oy")) ** 2)
    return out.select("cluster_id", "x", "y", "n", shift.alias("shift")).orderBy("cluster_id")


def cache_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``x, y`` of the points, persisted (memory, then disk) for repeated passes.

    A lost executor's blocks are recomputed from the scan, so the cache
    needs no checkpoint.
    """
    coords = points.select(F.col(x).alias("x"), F.col(y).alias("y"))
    return coords.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class KMeansResult:
    centroids: list[Centroid]
    sizes: list[int]
    passes: int
    converged: bool
    shift: float


def _check_finite(rows) -> None:
    for r in rows:
        if not (math.isfinite(r["sx"]) and math.isfinite(r["sy"])):
            raise ValueError(f"non-finite coordinate sum in cluster {r['cluster_id']}")


def kmeans_fit(
    points: DataFrame,
    k: int,
    max_iter: int = 15,
    tol: float = 0.1,
    init: list[Centroid] | None = None,
    state_dir: str | None = None,
    x: str = "x",
    y: str = "y",
) -> KMeansResult:
    """Lloyd's k-means from ``init`` (default: the fixed starts).

    A pass assigns every point to its nearest centroid and moves each
    centroid to the mean of its points; an empty cluster keeps its
    centroid.  Stops after the first pass whose *sum* of centroid shifts is
    strictly below ``tol``, or after ``max_iter`` passes.  ``sizes`` are the
    cluster sizes of the last pass.  Errors in a pass propagate; they are
    never read as convergence.
    """
    spark = points.sparkSession
    centroids = list(init) if init is not None else fixed_starts(k)
    if len(centroids) != k:
        raise ValueError("init must hold k centroids")
    sizes = [0] * k
    done = 0
    converged = False
    shift_sum = float("inf")
    if state_dir is not None:
        saved = _last_saved_pass(spark, state_dir)
        if saved is not None:
            if saved["k"] != k:
                raise ValueError(f"{state_dir} holds a k = {saved['k']} run")
            centroids = [tuple(c) for c in saved["centroids"]]
            sizes = list(saved["sizes"])
            done = saved["pass"]
            converged = saved["converged"]
            shift_sum = saved["shift"]
    owned = not points.is_cached
    cached = cache_points(points, x, y) if owned else points.select(F.col(x).alias("x"), F.col(y).alias("y"))
    try:
        while not converged and done < max_iter:
            rows = _pass_sums(cached, centroids).collect()
            _check_finite(rows)
            by_id = {r["cluster_id"]: r for r in rows}
            new, sizes, shifts = [], [], []
            for i, (cx, cy) in enumerate(centroids):
                r = by_id.get(i)
                if r is None or r["n"] == 0:
                    new.append((cx, cy))
                    sizes.append(0)
                    shifts.append(0.0)
                else:
                    nx, ny = r["sx"] / r["n"], r["sy"] / r["n"]
                    new.append((nx, ny))
                    sizes.append(int(r["n"]))
                    shifts.append(math.sqrt((nx - cx) ** 2 + (ny - cy) ** 2))
            done += 1
            shift_sum = sum(shifts)
            converged = shift_sum < tol
            centroids = new
            if state_dir is not None:
                state = {
                    "k": k,
                    "pass": done,
                    "converged": converged,
                    "shift": shift_sum,
                    "centroids": [list(c) for c in centroids],
                    "sizes": sizes,
                }
                write_small_json(spark, f"{state_dir}/pass-{done:08d}.json", state)
    finally:
        if owned:
            cached.unpersist()
    return KMeansResult(centroids, sizes, done, converged, shift_sum)


def result_table(spark, result: KMeansResult) -> DataFrame:
    """``cluster_id, x, y, n, passes, converged`` of a fitted model."""
    rows = [
        (i, float(c[0]), float(c[1]), int(result.sizes[i]), result.passes, result.converged)
        for i, c in enumerate(result.centroids)
    ]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, n bigint, passes int, converged boolean")


def cluster_cost(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """``cluster_id, n, cost``: points and summed squared distance per
    centroid; a centroid without points gets ``n = 0, cost = 0``."""
    spark = points.sparkSession
    per = assign_clusters(points, centroids).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("d2").alias("cost")
    )
    ids = centroid_table(spark, centroids).select("cluster_id")
    joined = ids.join(F.broadcast(per), "cluster_id", "left")
    return joined.select(
        "cluster_id",
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


def total_cost(points: DataFrame, centroids: list[Centroid]) -> float:
    """Sum over points of the squared distance to the nearest centroid."""
    row = assign_clusters(points, centroids).agg(F.sum("d2").alias("cost")).collect()[0]
    return float(row["cost"] or 0.0)


def davies_bouldin(points: DataFrame, centroids: list[Centroid]) -> float:
    """Davies-Bouldin index of a clustering (lower is better separated).

    With S_i the root-mean-square distance of cluster i's points to its
    centroid and M_ij the distance between centroids i and j, the index is
    the mean over clusters of max_j (S_i + S_j) / M_ij.  One aggregate
    gives every S_i; the k x k part is computed on the k collected rows.
    Clusters without points are left out.
    """
    rows = assign_clusters(points, centroids).groupBy("cluster_id").agg(F.avg("d2").alias("ms")).collect()
    spread = {r["cluster_id"]: math.sqrt(r["ms"]) for r in rows}
    ids = sorted(spread)
    if len(ids) < 2:
        return float("nan")
    worst = []
    for i in ids:
        ratios = []
        for j in ids:
            if j == i:
                continue
            (xi, yi), (xj, yj) = centroids[i], centroids[j]
            ratios.append((spread[i] + spread[j]) / math.hypot(xi - xj, yi - yj))
        worst.append(max(ratios))
    return sum(worst) / len(worst)
