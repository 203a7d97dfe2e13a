"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmill.llm import hard_negatives
from sparkmill.llm.shared import send_package

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, every):
    whole = [(i, [math.floor(256 * np.float32(x).item()) for x in v], c) for i, v, c in rows]
    out = []
    for i, v, c in whole:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, d) for j, w, d in whole if j != i)
        for s, p, _ in [x for x in scored if x[2] == c][:5]:
            near = [(n, j) for n, j, d in scored if d != c and 50 * -s <= 100 * -n <= 95 * -s][:3]
            out += [(i, p, rank, j, -s, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 3])
def test_equals_a_comparison_of_all_rows(spark, parts):
    send_package(spark)
    draw = random.Random(5)
    # Made-up vectors: clusters, many equal ones, negative and zero scores, one far longer than the rest.
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)], draw.randrange(3)) for i in range(300)]
    rows += [(300 + i, centres[0], i % 2) for i in range(60)] + [(400 + i, [0.0] * 6, i % 2) for i in range(8)]
    rows += [(420, [90.0, -80.0, 1.0, 0.0, 0.0, 3.0], 1), (430, [1.0] * 6, 7)]
    bad = [(500, None, 1), (510, [1.0, None], 1), (520, [float("nan")] * 6, 1), (530, [float("inf")] * 6, 2), (540, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame(rows + bad + rows[:20], SCHEMA).withColumns({"id": F.lit("x"), "part": F.lit(0), "vector": F.lit(None)})
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, parts=parts)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)


def test_shorter_vectors_and_few_rows(spark):
    send_package(spark)
    table = spark.createDataFrame([(0, [2.0, 1.0], 1), (1, [1.0], 1), (2, [0.75, 0.0, 5.0], 2), (3, [], 2)], SCHEMA)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert list(map(tuple, got.collect())) == [(0, 1, 1, 2, 512 * 256, 512 * 192)]
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_products_beyond_exact_doubles():
    rows = np.array([[2.0**40, 3.0], [-(2.0**30), 1.0]])
    assert hard_negatives._products(rows, np.array([2.0**20 + 1, 5.0])).tolist() == [2**60 + 2**40 + 15, -(2**50) - 2**30 + 5]


@pytest.mark.parametrize("leaf_rows", [1, 16, 1000])
def test_a_tree_answers_like_a_full_comparison(leaf_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    draw = np.random.default_rng(3)
    # Tight clusters, so that the tree has several levels.
    rows = np.floor(draw.normal(size=(8, 5)).repeat(60, axis=0) * 500 + draw.normal(size=(480, 5)) * 9)
    rows[100:140] = rows[100]
    ids, labels = np.arange(480), draw.integers(0, 3, 480)
    tree = hard_negatives.CoverTree(ids, labels, rows, 4)
    assert leaf_rows == 1000 or len(tree.levels) > 2
    # A node's centre is one of its own rows, so radii follow the clusters.
    assert leaf_rows == 1000 or tree.levels[1][1].max() < 0.6 * tree.levels[0][1][0]
    asking = rows[::40]
    ends = [(-np.inf, np.inf), (0, 300_000), (-200_000, -1), (5, 4)]
    for least, most in ends:
        high, low, a, b = tree.bounds(asking, np.full(12, float(least)), np.full(12, float(most)))
        for i, vector in enumerate(asking):
            score = rows @ vector
            want = sorted((-int(s), int(n)) for s, n, c in zip(score, ids, labels, strict=True) if least <= s <= most and c != 1)[:4]
            got = tree.best(vector, high[i], low[i], a, b, least, most, lambda r: tree.labels[r] != 1, 4)
            assert got == want
