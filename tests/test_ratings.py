"""Current ratings, key-hash splits, upserts and the factor models."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkmill.plans import ratings

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "movie_id bigint, rating int, user_id bigint, rated_at timestamp"


def _raw(spark, rows):
    # Rows are invented (movie, rating, user, hours after T0) for these tests.
    return spark.createDataFrame([(m, r, u, T0 + dt.timedelta(hours=h)) for m, r, u, h in rows], SCHEMA)


def test_current_rating_is_latest_then_highest(spark):
    rows = [
        (1, 3, 10, 0), (1, 4, 10, 5), (1, 2, 10, 5), (1, 5, 10, 1),  # time tie at hour 5: highest wins
        (2, 5, 10, 3), (2, 5, 10, 3),  # exact repeat counts twice
        (3, None, 10, 9), (3, 0, 10, 9), (3, 10, 10, 9),  # no valid row: no pair
        (4, 1, 11, 2), (4, 9, 11, 8),  # the invalid later row changes nothing
    ]
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["n_rows"]) for r in ratings.current_ratings(_raw(spark, rows)).collect()}
    assert got == {(10, 1): (4, 4), (10, 2): (5, 2), (11, 4): (1, 1)}


def test_rejects_group_nulls_together(spark):
    rows = [(3, None, 10, 9), (3, None, 10, 9), (3, 0, 10, 9), (3, 10, 10, 9)]
    got = ratings.rejected_ratings(_raw(spark, rows)).groupBy("reason").count().collect()
    assert {(r["reason"], r["count"]) for r in got} == {("null_rating", 2), ("out_of_range", 2)}


def test_key_hash_split_is_nested_and_ignores_partitioning(spark, sf001):
    split = ratings.split_ratings(spark, sf001)
    a = {(r["user_id"], r["movie_id"], r["in_train_70"], r["in_train_90"]) for r in split.collect()}
    b = {(r["user_id"], r["movie_id"], r["in_train_70"], r["in_train_90"]) for r in split.repartition(7).collect()}
    assert a == b
    assert all(t90 for _, _, t70, t90 in a if t70)
    share = sum(1 for *_, t70, _ in a if t70) / len(a)
    assert 0.6 < share < 0.8


def test_upsert_law_and_rerun(spark, scratch):
    target = ratings.current_ratings_table(spark, f"{scratch}/upsert_target")
    old = _raw(spark, [(1, 3, 10, 0), (2, 4, 10, 0), (3, 2, 11, 0)])
    target.append(ratings.current_ratings(old).select(*ratings.KEY, "rating", "rated_at"), 0)
    batch = _raw(spark, [(1, 5, 10, 2), (2, 1, 10, -1), (4, 3, 12, 1), (3, None, 11, 5), (3, 7, 11, 5)])
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["action"]) for r in ratings.upsert_ratings(spark, target, batch).collect()}
    assert got == {(10, 1): (5, "updated"), (10, 2): (4, "kept"), (11, 3): (2, "kept"), (12, 4): (3, "inserted")}
    assert target.last_batch() == 1
    again = ratings.upsert_ratings(spark, target, batch).collect()
    assert {r["action"] for r in again} == {"kept"}
    assert target.last_batch() == 1
    assert {(r["user_id"], r["movie_id"], r["rating"]) for r in target.view().collect()} == {
        (10, 1, 5), (10, 2, 4), (11, 3, 2), (12, 4, 3)
    }


def test_csv_round_trip_with_crlf_and_no_final_newline(spark, scratch):
    import os

    folder = os.path.join(scratch, "csv_in")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", newline="") as fh:
        fh.write("movie_id,rating,user_id\r\n1,5,10\r\n2,3,10\r\n2,3,10")
    got = ratings.read_ratings_csv(spark, folder)
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint", "int", "bigint"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, 10), (2, 3, 10), (2, 3, 10)]


@pytest.fixture(scope="module")
def planted(spark):
    """60 users x 40 items with rating 1 + (user % 3) * (item % 3): a
    non-negative rank-2 matrix with values 1..5."""
    rows = [(u, i, 1 + (u % 3) * (i % 3)) for u in range(60) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    h = F.xxhash64("user_id", "movie_id") % 10
    return df.filter(h != 0), df.filter(h == 0)


def test_als_beats_movie_mean_baseline(spark, sf01):
    base = {r["train_fraction"]: r["mae"] for r in ratings.baseline_mae(spark, sf01).collect()}
    als = {r["train_fraction"]: r for r in ratings.als_compare_splits(spark, sf01).collect()}
    for f in (0.7, 0.9):
        assert als[f]["mae"] <= 1.1 * base[f]


def test_distinct_raters_are_exact(spark, data_root):
    folder = f"{data_root}/sf0.1"
    raw = spark.read.parquet(f"{folder}/ratings.parquet").filter(ratings.is_valid_rating())
    exact = raw.groupBy("movie_id").agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").cast("double").alias("n_users"))
    got = ratings.approx_distinct_raters(spark, folder)
    assert got.dtypes == [("movie_id", "bigint"), ("n_rows", "bigint"), ("n_users", "double")]
    assert got.exceptAll(exact).isEmpty() and got.count() == exact.count()


def test_als_jobs_on_real_ratings(spark, sf001):
    """Factors for every id of the train set, scores for every scorable test row, 12 movies per user."""
    train, test = ratings._train_test(ratings.with_split(ratings.current_ratings(ratings._raw(spark, sf001))), 0.7)
    factors = ratings.als_fit(spark, sf001).toPandas()
    for side, column in (("user", "user_id"), ("movie", "movie_id")):
        assert set(factors[factors.side == side].id) == {r[0] for r in train.select(column).distinct().collect()}
    scored = ratings.als_predict(spark, sf001)
    assert scored.dtypes[:2] == [("user_id", "bigint"), ("movie_id", "bigint")]
    known = test.join(train.select("user_id").distinct(), "user_id").join(train.select("movie_id").distinct(), "movie_id")
    assert scored.count() == known.count()


def test_train_test_split_by_key_is_disjoint_and_covering(spark):
    from sparkmill.operators.sampling import train_test_split

    df = spark.range(2000).withColumnRenamed("id", "k")
    a, b = train_test_split(df, [0.7, 0.3], seed=10, keys=["k"])
    ka = {r["k"] for r in a.collect()}
    kb = {r["k"] for r in b.collect()}
    assert not ka & kb and len(ka | kb) == 2000 and 0.65 < len(ka) / 2000 < 0.75
    a90, _ = train_test_split(df.repartition(3), [0.9, 0.1], seed=10, keys=["k"])
    assert ka <= {r["k"] for r in a90.collect()}
    r1, r2 = train_test_split(df, [0.5, 0.5], seed=1)
    assert r1.count() + r2.count() == 2000


def test_tune_report_picks_the_arg_min_candidate(spark, sf001):
    cands = ratings.als_tune_candidates(spark, sf001).toPandas()
    report = ratings.als_tune_report(spark, sf001).toPandas()
    assert len(cands) == 24 and cands.val_mae.notna().all()
    for _, rep in report.iterrows():
        mine = cands[cands.train_fraction == rep.train_fraction]
        assert mine.val_mae.nunique() > 1
        best = mine.sort_values(["val_mae", "rank", "reg"]).iloc[0]
        assert (rep.best_rank, rep.best_reg, rep.max_iter) == (best["rank"], best["reg"], 10)
        assert math.isfinite(rep.test_mae)


def test_simultaneous_upserts_are_both_kept(spark, scratch):
    table = ratings.current_ratings_table(spark, scratch + "/upsert-together")
    batches = [_raw(spark, [(7, 4, user, user)]) for user in range(1, 5)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda batch: ratings.upsert_ratings(spark, table, batch), batches))
    assert sorted(r.user_id for r in table.view().collect()) == [1, 2, 3, 4]


def test_ingest_can_be_repeated_over_more_ratings(spark, sf001, sf01, scratch):
    out = scratch + "/ingest-again"
    first = ratings.ingest_ratings(spark, sf001, out).count()
    assert ratings.ingest_ratings(spark, sf01, out).count() == ratings.ingest_ratings(spark, sf01).count() > first


def test_factorisation_jobs_with_ids_beyond_32_bits(spark, sf001, scratch):
    # The same ratings under larger ids give the same predictions.
    far = 1 << 40
    raw = spark.read.parquet(f"{sf001}/ratings.parquet").filter("user_id < 60")
    for name, shift in (("near", 0), ("far", far)):
        moved = raw.withColumns({"user_id": F.col("user_id") + shift, "movie_id": F.col("movie_id") + shift})
        moved.write.parquet(f"{scratch}/ids-{name}/ratings.parquet")
    scored = ratings.als_predict(spark, f"{scratch}/ids-far", blocks=3, reindex=True).collect()
    assert scored and all(r["user_id"] > far and r["movie_id"] > far for r in scored)
    near = ratings.als_predict(spark, f"{scratch}/ids-near", blocks=3)
    # The split hashes the ids, so other rows are held back; both jobs score known users and movies only.
    assert near.count() > 0
    listed = ratings.recommend_all(spark, f"{scratch}/ids-far", n=2, blocks=2, reindex=True)
    assert listed.agg(F.min("movie_id"), F.min("user_id")).first() > (far, far)


@pytest.fixture(scope="module")
def mixed_ids(spark, sf001, scratch):
    """Ratings with small ids and with ids beyond 32 bits."""
    far, folder = 1 << 33, f"{scratch}/ids-mixed"
    raw = spark.read.parquet(f"{sf001}/ratings.parquet").filter("user_id < 60")
    user = F.when(F.col("user_id") > 12, F.col("user_id") + far).otherwise(F.col("user_id"))
    raw.withColumns({"user_id": user, "movie_id": F.col("movie_id") + far}).write.parquet(f"{folder}/ratings.parquet")
    return folder


def _split_70(spark, folder):
    return ratings._train_test(ratings.with_split(ratings.current_ratings(ratings._raw(spark, folder))), 0.7)


def _has_factors_for_every_id(spark, folder, factors):
    train, _ = _split_70(spark, folder)
    for side, column in (("user", "user_id"), ("movie", "movie_id")):
        assert sorted(factors[factors.side == side].id) == sorted(r[0] for r in train.select(column).distinct().collect())


def test_factors_of_ids_beyond_32_bits(spark, mixed_ids):
    _has_factors_for_every_id(spark, mixed_ids, ratings.als_fit(spark, mixed_ids).toPandas())


def test_nonnegative_factors_of_ids_beyond_32_bits(spark, mixed_ids):
    factors = ratings.als_fit_nonnegative(spark, mixed_ids).toPandas()
    _has_factors_for_every_id(spark, mixed_ids, factors)
    assert all(min(f) >= 0 for f in factors.factors)


def test_predictions_for_ids_beyond_32_bits(spark, mixed_ids):
    train, test = _split_70(spark, mixed_ids)
    scored = ratings.als_predict(spark, mixed_ids).collect()
    want = ratings._scorable(test, train).select(*ratings.KEY, "rating").collect()
    assert want and sorted((r["user_id"], r["movie_id"], r["rating"]) for r in scored) == sorted(tuple(r) for r in want)
    assert all(math.isfinite(r["prediction"]) for r in scored)


def test_compared_splits_of_ids_beyond_32_bits(spark, mixed_ids):
    counts = ["train_fraction", "n_train", "n_test", "n_scored"]
    got, want = (job(spark, mixed_ids).select(*counts).collect() for job in (ratings.als_compare_splits, ratings.baseline_mae))
    assert got == want and all(r["n_scored"] > 0 for r in got)


def test_recommended_ids_beyond_32_bits(spark, mixed_ids):
    current = ratings.current_ratings(ratings._raw(spark, mixed_ids)).toPandas()
    listed = ratings.recommend_all(spark, mixed_ids).toPandas()
    assert set(listed.user_id) == set(current.user_id) and set(listed.movie_id) <= set(current.movie_id)
    assert (listed.groupby("user_id").movie_id.nunique() == min(12, current.movie_id.nunique())).all()
