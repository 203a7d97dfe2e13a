"""Jobs over ``ratings`` (raw user ratings) and ``movies`` (the catalogue).

Raw ratings arrive with repeats, re-ratings, late rows and invalid values.
Everything downstream works on the *current ratings*: the valid rows
(rating 1..5, not null), one per (user_id, movie_id), the latest
``rated_at`` winning and, at equal times, the highest rating.

One movie draws a large share of all ratings.  Every per-movie aggregate
here is partial-then-final, so that movie costs one partial row per task
rather than a hot reducer; joins are on (user, movie) pairs, which are not
skewed, or against the catalogue, which Spark broadcasts only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.hashing import key_hash_fraction
from sparkmill.operators import recommend
from sparkmill.operators.evaluation import mean_absolute_error
from sparkmill.operators.relational import top_k, top_k_per_group, value_counts
from sparkmill.session import new_run_dir
from sparkmill.sources.csv import read_csv
from sparkmill.sources.tables import ChangeLog, VersionTaken, commit_version, load_table, next_version

KEY = ["user_id", "movie_id"]
SPLIT_SEED = 10
TUNE_SEED = 12
FRACTIONS = (0.7, 0.9)
TUNE_FRACTION = 0.75
TOP_N = 12
ALS_SEED = 0
# Users whose recommendations the tuned-model report lists.
REPORT_USERS = [10, 12]


def is_valid_rating(rating: str = "rating"):
    """Filter for a rating in 1..5.  Null gives null, which a filter drops,
    and the plain range test can be pushed down to the Parquet scan."""
    return F.col(rating).between(1, 5)


def is_invalid_rating(rating: str = "rating"):
    """Filter for a null or out-of-range rating."""
    return F.col(rating).isNull() | ~F.col(rating).between(1, 5)


def current_ratings(raw: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, n_rows`` of every pair.

    One aggregate keyed by the pair: the maximum of ``(rated_at, rating)``
    picks the latest row and breaks time ties by the higher rating;
    ``n_rows`` counts the pair's valid rows, exact repeats included.
    """
    valid = raw.filter(is_valid_rating())
    latest = valid.groupBy(*KEY).agg(
        F.max(F.struct("rated_at", "rating")).alias("cur"), F.count(F.lit(1)).alias("n_rows")
    )
    return latest.select(*KEY, F.col("cur.rating").alias("rating"), F.col("cur.rated_at").alias("rated_at"), "n_rows")


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, n_rows FROM (
  SELECT user_id, movie_id, rating, rated_at,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS r
  FROM ratings WHERE rating BETWEEN 1 AND 5)
WHERE r = 1
"""


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with ``reason``."""
    reason = F.when(F.col("rating").isNull(), "null_rating").otherwise("out_of_range")
    return raw.filter(is_invalid_rating()).withColumn("reason", reason)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(_raw(spark, data_dir))


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine bad rows and write the current ratings table.

    The table is written sorted by (user_id, movie_id) within files, so
    readers looking up pairs can skip files by their min/max statistics.
    Every run commits the next version of both outputs, so it can be repeated
    in the same folder after a failure or over more ratings.  Returns the
    written table.
    """
    base = out_dir or new_run_dir(spark, "ingest_ratings")
    raw = _raw(spark, data_dir)
    commit_version(rejected_ratings(raw), base + "/quarantine", next_version(spark, base + "/quarantine"))
    table = current_ratings(raw).sortWithinPartitions(*KEY)
    path = commit_version(table, base + "/current_ratings", next_version(spark, base + "/current_ratings"))
    return spark.read.parquet(path)


INGEST_RATINGS_SQL = CURRENT_RATINGS_SQL


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, reason, n`` of failing rows."""
    cols = ["user_id", "movie_id", "rating", "rated_at", "reason"]
    return rejected_ratings(_raw(spark, data_dir)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


RATING_REJECTS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason, count(*) AS n
FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
GROUP BY ALL
"""


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, rating, n``: raw rows per rating value, ascending by n."""
    return value_counts(_raw(spark, data_dir).select("rating"), "rating").select(
        F.col("rank").cast("int"), "rating", "n"
    )


RATING_VALUE_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY n, rating NULLS FIRST)::INTEGER AS rank, rating, n
FROM (SELECT rating, count(*) AS n FROM ratings GROUP BY rating)
"""


def _movie_stats(current: DataFrame) -> DataFrame:
    # Pairs are unique in the current ratings, so the number of ratings of a
    # movie is also its number of distinct users.
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, n_ratings, mean_rating, n_users`` over current ratings."""
    stats = _movie_stats(_current(spark, data_dir))
    return stats.select("movie_id", "n_ratings", "mean_rating", F.col("n_ratings").alias("n_users"))


MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating)::DOUBLE AS mean_rating, count(DISTINCT user_id) AS n_users
FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id
"""


def top_movies(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """``rank, movie_id, mean_rating, n_ratings`` of the k best-rated movies."""
    stats = _movie_stats(_current(spark, data_dir))
    best = top_k(stats, [F.col("mean_rating").desc(), F.col("movie_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "movie_id", "mean_rating", "n_ratings")


TOP_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_rating DESC, movie_id)::INTEGER AS rank, movie_id, mean_rating, n_ratings
FROM (SELECT movie_id, avg(rating)::DOUBLE AS mean_rating, count(*) AS n_ratings
      FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id)
ORDER BY mean_rating DESC, movie_id LIMIT {TOP_N}
"""


def top_users(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """``rank, user_id, mean_rating, n_ratings`` of the k most generous users."""
    stats = _current(spark, data_dir).groupBy("user_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )
    best = top_k(stats, [F.col("mean_rating").desc(), F.col("user_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "user_id", "mean_rating", "n_ratings")


TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_rating DESC, user_id)::INTEGER AS rank, user_id, mean_rating, n_ratings
FROM (SELECT user_id, avg(rating)::DOUBLE AS mean_rating, count(*) AS n_ratings
      FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id)
ORDER BY mean_rating DESC, user_id LIMIT {TOP_N}
"""


def top_movies_with_titles(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """``rank, movie_id, title, release_year, mean_rating, n_ratings`` of the
    k best-rated catalogue movies.

    Movies are aggregated first, so the join sees one row per movie.
    """
    stats = _movie_stats(_current(spark, data_dir))
    catalogue = load_table(spark, data_dir, "movies").select("movie_id", "title", "release_year")
    joined = stats.join(catalogue, "movie_id")
    best = top_k(joined, [F.col("mean_rating").desc(), F.col("movie_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "movie_id", "title", "release_year", "mean_rating", "n_ratings")


TOP_MOVIES_WITH_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_rating DESC, movie_id)::INTEGER AS rank,
       movie_id, title, release_year, mean_rating, n_ratings
FROM (SELECT s.movie_id, m.title, m.release_year, s.mean_rating, s.n_ratings
      FROM (SELECT movie_id, avg(rating)::DOUBLE AS mean_rating, count(*) AS n_ratings
            FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id) s
      JOIN movies m ON m.movie_id = s.movie_id)
ORDER BY mean_rating DESC, movie_id LIMIT {TOP_N}
"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, n_ratings, mean_rating, first_rated_at, last_rated_at``."""
    return _current(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating)::DOUBLE AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, n_rows, n_users`` of rated movies missing from the
    catalogue, over all raw rows."""
    catalogue = load_table(spark, data_dir, "movies").select("movie_id")
    orphans = _raw(spark, data_dir).select("movie_id", "user_id").join(catalogue, "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, n_rows, n_users``: valid raw rows per movie and its distinct users.

    The users are counted exactly: a sketch is off by one user too often for
    movies with few.  Rows fold per movie and user first, so a movie that
    everybody rates is spread over many tasks.
    """
    valid = _raw(spark, data_dir).filter(is_valid_rating()).select("movie_id", "user_id")
    per_user = valid.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("movie_id").agg(F.sum("n").alias("n_rows"), F.count("user_id").cast("double").alias("n_users"))


def ratings_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """``decade, n_ratings, mean_rating``: current ratings per release decade.

    Movies without a release year form the row with a null decade.  Ratings
    fold per movie before they meet the catalogue, so a much-rated movie is
    one row in the join.
    """
    per_movie = _current(spark, data_dir).groupBy("movie_id").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    year = F.col("release_year").cast("bigint")
    movies = load_table(spark, data_dir, "movies").select("movie_id", (year - F.pmod(year, F.lit(10))).alias("decade"))
    grouped = movies.join(per_movie, "movie_id", "left").groupBy("decade").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return grouped.select("decade", F.coalesce("n", F.lit(0)).alias("n_ratings"), (F.col("total") / F.col("n")).alias("mean_rating"))


RATINGS_BY_RELEASE_DECADE_SQL = f"""
SELECT decade, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT movie_id, (floor(release_year / 10) * 10)::BIGINT AS decade FROM movies)
LEFT JOIN ({CURRENT_RATINGS_SQL}) USING (movie_id) GROUP BY decade
"""


def merge_latest(target: DataFrame, batch_current: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, old_rating, changed``: the
    merge of one batch's latest rows into the current-ratings ``target``.

    A pair's row is replaced only by a later ``rated_at`` or, at the same
    time, a higher rating; late rows never overwrite newer ones.  The
    target is joined only with the pairs in the batch.
    """
    b = batch_current.select(*KEY, F.struct("rated_at", "rating").alias("new"))
    t = target.select(*KEY, F.struct("rated_at", "rating").alias("old"))
    touched = b.join(t, KEY, "left")
    best = F.when(F.col("old").isNull() | (F.col("new") > F.col("old")), F.col("new")).otherwise(F.col("old"))
    merged = touched.select(*KEY, best.alias("cur"), "old")
    return merged.select(
        *KEY,
        F.col("cur.rating").alias("rating"),
        F.col("cur.rated_at").alias("rated_at"),
        F.col("old.rating").alias("old_rating"),
        (F.col("old").isNull() | (F.col("cur") != F.col("old"))).alias("changed"),
    )


def apply_merge(target: DataFrame, merged: DataFrame) -> DataFrame:
    """The target with the changed pairs of ``merged`` replaced or added."""
    changed = merged.filter("changed").select(*KEY, "rating", "rated_at")
    kept = target.join(changed.select(*KEY), KEY, "left_anti")
    return kept.unionByName(changed)


def current_ratings_table(spark: SparkSession, path: str, rated_at_type: str = "timestamp") -> ChangeLog:
    """The current-ratings table at ``path``, keyed by (user_id, movie_id)."""
    schema = f"user_id bigint, movie_id bigint, rating int, rated_at {rated_at_type}"
    return ChangeLog(spark, path, KEY, schema)


def upsert_ratings(spark: SparkSession, target: ChangeLog, batch_raw: DataFrame) -> DataFrame:
    """Merge a batch of raw ratings into the current-ratings table ``target``.

    Only the pairs the batch changes are written, as the table's next
    logged batch, so an upsert costs the size of its changes.  Returns every
    pair of the merged table with ``action``: ``inserted`` (new pair),
    ``updated`` (the batch replaced the pair's row) or ``kept``.  Invalid
    batch rows change nothing, and a batch that changes nothing writes
    nothing, so a rerun of the same batch leaves the table as it was.  If
    another upsert commits first, this one merges again on the new table.
    """
    while True:
        try:
            return _upsert_once(target, batch_raw)
        except VersionTaken:
            continue


def _upsert_once(target: ChangeLog, batch_raw: DataFrame) -> DataFrame:
    last = target.last_batch()
    batch_id = 0 if last is None else last + 1
    before = target.view(as_of=batch_id)
    batch_current = current_ratings(batch_raw).select(*KEY, "rating", "rated_at")
    merged = merge_latest(before, batch_current).filter("changed").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        after = before
        if merged.limit(1).count() > 0:
            target.append(merged.select(*KEY, "rating", "rated_at"), batch_id, exclusive=True)
            after = target.view(as_of=batch_id + 1)
        flags = merged.select(*KEY, F.col("old_rating").isNull().alias("is_new"), F.lit(True).alias("changed"))
        tagged = after.join(flags, KEY, "left")
        action = F.when(F.col("changed") & F.col("is_new"), "inserted").when(F.col("changed"), "updated")
        # ``before`` lists its files when it is made, so the frame stays
        # correct when it is recomputed after the cache is released.
        return tagged.select(*KEY, "rating", "rated_at", action.otherwise("kept").alias("action"))
    finally:
        merged.unpersist()


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id, rating, user_id`` from headed ratings CSV at ``path``,
    with types inferred from the values; ids widen to 64 bits."""
    df = read_csv(spark, path, header=True)
    return df.select(
        F.col("movie_id").cast("bigint"), F.col("rating").cast("int"), F.col("user_id").cast("bigint")
    )


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, n_1 .. n_5``: current ratings of each movie per star value.

    The distribution behind a movie's mean: two movies with the same mean
    can be loved and hated or uniformly middling.
    """
    star = F.col("rating")
    return _current(spark, data_dir).groupBy("movie_id").agg(
        *[F.count_if(star == s).alias(f"n_{s}") for s in range(1, 6)]
    )


MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT movie_id, {", ".join(f"count(*) FILTER (WHERE rating = {s}) AS n_{s}" for s in range(1, 6))}
FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id
"""


def user_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucket, min_ratings, n_users, n_ratings, mean_rating``: users grouped
    by how many current ratings they gave, in powers of two (bucket b holds
    users with 2^b .. 2^(b+1) - 1 ratings), with the mean of those ratings.

    Shows whether heavy raters rate differently from occasional ones.
    """
    per_user = _current(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    # floor(log2(n)) in exact integer arithmetic: binary digits of n, less one.
    bucket = (F.length(F.bin(F.col("n"))) - 1).cast("int")
    grouped = per_user.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total")
    )
    return grouped.select(
        "bucket",
        F.expr("shiftleft(1L, bucket)").alias("min_ratings"),
        "n_users",
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
    )


USER_ACTIVITY_BUCKETS_SQL = f"""
SELECT bucket, (1::BIGINT << bucket) AS min_ratings, count(*) AS n_users, sum(n)::BIGINT AS n_ratings,
       sum(total)::DOUBLE / sum(n) AS mean_rating
FROM (SELECT user_id, count(*) AS n, sum(rating) AS total,
             (length(bin(count(*))) - 1)::INTEGER AS bucket
      FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id)
GROUP BY bucket
"""


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, month_start, n_ratings, mean_rating``: current ratings per
    movie by the calendar month they were given in (``month_start`` is the
    first instant of that month), to follow a movie's reception over time."""
    month = F.date_trunc("month", F.col("rated_at")).alias("month_start")
    return _current(spark, data_dir).groupBy("movie_id", month).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


MOVIE_RATING_TREND_SQL = f"""
SELECT movie_id, date_trunc('month', rated_at) AS month_start, count(*) AS n_ratings, avg(rating)::DOUBLE AS mean_rating
FROM ({CURRENT_RATINGS_SQL}) GROUP BY ALL
"""


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, genre, n_ratings, mean_rating``: each user's current
    ratings of catalogue movies per genre, for genre-aware reports.

    A movie with several genres counts toward each; movies without genres
    (or missing from the catalogue) count toward none.  The genre list has
    at most a few rows per catalogue movie, so Spark broadcasts it when its
    measured size allows and the ratings are not shuffled for the join.
    """
    genres = load_table(spark, data_dir, "movies").select("movie_id", F.explode("genres").alias("genre"))
    rated = _current(spark, data_dir).select("user_id", "movie_id", "rating").join(genres, "movie_id")
    return rated.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


USER_GENRE_PREFERENCES_SQL = f"""
SELECT c.user_id, g.genre, count(*) AS n_ratings, avg(c.rating)::DOUBLE AS mean_rating
FROM ({CURRENT_RATINGS_SQL}) c
JOIN (SELECT movie_id, unnest(genres) AS genre FROM movies) g ON g.movie_id = c.movie_id
GROUP BY ALL
"""


def genre_leaderboards(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """``genre, rank, movie_id, title, mean_rating, n_ratings``: the k
    catalogue movies of each genre with the highest mean current rating
    (ties by movie_id), like ``top_movies`` within every genre.

    Movies are aggregated first, so the genre join and the per-genre
    ranking see one row per movie and genre.
    """
    stats = _movie_stats(_current(spark, data_dir))
    catalogue = load_table(spark, data_dir, "movies").select("movie_id", "title", F.explode("genres").alias("genre"))
    ranked = top_k_per_group(
        stats.join(catalogue, "movie_id"), ["genre"], [F.col("mean_rating").desc(), F.col("movie_id").asc()], k
    )
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "mean_rating", "n_ratings")


GENRE_LEADERBOARDS_SQL = f"""
SELECT genre, rank, movie_id, title, mean_rating, n_ratings FROM (
  SELECT g.genre, s.movie_id, g.title, s.mean_rating, s.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.mean_rating DESC, s.movie_id)::INTEGER AS rank
  FROM (SELECT movie_id, avg(rating)::DOUBLE AS mean_rating, count(*) AS n_ratings
        FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id) s
  JOIN (SELECT movie_id, title, unnest(genres) AS genre FROM movies) g ON g.movie_id = s.movie_id)
WHERE rank <= {TOP_N}
"""


# --- key-hash splits -------------------------------------------------------


def with_split(current: DataFrame, seed: int = SPLIT_SEED, out: str = "h") -> DataFrame:
    """Add ``h``, the pair's key-hash fraction for ``seed``."""
    return current.withColumn(out, key_hash_fraction(seed, F.col("user_id"), F.col("movie_id")))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, in_train_70, in_train_90`` (seed 10)."""
    split = with_split(_current(spark, data_dir))
    return split.select(
        *KEY, "rating", (F.col("h") < 0.7).alias("in_train_70"), (F.col("h") < 0.9).alias("in_train_90")
    )


_H_SQL = "('0x' || substr(md5('{seed}|' || user_id || '|' || movie_id), 1, 8))::UBIGINT / 4294967296.0"
SPLIT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, h < 0.7 AS in_train_70, h < 0.9 AS in_train_90
FROM (SELECT *, {_H_SQL.format(seed=SPLIT_SEED)} AS h FROM ({CURRENT_RATINGS_SQL}))
"""


def _train_test(split: DataFrame, f: float) -> tuple[DataFrame, DataFrame]:
    cols = [*KEY, "rating"]
    return split.filter(F.col("h") < f).select(*cols), split.filter(F.col("h") >= f).select(*cols)


def _scorable(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows whose user and movie both occur in ``train``."""
    users = train.select("user_id").distinct()
    movies = train.select("movie_id").distinct()
    return test.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")


def _persisted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(_current(spark, data_dir)).select(*KEY, "rating", "h").persist(StorageLevel.MEMORY_AND_DISK)


def baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split fraction: ``n_train, n_test, n_scored`` and the MAE of
    predicting each scorable test rating by its movie's mean train rating."""
    split = _persisted_split(spark, data_dir)
    rows = []
    try:
        for f in FRACTIONS:
            train, test = _train_test(split, f)
            means = train.groupBy("movie_id").agg(F.avg(F.col("rating").cast("double")).alias("prediction"))
            scored = _scorable(test, train).join(means, "movie_id")
            m = mean_absolute_error(scored, "rating", "prediction").collect()[0]
            counts = split.agg(F.count_if(F.col("h") < f).alias("tr"), F.count_if(F.col("h") >= f).alias("te")).collect()[0]
            rows.append((f, counts["tr"], counts["te"], m["n"], m["mae"]))
    finally:
        split.unpersist()
    return spark.createDataFrame(
        rows, "train_fraction double, n_train bigint, n_test bigint, n_scored bigint, mae double"
    )


BASELINE_MAE_SQL = f"""
WITH s AS (SELECT user_id, movie_id, rating, {_H_SQL.format(seed=SPLIT_SEED)} AS h FROM ({CURRENT_RATINGS_SQL})),
fr AS (SELECT * FROM (VALUES (0.7), (0.9)) t(f)),
tr AS (SELECT fr.f, s.* FROM s, fr WHERE s.h < fr.f),
te AS (SELECT fr.f, s.* FROM s, fr WHERE s.h >= fr.f),
means AS (SELECT f, movie_id, avg(rating) AS m FROM tr GROUP BY f, movie_id),
users AS (SELECT DISTINCT f, user_id FROM tr),
scored AS (SELECT te.f, abs(te.rating - means.m) AS e FROM te
           JOIN means ON means.f = te.f AND means.movie_id = te.movie_id
           JOIN users ON users.f = te.f AND users.user_id = te.user_id)
SELECT fr.f::DOUBLE AS train_fraction,
       (SELECT count(*) FROM tr WHERE tr.f = fr.f) AS n_train,
       (SELECT count(*) FROM te WHERE te.f = fr.f) AS n_test,
       (SELECT count(*) FROM scored WHERE scored.f = fr.f) AS n_scored,
       (SELECT avg(e) FROM scored WHERE scored.f = fr.f)::DOUBLE AS mae
FROM fr
"""


# --- matrix factorisation ----------------------------------------------------
#
# Every job takes ``blocks``, into how many parts users and movies are each cut
# (raise it until a part fits an executor's memory), and ``reindex``, which ids
# beyond 32 bits need and which is used for them when it is not given.


def _fit_70(spark: SparkSession, data_dir: str, nonnegative: bool, blocks: int, reindex: bool | None):
    split = with_split(_current(spark, data_dir))
    train, test = _train_test(split, 0.7)
    model = recommend.als_fit(train, rank=10, reg=0.1, max_iter=10, seed=ALS_SEED, nonnegative=nonnegative, blocks=blocks, reindex=reindex)
    return model, test


def als_fit(spark: SparkSession, data_dir: str, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """``side, id, factors`` of a rank-10 ALS fitted to the 70% train set."""
    model, _ = _fit_70(spark, data_dir, False, blocks, reindex)
    return recommend.factor_table(model)


def als_fit_nonnegative(spark: SparkSession, data_dir: str, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """As ``als_fit`` with non-negative factors."""
    model, _ = _fit_70(spark, data_dir, True, blocks, reindex)
    return recommend.factor_table(model)


def als_predict(spark: SparkSession, data_dir: str, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """``user_id, movie_id, rating, prediction`` of the scorable 30% test rows."""
    model, test = _fit_70(spark, data_dir, False, blocks, reindex)
    scored = recommend.als_predict(model, test)
    return scored.select(*[F.col(c).cast("bigint").alias(c) for c in KEY], "rating", F.col("prediction").cast("float"))


def als_compare_splits(spark: SparkSession, data_dir: str, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """Per fraction: ``n_train, n_test, n_scored, mae`` of a rank-10 ALS."""
    split = _persisted_split(spark, data_dir)
    rows = []
    try:
        for f in FRACTIONS:
            train, test = _train_test(split, f)
            model = recommend.als_fit(train, rank=10, reg=0.1, max_iter=10, seed=ALS_SEED, blocks=blocks, reindex=reindex)
            m = mean_absolute_error(recommend.als_predict(model, test), "rating", "prediction").collect()[0]
            counts = split.agg(F.count_if(F.col("h") < f).alias("tr"), F.count_if(F.col("h") >= f).alias("te")).collect()[0]
            rows.append((f, counts["tr"], counts["te"], m["n"], m["mae"]))
    finally:
        split.unpersist()
    return spark.createDataFrame(
        rows, "train_fraction double, n_train bigint, n_test bigint, n_scored bigint, mae double"
    )


def _tune(split: DataFrame, f: float, blocks: int, reindex: bool | None, parallelism: int = 4) -> tuple[list[dict], int]:
    """Candidates of the non-negative ALS on the seed-12 inner split of the
    outer train set ``h < f``; returns them and the validation row count."""
    outer_train, _ = _train_test(split, f)
    inner = outer_train.withColumn("h12", key_hash_fraction(TUNE_SEED, F.col("user_id"), F.col("movie_id")))
    inner_train = inner.filter(F.col("h12") < TUNE_FRACTION).select(*KEY, "rating")
    valid = inner.filter(F.col("h12") >= TUNE_FRACTION).select(*KEY, "rating")
    candidates = recommend.tune_candidates(
        inner_train, valid, parallelism=parallelism, max_iter=10, seed=ALS_SEED, nonnegative=True, blocks=blocks, reindex=reindex
    )
    return candidates, valid.count()


def als_tune_candidates(spark: SparkSession, data_dir: str, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """``train_fraction, rank, reg, n_validation, val_mae`` of 12 candidates
    per outer split."""
    split = _persisted_split(spark, data_dir)
    rows = []
    try:
        for f in FRACTIONS:
            candidates, n_valid = _tune(split, f, blocks, reindex)
            rows += [(f, c["rank"], c["reg"], n_valid, c["val_mae"]) for c in candidates]
    finally:
        split.unpersist()
    return spark.createDataFrame(rows, "train_fraction double, rank int, reg double, n_validation bigint, val_mae double")


def _tuned_models(spark: SparkSession, data_dir: str, blocks: int, reindex: bool | None):
    """Per outer split: the best candidate refitted on the outer train set."""
    split = _persisted_split(spark, data_dir)
    out = []
    try:
        for f in FRACTIONS:
            candidates, _ = _tune(split, f, blocks, reindex)
            best = recommend.best_candidate(candidates)
            train, test = _train_test(split, f)
            model = recommend.als_fit(
                train, rank=best["rank"], reg=best["reg"], max_iter=10, seed=ALS_SEED, nonnegative=True, blocks=blocks, reindex=reindex
            )
            m = mean_absolute_error(recommend.als_predict(model, test), "rating", "prediction").collect()[0]
            out.append((f, best, model, m))
    finally:
        split.unpersist()
    return out


def als_tune_report(spark: SparkSession, data_dir: str, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """``train_fraction, best_rank, max_iter, best_reg, n_scored, test_mae``."""
    rows = [(f, b["rank"], 10, b["reg"], m["n"], m["mae"]) for f, b, _, m in _tuned_models(spark, data_dir, blocks, reindex)]
    return spark.createDataFrame(
        rows, "train_fraction double, best_rank int, max_iter int, best_reg double, n_scored bigint, test_mae double"
    )


def recommend_all(spark: SparkSession, data_dir: str, n: int = TOP_N, blocks: int = recommend.BLOCKS, reindex: bool | None = None) -> DataFrame:
    """``user_id, rank, movie_id, score``: every user's n best movies from a
    rank-10 ALS fitted to all current ratings, rated movies included."""
    current = _current(spark, data_dir).select(*KEY, "rating")
    model = recommend.als_fit(current, rank=10, reg=0.1, max_iter=10, seed=ALS_SEED, blocks=blocks, reindex=reindex)
    return recommend.recommend_all(model, n)


def recommend_for_users(
    spark: SparkSession, data_dir: str, users: list[int] | None = None, n: int = TOP_N, blocks: int = recommend.BLOCKS, reindex: bool | None = None
) -> DataFrame:
    """``train_fraction, user_id, rank, movie_id, score`` for the report
    users from the tuned model of each outer split."""
    wanted = spark.createDataFrame([(u,) for u in (users or REPORT_USERS)], "user_id bigint")
    parts = []
    for f, _, model, _ in _tuned_models(spark, data_dir, blocks, reindex):
        recs = recommend.recommend_for(model, wanted, n)
        parts.append(recs.select(F.lit(f).alias("train_fraction"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
