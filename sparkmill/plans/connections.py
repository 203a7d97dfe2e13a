"""Jobs over ``conn_log``: captured network-connection records.

``conn_log`` holds ``line_no, file_name, received_at, line``; ``line`` is a
headerless, unquoted comma-separated record of the 42 classic
connection-record fields.  A *record* is a line that, with one trailing CR
removed, splits into exactly 42 fields.  Fields are kept as text exactly
as split; the *typed* records are those whose duration, src_bytes and
dst_bytes are 32-bit integers.  ``new_label`` is 1 for normal traffic
(label exactly ``normal.``) and 0 for attacks.

Flood traffic makes many records identical; grouping by the record's text
is partial-then-final, so a flood collapses inside each task before any
shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.hashing import key_hash_fraction
from sparkmill.functions.parse import finite_double, integer_text, strip_one_cr
from sparkmill.operators import classify
from sparkmill.operators.evaluation import accuracy, area_under_roc
from sparkmill.operators.relational import head_rows, value_counts
from sparkmill.session import new_run_dir
from sparkmill.sources.tables import commit_version, load_table, next_version
from sparkmill.sources.text import read_lines

# The 42 fields of a connection record, in file order (41 features and the
# label), as in the public KDD Cup 1999 layout.
CONN_FIELDS = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
    "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate", "label",
]
N_FIELDS = len(CONN_FIELDS)
# The seven fields the profiling and classification jobs use.
ANALYSIS_FIELDS = ["duration", "protocol_type", "service", "src_bytes", "dst_bytes", "flag", "label"]
FEATURES = ["duration", "src_bytes", "dst_bytes"]
POSITIVE_LABEL = "normal."
SPLIT_SEED = 42
TRAIN_FRACTION = 0.7


def split_lines(log: DataFrame, keep: list[str]) -> DataFrame:
    """``keep..., text, parts, n_fields``: each line without one trailing CR,
    split at every comma (no quoting, no trimming).

    The one-element ``explode`` keeps the optimiser from copying the split into
    every filter and column that uses a field, so each line is split once."""
    stripped = log.select(*keep, strip_one_cr(F.col("line")).alias("text"))
    parts = stripped.select(*keep, "text", F.explode(F.array(F.split(F.col("text"), ",", -1))).alias("parts"))
    return parts.withColumn("n_fields", F.size("parts"))


def records(log: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``keep..., <fields>``: the lines that are records, with the named
    fields as text exactly as split."""
    keep = keep if keep is not None else ["line_no", "received_at"]
    wanted = fields or CONN_FIELDS
    split = split_lines(log, keep).filter(F.col("n_fields") == N_FIELDS)
    return split.select(*keep, *[F.col("parts").getItem(CONN_FIELDS.index(f)).alias(f) for f in wanted])


def typed(recs: DataFrame) -> DataFrame:
    """Cast the three features to int and add ``new_label``; the feature
    columns are null where a value is not a 32-bit integer."""
    cast = recs.withColumns({f: integer_text(F.col(f), "int") for f in FEATURES})
    return cast.withColumn("new_label", F.when(F.col("label") == F.lit(POSITIVE_LABEL), 1).otherwise(0))


def _features_ok():
    return F.col("duration").isNotNull() & F.col("src_bytes").isNotNull() & F.col("dst_bytes").isNotNull()


def typed_records(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``line_no, duration, src_bytes, dst_bytes, new_label, extra...`` of
    every typed record; ``extra`` names further text fields to keep."""
    extra = list(extra or [])
    fields = FEATURES + ["label"] + [f for f in extra if f != "label"]
    out = typed(records(log, fields, keep=["line_no"])).filter(_features_ok())
    return out.select("line_no", *FEATURES, "new_label", *extra)


def with_train_flag(df: DataFrame) -> DataFrame:
    """Add ``in_train``: the seed-42 key hash of ``line_no`` is below 0.7."""
    return df.withColumn("in_train", key_hash_fraction(SPLIT_SEED, F.col("line_no")) < F.lit(TRAIN_FRACTION))


def quarantine_reasons(log: DataFrame) -> DataFrame:
    """``line_no, file_name, n_fields, reason`` of every rejected line."""
    split = split_lines(log, ["line_no", "file_name"])
    bad_number = F.lit(False)
    for f in FEATURES:
        bad_number = bad_number | integer_text(F.get(F.col("parts"), CONN_FIELDS.index(f)), "int").isNull()
    reason = (
        F.when(F.col("text") == F.lit(""), "empty")
        .when(F.col("n_fields") != N_FIELDS, "field_count")
        .when(bad_number, "bad_number")
    )
    tagged = split.select("line_no", "file_name", F.col("n_fields").cast("int").alias("n_fields"), reason.alias("reason"))
    return tagged.filter(F.col("reason").isNotNull())


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "conn_log")


# --- ingest ---------------------------------------------------------------


def ingest_connection_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the log into 42 text columns, quarantine lines that are not
    42 fields, and write the records table.

    Every run commits its records as the next version of ``<out_dir>/records``
    and returns that version, so a rerun over a grown log gives the new result.
    """
    base = out_dir or new_run_dir(spark, "ingest_connection_log")
    log = _log(spark, data_dir)
    split = split_lines(log, ["line_no", "file_name"])
    rejects = split.filter(F.col("n_fields") != N_FIELDS).select("line_no", "file_name", F.col("text").alias("raw"))
    commit_version(rejects, base + "/quarantine", next_version(spark, base + "/quarantine"))
    path = commit_version(records(log), base + "/records", next_version(spark, base + "/records"))
    return spark.read.parquet(path)


def _fields_sql(cols: list[str]) -> str:
    return ", ".join(f"p[{CONN_FIELDS.index(c) + 1}] AS {c}" for c in cols)


_STRIPPED_SQL = "CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END"
_SPLIT_SQL = f"SELECT line_no, file_name, received_at, t, string_split(t, ',') AS p FROM (SELECT *, {_STRIPPED_SQL} AS t FROM conn_log)"
RECORDS_SQL = f"SELECT line_no, received_at, {_fields_sql(CONN_FIELDS)} FROM ({_SPLIT_SQL}) WHERE len(p) = {N_FIELDS}"
INGEST_CONNECTION_LOG_SQL = RECORDS_SQL


def connection_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, file_name, n_fields, reason`` of rejected lines."""
    return quarantine_reasons(_log(spark, data_dir))


def _int32_ok_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"
    return f"(regexp_full_match({trimmed}, '[+-]?[0-9]+') AND TRY_CAST({trimmed} AS INTEGER) IS NOT NULL)"


def _int32_sql(expr: str) -> str:
    return f"TRY_CAST(trim({expr}, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER)"


_TYPED_OK_SQL = " AND ".join(_int32_ok_sql(f"p[{CONN_FIELDS.index(f) + 1}]") for f in FEATURES)
CONNECTION_QUARANTINE_SQL = f"""
SELECT line_no, file_name, len(p)::INTEGER AS n_fields,
       CASE WHEN t = '' THEN 'empty' WHEN len(p) <> {N_FIELDS} THEN 'field_count' ELSE 'bad_number' END AS reason
FROM ({_SPLIT_SQL})
WHERE t = '' OR len(p) <> {N_FIELDS} OR NOT coalesce({_TYPED_OK_SQL}, false)
"""
TYPED_SQL = f"""
SELECT line_no, {', '.join(f"{_int32_sql(f'p[{CONN_FIELDS.index(f) + 1}]')} AS {f}" for f in FEATURES)},
       CASE WHEN p[{N_FIELDS}] = '{POSITIVE_LABEL}' THEN 1 ELSE 0 END AS new_label,
       p[{CONN_FIELDS.index('service') + 1}] AS service,
       ('0x' || substr(md5('{SPLIT_SEED}|' || line_no), 1, 8))::UBIGINT / 4294967296.0 < {TRAIN_FRACTION} AS in_train
FROM ({_SPLIT_SQL}) WHERE len(p) = {N_FIELDS} AND coalesce({_TYPED_OK_SQL}, false)
"""


def read_gzip_connections(spark: SparkSession, capture_dir: str) -> DataFrame:
    """``file_name, n_lines, n_empty, n_cr`` per capture file.

    ``capture_dir`` holds gzip text files partitioned by ``file_name``.
    Lines are split at LF only, so a CR kept at the end of a line is seen,
    counted and removed.  Gzip files do not split, so each file is read by
    one task, which also folds its lines into one partial row per file;
    only those rows are shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(capture_dir)
    has_cr = F.col("value").endswith("\r")
    stripped = strip_one_cr(F.col("value"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(stripped == F.lit("")).alias("n_empty"),
        F.count_if(has_cr).alias("n_cr"),
    )


def read_gzip_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Text lines of gzip capture files over ``partitions`` tasks."""
    return read_lines(spark, path, partitions=partitions, with_file=True)


# --- profiling ------------------------------------------------------------


def first_connections(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n records by ``line_no``, with the seven analysis fields."""
    recs = records(_log(spark, data_dir), ANALYSIS_FIELDS, keep=["line_no"])
    return head_rows(recs, n, order_by=["line_no"])


FIRST_CONNECTIONS_SQL = (
    f"SELECT line_no, {_fields_sql(ANALYSIS_FIELDS)} FROM ({_SPLIT_SQL}) WHERE len(p) = {N_FIELDS} "
    "ORDER BY line_no LIMIT 10"
)


def _value_counts(spark: SparkSession, data_dir: str, col: str, where=None) -> DataFrame:
    needed = [col] if where is None else [col, "flag"]
    recs = records(_log(spark, data_dir), needed, keep=[])
    return value_counts(recs, col, where=where).select(F.col("rank").cast("int"), col, "n")


def value_counts_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, protocol_type, n`` ascending by count."""
    return _value_counts(spark, data_dir, "protocol_type")


def value_counts_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, service, n`` ascending by count."""
    return _value_counts(spark, data_dir, "service")


def value_counts_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, label, n`` ascending by count."""
    return _value_counts(spark, data_dir, "label")


def value_counts_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, flag, n`` ascending by count."""
    return _value_counts(spark, data_dir, "flag")


def value_counts_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, label, n`` among records with flag exactly ``SF``."""
    return _value_counts(spark, data_dir, "label", where=F.col("flag") == F.lit("SF"))


def _value_counts_sql(col: str, where: str = "") -> str:
    return f"""
SELECT row_number() OVER (ORDER BY n, {col})::INTEGER AS rank, {col}, n
FROM (SELECT {col}, count(*) AS n FROM ({RECORDS_SQL}) {where} GROUP BY {col})
"""


VALUE_COUNTS_PROTOCOL_SQL = _value_counts_sql("protocol_type")
VALUE_COUNTS_SERVICE_SQL = _value_counts_sql("service")
VALUE_COUNTS_LABEL_SQL = _value_counts_sql("label")
VALUE_COUNTS_FLAG_SQL = _value_counts_sql("flag")
VALUE_COUNTS_FILTERED_SQL = _value_counts_sql("label", "WHERE flag = 'SF'")


def distinct_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, n_records, n_distinct, n_repeated`` per label.

    Two records are the same when all 42 fields are equal, which is the
    same as equal record text, so records are grouped by that one string.
    """
    split = split_lines(_log(spark, data_dir), []).filter(F.col("n_fields") == N_FIELDS)
    per_text = split.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    labelled = per_text.withColumn("label", F.substring_index(F.col("text"), ",", -1))
    return labelled.groupBy("label").agg(
        F.sum("copies").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
    )


DISTINCT_CONNECTIONS_SQL = f"""
SELECT label, count(*) AS n_records, count(DISTINCT t) AS n_distinct, count(*) - count(DISTINCT t) AS n_repeated
FROM (SELECT t, p[{N_FIELDS}] AS label FROM ({_SPLIT_SQL}) WHERE len(p) = {N_FIELDS}) GROUP BY label
"""


def protocol_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``protocol_type, label, n`` for every pair that occurs."""
    recs = records(_log(spark, data_dir), ["protocol_type", "label"], keep=[])
    return recs.groupBy("protocol_type", "label").agg(F.count(F.lit(1)).alias("n"))


PROTOCOL_LABEL_COUNTS_SQL = f"SELECT protocol_type, label, count(*) AS n FROM ({RECORDS_SQL}) GROUP BY ALL"


def flag_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``flag, label, n`` for every pair that occurs."""
    recs = records(_log(spark, data_dir), ["flag", "label"], keep=[])
    return recs.groupBy("flag", "label").agg(F.count(F.lit(1)).alias("n"))


FLAG_LABEL_COUNTS_SQL = f"SELECT flag, label, count(*) AS n FROM ({RECORDS_SQL}) GROUP BY ALL"


def service_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``service, n, n_normal, total_src_bytes, total_dst_bytes, mean_duration``
    over typed records."""
    rows = typed_records(_log(spark, data_dir), extra=["service"])
    return rows.groupBy("service").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("new_label").cast("bigint").alias("n_normal"),
        F.sum(F.col("src_bytes").cast("bigint")).alias("total_src_bytes"),
        F.sum(F.col("dst_bytes").cast("bigint")).alias("total_dst_bytes"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
    )


SERVICE_TRAFFIC_STATS_SQL = f"""
SELECT service, count(*) AS n, sum(new_label)::BIGINT AS n_normal, sum(src_bytes)::BIGINT AS total_src_bytes,
       sum(dst_bytes)::BIGINT AS total_dst_bytes, avg(duration)::DOUBLE AS mean_duration
FROM ({TYPED_SQL}) GROUP BY service
"""


def approx_src_bytes_quantiles(spark: SparkSession, data_dir: str, accuracy_param: int = 1000) -> DataFrame:
    """``service, n, p50, p90, p99`` of src_bytes per service.

    ``percentile_approx`` keeps a mergeable sketch per task and service;
    with ``accuracy_param`` a, each returned value is within rank error
    n / a of the exact quantile.
    """
    rows = typed_records(_log(spark, data_dir), extra=["service"])
    q = F.percentile_approx("src_bytes", [0.5, 0.9, 0.99], accuracy_param)
    per = rows.groupBy("service").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "service", "n", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def service_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``service, hour, n, n_normal``: records per service and hour of day
    of arrival (0..23), and how many of them are normal traffic.

    The batch view of the hourly stream: it shows when each service is
    busy and when attack traffic concentrates.
    """
    recs = records(_log(spark, data_dir), ["service", "label"], keep=["received_at"])
    hour = F.hour("received_at").alias("hour")
    return recs.groupBy("service", hour).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.lit(POSITIVE_LABEL)).alias("n_normal")
    )


SERVICE_HOURLY_PROFILE_SQL = f"""
SELECT service, hour(received_at)::INTEGER AS hour, count(*) AS n,
       count(*) FILTER (WHERE label = '{POSITIVE_LABEL}') AS n_normal
FROM ({RECORDS_SQL}) GROUP BY ALL
"""


# Bursts of records per service, divided by pauses of more than 30 minutes.
SERVICE_BURSTS_SQL = f"""
SELECT service, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS n,
       count(*) FILTER (WHERE label <> '{POSITIVE_LABEL}') AS n_attacks
FROM (SELECT *, sum(new) OVER (PARTITION BY service ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS burst
      FROM (SELECT *, (received_at - lag(received_at) OVER (PARTITION BY service ORDER BY received_at) > INTERVAL 30 MINUTE)::INTEGER AS new
            FROM ({RECORDS_SQL})))
GROUP BY service, coalesce(burst, 0)
"""


# --- features, split, classification ---------------------------------------


def connection_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``line_no, duration, src_bytes, dst_bytes, new_label`` of typed records.

    Records whose features are not 32-bit integers go to the quarantine;
    the feature table is written and returned from the written copy.
    """
    base = out_dir or new_run_dir(spark, "connection_features")
    log = _log(spark, data_dir)
    bad = quarantine_reasons(log).filter(F.col("reason") == "bad_number")
    commit_version(bad, base + "/quarantine", next_version(spark, base + "/quarantine"))
    path = commit_version(typed_records(log), base + "/features", next_version(spark, base + "/features"))
    return spark.read.parquet(path)


CONNECTION_FEATURES_SQL = f"SELECT line_no, duration, src_bytes, dst_bytes, new_label FROM ({TYPED_SQL})"


def split_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, new_label, in_train`` of typed records (seed-42 key hash)."""
    return with_train_flag(typed_records(_log(spark, data_dir))).select("line_no", "new_label", "in_train")


SPLIT_CONNECTIONS_SQL = f"SELECT line_no, new_label, in_train FROM ({TYPED_SQL})"


def _metrics_row(df: DataFrame, subset: str, label: str, prediction: str, score: str):
    acc = accuracy(df, label, prediction).collect()[0]
    return (subset, acc["n"], acc["accuracy"], area_under_roc(df, label, score))


def fixed_scorer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subset, n, accuracy, auc`` of the rule ``dst_bytes - src_bytes > 0``
    predicting normal traffic, on all typed records and on the test split."""
    rows = with_train_flag(typed_records(_log(spark, data_dir)))
    scored = rows.withColumn("score", F.col("dst_bytes").cast("bigint") - F.col("src_bytes").cast("bigint"))
    scored = scored.withColumn("prediction", F.when(F.col("score") > 0, 1).otherwise(0)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        out = [
            _metrics_row(scored, "all", "new_label", "prediction", "score"),
            _metrics_row(scored.filter(~F.col("in_train")), "test", "new_label", "prediction", "score"),
        ]
    finally:
        scored.unpersist()
    return spark.createDataFrame(out, "subset string, n bigint, accuracy double, auc double")


def _auc_sql(source: str) -> str:
    """AUC by ranks with ties counted half, over rows (label, score)."""
    return f"""
(SELECT CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL ELSE
   (sum(CASE WHEN label = 1 THEN rnk ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
   / (sum(label)::DOUBLE * sum(1 - label)) END
 FROM (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rnk
       FROM {source}))
"""


FIXED_SCORER_METRICS_SQL = f"""
WITH t AS (SELECT new_label AS label, (dst_bytes::BIGINT - src_bytes::BIGINT) AS score, in_train FROM ({TYPED_SQL})),
te AS (SELECT * FROM t WHERE NOT in_train)
SELECT 'all' AS subset, (SELECT count(*) FROM t) AS n,
       (SELECT avg(CASE WHEN (score > 0)::INTEGER = label THEN 1.0 ELSE 0.0 END) FROM t)::DOUBLE AS accuracy,
       {_auc_sql('t')}::DOUBLE AS auc
UNION ALL
SELECT 'test', (SELECT count(*) FROM te),
       (SELECT avg(CASE WHEN (score > 0)::INTEGER = label THEN 1.0 ELSE 0.0 END) FROM te)::DOUBLE,
       {_auc_sql('te')}::DOUBLE
"""


def _train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_train_flag(typed_records(_log(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)


def _fit(rows: DataFrame):
    train = rows.filter(F.col("in_train"))
    return classify.svm_fit(train, FEATURES, "new_label", max_iter=100, reg=0.0)


def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``intercept, coef_duration, coef_src_bytes, coef_dst_bytes``."""
    rows = _train_test(spark, data_dir)
    try:
        intercept, coefs = classify.coefficients(_fit(rows))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(intercept, *coefs)], "intercept double, coef_duration double, coef_src_bytes double, coef_dst_bytes double"
    )


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, new_label, margin, prediction`` of every test record."""
    rows = with_train_flag(typed_records(_log(spark, data_dir)))
    model = _fit(rows)
    scored = classify.svm_predict(model, rows.filter(~F.col("in_train")))
    return scored.select("line_no", "new_label", "margin", F.col("prediction").cast("int"))


def svm_train_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The classification job: ``n_train, n_test, accuracy, auc`` on test.

    Lines that are not records, or whose features do not cast, are written
    to the quarantine first.
    """
    base = out_dir or new_run_dir(spark, "svm_train_evaluate")
    log = _log(spark, data_dir)
    commit_version(quarantine_reasons(log), base + "/quarantine", 1)
    rows = _train_test(spark, data_dir)
    try:
        model = _fit(rows)
        test = classify.svm_predict(model, rows.filter(~F.col("in_train"))).persist(StorageLevel.MEMORY_AND_DISK)
        n_train = rows.filter(F.col("in_train")).count()
        acc = accuracy(test, "new_label", "prediction").collect()[0]
        auc = area_under_roc(test, "new_label", "margin")
        test.unpersist()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(n_train, acc["n"], acc["accuracy"], auc)], "n_train bigint, n_test bigint, accuracy double, auc double"
    )


# Fields that name something; the others before the label are counts, sizes, times, rates and flags.
TEXT_FIELDS = ["protocol_type", "service", "flag"]
NUMBER_FIELDS = [f for f in CONN_FIELDS[:-1] if f not in TEXT_FIELDS]


def _class_features(rows: DataFrame) -> DataFrame:
    """Number fields on a logarithmic scale, 0 where they hold something else; text fields stay."""
    numbers = {f: F.coalesce(finite_double(F.col(f).cast("string")), F.lit(0.0)) for f in NUMBER_FIELDS}
    return rows.withColumns(numbers).withColumns({f: F.signum(f) * F.log1p(F.abs(f)) for f in NUMBER_FIELDS})


def classify_attack_types(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``line_no, label, predicted_label``: the kind of traffic of every test record,
    named by a classifier of all 41 fields that was trained on the train records.

    The test records per label and predicted label go to ``<out_dir>/confusion``,
    which must not exist yet.
    """
    others = [f for f in CONN_FIELDS if f not in FEATURES]
    rows = with_train_flag(typed_records(_log(spark, data_dir), extra=others))
    rows = _class_features(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = classify.classes_fit(rows.filter("in_train"), TEXT_FIELDS, NUMBER_FIELDS, "label")
        base = out_dir or new_run_dir(spark, "classify_attack_types")
        named = classify.classes_predict(model, rows.filter("not in_train")).select("line_no", "label", "predicted_label")
        named.write.parquet(base + "/predictions")
    finally:
        rows.unpersist()
    named = spark.read.parquet(base + "/predictions")
    named.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("n")).write.parquet(base + "/confusion")
    return named


def save_traffic_model(log: DataFrame, path: str) -> None:
    """Train the normal-traffic classifier on all typed records of a log and save it in the new folder ``path``."""
    rows = typed_records(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classify.svm_fit(rows, FEATURES, "new_label", max_iter=100, reg=0.0).save(path)
    finally:
        rows.unpersist()
