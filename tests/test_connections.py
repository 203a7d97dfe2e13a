"""Connection records, labels, metrics and the linear classifier."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from sparkmill.plans import connections


def _log(spark, lines):
    rows = [(i + 1, "f.gz", None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no bigint, file_name string, received_at timestamp, line string")


def _record(n_fields=42, **fields):
    # Builds invented connection records (all fields 0 unless given) for these tests.
    values = ["0"] * n_fields
    for name, v in fields.items():
        values[connections.CONN_FIELDS.index(name)] = v
    return ",".join(values)


def test_only_42_field_lines_are_records(spark):
    lines = [_record(), _record(41), _record(43), _record() + "\r", "", _record(label="normal.") + ","]
    recs = connections.records(_log(spark, lines), ["label"], keep=["line_no"]).collect()
    assert [r["line_no"] for r in recs] == [1, 4]
    reasons = {r["line_no"]: (r["reason"], r["n_fields"]) for r in connections.quarantine_reasons(_log(spark, lines)).collect()}
    assert reasons == {2: ("field_count", 41), 3: ("field_count", 43), 5: ("empty", 1), 6: ("field_count", 43)}


def test_binary_label_is_exact(spark):
    lines = [_record(label=v) for v in ["normal.", "normal", "smurf.", "NORMAL."]]
    got = connections.typed_records(_log(spark, lines)).orderBy("line_no").collect()
    assert [r["new_label"] for r in got] == [1, 0, 0, 0]


def test_features_must_be_32_bit_integers(spark):
    lines = [
        _record(duration=" 5", src_bytes="10", dst_bytes="20"),
        _record(src_bytes="-"),
        _record(src_bytes="2147483648"),
        _record(src_bytes="2147483647"),
        _record(flag="sf"),
    ]
    got = {r["line_no"]: r for r in connections.typed_records(_log(spark, lines)).collect()}
    assert sorted(got) == [1, 4, 5]
    assert (got[1]["duration"], got[1]["src_bytes"], got[1]["dst_bytes"]) == (5, 10, 20)
    bad = {r["line_no"]: r["reason"] for r in connections.quarantine_reasons(_log(spark, lines)).collect()}
    assert bad == {2: "bad_number", 3: "bad_number"}


def test_split_ignores_partitioning(spark, sf001):
    df = connections.split_connections(spark, sf001)
    a = {tuple(r) for r in df.collect()}
    b = {tuple(r) for r in df.repartition(5).collect()}
    assert a == b


@pytest.fixture(scope="module")
def svm(spark, sf01):
    fit = connections.svm_fit(spark, sf01).collect()[0]
    pred = connections.svm_predict(spark, sf01).toPandas()
    return fit, pred


def test_svm_coefficients_and_prediction_sign(svm):
    fit, pred = svm
    assert all(math.isfinite(v) for v in fit.asDict().values())
    assert fit["coef_dst_bytes"] > 0
    assert ((pred["margin"] > 0).astype(int) == pred["prediction"]).all()
    assert (pred["prediction"] == pred["new_label"]).mean() >= 0.85


def test_svm_predict_rows_are_the_test_split(spark, sf01, svm):
    _, pred = svm
    test = connections.split_connections(spark, sf01).filter(~F.col("in_train"))
    assert sorted(pred["line_no"]) == sorted(r["line_no"] for r in test.collect())


def test_svm_job_accuracy_and_auc(spark, sf01):
    row = connections.svm_train_evaluate(spark, sf01).collect()[0]
    assert row["accuracy"] >= 0.85 and row["auc"] >= 0.85
    split = connections.split_connections(spark, sf01)
    assert row["n_train"] == split.filter("in_train").count() and row["n_test"] == split.filter("not in_train").count()


def test_quantiles_within_rank_error(spark, sf01):
    got = connections.approx_src_bytes_quantiles(spark, sf01).toPandas().set_index("service")
    rows = connections.typed_records(connections.load_table(spark, sf01, "conn_log"), extra=["service"]).toPandas()
    for service, grp in rows.groupby("service"):
        v = grp["src_bytes"].to_numpy()
        n = len(v)
        assert got.loc[service, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = got.loc[service, col]
            assert (v < x).sum() < (q + 0.01) * n and (v <= x).sum() >= (q - 0.01) * n


def test_attack_types_are_named_from_all_fields(spark, sf01, scratch):
    out = f"{scratch}/attack-types"
    named = connections.classify_attack_types(spark, sf01, out_dir=out)
    rows = named.collect()
    split = connections.with_train_flag(connections.typed_records(spark.read.parquet(f"{sf01}/conn_log.parquet"), extra=["label"])).collect()
    assert {r["line_no"]: r["label"] for r in rows} == {r["line_no"]: r["label"] for r in split if not r["in_train"]}
    assert {r["predicted_label"] for r in rows} <= {r["label"] for r in split if r["in_train"]}
    assert sum(r["label"] == r["predicted_label"] for r in rows) >= 0.85 * len(rows)
    counted = {(r["label"], r["predicted_label"]): r["n"] for r in spark.read.parquet(out + "/confusion").collect()}
    assert sum(counted.values()) == len(rows)
