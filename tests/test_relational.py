"""General-purpose projections, filters and aggregates on small frames."""

from __future__ import annotations

import pytest

from sparkmill.operators import  relational


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(-3, "a", "1.5", "normal."), (-2, "b", "2", "smurf."), (0, "a", "x", None), (7, "c", "4", "normal")]
    return spark.createDataFrame(rows, "v bigint, k string, s string, label string")


def test_parity_filters(frame):
    assert sorted(r["v"] for r in relational.filter_parity(frame, "v", 0).collect()) == [-2, 0]
    assert sorted(r["v"] for r in relational.filter_parity(frame, "v", 1).collect()) == [-3, 7]


def test_equality_membership_and_empty_filters(spark, frame):
    assert [r["v"] for r in relational.filter_equals(frame, "k", "b").collect()] == [-2]
    assert sorted(r["v"] for r in relational.filter_in(frame, "k", ["a", "C"]).collect()) == [-3, 0]
    words = spark.createDataFrame([("a",), ("",), ("b",)], "w string")
    assert [r["w"] for r in relational.drop_empty(words, "w").collect()] == ["a", "b"]


def test_select_and_cast(frame):
    out = relational.cast_columns(relational.select_columns(frame, ["s", "v"]), {"v": "int"})
    assert out.columns == ["s", "v"] and dict(out.dtypes)["v"] == "int"


def test_binary_label_keeps_the_dot(frame):
    got = [r["new_label"] for r in relational.binary_label(frame, "label", "normal.").orderBy("v").collect()]
    assert got == [1, 0, 0, 0]


def test_head_rows_by_order(frame):
    assert [r["v"] for r in relational.head_rows(frame, 2, order_by=["v"]).collect()] == [-3, -2]
    assert relational.head_rows(frame, 2).count() == 2
