"""Strict integer and salary parsing on hand-built lines."""

from __future__ import annotations


def test_parse_key_values_general_separator(spark):
    from sparkmill.operators.relational import parse_key_values

    df = spark.createDataFrame([("a|5|x",), ("b||5",), ("|3",), ("c|7",)], "value string")
    got = [tuple(r) for r in parse_key_values(df, sep="|").collect()]
    assert got == [("a", 5), (None, None), (None, None), ("c", 7)]
