"""Tokens, word counts and line counts on small hand-built lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import text
from sparkmill.plans import words


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_id bigint, text string")


def test_tokens_keep_unicode_letters_numbers_and_case(spark):
    got = text.tokenize(_lines(spark, ["café it's x² a_b."]), "text", keep=["line_id"]).collect()
    assert [(r["pos"], r["word"]) for r in got] == [(1, "café"), (2, "it"), (3, "s"), (4, "x²"), (5, "a_b")]


def test_tokens_no_folding_or_normalisation(spark):
    # A ligature stays its own letter, full-width letters are letters, and a
    # combining accent is not a letter, so it splits the word.
    rows = text.word_counts(_lines(spark, ["ﬁne fine Ｆｕｌｌ ét İstanbul straße"]), "text").collect()
    got = {r["word"]: r["n"] for r in rows}
    assert got == {"ﬁne": 1, "fine": 1, "Ｆｕｌｌ": 1, "e": 1, "t": 1, "İstanbul": 1, "straße": 1}


def test_lines_without_tokens_give_no_rows(spark):
    assert text.tokenize(_lines(spark, ["", "  ,;-- ", "\r"]), "text", keep=["line_id"]).count() == 0


def test_watchlist_is_exact_and_case_sensitive(spark):
    rows = text.watchlist_counts(_lines(spark, ["Lord lord Lord", "LORD Lord's"]), "text", ["Lord", "When"]).collect()
    assert {(r["word"], r["n"]) for r in rows} == {("Lord", 3)}


def test_bottom_words_break_ties_by_word(spark):
    counts = text.word_counts(_lines(spark, ["c b a a"]), "text")
    got = text.top_words(counts, 2, descending=False).collect()
    assert [(r["rank"], r["word"], r["n"]) for r in got] == [(1, "b", 1), (2, "c", 1)]


def test_top_words_plan_is_a_top_k_not_a_sort(spark, sf001):
    plan = words.top_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_words_per_document_limits_groups_before_the_shuffle(spark, sf001):
    df = words.top_words_per_document(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)


def test_approx_distinct_words_within_five_percent(spark, sf01):
    est = words.approx_distinct_words(spark, sf01).collect()[0]
    exact = words.word_counts(spark, sf01).agg(F.count("*").alias("d"), F.sum("n").alias("t")).collect()[0]
    assert est["n_tokens"] == exact["t"]
    assert abs(est["n_distinct"] - exact["d"]) <= 0.05 * exact["d"]


def test_number_rows_is_global_and_ordered(spark):
    from sparkmill.operators.relational import number_rows

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    got = number_rows(df, [F.col("v").desc()]).collect()
    assert sorted((r["rank"], r["v"]) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]
