"""Word tokens and their frequencies.

Tokens are produced by ``sparkmill.functions.tokens`` inside the JVM.  Every
count is a partial-then-final hash aggregate: each task folds its own
occurrences of a word before the shuffle, so very frequent words ("the")
cost one row per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.text import tokens
from sparkmill.operators.relational import top_k, top_k_per_group


def tokenize(df: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``keep..., pos, word``.

    ``pos`` is the 1-based position of the token within its text.  Texts
    without tokens give no row.
    """
    exploded = df.select(*keep, F.posexplode(tokens(F.col(text))).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def words(df: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence, ``keep..., word``, without positions."""
    return df.select(*keep, F.explode(tokens(F.col(text))).alias("word"))


def word_counts(df: DataFrame, text: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., word, n``: occurrences of every distinct token (per ``by``)."""
    return words(df, text, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def watchlist_counts(df: DataFrame, text: str, listed: Sequence[str]) -> DataFrame:
    """``word, n`` for the listed words that occur; exact, case-sensitive.

    Tokens are filtered inside each line's token array before exploding, so
    only matching tokens ever become rows.
    """
    wanted = list(listed)
    hits = F.filter(tokens(F.col(text)), lambda t: t.isin(wanted))
    return (
        df.select(F.explode(hits).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _count_order(descending: bool) -> list[Column]:
    n = F.col("n").desc() if descending else F.col("n").asc()
    return [n, F.col("word").asc()]


def top_words(counts: DataFrame, k: int = 15, descending: bool = True) -> DataFrame:
    """``rank, word, n`` of the k most (or least) frequent words.

    Ties are broken by the word in code-point order.
    """
    ranked = top_k(counts, _count_order(descending), k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words_by(counts: DataFrame, group: str, k: int = 15) -> DataFrame:
    """``group, rank, word, n``: the k most frequent words of every group."""
    ranked = top_k_per_group(counts, [group], _count_order(True), k)
    return ranked.select(group, F.col("rank").cast("int"), "word", "n")


def distinct_words_estimate(df: DataFrame, text: str, rsd: float = 0.01) -> DataFrame:
    """``n_tokens, n_distinct``: exact occurrences and a HyperLogLog++
    estimate of distinct tokens with relative standard deviation ``rsd``.

    The sketches merge across tasks, so no task ever holds the vocabulary.
    """
    return words(df, text).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct"),
    )


def pair_counts(df: DataFrame, text: str) -> DataFrame:
    """``first_word, second_word, n``: occurrences of every two successive tokens of one text."""
    found = df.select(tokens(F.col(text)).alias("t")).filter(F.size("t") > 1)
    rest = F.size("t") - 1
    pairs = F.arrays_zip(F.slice("t", 1, rest).alias("first_word"), F.slice("t", 2, rest).alias("second_word"))
    return found.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def pair_scores(counts: DataFrame) -> DataFrame:
    """``first_word, second_word, n, score`` of the pairs that occur more often than chance would have it.

    The score is the log-likelihood ratio of the pair against words that stand
    side by side by chance.  ``counts`` is read several times.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("a"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("b"))
    # The total is a single row.
    rows = counts.join(firsts, "first_word").join(seconds, "second_word").withColumn("total", F.lit(total.first()["total"]))

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    rows = rows.filter(whole("n") * whole("total") > whole("a") * whole("b"))
    n, a, b, total = (F.col(c).cast("double") for c in ("n", "a", "b", "total"))
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    score = sum((F.when(o > 0, o * F.ln(o / (e / total))).otherwise(0.0) for o, e in cells), F.lit(0.0))
    return rows.select("first_word", "second_word", "n", (2 * score).alias("score"))
