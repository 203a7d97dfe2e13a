"""Learned quality rules: an ordered list of readable thresholds on text statistics.

Statistics of every text (length, symbols, capitals, repeated lines and words)
come from built-in functions, so the texts never leave the JVM.  The rules are
learned from labelled documents by sequential covering: a rule grows one
threshold at a time towards texts labelled bad, loses its last thresholds where
rows that it was not grown on say so, and is kept while it is precise; the next
rule sees only what the earlier ones left.  Each step is one aggregate over all
labelled rows that returns a count per statistic and threshold.  The result is
a conditional expression that Spark evaluates like any other column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.shared import finished, written

#: White space between words: blank, and tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a row whose second appearance in a text counts as a repeat; a power of two.
REPEAT_WORDS = 8
FEWEST_WORDS = 20
MOST_REPEATED = 0.3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What rules may ask about a text, from the counts of ``text_statistics``.
MEASURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "loud_share": "n_loud / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
}
#: Thresholds tried per statistic, spread evenly over the labelled rows.
CUTS = 32
MOST_RULES = 12
MOST_CONDITIONS = 4
#: Share of a rule's texts that must be labelled bad, among rows that it was not grown on.
LEAST_PRECISION = 0.9


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that several later expressions read, each computed once a row.

    Plain projections may be merged, which repeats an expression for every use.
    """
    for name, value in columns.items():
        df = df.select("*", F.explode(F.array(value)).alias(name))
    return df


def _joined(hashes: Column, reach: int) -> Column:
    """Names for twice as many words, from the names of ``reach`` words at both halves."""
    n = F.size(hashes) - reach
    longer = F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, reach + 1, n), lambda a, b: F.xxhash64(a, b))
    return F.when(n > 0, longer).otherwise(F.array().cast("array<bigint>"))


def _repeat_words(hashes: Column) -> Column:
    """Words inside runs of ``REPEAT_WORDS`` words that a text holds more than once.

    ``hashes`` names the run that starts at each word.  Sorted by name, equal
    runs are neighbours; the words that they cover are then counted in order.
    """
    runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(hashes) - 1
    pairs = F.zip_with(
        F.slice(runs, 1, n), F.slice(runs, 2, n),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(
        starts, none,
        lambda seen, i: F.struct(
            (i + REPEAT_WORDS).alias("end"), (seen["n"] + i + REPEAT_WORDS - F.greatest(i, seen["end"])).alias("n")
        ),
        lambda seen: seen["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, counts and measures of every document; other columns are left out.

    A null or empty text has counts of 0 and measures of 0.  Repeated rows each
    give a row.  A text is handled in one piece: its words and one hash for
    each of them must fit a task's memory.
    """
    own = docs.select(docs[key].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    inner = F.trim("text", F.lit(BLANKS))
    own = _once(own, words=F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+")))
    own = _once(
        own,
        hashes=F.when(F.size("words") >= REPEAT_WORDS, F.transform("words", lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")),
        lines=F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != ""),
    )
    # Names of 1, 2, 4 and then 8 words from each word on.
    reach = 1
    while reach < REPEAT_WORDS:
        own = _once(own, longer=_joined(F.col("hashes"), reach)).drop("hashes").withColumnRenamed("longer", "hashes")
        reach *= 2
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeat_words(F.col("hashes")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_loud": F.regexp_count("text", F.lit("[A-Z!?]")),
    }
    counted = own.select("id", *[c.cast("long").alias(name) for name, c in counts.items()])
    measures = [F.coalesce(F.try_divide(*map(F.col, m.split(" / "))) if "/" in m else F.col(m), F.lit(0)).cast("double") for m in MEASURES.values()]
    return counted.select(
        F.col("id").alias(key), *COUNTS, F.struct(*[m.alias(name) for m, name in zip(measures, MEASURES, strict=True)]).alias("measures")
    )


def fails_basics() -> Column:
    """Whether a text is too short or repeats itself too much, whatever the rules say."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure."""

    measure: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col("measures")[self.measure]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.6g}"


@dataclass(frozen=True)
class Rule:
    """Conditions that together mark a bad text."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (c.column() for c in self.conditions))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_rule(rules: Iterable[Rule]) -> Column:
    """The text of the first rule that a document meets; null where none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(list(rules)):
        verdict = F.when(rule.column(), F.lit(str(rule))).otherwise(verdict)
    return verdict


def _cuts(rows: DataFrame) -> dict[str, list[float]]:
    shares = [i / CUTS for i in range(CUTS)]
    found = rows.agg(*[F.percentile_approx(F.col("measures")[m], shares, 1000).alias(m) for m in MEASURES]).first()
    return {m: sorted(set(found[m] or [])) for m in MEASURES}


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _condition_counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Bad and good rows that meet each possible condition, from one count per measure and threshold."""
    places = [F.struct(F.lit(m).alias("measure"), _cuts_below(F.col("measures")[m], values).alias("above")) for m, values in cuts.items()]
    placed = rows.select("bad", F.explode(F.array(*places)).alias("p"))
    counted = placed.groupBy("p.measure", "p.above").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    found: dict[str, dict[int, tuple[int, int]]] = {m: {} for m in cuts}
    for r in counted.collect():
        found[r["measure"]][r["above"]] = r["bad"], r["good"]
    out = {}
    for m, values in cuts.items():
        for i, cut in enumerate(values):
            for above in (True, False):
                inside = [n for place, n in found[m].items() if (place > i) == above]
                out[Condition(m, above, cut)] = sum(b for b, _ in inside), sum(g for _, g in inside)
    return out


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, ...]:
    """Add the condition that gains most information about bad texts until no good text is left."""
    conditions: tuple[Condition, ...] = ()
    while len(conditions) < MOST_CONDITIONS:
        counts = _condition_counts(reduce(lambda df, c: df.filter(c.column()), conditions, rows), cuts)
        first = next(iter(counts))
        bad, good = (a + b for a, b in zip(counts[first], counts[Condition(first.measure, not first.above, first.cut)], strict=True))
        if not bad or not good:
            break

        def gain(c: Condition, counts=counts, share=math.log2(bad / (bad + good))) -> float:
            b, g = counts[c]
            return b * (math.log2(b / (b + g)) - share) if b else 0.0

        best = max(counts, key=lambda c: (gain(c), c.measure, c.above, -c.cut))
        if gain(best) <= 0:
            break
        conditions += (best,)
    return conditions


def _pruned(rows: DataFrame, conditions: tuple[Condition, ...]) -> tuple[Rule | None, float]:
    """The beginning of a rule that tells bad from good best on other rows, and its precision there."""
    starts = [Rule(conditions[: i + 1]) for i in range(len(conditions))]
    if not starts:
        return None, 0.0
    counts = [F.count_if(r.column() & (F.col("bad") == bad)) for r in starts for bad in (True, False)]
    found = rows.agg(*[c.alias(str(i)) for i, c in enumerate(counts)]).first()
    share = [found[2 * i] / max(1, found[2 * i] + found[2 * i + 1]) for i in range(len(starts))]
    best = max(range(len(starts)), key=lambda i: (share[i], -i))
    return starts[best], share[best]


def learn_rules(statistics: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> list[Rule]:
    """Rules that mark the documents whose ``label`` is 0, most telling ones first.

    ``statistics`` comes from ``text_statistics``.  All labelled rows count; a
    third of them, chosen by a hash of the key, only prunes and judges rules.
    Null labels and keys are left out, and of repeated labels the smallest
    counts.  Without labels of both kinds there are no rules.
    """
    wanted = labels.filter(labels[label].isin(0, 1)).groupBy(labels[key].alias("id")).agg((F.min(label) == 0).alias("bad"))
    own = statistics.select(statistics[key].alias("id"), "measures")
    rows = written(own.join(wanted, "id").select("measures", "bad", (F.pmod(F.xxhash64("id"), F.lit(3)) > 0).alias("grow")), "rules")
    cuts, rules, left = _cuts(rows), [], rows
    while any(cuts.values()) and len(rules) < MOST_RULES:
        rule, precision = _pruned(left.filter(~F.col("grow")), _grown(left.filter("grow"), cuts))
        if rule is None or precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left = left.filter(~rule.column())
    return rules


@finished
def judge_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The counts of every document, whether it fails the basics, and the rule that rejects it.

    Returns ``key``, the columns of ``COUNTS``, ``base_failed``, ``rule`` (null
    if no learned rule marks the text as bad) and ``kept``.  Documents without
    words fail the basics.
    """
    statistics = written(text_statistics(docs, text, key), "rules")
    judged = statistics.withColumns({"base_failed": fails_basics(), "rule": first_rule(learn_rules(statistics, labels, label, key))})
    return judged.drop("measures").withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
