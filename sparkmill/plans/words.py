"""Jobs over ``text_lines``: line counts, word tokens and frequencies.

``text_lines`` holds one row per line of plain-text books
(``line_id, doc_name, line_no, text``).  Tokens are maximal runs of
Unicode letters, numbers and '_' (see ``sparkmill.functions.text``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.functions.parse import trim_chars
from sparkmill.functions.text import tokens
from sparkmill.operators import aggregate, text
from sparkmill.operators.relational import top_k
from sparkmill.session import new_run_dir
from sparkmill.sources.tables import load_table
from sparkmill.sources.text import read_key_values, write_key_values

# Words whose exact, case-sensitive occurrences the watch-list job counts.
WATCHLIST = ["Shakespeare", "When", "Lord", "Library", "GUTENBERG", "WILLIAM", "COLLEGE", "WORLD"]

TOP_K = 15

_TOKENS_SQL = r"list_filter(regexp_split_to_array(text, '[^\p{L}\p{N}_]+'), lambda w: w <> '')"


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines").select(*cols)


def line_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every line and write it as the text line ``Line<TAB>n``.

    The output folder must not exist yet; the job refuses to overwrite it.
    The returned DataFrame is read back from the written file.
    """
    counted = aggregate.line_count(_lines(spark, data_dir, "line_id"))
    out = out_dir or new_run_dir(spark, "line_count") + "/output"
    write_key_values(counted, out, "key", ["n"], mode="errorifexists")
    kv = read_key_values(spark, out)
    return kv.select("key", F.col("value").cast("bigint").alias("n"))


LINE_COUNT_SQL = "SELECT 'Line' AS key, count(*) AS n FROM text_lines"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``line_id, pos, word``."""
    return text.tokenize(_lines(spark, data_dir, "line_id", "text"), "text", keep=["line_id"])


TOKENIZE_LINES_SQL = f"""
SELECT line_id, unnest(generate_series(1, len(toks)))::INTEGER AS pos, unnest(toks) AS word
FROM (SELECT line_id, {_TOKENS_SQL} AS toks FROM text_lines)
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` for every distinct token."""
    return text.word_counts(_lines(spark, data_dir, "text"), "text")


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, n`` of the k most frequent tokens, ties by word."""
    return text.top_words(word_counts(spark, data_dir), k, descending=True)


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT {TOP_K}
"""


def bottom_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, n`` of the k least frequent tokens, ties by word."""
    return text.top_words(word_counts(spark, data_dir), k, descending=False)


BOTTOM_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n, word)::INTEGER AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n, word LIMIT {TOP_K}
"""


def watchlist_counts(spark: SparkSession, data_dir: str, listed: list[str] | None = None) -> DataFrame:
    """``word, n`` for the watch-list words that occur, matched exactly."""
    return text.watchlist_counts(_lines(spark, data_dir, "text"), "text", listed or WATCHLIST)


_WATCHLIST_SQL_LIST = ", ".join(f"'{w}'" for w in WATCHLIST)
WATCHLIST_COUNTS_SQL = f"""
SELECT word, n FROM ({WORD_COUNTS_SQL}) WHERE word IN ({_WATCHLIST_SQL_LIST})
"""


def word_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_name, word, n``: token frequencies within each source file."""
    return text.word_counts(_lines(spark, data_dir, "doc_name", "text"), "text", by=["doc_name"])


WORD_COUNTS_BY_DOCUMENT_SQL = f"""
SELECT doc_name, word, count(*) AS n
FROM (SELECT doc_name, unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY doc_name, word
"""


def top_words_per_document(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``doc_name, rank, word, n``: the k most frequent tokens of each file."""
    return text.top_words_by(word_counts_by_document(spark, data_dir), "doc_name", k)


TOP_WORDS_PER_DOCUMENT_SQL = f"""
SELECT doc_name, rank, word, n FROM (
  SELECT doc_name, word, n,
         row_number() OVER (PARTITION BY doc_name ORDER BY n DESC, word)::INTEGER AS rank
  FROM ({WORD_COUNTS_BY_DOCUMENT_SQL}))
WHERE rank <= {TOP_K}
"""


def document_keywords(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``doc_name, rank, word, n, n_docs, score``: the k words that set each file apart.

    The score is the word's count in the file times the logarithm of all
    files over the files that have the word; words of every file are left out.
    """
    n_files = _lines(spark, data_dir, "doc_name").distinct().count()
    counts = word_counts_by_document(spark, data_dir)
    rare = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")).filter(F.col("n_docs") < n_files)
    score = F.round(F.col("n") * F.log(F.lit(n_files) / F.col("n_docs")), 6)
    best_first = Window.partitionBy("doc_name").orderBy(F.desc("score"), "word")
    ranked = counts.join(rare, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= k).select("doc_name", "rank", "word", "n", "n_docs", "score")


DOCUMENT_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNTS_BY_DOCUMENT_SQL}),
     s AS (SELECT doc_name, word, n, n_docs, round(n * ln(n_files / n_docs), 6) AS score
           FROM c JOIN (SELECT word, count(*) AS n_docs FROM c GROUP BY word) USING (word),
                (SELECT count(DISTINCT doc_name) AS n_files FROM text_lines)
           WHERE n_docs < n_files)
SELECT doc_name, rank, word, n, n_docs, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, word)::INTEGER AS rank FROM s)
WHERE rank <= {TOP_K}
"""


def document_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_name, n_lines, n_empty, n_tokens`` per source file.

    A line is empty when nothing but spaces, tabs and CRs remain; tokens are
    counted from each line's token array without exploding it.
    """
    lines = _lines(spark, data_dir, "doc_name", "text")
    blank = trim_chars(F.col("text"), " \t\r") == F.lit("")
    return lines.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_empty"),
        F.sum(F.size(tokens(F.col("text")))).cast("bigint").alias("n_tokens"),
    )


DOCUMENT_LINE_COUNTS_SQL = f"""
SELECT doc_name, count(*) AS n_lines,
       count(*) FILTER (WHERE trim(text, ' ' || chr(9) || chr(13)) = '') AS n_empty,
       sum(len({_TOKENS_SQL}))::BIGINT AS n_tokens
FROM text_lines GROUP BY doc_name
"""


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``n_tokens`` exactly and ``n_distinct`` as a HyperLogLog++ estimate."""
    return text.distinct_words_estimate(_lines(spark, data_dir, "text"), "text", rsd)


def top_word_pairs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, first_word, second_word, n, score``: the k pairs of neighbouring words
    that belong together most strongly, such as names and fixed phrases."""
    counts = text.pair_counts(_lines(spark, data_dir, "text"), "text").persist(StorageLevel.MEMORY_AND_DISK)
    scored = text.pair_scores(counts).withColumn("score", F.round("score", 3))
    best = top_k(scored, [F.col("score").desc(), F.col("first_word"), F.col("second_word")], k).collect()
    counts.unpersist()
    rows = [(r["rank"], r["first_word"], r["second_word"], r["n"], r["score"]) for r in best]
    return spark.createDataFrame(rows, "rank int, first_word string, second_word string, n bigint, score double")


TOP_WORD_PAIRS_SQL = f"""
WITH t AS (SELECT line_id, unnest({_TOKENS_SQL}) AS w, generate_subscripts({_TOKENS_SQL}, 1) AS i FROM text_lines),
p AS (SELECT a.w AS first_word, b.w AS second_word, count(*) AS n FROM t a JOIN t b ON a.line_id = b.line_id AND b.i = a.i + 1 GROUP BY ALL),
m AS (SELECT *, sum(n) OVER (PARTITION BY first_word)::DOUBLE AS a, sum(n) OVER (PARTITION BY second_word)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS t FROM p),
s AS (SELECT first_word, second_word, n, round(2 * (
        n * ln(n / (a * b / t)) + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
        + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END), 3) AS score
      FROM m WHERE n * t > a * b)
SELECT row_number() OVER (ORDER BY score DESC, first_word, second_word)::INTEGER AS rank, first_word, second_word, n, score
FROM s ORDER BY score DESC, first_word, second_word LIMIT {TOP_K}
"""
