"""Text statistics against plain Python, and learned rules by what they keep."""

import re

import pytest
from pyspark.sql import functions as F

from sparkmill.llm import quality_rules
from sparkmill.llm.shared import read_table


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def odd_texts(spark, odd):
    made = [
        None, "", " \t\n\x0b\x0c\r", "a", "a b c d e f g", "a b c d e f g h", "a " * 9, "x\n" * 40, "\x0bé ü | <#>\r\n\r\n|",
        "one two three four five six seven eight nine " * 2000, "# " * 30, "same line\nsame line \nsame line",
    ]
    table = spark.createDataFrame([(-i, t) for i, t in enumerate(made, 1)], "doc_id long, text string")
    return read_table(spark, odd, "documents").select("doc_id", "text").union(table)


def test_statistics(odd_texts):
    texts = {r["doc_id"]: r["text"] for r in odd_texts.collect()}
    # Columns that are named like results do not get in the way.
    busy = odd_texts.withColumns({"n_words": F.lit("x"), "id": F.lit(1), "words": F.lit(None), "measures": F.lit(0)})
    got = quality_rules.text_statistics(busy).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[c] for c in quality_rules.COUNTS) == plain_counts(texts[r["doc_id"]]), r["doc_id"]


def test_rules_on_documents_they_were_not_learned_from(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    judged = quality_rules.judge_documents(docs, labels.filter(~held_out))
    assert judged.count() == docs.count()
    rows = judged.join(labels.filter(held_out), "doc_id").filter("not base_failed").select("quality", "kept").collect()
    for quality in (0, 1):
        right = [r["kept"] == bool(quality) for r in rows if r["quality"] == quality]
        assert sum(right) >= 0.95 * len(right)


def test_a_planted_rule_is_found(spark):
    # Made-up texts: the bad ones hold many symbols and long words; one of the two alone is fine.
    words = {"long": "elaborations", "short": "so"}
    rows = []
    for i in range(600):
        symbols, kind = i % 2, ("long", "short")[i // 2 % 2]
        text = " ".join(f"{words[kind]}{i * j % 97}{'$' * symbols}" for j in range(30))
        rows.append((i, text, 0 if symbols and kind == "long" else 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    statistics = quality_rules.text_statistics(table)
    rules = quality_rules.learn_rules(statistics, table)
    assert len(rules) == 1
    marked = statistics.withColumn("rule", quality_rules.first_rule(rules)).join(table, "doc_id")
    assert marked.filter((F.col("rule").isNotNull()) != (F.col("quality") == 0)).count() == 0


@pytest.mark.parametrize("label", [None, 0, 1])
def test_labels_of_one_kind_give_no_rules(spark, odd_texts, label):
    labels = odd_texts.select("doc_id", F.lit(label).cast("int").alias("quality"))
    judged = quality_rules.judge_documents(odd_texts, labels)
    assert judged.filter("rule is not null or kept = base_failed").count() == 0
    assert quality_rules.judge_documents(odd_texts.limit(0), labels).count() == 0
