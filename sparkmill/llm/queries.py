"""Ready-made jobs of the training-data operators over a folder of tables.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per document or piece with small columns that
identify the operator's real output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import (
    chat, decontaminate, divergence, exact_dedup, licenses, near_duplicates, packing, quality, quality_rules, repeats, sharding,
    toxicity,
)
from sparkmill.llm.shared import read_table
from sparkmill.session import new_run_dir

SHARDS = 24
SEQUENCE_TOKENS = 1024


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal document that stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24 of near-equal bytes, and its place there."""
    docs = read_table(spark, data_dir, "documents")
    dealt = sharding.shard_documents(docs, SHARDS, new_run_dir(spark, "slot-map"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def packed_sequences(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens.

    ``rank_file`` is the tokenizer's vocabulary; by default the 50k byte-level
    one in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), rank_file, SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turns of logged conversations in the chat template, without snapshots that longer ones contain."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def _key_remainder(parts: int):
    """A fixed remainder of a document's key, which splits labelled documents into fitting and held-out ones."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; labels of a quarter of the documents are held out of the fit."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _key_remainder(4) == 2
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; labels of a fifth of the documents are held out of the fit."""
    docs, held_out = read_table(spark, data_dir, "documents"), _key_remainder(5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that the corpus holds more than once."""
    found = repeats.repeated_spans(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics, and whether fixed limits and learned rules keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and each source's most typical terms."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
