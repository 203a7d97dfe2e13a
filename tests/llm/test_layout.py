"""Shards, packed sequences and chats over small made-up rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkmill.llm import chat, packing, sharding
from sparkmill.llm.shared import send_package
from sparkmill.session import new_run_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    send_package(spark)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["the", "word", "straße", "x²", "\n"], k=rng.randint(1, 900)))) for i in range(60)]
    return spark.createDataFrame([*rows, (60, None), (61, ""), rows[5], (None, "no key")], "doc_id long, text string")


def test_token_ids_equal_the_reference_tokenizer():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = ["a", "B", " ", "  ", "\n", "\t", "é", "1", "²", "'s", "!", " ", " ", "\x85", "\x1c", "漢", "'ll"]
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        ids = np.frombuffer(packing.tokenizer(RANKS).encode(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_pack(docs):
    pieces = packing.pack(packing.token_pieces(docs, RANKS, 128), 128).toPandas()
    assert (pieces.ids.str.len() == 4 * pieces.length).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 128
    one = pieces[pieces.doc_id == 7].sort_values("start")
    text = docs.filter("doc_id = 7").first()["text"]
    assert b"".join(one.ids) == packing.tokenizer(RANKS).encode(text) + bytes(4)
    assert pieces.length.sum() > 0.97 * 128 * pieces.sequence_id.nunique()


def test_texts_are_cut_and_packed_by_one_function_a_task(docs, monkeypatch):
    plans, write = [], packing.written
    monkeypatch.setattr(packing, "written", lambda df, job: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, job))
    packed = packing.packed_texts(docs, RANKS, 128)
    assert plans[0].count("MapInArrow") == 1
    by_steps = packing.pack(packing.token_pieces(docs, RANKS, 128), 128)
    assert packed.schema == by_steps.schema
    assert sorted(map(str, packed.collect())) == sorted(map(str, by_steps.collect()))


def test_cutting_patterns_use_every_piece_once():
    rng = random.Random(1)
    for n in (1, 3, 40, 400):
        histogram = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(n)}
        used = {}
        for pattern, times in packing.cutting_patterns(histogram, 64):
            assert sum(size * count for size, count in pattern.items()) <= 64
            for size, count in pattern.items():
                used[size] = used.get(size, 0) + count * times
        assert used == histogram
    assert packing.cutting_patterns({}, 64) == []


def test_shards(spark, docs):
    folder = new_run_dir(spark, "maps")
    rows = sharding.shard_documents(docs, 4, folder).toPandas()
    assert len(rows) == docs.count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.place) == list(range(len(shard)))
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= rows["size"].max()
    assert len(sharding.load_map(spark, folder, 1).shard_of) == sharding.SLOTS


def test_growing_moves_few_slots():
    sizes = [random.Random(i).randint(1, 100) for i in range(500)]
    old = sharding.SlotMap.balanced(sizes, 9)
    new = old.rebalanced(sizes, 10)
    loads = [sum(s for s, shard in zip(sizes, new.shard_of, strict=True) if shard == k) for k in range(10)]
    assert new.version == 2 and max(loads) - min(loads) <= 100
    moved = sum(a != b for a, b in zip(old.shard_of, new.shard_of, strict=True))
    assert moved < 100


def test_chats(spark, monkeypatch):
    # Made-up chats: 1 and 4 are snapshots of 2, 5 repeats 3, and 6 differs in its last turn.
    talks = {1: ["a"], 2: ["a", "b", "c"], 3: ["x", None], 4: ["a", "b"], 5: ["x", None], 6: ["a", "b", "d"], 7: ["x", ""]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text) for c, texts in talks.items() for t, text in enumerate(texts)]
    rows += [rows[1], (None, 0, "user", "lost"), (9, None, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for block in (1024, 2):
        monkeypatch.setattr(chat, "BLOCK_TURNS", block)
        kept = {r["conv_id"] for r in chat.format_conversations(table).collect()}
        assert kept == {2, 3, 6, 7}
    monkeypatch.setattr(chat, "BLOCK_TURNS", 1024)
    turns = [r for r in chat.format_conversations(table).orderBy("turn").collect() if r["conv_id"] == 2]
    assert [r["turn"] for r in turns] == [0, 1, 2]
    assert "".join(r["text"] for r in turns) == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n<|im_start|>user\nc<|im_end|>\n"
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_a_long_chat_has_the_same_shape(spark):
    # Made-up chats: the second is a snapshot of the first.
    rows = [(c, t, "user", f"turn {t}") for c, n in ((1, 2500), (2, 1500)) for t in range(n)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r["conv_id"], r["turn"]) for r in got.orderBy("turn").collect()] == [(1, t) for t in range(2500)]
