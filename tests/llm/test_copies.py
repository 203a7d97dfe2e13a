"""Exact copies, near copies and repeated strings against plain Python over small made-up texts."""

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from sparkmill.llm import exact_dedup, near_duplicates, repeats, shared
from sparkmill.llm.shared import send_package

SCHEMA = "doc_id long, text string, size int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(n, shift=0):
    return " ".join(f"w{i * i % 97 + shift}x{i}" for i in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, short, empty, null and long ones, and repeated rows."""
    base = words(60)
    texts = ["A b c", "a B c", "a b", "", None, " ", base, base.upper(), base + " tail", "new " + base, words(60, 5), words(3000), words(3000) + " end", "Ä b", "ä b"]
    made = [(i, t, 1) for i, t in enumerate(texts)]
    return [*made, made[6], (None, "a b c", 1), (None, words(40, 9), 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    send_package(spark)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
@pytest.mark.parametrize("whole_run", [1, 1000])
def test_exact_duplicates(docs, rows, keep, whole_run, monkeypatch):
    monkeypatch.setattr(exact_dedup, "WHOLE_RUN", whole_run)
    got = exact_dedup.exact_duplicates(docs, keep=keep).collect()
    assert len(got) == len(rows)
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(key)
    choose = max if keep == "largest" else min
    for r in got:
        keys = groups[r["text_sha256"]]
        assert r["group_size"] == len(keys)
        assert r["keep_id"] == choose([k for k in keys if k is not None], default=None)
    for digest in groups:
        kept = [r for r in got if r["text_sha256"] == digest and r["kept"]]
        assert len(kept) == 1 and kept[0]["doc_id"] == kept[0]["keep_id"]


def test_only_copies_are_sliced(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "WHOLE_RUN", 3)
    # Made-up pages with one length, header and footer; the last is there five times.
    pages = ["head " * 50 + f"{min(i, 20):03}" + " foot" * 50 for i in range(25)]
    table = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    runs = exact_dedup._runs(table, "text", "doc_id", "largest").collect()
    assert {r["id"] for r in runs if r["slice"] >= 0} == set(range(20, 25))
    sizes = {r["doc_id"]: r["group_size"] for r in exact_dedup.exact_duplicates(table).collect()}
    assert sizes == {i: 1 if i < 20 else 5 for i in range(25)}


def test_without_duplicates_keeps_columns(docs, rows):
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({lower(text) for _, text, _ in rows})


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize(("block", "anchors"), [(2, 0), (2, 1), (512, 64)])
def test_near_duplicates(docs, rows, block, anchors, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "ANCHORS", anchors)
    sets = [(key, shingles(text)) for key, text, _ in rows]
    root = {key: key for key, _ in sets if key is not None}
    for _ in sets:
        for (a, s), (b, t) in itertools.combinations([x for x in sets if x[0] is not None and x[1]], 2):
            if 100 * len(s & t) >= 75 * len(s | t):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["component_id"] == root.get(r["doc_id"])
    assert sorted(r["n_shingles"] for r in got) == sorted(len(s) for _, s in sets)


@pytest.mark.parametrize("bucket_rows", [1, 4096])
def test_repeated_spans(spark, bucket_rows, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket_rows)
    send_package(spark)
    shared = words(30)
    # Made-up texts: a shared passage in three places, a periodic text, a copy, and short ones.
    texts = [shared + " one", "two " + shared + " two", words(40, 7) + shared[:150], "ab " * 80, words(80, 3), words(80, 3), "short", "", None]
    length = 100
    data = [(t or "").encode() for t in texts]
    places = {}
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((d, i))
    gone = {(d, i + k) for found in places.values() if len(found) > 1 for d, i in found for k in range(length)}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in repeats.repeated_spans(table, length).collect()}
    assert len(got) == len(texts)
    for d, text in enumerate(data):
        assert {i for s in got[d]["spans"] for i in range(s["from"], s["to"])} == {i for e, i in gone if e == d}
        left = bytes(c for i, c in enumerate(text) if (d, i) not in gone)
        assert got[d]["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_large_buckets_of_equal_strings_are_not_compared(spark, monkeypatch):
    compare = repeats._repeated_parts

    def small_only(length):
        parts = compare(length)

        def check(batches):
            held = list(batches)
            buckets = [b for batch in held for b in batch.column("bucket").to_pylist()]
            assert all(buckets.count(b) <= 2 for b in set(buckets))
            yield from parts(iter(held))

        return check

    monkeypatch.setattr(repeats, "BUCKET_ROWS", 2)
    monkeypatch.setattr(repeats, "_repeated_parts", small_only)
    send_package(spark)
    # Made-up texts: one passage in different surroundings.
    shared = words(30)[:120]
    table = spark.createDataFrame([(i, f"{i * 7919} {shared} {i * 104729}") for i in range(6)], "doc_id long, text string")
    for r in repeats.repeated_spans(table, 100).collect():
        assert sum(s["to"] - s["from"] for s in r["spans"]) >= 120


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.exact_duplicates, near_duplicates.near_duplicates, repeats.repeated_spans):
        assert operator(empty).count() == 0


def test_rows_without_a_match_are_not_shuffled(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("text").alias("bits"))
    keys = spark.range(0, 40_000, 100).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    likely, others = shared.split_by_keys(rows, keys, "k")
    assert likely.columns == others.columns == rows.columns
    assert likely.join(keys, "k", "left_semi").count() == 199
    assert 200 <= likely.count() < 3_000
    assert likely.count() + others.count() == 20_000
    assert others.filter("k is null or k % 100 = 0").isEmpty()
    left = shared.without_keys(rows, keys, "k")
    # A null key equals nothing, so its row stays.
    assert left.count() == 20_000 - 199 and left.filter("k % 100 = 0").isEmpty()
