"""Benchmark passages and licences against plain Python, and classifiers by held-out accuracy."""

import re

import pytest

from sparkmill.llm import decontaminate, licenses, queries
from sparkmill.llm.shared import read_table, send_package


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_passages(spark, odd, block_bytes, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    docs = read_table(spark, odd, "documents").select("doc_id", "text")
    items = read_table(spark, odd, "benchmark").limit(4).union(spark.createDataFrame([(900, "the of"), (901, None), (902, "")], "item_id long, text string"))
    items = spark.createDataFrame(items.collect(), items.schema)
    windows = {}
    for item, text in items.collect():
        found = words(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i : i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in decontaminate.find_passages(docs, items).collect():
        found, hit, held = words(texts[r["doc_id"]]), set(), set()
        for n in sizes:
            for i in range(len(found) - n + 1):
                if (w := tuple(found[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    held |= windows[w]
        assert (r["n_words"], r["n_hit"]) == (len(found), len(hit))
        assert {m["item_id"] for m in r["matches"]} == held


def test_licenses(spark):
    send_package(spark)
    texts = {
        1: "Intro\nLicensed under CC BY-NC 4.0.\nAll rights\nreserved!",
        2: "Released under the MIT License.",
        3: "released license mit the\nunder",
        4: None,
        5: "",
        6: "GNU General Public License, cc by cc-by",
        7: "released license mit the\nother",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(table).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 3, 8, "cc-by,cc-by-nc,reserved")
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["labels"], got[2]["score"]) == (0, None, "mit", 1.0)
    assert (got[3]["labels"], got[3]["score"]) == ("mit", 1.0)
    assert (got[7]["labels"], got[7]["score"]) == ("mit", 0.8)
    assert [(got[k]["n_words"], got[k]["labels"], got[k]["score"]) for k in (4, 5)] == [(0, "", 0.0)] * 2
    assert (got[6]["n_base"], got[6]["base_labels"]) == (3, "cc-by,gpl")


def test_every_license_of_a_text_counts(spark):
    send_package(spark)
    # Made-up notices.
    texts = {
        "Released under the MIT License. Licensed under the Apache License, Version 2.": "apache-2.0,mit",
        "Licensed under CC BY-SA 4.0. Released under the MIT License.": "cc-by,cc-by-sa,mit",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-SA 4.0.": "cc-by,cc-by-nc,cc-by-sa",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(table).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_licenses_across_line_breaks(spark):
    send_package(spark)
    # Made-up texts: wrapped notices, and the words of one scattered over a line.
    texts = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "# This Source Code Form\n# is subject to the\n# terms of the Mozilla\n# Public License": "mpl",
        "released " + "so " * 20 + "under the " + "so " * 20 + "mit " + "so " * 20 + "license": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(table).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_a_license_is_named_by_its_own_word(spark):
    send_package(spark)
    # Made-up notices that differ from a template in the one word that matters.
    texts = {
        "Licensed under CC BY 4.0.": "cc-by",
        "Released under the BSD License": "",
        "Released under the GNU General Public License": "gpl",
        "Released under the Apache License, Version 2.0.": "apache-2.0",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(table).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def plain_labels(text):
    """Labels by comparing every run of words with every template."""
    said, out = words(text), set()
    met = {}
    for template, label in licenses.TEMPLATES.items():
        wanted = words(template)
        need, reach = -(-len(set(wanted)) * 4 // 5), -(-len(wanted) * 5 // 4)
        names = {w for w in wanted if w.decode() in licenses.NAMES}
        for i, word in enumerate(said):
            run = said[i : i + reach]
            have = set(run) & set(wanted)
            if word in have and len(have) >= need and names <= have:
                last = max(j for j, w in enumerate(run) if w in have) + i
                met.setdefault((template, label), []).append((i, last, len(have) / len(set(wanted))))
    for (template, label), found in met.items():
        for i, last, share in found:
            relatives = (
                r for (other, _), runs in met.items() if other != template
                and len(set(words(other)) & set(words(template))) >= -(-len(set(words(template))) * 4 // 5) for r in runs
            )
            if not any(a <= i and b >= last and s > share for a, b, s in relatives):
                out.add(label)
    joined = b" " + b" ".join(said) + b" "
    out |= {label for phrase, label in licenses.PHRASES.items() if b" " + phrase.encode() + b" " in joined}
    return ",".join(sorted(out))


def test_licenses_equal_a_full_comparison(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert any(got.values()) and got == {k: plain_labels(t) for k, t in texts.items()}


@pytest.mark.parametrize(("job", "label", "least"), [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.97)])
def test_classifiers_on_held_out_labels(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    scores = job(spark, folder).toPandas()
    assert scores.score.between(0, 1).all() and len(scores) == read_table(spark, folder, "documents").count()
    held = scores[scores.held_out].merge(read_table(spark, folder, "labels").toPandas(), on="doc_id")
    assert (held.predicted == held[label]).mean() >= least
    assert (held.predicted == held[label])[held[label] == (label == "quality")].mean() >= 0.9


def test_classifiers_without_labels(spark, odd):
    docs, labels = read_table(spark, odd, "documents").limit(20), read_table(spark, odd, "labels").limit(0)
    assert {r["quality_score"] for r in queries.quality.score_quality(docs, queries.quality.fit_quality(docs, labels)).collect()} == {1.0}
    assert max(r["score"] for r in queries.toxicity.score_toxicity(docs, queries.toxicity.fit_toxicity(docs, labels)).collect()) < 1e-6
