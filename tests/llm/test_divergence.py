"""Source divergence against plain Python with whole numbers of any size."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from sparkmill.llm import divergence
from sparkmill.llm.shared import read_table


def plain_divergence(rows, least=10, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())
        # bytes.lower changes A-Z only.
        terms = [t.lower() for t in terms]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))

    def difference(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        held = {s: counts[a, s] for a, s in counts if a == lang}
        whole = sum(held.values(), Counter())

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, q = {s: shares(found) for s, found in held.items()}, shares(whole)
        for s, p in own.items():
            pairs = sorted((-sum(difference(p[t], own[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((-difference(p[t], q[t]), t) for t in kept if held[s][t] and p[t] > q[t])[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_equals_plain_python(spark, odd):
    docs = read_table(spark, odd, "documents").select("text", "lang", "source")
    # Made-up texts: terms of 1 to 70 letters around the packed lengths, and groups without terms.
    made = [(" ".join("Äbcdefgh"[i % 3 : 8] * n + "x" * (n % 9) for n in range(1, 9)) + " İ ß", "xx", f"s{i % 3}") for i in range(40)]
    made += [("12 34", "yy", "a"), ("", "yy", "b"), (None, "yy", None), ("word", "zz", "only")]
    docs = docs.union(spark.createDataFrame(made, docs.schema)).withColumns({"term": F.lit(1), "n": F.lit(2), "item": F.lit(3)})
    want = plain_divergence([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want


def test_counts_do_not_depend_on_how_texts_are_cut(monkeypatch):
    # Made-up texts; the same terms come in several languages and sources.
    texts = ["Aa aa b", None, "", "b b " + "long" * 9 + " aa", "ü " * 50, "exactly8 exactlyy sixteenletterssi sixteenletterss"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts * 4), pa.array((["x"] * 6 + ["y"] * 6) * 2), pa.array(["s", None] * 12)], names=["t", "l", "s"])
    found = []
    for run_bytes in (1, 64, 1 << 22):
        monkeypatch.setattr(divergence, "RUN_BYTES", run_bytes)
        total = defaultdict(lambda: (0, 0))
        for part in divergence._counted(iter([batch])):
            for r in part.to_pylist():
                key = r["lang"], r["source"], r["term"]
                total[key] = total[key][0] + r["n"], total[key][1] + r["docs"]
        found.append(dict(total))
    assert found[0] == found[1] == found[2]
    assert found[0]["x", "s", "aa"] == (4, 2) and found[0]["x", "s", ""] == (0, 0)


def test_no_documents(spark, odd):
    assert divergence.source_divergence(read_table(spark, odd, "documents").limit(0)).count() == 0


def test_shares_of_large_counts(spark):
    rows = [(n, total, v) for n in (0, 1, 10**14) for total in (0, 7, 2 * 10**14) for v in (1, 10**6)]
    table = spark.createDataFrame(rows, "n long, total long, v long")
    got = table.select("n", "total", "v", divergence._share(F.col("n"), F.col("total"), F.col("v")).alias("p")).filter("n <= total").collect()
    assert got and all(r["p"] == 1 + 10**9 * (r["n"] + 2) // (r["total"] + 2 * r["v"]) for r in got)
