"""Find licence notices: phrases word by word, and templates by set similarity.

A text block is a run of words little longer than the template, wherever lines
break.  It meets the template when it holds at least ``THRESHOLD`` of the
template's distinct words, the one that names the licence among them.  This is an exact similarity join: template words
are ordered by how rare they are in the whole corpus, and a run can only
qualify if it holds one of the few rarest, behind which enough template words
are left (prefix and positional filter), and holds enough template words with
repeats counted (length filter).  Only such runs are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm import wordscan

#: Phrases that count wherever their words stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices as projects print them, and their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This work is dedicated to the public domain under CC0": "cc0",
}
#: Words that name a licence: a notice whose template holds one must hold it too.
NAMES = {"apache", "cc0", "mit", "mozilla", "nc", "sa"}
THRESHOLD = 0.8


def _hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, in order."""
    return np.concatenate([w.windows(1)[0] for _, _, w in wordscan.scan(pa.array([text]), wordscan.ALNUM)])


def word_frequencies(docs: DataFrame, words: np.ndarray, text: str = "text") -> np.ndarray:
    """How often each of the given word hashes occurs in all documents."""
    known = np.sort(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for _, _, run in wordscan.scan(batch.column(0), wordscan.ALNUM):
                hashes = run.windows(1)[0]
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "n"])

    counted = docs.select(docs[text]).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = np.zeros(len(known), dtype=np.int64)
    for r in counted.collect():
        total[r["word"]] = r["n"]
    return total[np.searchsorted(known, words)]


class Templates:
    """Templates as sets of words, with the rare words of which a match needs one, and the names that it needs."""

    def __init__(self, templates: dict[str, str], threshold: float, frequency: dict[int, int], names: set[str]):
        self.labels = list(templates.values())
        spoken = [_hashes(template).tolist() for template in templates]
        self.known = np.array(sorted({w for words in spoken for w in words}), dtype=np.uint64)
        self.holds = np.zeros((len(spoken), len(self.known)), dtype=bool)
        self.rare = np.zeros_like(self.holds)
        self.size, self.need, self.reach, self.names = [], [], [], []
        names = {int(_hashes(name)[0]) for name in names}
        for t, said in enumerate(spoken):
            words = sorted(set(said), key=lambda w: (frequency.get(w, 0), w))
            need = max(1, math.ceil(threshold * len(words) - 1e-9))
            self.size.append(len(words))
            self.need.append(need)
            # As many words may stand between those of a notice as may be missing.
            self.reach.append(math.ceil(len(said) / threshold - 1e-9))
            at = np.searchsorted(self.known, np.array(words, dtype=np.uint64))
            self.holds[t, at] = True
            self.names.append(set(at[[w in names for w in words]].tolist()))
            self.rare[t, at[: len(words) - need + 1]] = True
        # Notices of one family differ in a word or two: the text of a relative alone meets the template.
        self.relatives = [
            [u for u in range(len(spoken)) if u != t and (self.holds[t] & self.holds[u]).sum() >= self.need[t]]
            for t in range(len(spoken))
        ]

    def match(self, hashes: np.ndarray, first: np.ndarray) -> list[dict[int, tuple[int, float]]]:
        """For each template, the runs of words that meet it.

        ``first`` bounds the texts among the words.  A run is named by its first
        template word and gives its last one and the share of words it holds.
        """
        spot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        place = np.flatnonzero(self.known[spot] == hashes)
        word = spot[place]
        stop = first[np.searchsorted(first, place, side="right")]
        met: list[dict[int, tuple[int, float]]] = []
        for t, need in enumerate(self.need):
            met.append({})
            own = self.holds[t, word]
            at, which = place[own], word[own]
            rare = np.concatenate([[0], np.cumsum(self.rare[t, which])])
            if not rare[-1]:
                continue
            begin = np.arange(len(at))
            end = np.searchsorted(at, np.minimum(at + self.reach[t], stop[own]))
            for i in np.flatnonzero((end - begin >= need) & (rare[end] > rare[begin])).tolist():
                have = set(which[i : end[i]].tolist())
                if len(have) >= need and self.names[t] <= have:
                    met[t][int(at[i])] = int(at[end[i] - 1]), len(have) / self.size[t]
        return met

    def closer(self, met: list[dict[int, tuple[int, float]]], t: int, begin: int, last: int, share: float) -> bool:
        """Whether a relative of a template is closer to a run that covers the same words."""
        return any(
            start in met[u] and met[u][start][0] >= last and met[u][start][1] > share
            for u in self.relatives[t]
            for start in range(last - self.reach[u] + 1, begin + 1)
        )


def scan_licenses(
    docs: DataFrame, text: str = "text", key: str = "doc_id", phrases: dict[str, str] | None = None,
    templates: dict[str, str] | None = None, threshold: float = THRESHOLD, names: set[str] | None = None,
) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``key``, ``n_words``, ``n_base`` (places of all phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase,
    null without one), ``base_labels``, ``labels`` (with those of templates)
    and ``score``, the largest share of a template's words in one run, or 1
    with a phrase.  A null or empty text has no words, no labels and score 0;
    repeated rows each give a row.  A template's words may vary up to the
    threshold, but not those of ``names``, which tell one licence from another.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    vocabulary = np.unique(np.concatenate([_hashes(t) for t in templates]))
    counts = word_frequencies(docs, vocabulary, text)
    wanted = Templates(templates, threshold, dict(zip(vocabulary.tolist(), counts.tolist(), strict=True)), NAMES if names is None else names)
    spoken = [(_hashes(p), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            data, offsets = wordscan.text_bytes(batch.column(1))
            for a, b in wordscan.runs(offsets):
                run = wordscan.Words(data, offsets, a, b, wordscan.ALNUM)
                rows += _scan_run(run, wanted, spoken)
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(docs[key], docs[text]).mapInArrow(scan, schema)


def _scan_run(run: wordscan.Words, wanted: Templates, spoken: list[tuple[np.ndarray, str]]) -> list[tuple]:
    """The result row of every text in a run."""
    n = len(run.first) - 1
    hashes = run.windows(1)[0]
    base: list[set[str]] = [set() for _ in range(n)]
    places: list[list[int]] = [[] for _ in range(n)]
    for phrase, label in spoken:
        at = np.flatnonzero(hashes == phrase[0])
        at = at[at + len(phrase) <= len(hashes)]
        for i, word in enumerate(phrase[1:], 1):
            at = at[hashes[at + i] == word]
        row = np.searchsorted(run.first, at, side="right") - 1
        inside = at + len(phrase) <= run.first[row + 1]
        for r, word in zip(row[inside].tolist(), at[inside].tolist(), strict=True):
            base[r].add(label)
            places[r].append(word - int(run.first[r]))

    labels, score = [set(x) for x in base], [float(bool(x)) for x in base]
    met = wanted.match(hashes, run.first)
    for t, label in enumerate(wanted.labels):
        for begin, (last, share) in met[t].items():
            r = int(np.searchsorted(run.first, begin, side="right")) - 1
            score[r] = max(score[r], share)
            if label not in labels[r] and not wanted.closer(met, t, begin, last, share):
                labels[r].add(label)
    counts = np.diff(run.first).tolist()
    return [
        (counts[i], len(places[i]), min(places[i], default=None), max(places[i], default=None), ",".join(sorted(base[i])), ",".join(sorted(labels[i])), score[i])
        for i in range(n)
    ]
