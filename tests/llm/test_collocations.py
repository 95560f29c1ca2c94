"""Phrases of several words, against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from kopascore.llm import collocations


def plain_collocations(rows: list, least: int, first: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * found[q]}
        scored = []
        for p in found.keys() - inside:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Random texts over few words, so that many phrases repeat."""
    r = random.Random(seed)
    words = ["the", "The", "of", "é", "ß", "a", "b", "new", "york", "|", "-", "İ"]
    marks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", "?", " ;", " "]
    return [(r.choice(["en", "de", None]), "".join(r.choice(words) + r.choice(marks) for _ in range(r.randint(0, 60)))) for _ in range(n)]


def test_collocations_equal_a_full_count(spark, monkeypatch):
    rows = made_up_texts(1, 120) + [("en", None), ("en", ""), (None, " . "), ("und", "the of"), ("fr", "seul")]
    rows += [("en", "new york city " * 40)] * 3 + [("en", "long " * 3000)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, f long, phrase string").repartition(4)
    want = plain_collocations(rows, 4, 50)
    assert {r[0] for r in want} == {"en", "de", "und"} and len(want) > 60
    assert sorted(map(tuple, collocations.collocations(docs, 4, 50).collect())) == want
    # Counts don't depend on how much text meets in one task.
    monkeypatch.setattr(collocations, "READ", 300)
    monkeypatch.setattr(collocations, "MEET", 500)
    assert sorted(map(tuple, collocations.collocations(docs, 4, 50).collect())) == want


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([("en", None), (None, " ")], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.where("false")).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_equal_parts_are_counts_at_every_depth(monkeypatch):
    monkeypatch.setattr(collocations, "SMALL", 20)
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 6, (900, 3)) ** 2
    keys[rng.random(900) < 0.2, 2] = -1
    weights = rng.integers(1, 4, 900)
    want = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        for depth in range(1, 4 if row[2] >= 0 else 3):
            want[tuple(row[:depth])] += weight
    found = [(tuple(keys[row, :depth].tolist()), n) for row, depth, n in collocations.frequent_prefixes(keys, weights, 12)]
    assert len(found) == len(dict(found)) and dict(found) == {p: n for p, n in want.items() if n >= 12}
