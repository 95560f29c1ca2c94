"""Groups of documents with nearly the same word shingles, against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from kopascore.llm import overlap


def plain_groups(rows: list[tuple]) -> dict:
    """(size of the set, smallest document reachable) for every document, from all pairs of sets."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    reached = {doc: doc for doc in sets}
    order = sorted(sets)
    for n, a in enumerate(order):
        for b in order[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and reached[a] != reached[b]:
                low, high = sorted((reached[a], reached[b]))
                reached = {doc: low if to == high else to for doc, to in reached.items()}
    return {doc: (len(sets[doc]), reached[doc]) for doc in sets}


def made_up_copies(seed: int) -> list[tuple]:
    """Random texts, and copies of some with one to four words changed; no original is needed for a group."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(6))
    rows, line = [], " ".join(word() for _ in range(12))
    for _ in range(8):
        text = [word() for _ in range(r.choice([9, 40, 70, 200]))]
        for _ in range(25):
            copy = list(text)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    # One line that many otherwise unlike documents share.
    rows += [f"{line} {' '.join(word() for _ in range(r.randint(0, 9)))}" for _ in range(60)]
    rows += [None, "", " \n\t", "word", "Word", "one two three four", "one two three four five", *["same " * 900] * 3]
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [overlap.BLOCK, 7])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK", block)
    monkeypatch.setattr(overlap, "PARTNERS", block)
    rows = made_up_copies(block)
    docs = spark.createDataFrame([(*row, 1, b"x") for row in rows], "doc_id long, text string, n int, digest binary").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.similar_documents(docs).collect()}
    want = plain_groups(rows)
    assert got == want and 20 < len({g for _, g in want.values()}) < 230


def test_repeated_rows_and_empty_tables(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (7, "u v w x y"), (3, "u v w x y"), (None, "u v w x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, overlap.similar_documents(docs).collect()), key=str)
    assert got == sorted([(7, 2, 3), (7, 2, 3), (7, 1, 3), (3, 1, 3), (None, 1, 3), (None, 0, None)], key=str)
    assert overlap.similar_documents(docs.where("false")).count() == 0
