"""Operators on single texts and on small corpora, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import json
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kopascore.llm import html_text, line_rules, packing, personal_data, quality, repeats, simhash, vector_search, word_bpe

COLUMNS = "doc_id long, text string, spans string, key int"  # two columns whose names operators use themselves


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghé") for _ in range(r.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows; all text is made up."""
    shared = words(1, 90)
    rows = [(i, words(100 + i, 60 + i)) for i in range(20)]
    rows += [(20 + i, f"{words(200 + i, 40)} {shared} {words(300 + i, 40)}") for i in range(6)]
    rows += [(30 + i, rows[3][1]) for i in range(5)] + [(40, rows[4][1] + " more"), (41, rows[4][1].replace("a", "a", 1) + " x")]
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, "é" * 3000), (54, "#" * 1500), (55, "word"), (55, "word"), (56, words(9, 30_000))]
    return spark.createDataFrame([(i, t, None, None) for i, t in rows], COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def components(items: dict, linked) -> dict:
    root = {i: i for i in items}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(items)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if linked(items[i], items[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def plain_simhash(text: str) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not tokens:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in range(max(1, len(tokens) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_components_of_close_fingerprints(docs, nothing):
    prints = {r.doc_id: plain_simhash(r.text or "") for r in docs.collect()}
    roots = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert by_id(simhash.near_duplicates(docs)) == {i: (f"{p:016x}", roots[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(roots.values())


def test_one_row_of_each_group_of_copies_is_kept(spark):
    """Documents that come twice, with and without an id, and one id with two texts; all made up."""
    text = [words(8000 + i, 200) for i in range(5)]
    rows = [(1, text[0])] * 2 + [(2, text[0]), (None, text[0])] + [(None, text[1])] * 3 + [(4, text[2]), (4, text[3]), (3, text[3]), (5, text[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = {(1, text[0]), (None, text[1]), (4, text[2]), (3, text[3]), (5, text[4])}
    assert kept.count() == 5 and set(map(tuple, kept.collect())) == expected
    assert {r.text for r in repeats.remove_repeats(kept).collect()} == set(text)


def test_large_groups_of_close_fingerprints_are_linked_in_blocks(spark):
    r = random.Random(4)
    prints = {(r.getrandbits(32) << 32 | 7) ^ (1 << r.randrange(64)) for _ in range(20)}
    prints |= {7 ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    nodes = {i: p for i, p in enumerate(sorted(prints))}
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in nodes.items()], "fingerprint long, node long")
    expected = components(nodes, lambda a, b: (a ^ b).bit_count() <= 3)
    for block in (20, simhash.BLOCK):
        found = dict(simhash.connected_components(simhash.close_fingerprints(df, block=block), "u", "v").collect())
        assert {i: found.get(i, i) for i in nodes} == expected


def plain_repeats(rows, length=400):
    data = [(r.doc_id, (r.text or "").encode()) for r in rows]
    seen = Counter(b[i : i + length] for _, b in data for i in range(len(b) - length + 1))
    out = {}
    for doc_id, b in data:
        mask = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        kept = bytes(x for x, gone in zip(b, mask) if not gone)
        out[doc_id] = (len(b), sum(mask), len([x for x in bytes(mask).split(b"\0") if x]), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))
    return out


def test_repeated_passages_match_a_count_of_all_strings(docs, nothing, monkeypatch):
    small = docs.where("doc_id <> 56")
    monkeypatch.setattr(repeats, "read_corpus", lambda spark, folder: small)
    assert by_id(repeats.repeated_passages(docs.sparkSession, "")) == plain_repeats(small.collect())
    assert repeats.remove_repeats(nothing).count() == 0
    left = by_id(repeats.remove_repeats(small).select("doc_id", "text"))
    assert left[50] == (None,) and left[53] == ("",) and left[55] == ("word",)


def test_strings_with_equal_bytes_on_different_sides_are_no_repeats(spark):
    """Pairs share 393 bytes; one text has seven dashes before them, the other behind; made up."""
    rows = []
    for i in range(60):
        shared = words(9000 + i, 200).replace("é", "e")[:393]
        rows.append((2 * i, f"{words(9100 + i, 80)}0-------{shared}1{words(9200 + i, 80)}"))
        rows.append((2 * i + 1, f"{words(9300 + i, 80)}2{shared}-------3{words(9400 + i, 80)}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeats.repeated_spans(df).count() == 0


def test_texts_are_taken_apart_a_few_at_a_time():
    batches = [pa.record_batch({"key": range(n)}) for n in (1200, 0, 3)]
    found = list(repeats.slices(iter(batches), 500))
    assert [b.num_rows for b in found] == [500, 500, 200, 3] and found[1]["key"][0].as_py() == 500


def test_packing_places_every_token_once(docs, nothing):
    path = packing.vocabulary_file()
    reference = Tokenizer.from_file(path)
    rows = sorted(packing.pack(docs.where("doc_id <> 55"), path).collect())
    for r in docs.where("doc_id <> 55").collect():
        ids = np.array([*reference.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = [x for x in rows if x.doc_id == r.doc_id]
        assert [x.piece for x in own] == list(range(len(own))) and sum(x.length for x in own) == len(ids)
        assert all(x.length == 1024 for x in own[1:])
        assert all(x.ids_crc32 == zlib.crc32(ids[x.start : x.start + x.length].tobytes()) for x in own)
    end: dict[int, int] = {}
    for x in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == end.get(x.sequence_id, 0)
        end[x.sequence_id] = x.offset + x.length
    assert max(end.values()) <= 1024
    assert packing.pack(nothing, path).count() == 0


def test_exact_complements_leave_no_gap():
    counts = np.zeros(101, np.int64)
    counts[[100, 70, 30, 50, 25, 40, 35]] = [3, 5, 5, 2, 4, 6, 6]
    plan = packing.plan_sequences(counts)
    used = Counter({n: 0 for n in range(101)})
    for lengths, times in plan:
        assert sum(lengths) <= 100
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert [used[n] for n in range(101)] == counts.tolist()
    assert sum(times for _, times in plan) == -(-int((counts * np.arange(101)).sum()) // 100)


def test_gaps_take_all_pieces_that_fit():
    for small, sequences in ((200, 100), (201, 101), (3, 100)):
        counts = np.zeros(1025, np.int64)
        counts[[600, 200]] = 100, small
        plan = packing.plan_sequences(counts)
        assert sum(times for _, times in plan) == sequences and all(sum(lengths) <= 1024 for lengths, _ in plan)
        assert [sum(times * lengths.count(n) for lengths, times in plan) for n in (600, 200)] == [100, small]


def test_personal_data_is_what_the_patterns_find():
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    phone = r"\+[0-9][\x20().0-9-]+[0-9]"
    digits = lambda s: re.sub("[^0-9]", "", s)
    automaton, r = personal_data.anchors(), random.Random(5)
    for _ in range(3000):
        text = "".join(r.choice("ab1234567.@+- ()") for _ in range(60))
        expected = [("email", *m.span()) for m in re.finditer(email, text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        expected += [("phone", *m.span()) for m in re.finditer(phone, text) if 9 <= len(digits(m[0])) <= 15]
        assert [s for s in personal_data.find_spans(text, automaton) if s[0] in personal_data.BASE_KINDS] == expected


def test_personal_data_is_masked(spark):
    # Made-up credentials and numbers.
    text = 'Mail é.jo@ex.org or +44 (20) 7946 0999, token = "abc123abc123abc", IBAN GB82 WEST 1234 5698 7654 32'
    df = spark.createDataFrame([(1, text), (2, None), (3, "none here")], "doc_id long, text string")
    assert by_id(personal_data.mask_personal_data(df)) == {
        1: ('Mail é<email> or <phone>, token = "<secret>", IBAN <iban>',), 2: (None,), 3: ("none here",),
    }


def test_word_bpe_equals_the_tokenizers_library():
    path = packing.vocabulary_file(word_bpe.VOCABULARY)
    reference = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = word_bpe.WordEncoder(json.load(f))
    r = random.Random(6)
    texts = ["", " ", "It's ΑΣ ΣΑΣ. İ é 12³ <|endoftext|>Next\x1cone\x85", "a" * 5000]
    texts += ["".join(r.choice("aabthe n's1!éЖ漢") for _ in range(80)) for _ in range(500)]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == reference.decode(expected, skip_special_tokens=False)


def test_line_rule_counts():
    text = "one two three one two three\nx\nx\n \n# a|b\n" + "A full sentence, with a stop. " * 3
    assert line_rules.counts("") == (0, 0, 0, 0, 0)
    n, chars, symbols, lines, repeated = line_rules.counts(text)
    assert (n, symbols, lines) == (len(text.split()), 2, 1) and chars == len("".join(text.split())) and repeated == 6 + 18
    assert line_rules.clean_text("Home | News | Sport | More\nA sentence stays.") == ("A sentence stays.", pytest.approx(26 / 43))


def test_documents_are_judged_after_cleaning(docs, nothing):
    found = by_id(line_rules.judge(docs).select("doc_id", "base_failed", "kept"))
    assert found[50] == found[51] == found[54] == (True, False)
    assert found[5] == (False, False)  # 65 words without a stop
    assert line_rules.clean_documents(docs).columns == docs.columns and line_rules.judge(nothing).count() == 0


def test_boilerplate_is_learned_from_lines_with_ever_new_neighbours(spark):
    prose, more = (" ".join(f"{word}{i}," for i in range(40)) for word in ("Wort", "Satz"))
    notice, copied = " Alle Rechte vorbehalten ", "Diese Zeile steht nur in Kopien."
    texts = [f"{prose} {i}\n{notice}\n{i} {more}" for i in range(25)] + [f"Anfang\n{copied}\nEnde"] * 40 + ["", None, "\n" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    recurring = line_rules.recurring_lines(docs)
    assert len(recurring) == 1 and line_rules.recurring_lines(docs, 26) == frozenset()
    assert line_rules.bad_line(notice, recurring) and not line_rules.bad_line(copied, recurring) and not line_rules.bad_line(notice)
    clashing = docs.where("doc_id = 3").withColumns({"doc": F.lit(1), "found": F.lit(2)})
    assert line_rules.clean_documents(clashing).collect()[0].asDict() == {"doc_id": 3, "text": texts[3], "doc": 1, "found": 2}


def test_learned_lines_beyond_those_sent_to_every_task_count_too(spark, monkeypatch):
    """Two notices, of which neither is frequent enough to be sent to every task; made up."""
    monkeypatch.setattr(line_rules, "MAX_LEARNED", 1)
    one, two, three = (" ".join(f"{word}{i}," for i in range(60)) for word in ("Wort", "Satz", "Teil"))
    texts = [f"{one} {i}\n Nur zur Ansicht \n{i} {two}\nBitte nicht falten\n{three} {i}" for i in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert line_rules.recurring_lines(docs) == frozenset()
    assert by_id(line_rules.clean_documents(docs)) == {i: (f"{one} {i}\n{i} {two}\n{three} {i}",) for i in range(25)}
    assert all(r.lost > 0 for r in line_rules.judge(docs).collect())


def test_main_text_of_pages():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, ok?</div>
    <article><h1>A &amp; B</h1><p>First,   with <b>bold</b>; and more.<p>Short.<div class="ad">Buy!</div></article>
    <div id="comments"><p>Nice, thanks!</p></div><footer>End</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst, with bold; and more.\nShort."
    assert html_text.main_text("") == "" and html_text.main_text("a < b") == "a < b"
    assert html_text.main_text("<div id=menu>x</div><div class=body><h2>Title</h2><p>Some text, long enough. More.</p></div>").startswith("Title\n")


def test_names_alone_do_not_drop_an_article():
    text = "<p>Some text, long enough. More of it, too.</p>"
    kept = "Some text, long enough. More of it, too."
    for page in (
        f'<article class="post has-sidebar">{text}</article>',
        f'<div class="layout no-comments">{text}</div>',
        f'<main id="search-guide">{text}</main>',
        f'<main id="search">{text}</main>',
        f'<div class="sidebar"><div><article class="sponsored">{text}</article></div></div><p>End</p>',
    ):
        assert html_text.main_text(page) == kept, page
    parts = f'<h2 id="search">Search</h2>{text}<section id="related-work">{text}</section><section id="comments">{text}</section>'
    assert html_text.main_text(f"<article>{parts}</article>") == "\n".join(["Search", kept, kept, kept])
    beside = '<div class="share-buttons">Share, now!</div><div id="comment-list"><article class="comment"><p>Nice.</p></article></div>'
    assert html_text.main_text(f"<article>{text}{beside}</article>") == kept


def test_an_article_keeps_its_short_parts():
    long = "<p>A long paragraph, with many words; and stops. It goes on, and on.</p>" * 4
    parts = f'<h1>Title</h1><div class="lead"><p>Lead</p></div><div class="body">{long}</div><div class="end"><p>End</p></div>'
    for mark in ("article", "main"):
        lines = html_text.main_text(f"<div><p>Before</p></div><{mark}>{parts}</{mark}><div><p>After</p></div>").split("\n")
        assert lines[:2] == ["Title", "Lead"] and lines[-1] == "End" and len(lines) == 7
    lines = html_text.main_text(f'<div><p>Before</p></div><h1>Title</h1><div class="body">{long}</div><div><p>After</p></div>').split("\n")
    assert lines[0] == "Title" and len(lines) == 5


def test_nearest_vectors_are_exact(spark):
    r = np.random.default_rng(7)
    rows = [(i, r.normal(0, 0.2, 16).tolist()) for i in range(300)] + [(300, [0.1] * 16), (301, [0.1] * 16)]
    odd = [(302, None), (303, [None] * 16), (304, [float("nan")] * 16), (305, [float("inf")] * 16), (None, [9.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    scores, expected = whole @ whole.T, []
    for q in range(0, len(rows), 20):
        best = sorted((-scores[q, j], j) for j in range(len(rows)) if j != q)[:20]
        expected += [(q, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, vector_search.nearest(df, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)
    assert vector_search.nearest(df.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_quality_is_learned(spark):
    good = [(i, words(i, 80).capitalize() + ".", 1) for i in range(240)]
    bad = [(1000 + i, " | ".join(words(500 + i, 60).split()) + " %%% !!!", 0) for i in range(120)]
    df = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    docs, labels = df.select("doc_id", "text"), df.selectExpr("doc_id", "label as quality")
    held = [r for r in quality.quality_scores(docs, labels).join(labels, "doc_id").collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in held) and len(held) > 40
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert quality.keep_good(docs, labels).columns == docs.columns
    empty = quality.quality_scores(docs.where("doc_id < 3"), labels.where("false")).collect()
    assert [r.score for r in empty] == [0.5] * 3
