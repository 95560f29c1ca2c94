"""Find the fixed phrases of each language: words that stand together far more often than alone.

Every word of a text starts a suffix, of which the first words matter.  Tasks
count equal suffixes of their texts and deal them out by language and leading
words, so that all suffixes with the same start meet.  There the suffixes are
sorted word by word with a three-way quicksort: the part equal to the pivot is
a phrase, the part's size its count, and a part too small to hold a frequent
phrase is given up unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from kopascore.llm.texts import Scratch, read_corpus, text_or_empty

LEAST = 10
FIRST = 2000
MAX_WORDS = 3
# Text that a task reads before it passes on counts, and text whose suffixes meet in one group, in characters.
READ = 4_000_000
MEET = 8_000_000
# Parts of fewer suffixes are sorted at once.
SMALL = 2048
_GAP, _END = 32, 10
# Lower case for A to Z, one byte for all that separates words, one for all that ends a piece.
_FOLD = bytes(_END if b in b".,;:!?\n\v\f\r" else _GAP if b in b" \t" else ord(chr(b).lower()) if b < 128 else b for b in range(256))
SUFFIXES = "lang string, route int, n_words long, suffixes binary"
PHRASES = "lang string, size int, phrase string, f long"


def _words(text: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of a text as numbers from 1, the words by number, and the piece of text that each is in."""
    data = np.frombuffer(text.translate(_FOLD), np.uint8)
    inside = (data != _GAP) & (data != _END)
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    offsets = np.r_[np.cumsum(inside, dtype=np.int32)[starts] - 1, inside.sum()].astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    pieces = np.cumsum(data == _END, dtype=np.int32)[starts]
    return words.indices.to_numpy() + 1, pa.concat_arrays([pa.nulls(1, pa.large_binary()), words.dictionary]), pieces


def _packed(words: pa.Array, columns: list[np.ndarray], counts: np.ndarray) -> bytes:
    batch = pa.record_batch([*(words.take(pa.array(c)) for c in columns), pa.array(counts)], names=["w1", "w2", "w3", "n"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _routed(text: bytes, groups: int) -> Iterator[tuple[int, int, bytes]]:
    """(route, words, packed suffixes with counts) of a text: phrases by their first two words, single words below zero."""
    ids, words, pieces = _words(text)
    if not len(ids):
        return
    size = len(words)
    hashes = np.array([0, *(xxh64_intdigest(w) for w in words[1:].to_pylist())], np.uint64)
    after = [np.r_[np.where(pieces[i:] == pieces[:-i], ids[i:], 0), np.zeros(min(i, len(ids)), ids.dtype)][: len(ids)] for i in (1, 2)]
    leads = after[0] > 0
    pairs, pair = np.unique(ids[leads].astype(np.int64) * size + after[0][leads], return_inverse=True)
    found, counts = np.unique(pair * size + after[1][leads], return_counts=True)
    first, second, third = *(x[found // size] for x in (pairs // size, pairs % size)), found % size
    route = ((hashes[first] * np.uint64(3) + hashes[second]) % np.uint64(groups)).astype(np.int64)
    single = np.bincount(ids, minlength=size)[1:]
    number = np.arange(1, size)
    none = np.zeros(size - 1, np.int64)
    columns = [np.r_[number, first], np.r_[none, second], np.r_[none, third]]
    counts = np.r_[single, counts]
    route = np.r_[-1 - (hashes[1:] % np.uint64(groups)).astype(np.int64), route]
    order = np.argsort(route, kind="stable")
    starts = np.flatnonzero(np.diff(route[order], prepend=-groups - 1))
    for rows in np.split(order, starts[1:]):
        n_words = int(counts[rows].sum()) if route[rows[0]] < 0 else 0
        yield int(route[rows[0]]), n_words, _packed(words, [c[rows] for c in columns], counts[rows])


def _counted_suffixes(groups: int):
    """(lang, text) rows to packed suffixes with their counts, one row for each language and route of a stretch of input."""

    def rows(lang: str, texts: list[bytes]) -> pa.RecordBatch | None:
        found = list(_routed(b"\n".join(texts), groups))
        if not found:
            return None
        route, n_words, packed = zip(*found)
        return pa.record_batch(
            [pa.array([lang] * len(found)), pa.array(route, pa.int32()), pa.array(n_words, pa.int64()), pa.array(packed, pa.binary())],
            names=["lang", "route", "n_words", "suffixes"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                held.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] > READ:
                    if (out := rows(lang, held.pop(lang))) is not None:
                        yield out
                    del size[lang]
        for lang, texts in held.items():
            if (out := rows(lang, texts)) is not None:
                yield out

    return run


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, depth, count) of every start of a row of ``keys`` that weighs ``least`` or more in all.

    ``keys`` has one column for each depth, below zero past a row's end;
    ``row`` is one that has the start.  A multikey quicksort: rows are parted
    in three by a pivot of the present depth, the equal ones go one deeper,
    and parts that weigh too little are dropped.
    """
    parts = [(np.arange(len(keys)), 0)]
    while parts:
        rows, depth = parts.pop()
        if weights[rows].sum() < least:
            continue
        here = keys[rows, depth]
        if len(rows) > SMALL:
            pivot = np.median(here[:: 1 + len(here) // 101]).astype(here.dtype)
            parts += [(rows[here < pivot], depth), (rows[here > pivot], depth)]
            equal = [rows[here == pivot]]
        else:
            order = np.argsort(here, kind="stable")
            starts = np.flatnonzero(np.diff(here[order], prepend=-2))
            heavy = np.flatnonzero(np.add.reduceat(weights[rows[order]], starts) >= least)
            stops = np.r_[starts[1:], len(rows)]
            equal = [rows[order[starts[i] : stops[i]]] for i in heavy]
        for same in equal:
            if len(same) and keys[same[0], depth] >= 0 and (total := int(weights[same].sum())) >= least:
                yield int(same[0]), depth + 1, total
                if depth + 1 < keys.shape[1]:
                    parts.append((same, depth + 1))


def _frequent(least: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        lang, route = (k.as_py() for k in key)
        table = pa.concat_tables(pa.ipc.open_stream(s.as_buffer()).read_all() for s in group["suffixes"].combine_chunks())
        table = table.combine_chunks()
        words = pa.concat_arrays([c for name in ("w1", "w2", "w3") for c in table[name].chunks]).dictionary_encode()
        keys = words.indices.fill_null(-1).to_numpy(zero_copy_only=False).reshape(MAX_WORDS, -1).T
        found = []
        for row, depth, count in frequent_prefixes(keys, table["n"].to_numpy(), least):
            if (depth == 1) == (route < 0):
                phrase = b" ".join(words.dictionary[int(i)].as_py() for i in keys[row, :depth])
                found.append((lang, depth, phrase.decode(), count))
        columns = list(zip(*found)) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "size", "phrase", "f"])

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words that occur ``least`` times or more, and the words of each language.

    The first table has lang, size (words), phrase and f (occurrences,
    overlapping ones included), the second lang and n.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    suffixes = scratch.write(texts.mapInArrow(_counted_suffixes(1 + chars // MEET), SUFFIXES))
    phrases = scratch.write(suffixes.groupBy("lang", "route").applyInArrow(_frequent(least), PHRASES))
    totals = scratch.write(suffixes.groupBy("lang").agg(F.sum("n_words").alias("n")))
    scratch.remove(suffixes)
    return phrases, totals


def _part(first: int, last: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(docs: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """The ``first`` strongest phrases of two or three words of each language.

    Texts are compared in lower case (A to Z) and phrases end at punctuation
    and line breaks.  A phrase that occurs ``a`` times and whose parts occur
    ``l`` and ``r`` times scores a * a / (l * r) in millionths, at the cut
    where this is lowest.  Two words that mostly occur inside one frequent
    phrase of three are left out.  A missing language counts as ``und``, a
    missing text as empty; a table without words gives no rows.
    """
    phrases, totals = phrase_counts(docs, least)
    scratch = Scratch(docs.sparkSession, "collocations")
    two, three = phrases.where("size = 2"), phrases.where("size = 3")
    around = three.select("lang", F.explode(F.array(_part(1, 2), _part(2, 3))).alias("phrase"), "f")
    around = around.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    two = two.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * f").drop("longer")
    cuts = two.select("lang", "phrase", "f", F.lit(1).alias("k"), _part(1, 1).alias("left"), _part(2, 2).alias("right"))
    for k in (1, 2):
        cuts = cuts.unionByName(three.select("lang", "phrase", "f", F.lit(k).alias("k"), _part(1, k).alias("left"), _part(k + 1, 3).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    exact = "cast(1000000BD * cast(f as decimal(19)) * cast(f as decimal(19)) as decimal(38)) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "f").agg(lowest.alias("cut")).select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")

    def best(rows: DataFrame, *within: Column | str) -> DataFrame:
        order = "row_number() over (partition by {} order by score desc, a desc, phrase)"
        return rows.withColumn("rank", F.expr(order.format(", ".join(within))).cast("long")).where(F.col("rank") <= first)

    # The best of many small parts first, so that no task ranks all phrases of a language.
    some = scratch.write(best(scored, "lang", "pmod(xxhash64(phrase), 256)"))
    return best(some, "lang").join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_corpus(spark, data_dir))
