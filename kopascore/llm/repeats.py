"""Remove passages that repeat anywhere in a corpus, byte for byte.

A string of ``length`` bytes that occurs twice holds, at the same place in both
occurrences, the same smallest short gram.  So it is enough to sort the
suffixes that start at such grams, about one in ``length / 2`` bytes, instead of
all suffixes.  Sampled splitters deal the suffixes to tasks by range, every
task sorts its range and compares neighbours, and the ends of adjacent ranges
are compared with each other, so that a passage shared by very many documents
may lie across tasks.

A suffix is compared by its leading gram and then by all the text around it
that belongs to it.  Neighbours equal in both repeat as a whole.  Where only the
gram repeats, at the edges of repeated passages, the strings are compared in
blocks of a few neighbouring starts, and in the blocks at the very edge one by
one.  Comparisons use 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from kopascore.llm.texts import Scratch, read_corpus, row_key, text_or_empty

LENGTH = 400
GRAM = 48
# Neighbouring strings that are compared together at the edges of repeated passages.
BLOCK = 8
# Texts whose strings are held at a time.
TEXTS = 500
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_UPPER = np.uint64(0xFFFFFFFF00000000)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Fingerprints:
    """Fingerprints of any substring of a text, from running sums of weighted bytes."""

    def __init__(self):
        self.codes = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
        self.up, self.down = _powers(_BASE, 1 << 16), _powers(pow(_BASE, -1, 2**64), 1 << 16)

    def read(self, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = (_powers(b, 2 * len(data)) for b in (_BASE, pow(_BASE, -1, 2**64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.down[start])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the index of its smallest, the leftmost of equals.

    Values are compared by their upper 32 bits; the lower ones make room for
    the index, so that one minimum finds both.  Minima of ever wider windows
    come from two of half the width.
    """
    low = (values & _UPPER) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[: size - width], low[width - size :])
    return (low & ~_UPPER).astype(np.int64)


SUFFIXES = {"key": "long", "first": "int", "last": "int", "at": "int", "lead": "long", "rest": "long"}
BLOCKS = {"key": "long", "first": "int", "lead": "long", "rest": "long", "edge": "binary"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batch(parts: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    arrays = [pa.array(np.concatenate(x), kinds[kind]) for x, kind in zip(zip(*parts), columns.values())]
    return pa.record_batch(arrays, names=list(columns))


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, as texts grow many times over when they are taken apart."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _anchored_suffixes(length: int, gram: int):
    """(key, text) rows to one row for each run of strings that share their smallest gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in slices(batches, TEXTS):
            found = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer()
                if len(data) < length:
                    continue
                prints.read(data)
                grams = np.arange(len(data) - gram + 1)
                grams = prints.of(grams, grams + gram)
                at = smallest_in_window(grams, length - gram + 1)
                first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                last = np.r_[first[1:], len(at)] - 1
                at = at[first]
                rest = prints.of(first, last + length) ^ _mixed(((at - first) * length + last - first).astype(np.uint64))
                found.append((np.full(len(at), key), first, last, at, grams[at].view(np.int64), rest.view(np.int64)))
            if found:
                yield _batch(found, SUFFIXES)

    return run


def _string_blocks(length: int, block: int):
    """(key, packed text, runs) rows to one row for each ``block`` neighbouring strings of the runs.

    Blocks are counted from the run's gram, so that copies are cut alike.  The
    lead is what all strings of a block share, the rest what they cover
    together, and the edge the ``block - 1`` bytes on either side of the lead.
    Blocks that reach over an end of the text have bytes 255 there and a rest
    that equals no other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, unpack = Fingerprints(), ZstdDecompressor()
        around = np.r_[: block - 1, length : length + block - 1]
        for batch in slices(batches, TEXTS):
            found = []
            for key, packed, runs in zip(*(c.to_pylist() for c in batch.columns)):
                text = unpack.decompress(packed)
                prints.read(text)
                first, last, at = np.array([(r["first"], r["last"], r["at"]) for r in runs]).T
                low, high = (first - at) // block, (last - at) // block
                n = high - low + 1
                step = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
                start = np.unique(np.repeat(at + low * block, n) + step * block)
                inside = (start >= 0) & (start + block - 1 + length <= len(text))
                lead = prints.of(start + block - 1, start + length)
                rest = prints.of(np.where(inside, start, 0), np.where(inside, start + block - 1 + length, 0))
                rest = np.where(inside, rest, _mixed(np.uint64(key % 2**64) + start.astype(np.uint64)))
                padded = np.r_[np.full(block, 255, np.uint8), np.frombuffer(text, np.uint8), np.full(block, 255, np.uint8)]
                edge = np.ascontiguousarray(padded[start[:, None] + block + around])
                edge = np.array([e.tobytes() for e in edge], object)
                found.append((np.full(len(start), key), start, lead.view(np.int64), rest.view(np.int64), edge))
            if found:
                yield _batch(found, BLOCKS)

    return run


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over sorted rows: whether a neighbour equals a row in lead and rest, or in lead alone.

    Rows without an equal lead are left out, but for the first and the last of the task.
    """
    task, held, before = TaskContext.get().partitionId(), None, (0, 0, False)

    def marked(rows: pa.RecordBatch, before: tuple, after: tuple, at_end: bool) -> pa.RecordBatch:
        n = rows.num_rows
        lead, rest = (np.r_[before[i], rows[name].to_numpy(), after[i]] for i, name in enumerate(("lead", "rest")))
        same = (lead[1:] == lead[:-1]) & np.r_[before[2], np.ones(n - 1, bool), after[2]]
        whole = same & (rest[1:] == rest[:-1])
        part = same & ~whole
        whole, part = whole[1:] | whole[:-1], part[1:] | part[:-1]
        keep = whole | part
        keep[0] |= not before[2]
        keep[-1] |= at_end
        extra = [pa.array(whole), pa.array(part), pa.array(np.full(n, task, np.int64))]
        return pa.record_batch([*rows.columns, *extra], names=[*rows.schema.names, "whole", "part", "task"]).filter(pa.array(keep))

    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield marked(held, before, (batch["lead"][0].as_py(), batch["rest"][0].as_py(), True), False)
            before = (held["lead"][-1].as_py(), held["rest"][-1].as_py(), True)
        held = batch
    if held is not None:
        yield marked(held, before, (0, 0, False), True)


def mark_repeats(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows whose ``lead`` another row shares, with two marks.

    ``whole``: another row has the same lead and rest.  ``part``: another row
    has the same lead and another rest; of many equal rows beside such a row at
    least one is marked.  Ranges are cut by lead, rest, key and place, so equal
    rows may spread over tasks; the last row of each range is then compared
    with the first of the next.
    """
    order = ["lead", "rest", "key", "first"]
    kinds = _schema({f.name: f.dataType.simpleString() for f in rows.schema})
    # The sort reads its rows twice, the first time to sample the splitters.
    unsorted = scratch.write(rows)
    ranged = unsorted.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = scratch.write(ranged.mapInArrow(_compare_neighbours, f"{kinds}, whole boolean, part boolean, task long"))
    scratch.remove(unsorted)
    pair = F.struct("lead", "rest")
    ends = ranged.groupBy("task").agg(F.min(pair).alias("low"), F.max(pair).alias("high")).orderBy("task").collect()
    sides = [
        (b.task, *(x for end in (a and a.high, c and c.low) for x in (end or (None, None))))
        for a, b, c in zip([None, *ends], ends, [*ends[1:], None])
    ]
    sides = rows.sparkSession.createDataFrame(sides, "task long, lead_0 long, rest_0 long, lead_1 long, rest_1 long")
    lead = [F.col("lead").eqNullSafe(F.col(f"lead_{i}")) for i in (0, 1)]
    rest = [F.col("rest").eqNullSafe(F.col(f"rest_{i}")) for i in (0, 1)]
    # One row for each task of the sort.
    return ranged.join(F.broadcast(sides), "task").select(
        *rows.columns,
        (F.col("whole") | (lead[0] & rest[0]) | (lead[1] & rest[1])).alias("whole"),
        (F.col("part") | (lead[0] & ~rest[0]) | (lead[1] & ~rest[1])).alias("part"),
    ).where("whole or part")


@pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts as compressed UTF-8, which halves what a join has to move."""
    pack = ZstdCompressor(level=1)
    return texts.map(lambda t: pack.compress(t.encode()))


@pandas_udf(ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])))
def merged(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans as one."""

    def merge(found) -> list[dict]:
        start, stop = np.array(sorted((s["start"], s["stop"]) for s in found)).T
        stop = np.maximum.accumulate(stop)
        new = np.r_[True, start[1:] > stop[:-1]]
        return [{"start": a, "stop": b} for a, b in zip(start[new].tolist(), stop[np.r_[new[1:], True]].tolist())]

    return spans.map(merge)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, spans) for the documents that hold a repeated string of ``length`` bytes.

    ``key`` is the row key of a document, ``spans`` the byte ranges (start,
    stop) of its UTF-8 text that such strings cover, in order and apart.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    suffixes = mark_repeats(texts.mapInArrow(_anchored_suffixes(length, GRAM), _schema(SUFFIXES)), scratch)
    runs = suffixes.where("part").groupBy("key").agg(F.collect_list(F.struct("first", "last", "at")).alias("runs"))
    edges = texts.select("key", packed("text").alias("packed")).join(runs, "key")
    blocks = mark_repeats(edges.mapInArrow(_string_blocks(length, BLOCK), _schema(BLOCKS)), scratch)
    single = blocks.where("part").select("key", "first", "lead", "edge", F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1))).alias("i"))
    # What a string has beside the lead of its block is one stretch of the edge; its place tells how much of it comes before.
    single = single.withColumn("own", F.expr(f"substring(edge, i + 1, {BLOCK - 1})")).where("position(X'FF' IN own) = 0")
    strings = mark_repeats(
        single.select("key", (F.col("first") + F.col("i")).alias("first"), F.xxhash64("lead", "own", "i").alias("lead"), F.lit(0).cast("long").alias("rest")),
        scratch,
    )
    spans = (
        suffixes.where("whole").selectExpr("key", "first as start", f"last + {length} as stop")
        .unionByName(blocks.where("whole").selectExpr("key", "first as start", f"first + {BLOCK - 1 + length} as stop"))
        .unionByName(strings.where("whole").selectExpr("key", "first as start", f"first + {length} as stop"))
    )
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).select("key", merged("spans").alias("spans"))


def _kept(text: bytes, spans) -> bytes:
    edges = [0, *(x for s in spans for x in (s["start"], s["stop"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the passages that repeat, in the same columns.

    A character goes if all its bytes do, so that the rest stays valid text.
    Null texts stay null; a document that repeats as a whole becomes empty.
    """

    @pandas_udf("string")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        unpack = ZstdDecompressor()

        def cut(packed: bytes, spans) -> str:
            text = unpack.decompress(packed)
            whole = []
            for start, stop in ((s["start"], s["stop"]) for s in ([] if spans is None else spans)):
                while start < stop and text[start] & 0xC0 == 0x80:
                    start += 1
                while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
                    stop -= 1
                whole.append({"start": start, "stop": stop})
            return _kept(text, whole).decode()

        return pd.Series([None if t is None else cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    own = docs.withColumns({"_key": row_key(), "_packed": F.when(F.col("text").isNotNull(), packed(text_or_empty()))}).drop("text")
    found = repeated_spans(docs, length).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    joined = own.join(found, "_key", "left").withColumn("text", rest("_packed", "_spans"))
    return joined.select(*docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat in strings of 400, in how many spans, and the others.

    ``kept_sha256`` covers every byte that is left, ``text`` leaves out characters that lost a part.
    """
    docs = read_corpus(spark, data_dir)

    @pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        unpack, rows = ZstdDecompressor(), []
        for packed, found in zip(texts, spans):
            text, found = unpack.decompress(packed), [] if found is None else found
            kept = _kept(text, found)
            rows.append((len(text), len(text) - len(kept), len(found), sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    own = docs.select("doc_id", row_key().alias("key"), packed(text_or_empty()).alias("packed"))
    return own.join(repeated_spans(docs), "key", "left").select("doc_id", digest("packed", "spans").alias("d")).select("doc_id", "d.*")
