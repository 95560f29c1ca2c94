"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Cut into two halves, fingerprints that differ in
at most three bits have one half that differs in at most one.  Every
fingerprint is therefore indexed under each half with each single bit deleted;
an equality match on such a key finds all candidates, and the bit distance
decides.  Texts with one fingerprint are a single entry of the index, so large
groups of copies cost one row per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from kopascore.llm.components import connected_components
from kopascore.llm.texts import Scratch, read_corpus, row_key, text_or_empty

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 16
# Fingerprints under one key that a single task compares; larger groups are cut into blocks.
BLOCK = 20_000


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, 0 where it has no word.

    Bit i is set if it is set in more than half of the hashes of the text's
    word shingles, repeats included; a text shorter than a shingle is one.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    stops = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *stops[: max(0, len(tokens) - words)]]
    stops = stops[min(words, len(tokens)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        pairs = zip(starts[at : at + CHUNK], stops[at : at + CHUNK])
        hashes = np.array([xxh64_intdigest(line[a : b - 1], SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint as a (signed) long."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _near(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of each key that lie within the distance of one another.

    Rows are sorted by key.  Small groups give every close pair; in larger
    ones a search over the group gives a tree, one link per fingerprint.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    links = []
    for step in range(1, 8):
        i = (starts[sizes > step][:, None] + np.arange(8 - step)).ravel()
        i = i[i + step < len(keys)]
        i = i[keys[i] == keys[i + step]]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
        links += zip(ids[i].tolist(), ids[i + step].tolist())
    for at, size in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
        left, rest = [at], np.arange(at + 1, at + size)
        while len(rest):
            if not left:
                left, rest = [rest[0]], rest[1:]
                continue
            here = left.pop()
            close = np.bitwise_count(prints[rest] ^ prints[here]) <= max_bits
            found = rest[close]
            links += zip([int(ids[here])] * len(found), ids[found].tolist())
            left += found.tolist()
            rest = rest[~close]
    return links


def _link_groups(max_bits: int, block: int | None):
    """Over rows sorted by key: links within each key; groups above ``block`` rows come back in numbered blocks."""

    def rows(u, v, key=None, part=None) -> pa.RecordBatch:
        n = len(u)
        return pa.record_batch(
            [pa.array(u, pa.int64()), pa.array(v, pa.int64()),
             pa.array(key, pa.int64()) if key is not None else pa.nulls(n, pa.int64()),
             pa.array(part, pa.int64()) if part is not None else pa.nulls(n, pa.int64())],
            names=["u", "v", "key", "part"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        large, part = None, 0  # the oversized group that is being passed on, its next block

        def settle(held):
            links = _near(held[0], held[1].view(np.uint64), held[2], max_bits) if len(held[0]) > 1 else []
            return rows(*zip(*links)) if links else None

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate(x) for x in zip(held, new)]
            if large is not None:
                n = int(np.searchsorted(held[0], large, "right"))
                if n:
                    yield rows(held[2][:n], held[1][:n], held[0][:n], np.full(n, part))
                    part += 1
                    held = [x[n:] for x in held]
                if not len(held[0]):
                    continue
                large = None
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if (out := settle([x[:last] for x in held])) is not None:
                yield out
            held = [x[last:] for x in held]
            if block and len(held[0]) > block:
                large, part = held[0][0], 1
                yield rows(held[2], held[1], held[0], np.zeros(len(held[0]), np.int64))
                held = [x[:0] for x in held]
        if (out := settle(held)) is not None:
            yield out

    return run


LINKS = "u long, v long, key long, part long"


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (u, v) that connect all nodes whose fingerprints differ in at most ``max_bits`` (0 to 3) bits.

    ``prints`` has distinct ``fingerprint`` values with their ``node``.  The
    links keep connectivity: two close fingerprints are always connected, by a
    link or through others that are close.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one deleted bit find distances up to 3")
    scratch = Scratch(prints.sparkSession, "simhash-links")
    keys = prints.select("fingerprint", "node", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        # The half that holds the bit, the bit cleared, below the bit's number.
        F.expr(
            "(shiftrightunsigned(fingerprint, 32 * (bit div 32)) & 4294967295L & ~shiftleft(1L, bit % 32))"
            " | shiftleft(cast(bit as bigint), 32)"
        ).alias("key"),
        "fingerprint",
        "node",
    )
    found = scratch.write(
        keys.repartition("key").sortWithinPartitions("key").mapInArrow(_link_groups(max_bits, block), LINKS)
    )
    links = found.where("key is null").select("u", "v")
    large = found.where("key is not null").select("key", "part", F.col("u").alias("node"), F.col("v").alias("fingerprint"))
    if large.isEmpty():
        return links
    # Every pair of blocks of an oversized group meets in a group of its own.
    parts = large.groupBy("key").agg(F.max("part").alias("last"))
    pairs = large.join(parts, "key").select(
        "key", "part", "fingerprint", "node", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    )
    pairs = pairs.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"), "fingerprint", "node")
    rest = pairs.repartition("key").sortWithinPartitions("key").mapInArrow(_link_groups(max_bits, None), LINKS)
    return links.unionByName(rest.select("u", "v"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link where their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  A null text counts as empty; all texts without a
    word share the fingerprint 0 and so link.  Rows that repeat a doc_id count
    as one document with several texts.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(docs.select("doc_id", fingerprint(text_or_empty(), words).alias("fingerprint")))
    nodes = scratch.write(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(close_fingerprints(nodes.where("node is not null"), max_bits), "u", "v")
    # Written before the join: a fingerprint shared by very many documents can then be split.
    classes = scratch.write(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_corpus(spark, data_dir))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicate texts, the one with the smallest doc_id, in the columns of ``docs``.

    Repeated rows are copies like any other, and so are rows without a doc_id,
    which stay only where no row of the group has one.  Unlike texts under one
    doc_id belong to different groups, so that none of them is lost.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    keyed = docs.withColumn("_key", row_key())
    prints = scratch.write(keyed.select("_key", "doc_id", fingerprint(text_or_empty(), words).alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")
    nodes = scratch.write(prints.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")))
    groups = connected_components(close_fingerprints(nodes, max_bits), "u", "v")
    kept = nodes.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first._key").alias("_key"), F.lit(True).alias("kept"))
    # Rows that go, and kept ones that come several times; all others stay where they are.
    rows = prints.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).join(kept, "_key", "left")
    copies = scratch.write(rows.where("kept is null or n > 1").select("_key", "kept"))
    once = keyed.join(copies.where("kept").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(copies, "_key", "left_anti").unionByName(once).select(*docs.columns)
