"""Find documents whose sets of word n-grams are nearly the same, exactly.

Two sets with a Jaccard similarity of at least ``t`` share one of the first
few n-grams of each, in any order common to all documents.  With rare n-grams
first, a text that many documents hold falls out of these prefixes, so few
documents meet under one n-gram.  How long two sets are, where in them the
n-gram stands, and how their n-grams spread over hash ranges tells for most
pairs that met that they can't be similar; the others are verified once.

Groups of similar documents meet under many n-grams.  There each is compared
with the member that has the fewest rare n-grams, usually the original of the
group; only n-grams whose documents are not all connected by then are searched
pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.llm.components import connected_components
from kopascore.llm.repeats import Fingerprints
from kopascore.llm.texts import Scratch, read_corpus, text_or_empty

WORDS = 5
PERCENT = 80
# N-grams are counted by hash, in so many counters; the order of rare ones among each other doesn't matter.
COUNTERS = 1 << 16
# Hash ranges that a set's n-grams are counted in.
RANGES = 128
# Documents under one n-gram that a single task compares with each other, and partners of one document that it verifies.
BLOCK = 2000
PARTNERS = 256


class Grams:
    """The word n-grams of texts as sorted arrays of distinct 64-bit hashes."""

    def __init__(self, words: int):
        self.words, self.prints = words, Fingerprints()

    def of(self, text: str) -> np.ndarray:
        line = b" ".join(text.encode().lower().split())
        if not line:
            return np.empty(0, np.uint64)
        self.prints.read(line)
        starts = np.r_[0, np.flatnonzero(np.frombuffer(line, np.uint8) == 32) + 1]
        stops = np.r_[starts[1:] - 1, len(line)]
        n = min(self.words, len(starts))
        return np.unique(self.prints.of(starts[: len(starts) - n + 1], stops[n - 1 :]))


def _least_overlap(a, b, percent: int):
    """N-grams that sets of ``a`` and ``b`` n-grams must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def _counted(words: int):
    """(id, text) rows to n, digest and spread of each set; after them the counters of the task, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counters = Grams(words), np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "n", "digest", "spread", "counter"]
        kind = None
        for batch in batches:
            rows, kind = [], batch.schema.field(0).type
            for text in batch.column(1).to_pylist():
                found = grams.of(text)
                counters += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                spread = np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=RANGES).astype("<u4")
                rows.append((len(found), blake2b(found.tobytes(), digest_size=16).digest(), spread.tobytes()))
            if rows:
                n, digest, spread = zip(*rows)
                columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(digest), pa.array(spread), pa.nulls(len(n), pa.int32())]
                yield pa.record_batch(columns, names=names)
        used = np.flatnonzero(counters)
        if len(used):
            nothing = pa.nulls(len(used), pa.binary())
            yield pa.record_batch([pa.nulls(len(used), kind), pa.array(counters[used]), nothing, nothing, pa.array(used, pa.int32())], names=names)

    return run


def _prefixes(words: int, percent: int, counters: np.ndarray):
    """(id, text) rows to the rarest n-grams of each set: one row each with its place and the size of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(words)
        for batch in batches:
            found, places, sizes = [], [], []
            for text in batch.column(1).to_pylist():
                own = grams.of(text)
                first = len(own) + percent * len(own) // -100 + 1 if len(own) else 0
                found.append(own[np.lexsort((own, counters[own % np.uint64(COUNTERS)]))[:first]])
                places.append(np.arange(first))
                sizes.append(len(own))
            lengths = [len(f) for f in found]
            if sum(lengths):
                at = np.repeat(np.arange(len(found)), lengths)
                columns = [np.concatenate(found).view(np.int64), np.concatenate(places).astype(np.int32), np.array(sizes, np.int32)[at]]
                yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], names=["node", "gram", "place", "n"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by n-gram, those whose n-gram another row has."""
    held, before = None, None
    for batch in batches:
        if held is not None and batch.num_rows:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        gram = batch["gram"].to_numpy()
        same = gram[1:] == gram[:-1]
        keep = np.r_[gram[0] == before, same] | np.r_[same, False]
        # The last row waits for its successor.
        yield batch.slice(0, len(gram) - 1).filter(pa.array(keep[:-1]))
        before = gram[-2] if len(gram) > 1 else before
        held = batch.slice(len(gram) - 1)
    if held is not None and held["gram"][0].as_py() == before:
        yield held


def _bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most n-grams that sets can share, by their counts in hash ranges."""
    return np.minimum(a, b).sum(axis=-1, dtype=np.int64)


def _spreads(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, RANGES)


def _possible(percent: int):
    """Pairs (a, b) with the spreads of both, to those that can be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _spreads(batch["spread_a"]), _spreads(batch["spread_b"])
                near = _bound(a, b) >= _least_overlap(a.sum(axis=1, dtype=np.int64), b.sum(axis=1, dtype=np.int64), percent)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _close_in_groups(percent: int):
    """Rows sorted by group to the pairs of each group that are in different components and can be similar.

    A pair counts where the group's n-gram is the first that both sets have,
    so no more can be shared than what follows it in either.  Of two blocks
    that meet only pairs across them count.
    """

    def pairs(rows: pa.Table) -> pa.RecordBatch | None:
        node, component, own = (rows[c].to_numpy() for c in ("node", "component", "own"))
        n, left = rows["n"].to_numpy().astype(np.int64), rows["n"].to_numpy() - rows["place"].to_numpy()
        spread, across = _spreads(rows["spread"]), rows["low"][0] != rows["high"][0]
        found = []
        for i in range(len(node) - 1):
            need = _least_overlap(n[i], n[i + 1 :], percent)
            fits = (component[i + 1 :] != component[i]) & (np.minimum(left[i], left[i + 1 :]) >= need)
            if across:
                fits &= own[i + 1 :] != own[i]
            other = np.flatnonzero(fits)
            other = other[_bound(spread[i], spread[i + 1 + other]) >= need[other]] + i + 1
            found.append(np.c_[np.minimum(node[i], node[other]), np.maximum(node[i], node[other])])
        a, b = np.concatenate(found).T
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"]) if len(a) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys = None, ["gram", "low", "high"]
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            group = np.stack([table[k].to_numpy() for k in keys])
            starts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1)]
            for start, stop in zip(starts, starts[1:]):
                if stop - start > 1 and (out := pairs(table.slice(start, stop - start))) is not None:
                    yield out
            held = table.slice(starts[-1])
        if held is not None and held.num_rows > 1 and (out := pairs(held)) is not None:
            yield out

    return run


def _verify(words: int, percent: int):
    """Rows sorted by document, its own text first, to the partners whose sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, at, own = Grams(words), None, []
        for batch in batches:
            found = []
            for a, part, b, text in zip(*(c.to_pylist() for c in batch.columns)):
                mine = grams.of(text)
                if b is None:
                    # Rows may repeat a doc_id with another text; any of them counts.
                    own, at = [*(own if at == (a, part) else []), mine], (a, part)
                elif any(100 * (both := len(np.intersect1d(mine, o, assume_unique=True))) >= percent * (len(o) + len(mine) - both) for o in own):
                    found.append((a, b))
            if found:
                yield pa.record_batch([pa.array(c, batch.schema.field(0).type) for c in zip(*found)], names=["a", "b"])

    return run


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, scratch: Scratch, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar; ``a`` may have very many partners."""
    id_type = pairs.schema["a"].dataType.simpleString()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("spread").alias(f"spread_{side}")).hint("merge"), side)
    pairs = scratch.write(pairs.mapInArrow(_possible(percent), f"a {id_type}, b {id_type}").distinct())
    parts = pairs.groupBy("a").agg((1 + F.count("*") / PARTNERS).cast("int").alias("parts"))
    pairs = pairs.join(parts, "a").select("a", F.expr("pmod(xxhash64(b), parts)").alias("part"), "b")
    wanted = pairs.unionByName(pairs.select("a", "part", F.lit(None).cast(id_type).alias("b")).distinct())
    wanted = scratch.write(wanted.withColumn("doc_id", F.coalesce("b", "a")))
    # Sort-merge joins throughout: the tables of pairs and of sets grow with the corpus.
    rows = texts.join(wanted.hint("merge"), "doc_id").select("a", "part", "b", "text").repartition("a", "part").sortWithinPartitions("a", "part", "b")
    return scratch.write(rows.mapInArrow(_verify(words, percent), f"a {id_type}, b {id_type}").distinct())


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (distinct word n-grams) and component_id.

    Letters A to Z count in lower case; a text with fewer than ``words`` words
    is one n-gram, one without words has none and links with nothing.
    Documents link where their sets share ``percent`` or more of all their
    n-grams; ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Rows that repeat a doc_id count as one document
    with several texts.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "overlap")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    counted = scratch.write(texts.mapInArrow(_counted(words), f"doc_id {id_type}, n long, digest binary, spread binary, counter int"))
    counters = np.zeros(COUNTERS, np.int64)
    for row in counted.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        counters[row.counter] = row.n
    sets = counted.where("counter is null")
    nodes = scratch.write(sets.where("n > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node")))

    kinds = f"node {id_type}, gram long, place int, n int"
    first = texts.join(nodes.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi").mapInArrow(_prefixes(words, percent, counters), kinds)
    met = scratch.write(first.repartition("gram").sortWithinPartitions("gram").mapInArrow(_shared, kinds))

    def least(other: str) -> str:
        return f"least(n - place, {other}.n - {other}.place) >= ceil({percent} * (n + {other}.n) / {100 + percent})"

    # The member with the fewest rarer n-grams stands for the group.
    lead = met.groupBy("gram").agg(F.min(F.struct("place", "n", "node")).alias("lead"))
    pairs = met.join(lead, "gram").where(f"node <> lead.node and {least('lead')}").select(F.col("lead.node").alias("a"), F.col("node").alias("b"))
    pairs = scratch.write(pairs.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.min("a").alias("a")))
    once = pairs.select("a", F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("b"))
    links = _linked(once, sets, texts, scratch, words, percent)

    groups = scratch.write(connected_components(links, "a", "b"))
    named = met.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = scratch.write(named)
    split = named.groupBy("gram").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("size"))
    split = split.where("one <> other").select("gram", (1 + F.col("size") / BLOCK).cast("int").alias("blocks"))
    rows = named.join(split, "gram").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    rows = rows.withColumn("meets", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.join(sets.select(F.col("doc_id").alias("node"), "spread").hint("merge"), "node").select(
        "gram", F.least("own", "meets").alias("low"), F.greatest("own", "meets").alias("high"), "own", "node", "component", "place", "n", "spread"
    )
    key = ["gram", "low", "high"]
    more = rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_close_in_groups(percent), f"a {id_type}, b {id_type}").distinct()
    more = more.join(pairs.select(F.col("low").alias("a"), F.col("high").alias("b")), ["a", "b"], "left_anti")
    links = links.unionByName(_linked(more, sets, texts, scratch, words, percent))

    groups = connected_components(links, "a", "b").withColumnRenamed("component", "reached")
    # Written before the join: a set that very many documents have can then be split.
    classes = scratch.write(nodes.join(groups, "node", "left").select("digest", F.coalesce("reached", "node").alias("component_id")))
    return sets.join(classes, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shingles and group of similar documents of every document."""
    return similar_documents(read_corpus(spark, data_dir))
