"""Exact nearest neighbours by inner product, over vectors of small whole numbers.

Every block of vectors is an index by impact: its postings (component, value)
fall into segments by the size of the value.  A query adds up segments from the
largest values down, for all of its candidates at once.  What the segments left
can still change is bounded by their norm; as soon as the bound proves that few
candidates can be among the best, those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kopascore.llm.texts import Scratch, read_corpus

SCALE = 64
NEIGHBOURS = 20
QUERY_EVERY = 20
# Rows of an index block and of a block of queries; one task holds one of each.
BLOCK, QUERY_BLOCK = 8192, 4096
# Smallest value of each segment but the last, and queries that are scored at a time.
SEGMENTS = (8, 4, 2)
SLICE = 256


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Whole numbers, one row per vector; shorter vectors end in zeros."""
    values, offsets = vectors.flatten().to_numpy().astype(np.float64), vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * values)
    return out


class ImpactIndex:
    """One block of vectors, cut into segments by the size of their values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size, self.segments, upper = np.abs(vectors), [], np.inf
        for lower in (*SEGMENTS, 0):
            self.segments.append(np.where((size >= lower) & (size < upper), vectors, 0).T.astype(np.float64 if size.max(initial=0) > 2048 else np.float32))
            upper = lower
        # Norm of what is left after each segment.
        energy = np.cumsum([np.square(s, dtype=np.float64).sum(0) for s in self.segments[::-1]], axis=0)[::-1]
        self.left = [*np.sqrt(energy[1:]), np.zeros(len(ids))]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(query id, vector id, score) of a superset of each query's ``k`` best, its own vector left out."""
        kind = np.float64 if np.abs(queries).max(initial=0) > 2048 else self.segments[0].dtype
        total = np.zeros((len(ids), len(self.ids)), kind)
        norm = np.sqrt(np.square(queries, dtype=np.float64).sum(1))[:, None]
        own = ids[:, None] == self.ids
        k = min(k + 1, len(self.ids))
        for segment, left in zip(self.segments, self.left):
            total += queries.astype(kind) @ segment
            if left.any() and left.mean() * 16 > np.sqrt(np.square(self.vectors, dtype=np.float64).sum(1)).mean():
                continue  # the bound is too wide to prove anything yet
            # Rounding of large sums counts as part of the bound.
            slack = norm * (left + 1e-6 * np.abs(self.vectors).max(initial=1) * len(self.segments))
            low = np.where(own, -np.inf, total - slack)
            best = np.partition(low, low.shape[1] - k, axis=1)[:, low.shape[1] - k, None] if k < low.shape[1] else -np.inf
            possible = (total + slack >= best) & ~own
            if not left.any() or possible.sum() <= 8 * k * len(ids):
                break
        q, c = np.nonzero(possible)
        return ids[q], self.ids[c], np.einsum("ij,ij->i", queries[q], self.vectors[c])


def _search_block(k: int, scale: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        vectors = _matrix(table["embedding"].combine_chunks(), scale)
        index, asked, found = ImpactIndex(ids[~asks], vectors[~asks]), np.flatnonzero(asks), []
        for at in range(0, len(asked) if len(index.ids) else 0, SLICE):
            part = asked[at : at + SLICE]
            query, vector, score = index.search(ids[part], vectors[part], k)
            order = np.lexsort((vector, -score, query))
            query, vector, score = query[order], vector[order], score[order]
            start = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else query
            rank = np.arange(len(query)) - np.repeat(start, np.diff(np.r_[start, len(query)]))
            found.append([x[rank < k] for x in (query, vector, score)])
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on it.  A
    component x counts as floor(scale * x).  Equal scores rank by vec_id.  Rows
    without an id, without a vector, or with a component that is null or not
    finite take no part; of rows that share an id the smallest vector counts.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    rows = Scratch(vectors.sparkSession, "vectors").write(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    queries = rows.where(is_query)
    blocks, query_blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, BLOCK), (queries, QUERY_BLOCK)))
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), own(blocks, 1).alias("block"), every(query_blocks).alias("part"))
    asked = queries.select("vec_id", "embedding", F.lit(True).alias("asks"), every(blocks).alias("block"), own(query_blocks, 2).alias("part"))
    found = index.unionByName(asked).groupBy("block", "part").applyInArrow(_search_block(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    return nearest(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
