"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length decides how pieces combine, and that
is at most one number per possible length, whatever the corpus.  The driver
plans with these counts; executors place every piece from the plan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import pandas_udf

from kopascore.llm.texts import Scratch, read_corpus, text_or_empty

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
WORDS = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all others for the
    code points from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def byte_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the JSON text of a byte-level BPE vocabulary whose ids are in merge order."""
    spec, to_byte = json.loads(vocabulary), byte_alphabet()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {t: i for t, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences: (lengths of the pieces in a sequence, number of such sequences).

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity.  First every length, longest first, takes one, two or three
    other pieces that fill its sequence exactly, as long as they last.  What
    remains goes, longest first, where it leaves the smallest gap.
    """
    capacity, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []

    def take(lengths: tuple[int, ...]) -> bool:
        need = {n: lengths.count(n) for n in lengths}
        times = min(int(left[n]) // k for n, k in need.items())
        if times:
            plan.append((lengths, times))
            for n, k in need.items():
                left[n] -= k * times
        return times > 0

    def pair(total: int) -> tuple[int, int] | None:
        first = np.arange((total + 1) // 2, total)
        fits = first[(left[first] > 0) & (left[total - first] > 0) & ((2 * first != total) | (left[first] > 1))]
        return (int(fits[-1]), total - int(fits[-1])) if len(fits) else None

    if left[capacity]:
        take((capacity,))
    for length in range(capacity - 1, 0, -1):
        gap = capacity - length
        if left[length] and left[gap]:
            take((length, gap))
        while left[length] and (two := pair(gap)) and take((length, *two)):
            pass
        while left[length]:
            here = (left > 0).astype(float)
            sums = np.rint(np.convolve(here, here)[:gap])
            thirds = np.flatnonzero(here[1:gap] * sums[gap - np.arange(1, gap)]) + 1
            for third in thirds[::-1].tolist():
                if (two := pair(gap - third)) and take((length, third, *two)):
                    break
            else:
                break
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        rest = int(left[length])
        for gap in range(length, capacity):
            while rest and open_[gap]:
                lengths, n = open_[gap].pop()
                # A sequence that takes a piece then has the smallest gap, so it takes all that fit.
                each = gap // length
                full = min(n, rest // each)
                for k, times in ((each, full), (rest % each if full < n else 0, 1)):
                    if k and times:
                        open_[gap - k * length].append((lengths + (length,) * k, times))
                        rest -= k * times
                        n -= times
                if n:
                    open_[gap].append((lengths, n))
        each = capacity // length
        for k, n in ((each, rest // each), (rest % each, 1)):
            if k and n:
                open_[capacity - k * length].append(((length,) * k, n))
    return plan + [x for same_gap in open_ for x in same_gap]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of a length go, by rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(vocabulary, capacity: int, end_id: int):
    """Tokenise (doc_id, text) rows and cut them; number the pieces of each length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py(), allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i)
                    rows.append((k, a, b - a, crc32(ids[a:b]), task, seen[b - a]))
                    seen[b - a] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.record_batch(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    return run


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Each document is its token ids and ``end_id``; a null text is empty and so
    gives the end id alone.  Only documents longer than a sequence are cut,
    into full pieces behind a first one that may be shorter.  One row per
    piece: doc_id, piece (from 0), start (its document's tokens before it),
    length, ids_crc32 (over little-endian 32-bit ids), sequence_id and offset.
    Repeated rows are packed each for itself; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Written once: the numbers within a task hold for the rows that this task wrote.
    pieces = Scratch(spark, "packing").write(
        docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
            _pieces(vocabulary, capacity, end_id),
            f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task long, nth long",
        )
    )
    per_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per possible length at most
        counts[length] = n
    slots = _slots(plan_sequences(counts))

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        width = counts.max() + 1
        at = np.searchsorted(slots[:, 0] * width + slots[:, 1], length.to_numpy() * width + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + rank.to_numpy() - slots[at, 1], "offset": slots[at, 3]})

    placed = pieces.join(per_task, ["length", "task"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def vocabulary_file(name: str = VOCABULARY) -> str:
    """A public vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens."""
    return pack(read_corpus(spark, data_dir), vocabulary_file())
