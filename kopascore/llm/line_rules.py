"""Clean texts line by line and reject documents that lose too much.

Rules on single lines find what isn't prose: navigation, boilerplate, and
punctuation that no sentence has.  Boilerplate is mostly learned: short lines
that recur in the corpus between ever different neighbours, in any language.
Such lines go first.  A document is judged by what is left, so that one menu
doesn't condemn a good text.
"""

from __future__ import annotations

import re
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from kopascore.llm.texts import Scratch, read_corpus, row_key, text_or_empty

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
# Share of a text's letters that may go with its bad lines.
MAX_LOSS = 0.5
SYMBOL_BYTES = b"#*$%&|<>{}[]\\^~=_"
BOILERPLATE = re.compile(
    rb"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|licensed under|lorem ipsum|"
    rb"enable javascript|click here|subscribe (?:to|now)|sign in|log in to",
    re.IGNORECASE,
)
# A long line without any of these is a list, not a sentence.
STOPS = re.compile("[.!?:;,…。！？،؛।]")
LIST_WORDS = 60
# Boilerplate has at most so many characters, and recurs between so many different pairs of neighbours.
SHORT_LINE, MIN_PLACES = 120, 20
# Every task gets at most so many learned lines, the most frequent; rarer ones are joined to the documents that have them.
MAX_LEARNED = 100_000


def _short_lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """The short lines of every text, trimmed, as MD5 values with ``columns``, which may use ``lines`` and ``at``."""
    lines = docs.select(row_key().alias("key"), F.transform(F.split(text_or_empty(), "\n"), lambda line: F.trim(line)).alias("lines"))
    short = lines.select("key", "lines", F.posexplode("lines").alias("at", "line")).where(F.length("line").between(1, SHORT_LINE))
    return short.select(F.unhex(F.md5("line")).alias("line"), *columns).distinct()


def learn_lines(docs: DataFrame, least: int = MIN_PLACES) -> tuple[frozenset[bytes], DataFrame]:
    """MD5 values of the short lines that recur in ``docs`` between at least ``least`` different pairs of neighbours.

    The most frequent come as a set, the others as a table.  Copies of a text,
    however many, have the same neighbours and so count once.
    """
    neighbours = F.xxhash64(F.get("lines", F.col("at") - 1), F.get("lines", F.col("at") + 1))
    places = _short_lines(docs, neighbours.alias("place"))
    counted = Scratch(docs.sparkSession, "lines").write(places.groupBy("line").count().where(F.col("count") >= least))
    total = counted.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * MAX_LEARNED >= total
    return frozenset(bytes(r["line"]) for r in counted.where(frequent).select("line").collect()), counted.where(~frequent).select("line")


def recurring_lines(docs: DataFrame, least: int = MIN_PLACES) -> frozenset[bytes]:
    """MD5 values of the most frequent lines that ``learn_lines`` finds."""
    return learn_lines(docs, least)[0]


def _with_learned(docs: DataFrame) -> tuple[frozenset[bytes], DataFrame]:
    """The most frequent learned lines, and each document as ``doc``, its ``text`` and the ``rare`` learned lines it has."""
    frequent, rare = learn_lines(docs)
    rows = docs.select(F.struct("*").alias("doc"), text_or_empty().alias("text"), row_key().alias("key"))
    if rare.isEmpty():
        return frequent, rows.withColumn("rare", F.lit(None).cast("array<binary>"))
    own = _short_lines(docs, F.col("key")).join(rare, "line").groupBy("key").agg(F.collect_list("line").alias("rare"))
    return frequent, rows.join(own, "key", "left")


def bad_line(line: str, *recurring: frozenset[bytes]) -> bool:
    """Whether a line is navigation, boilerplate, or punctuated unlike prose."""
    data = line.encode()
    words = data.split()
    if not words:
        return False
    if any(recurring) and len(line.strip(" ")) <= SHORT_LINE:
        name = md5(data.strip(b" ")).digest()
        if any(name in known for known in recurring):
            return True
    separators = sum(map(data.count, (b" | ", b" > ", " » ".encode(), " · ".encode(), " › ".encode(), " • ".encode())))
    if separators >= 3 and 5 * separators > len(words):
        return True
    if len(words) < 30 and BOILERPLATE.search(data):
        return True
    symbols = len(data) - len(data.translate(None, SYMBOL_BYTES))
    if 10 * symbols > len(data) or data.count(b"!") > max(3, len(words) // 2):
        return True
    return len(words) > LIST_WORDS and not STOPS.search(line)


def clean_text(text: str, *recurring: frozenset[bytes]) -> tuple[str, float]:
    """The text without bad lines, and the share of its bytes that went with them."""
    lines = text.split("\n")
    good = [line for line in lines if not bad_line(line, *recurring)]
    size = sum(map(len, lines))
    return "\n".join(good), 1 - sum(map(len, good)) / size if size else 0.0


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text has more than once."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words])
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    order = windows.argsort(kind="stable")
    same = np.diff(windows[order]) == 0
    twice = order[np.r_[False, same] | np.r_[same, False]]
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[twice + i] = True
    return int(inside.sum())


def counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.encode().split()]
    blank = sum(map(text.count, " \t\n\x0b\x0c\r"))
    return len(words), len(text) - blank, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


VERDICT = StructType([*(StructField(name, LongType()) for name in COUNTS), StructField("lost", DoubleType())])


def _known(rare) -> frozenset[bytes]:
    return frozenset() if rare is None else frozenset(map(bytes, rare))


def judged(recurring: frozenset[bytes]):
    """A function of texts and their rare learned lines: their counts and the share that their bad lines take."""

    @pandas_udf(VERDICT)
    def judge_texts(texts: pd.Series, rare: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*counts(t), clean_text(t, recurring, _known(r))[1]) for t, r in zip(texts, rare)], columns=VERDICT.names)

    return judge_texts


def without_bad_lines(recurring: frozenset[bytes]):
    """A function of texts and their rare learned lines: what is left of them without their bad lines."""

    @pandas_udf(StringType())
    def clean_texts(texts: pd.Series, rare: pd.Series) -> pd.Series:
        return pd.Series([clean_text(t, recurring, _known(r))[0] for t, r in zip(texts, rare)], dtype=object)

    return clean_texts


def _failed(counts: str = "") -> Column:
    n, repeated = F.col(f"{counts}n_words"), F.col(f"{counts}n_repeat_words")
    return (n < MIN_WORDS) | (repeated > MAX_REPEATED * n)


def judge(docs: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of them in repeated
    windows.  ``kept``: not so, and at most half of the text is in bad lines.
    A null text counts as empty and so fails.
    """
    recurring, rows = _with_learned(docs)
    found = rows.select("doc.doc_id", judged(recurring)("text", "rare").alias("j")).select("doc_id", "j.*")
    return found.withColumn("base_failed", _failed()).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOSS))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their bad lines, in the same columns."""
    recurring, rows = _with_learned(docs)
    found = rows.select("doc", "text", "rare", judged(recurring)("text", "rare").alias("found"))
    good = found.where(~_failed("found.") & (F.col("found.lost") <= MAX_LOSS))
    return good.select(F.col("doc").withField("text", without_bad_lines(recurring)("text", "rare")).alias("doc")).select("doc.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_corpus(spark, data_dir)).drop("lost")
