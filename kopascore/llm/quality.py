"""Score the quality of documents with a sparse set of learned rules.

Trees fitted on simple statistics of labelled texts propose rules: every path
from a root is a conjunction of comparisons.  A logistic fit with an absolute
penalty keeps the few rules that matter.  The result is one column expression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from kopascore.llm.texts import Scratch, read_corpus, text_or_empty

THRESHOLD = 0.7
# Labelled rows that a fit uses at most; a larger set is sampled by id.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

STATISTICS = [
    "log_words",  # logarithm of the number of words, plus one
    "word_length",  # mean bytes per word
    "distinct_words",  # distinct words among the words
    "top_word",  # share of the most frequent word
    "repeated_next",  # words equal to the word before
    "repeated_lines",  # lines equal to an earlier line
    "capitals",  # A to Z among the bytes
    "digits",
    "marks",  # symbols that prose hardly uses
    "bars",  # words that are a mere separator
    "shouts",  # exclamation marks per word
    "stops",  # full stops per word
]
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#*$%&<>{}[]\\^~_=@"


def statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for a text; an empty text has zeros."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(data)
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x]
    share = lambda chars: (size - len(data.translate(None, chars))) / size
    return (
        math.log1p(n),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words[1:], words)) / n,
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        share(CAPITALS),
        share(b"0123456789"),
        share(MARKS),
        (counts[b"|"] + counts[b"-"] + counts[b"*"]) / n,
        data.count(b"!") / n,
        data.count(b".") / n,
    )


@pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS)), columns=STATISTICS)


# Comparisons (index of a statistic, whether at most, threshold) that must all hold.
Rule = frozenset[tuple[int, bool, float]]


def tree_rules(description: str) -> set[Rule]:
    """The rule of every node below a root, from the printed form of a forest."""
    rules, path = set(), []
    for depth, index, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.MULTILINE):
        while path and path[-1][0] >= len(depth):
            path.pop()
        path.append((len(depth), (int(index), sign == "<=", float(value))))
        rules.add(frozenset(x for _, x in path))
    return rules


def rule_column(rule: Rule, statistic: Column) -> Column:
    """1 where all comparisons of the rule hold, else 0."""
    tests = [statistic[STATISTICS[i]] <= v if low else statistic[STATISTICS[i]] > v for i, low, v in sorted(rule)]
    return reduce(Column.__and__, tests).cast("double")


def fit_quality(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
    """Fit on rows (doc_id, statistics, quality); returns a function from the statistics column to the score column.

    The score is the probability of label 1.  Without labels it is one half,
    with labels of one kind only their share, always.
    """
    total, good = labelled.agg(F.count("*"), F.sum("quality")).first()
    if not good or good == total:
        return lambda statistic: F.lit(0.5 if not total else good / total) + F.lit(0.0) * statistic[STATISTICS[0]]
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < math.ceil(min(1.0, max_rows / total) * (1 << 20))
    rows = labelled.where(sampled).select(
        F.col("quality").cast("double").alias("label"), "statistics", array_to_vector(F.array("statistics.*")).alias("features")
    )
    rows = Scratch(labelled.sparkSession, "quality").write(rows.coalesce(2))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=42, featureSubsetStrategy="onethird")
    rules = sorted(tree_rules(forest.fit(rows).toDebugString), key=sorted)
    if not rules:
        return lambda statistic: F.lit(good / total) + F.lit(0.0) * statistic[STATISTICS[0]]
    held = rows.select("label", array_to_vector(F.array(*(rule_column(r, F.col("statistics")) for r in rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(held)
    weights = [(float(w), r) for w, r in zip(model.coefficients.toArray(), rules) if w]

    def score(statistic: Column) -> Column:
        total = reduce(Column.__add__, (w * rule_column(r, statistic) for w, r in weights), F.lit(float(model.intercept)))
        return 1 / (1 + F.exp(-total))

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never used for a fit."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from THRESHOLD on).

    ``labels`` has doc_id and quality; only documents that aren't held out
    teach the fit.  Null texts count as empty; they get a score like any text.
    """
    # The statistics are small beside the texts, which are read once.
    known = Scratch(docs.sparkSession, "quality").write(
        docs.select("doc_id", held_out().alias("held_out"), text_statistics(text_or_empty()).alias("statistics"))
    )
    score = fit_quality(_labelled(known, labels))
    scored = known.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _labelled(known: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    return known.where(~held_out()).join(labels, "doc_id").select("doc_id", "statistics", "quality")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, in the same columns."""
    known = docs.select("doc_id", text_statistics(text_or_empty()).alias("statistics"))
    score = fit_quality(_labelled(known, labels))
    return docs.withColumn("_statistics", text_statistics(text_or_empty())).where(score(F.col("_statistics")) >= threshold).drop("_statistics")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by rules learned from the labelled ones."""
    return quality_scores(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
