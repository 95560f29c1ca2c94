"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, data_dir); its result is written
and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.llm.packing import pack, vocabulary_file
from kopascore.llm.personal_data import mask_personal_data
from kopascore.llm.quality import keep_good
from kopascore.llm.repeats import remove_repeats
from kopascore.llm.simhash import drop_near_duplicates
from kopascore.llm.texts import Scratch, read_corpus


# Passages go that repeat over so many bytes; fifty words of ordinary prose take 250 or more.
PASSAGE_BYTES = 200


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is one, as the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return keep_good(docs, read_corpus(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur in several places out of the texts."""
    return _recounted(remove_repeats(docs, PASSAGE_BYTES))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(mask_personal_data(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 1024 tokens."""
    return pack(docs, vocabulary_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed sequences."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = Scratch(spark, name.replace(" ", "-")).write(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
