"""Continuous loading of both transaction feeds into one typed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kopascore.plans.ingest import INGESTED_COLUMNS, tag_and_type, time_rejects
from kopascore.session import fresh_dir
from kopascore.sources.tables import LEGACY_TRANSACTIONS, TRANSACTIONS
from kopascore.streaming.files import read_table_stream


def start_ingest(spark: SparkSession, source_dir: str, output: str, max_files: int | None = None):
    """Start the two append queries (typed table and time rejects); returns them.

    Each writes through Spark's file sink, whose commit log makes the output
    exactly-once across restarts from the same ``output`` folder.
    """
    tagged = tag_and_type(read_table_stream(spark, source_dir, TRANSACTIONS, max_files), TRANSACTIONS).unionByName(
        tag_and_type(read_table_stream(spark, source_dir, LEGACY_TRANSACTIONS, max_files), LEGACY_TRANSACTIONS)
    )
    table = (
        tagged.drop("_time_text")
        .writeStream.format("parquet")
        .option("path", os.path.join(output, "transactions"))
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "transactions"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    rejects = (
        time_rejects(tagged)
        .writeStream.format("parquet")
        .option("path", os.path.join(output, "time_rejects"))
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "time_rejects"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return table, rejects


def ingest_transaction_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load both feeds as streams until all arrived files are processed; returns the table."""
    out = output or fresh_dir(spark, "ingest-stream")
    for q in start_ingest(spark, data_dir, out):
        q.awaitTermination()
    return spark.read.parquet(os.path.join(out, "transactions")).select(*INGESTED_COLUMNS)
