"""Customer predictors maintained over the transaction feed read as a stream.

Per-customer aggregates live in Spark's streaming state; each micro-batch
emits the updated customers (update mode), which are appended to a keyed
update log, one folder per batch written idempotently, so a replayed batch
replaces rather than duplicates its output.  The current table is the
latest update of every customer; ``RecencyDays`` is measured on read from
the snapshot one day after the latest event of all rows, which the NULL
customer group (kept in state for exactly this) also moves.

Every ``COMPACT_EVERY`` batches the latest row per customer is written as a
compacted snapshot; reads start from the newest snapshot and apply only the
later batches, so read cost stays bounded as the stream ages.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.functions.timeparse import elapsed_days, plus_one_day
from kopascore.operators.features import FEATURES, customer_aggregate
from kopascore.session import fresh_dir
from kopascore.sources.tables import TRANSACTIONS, typed_transactions
from kopascore.streaming.files import read_table_stream

KEY = "CustomerId"
COMPACT_EVERY = 50


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(output, "updates", f"batch={batch_id}")
        )
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(batch.sparkSession, output)

    return write


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_rows(spark: SparkSession, output: str) -> DataFrame:
    """Latest aggregate row per customer: newest snapshot plus the batches after it."""
    snaps = _read_or_none(spark, os.path.join(output, "compacted"))
    upto = snaps.agg(F.max("upto")).first()[0] if snaps is not None else None
    log = spark.read.parquet(os.path.join(output, "updates")).drop("batch")
    if upto is not None:
        base = snaps.where(F.col("upto") == F.lit(upto)).drop("upto")
        log = log.where(F.col("_batch") > F.lit(upto)).unionByName(base)
    cols = [c for c in log.columns if c not in (KEY, "_batch")]
    return log.groupBy(KEY).agg(F.max_by(F.struct(*cols, "_batch"), F.col("_batch")).alias("s")).select(KEY, "s.*")


def compact(spark: SparkSession, output: str) -> None:
    """Write the latest row per customer as a new snapshot folder (nothing is deleted)."""
    rows = latest_rows(spark, output)
    upto = rows.agg(F.max("_batch")).first()[0]
    if upto is not None:
        rows.write.mode("overwrite").parquet(os.path.join(output, "compacted", f"upto={upto}"))


def start_feature_stream(spark: SparkSession, source_dir: str, output: str, max_files: int | None = None):
    """Start the stateful aggregation; updates go to ``<output>/updates``."""
    tx = typed_transactions(read_table_stream(spark, source_dir, TRANSACTIONS, max_files))
    agg = customer_aggregate(tx.select(KEY, "Amount", "TransactionStartTime"), KEY)
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_write_batch(output))
        .option("checkpointLocation", os.path.join(output, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def current_features(spark: SparkSession, output: str) -> DataFrame:
    """The customer feature table as of the last completed batch."""
    latest = latest_rows(spark, output)
    snap = latest.agg(F.max("_last").alias("_snapshot"))
    n = F.col("_n_amount")
    return (
        latest.where(F.col(KEY).isNotNull())
        .crossJoin(F.broadcast(snap))
        .select(
            KEY,
            n.alias("Transaction_Count"),
            F.coalesce(F.col("_sum_amount"), F.lit(0.0)).alias("Total_Amount"),
            F.when(n > 0, F.col("_sum_amount") / n).alias("Average_Amount"),
            F.when(n >= 2, F.col("_sd_amount")).otherwise(F.lit(0.0)).alias("Std_Amount"),
            elapsed_days(F.col("_last"), plus_one_day(F.col("_snapshot"))).alias("RecencyDays"),
        )
        .select(KEY, *FEATURES)
    )


def stream_customer_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the feature stream over all arrived files and return the current table."""
    out = output or fresh_dir(spark, "feature-stream")
    start_feature_stream(spark, data_dir, out).awaitTermination()
    return current_features(spark, out)
