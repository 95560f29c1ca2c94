"""A stored customer feature table kept current by merging arriving batches.

Each batch of transactions is reduced to mergeable per-customer state
(count, exact decimal sum, sum of squared deviations, latest event time).
The stored state is cut into key buckets, and a batch rewrites only the
buckets of its own customers: counts and sums add, squared deviations combine
with the parallel variance formula.  Rewritten buckets go to a new folder, and
only then is the batch recorded as done, in one row that names the current
folder of every bucket.  So a crash leaves the table as it was before or after
the batch, and a restart re-merges exactly the unrecorded batches.
Batches come from Structured Streaming, whose offset log says which files
each batch holds.  The NULL customer is kept as a state row: it forms no
customer, but its events move the snapshot from which ``RecencyDays`` is
measured when the table is read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopascore.functions.cleaning import MONEY, exact_money, inexact_money, nan_to_null
from kopascore.functions.timeparse import elapsed_days, plus_one_day
from kopascore.operators.features import FEATURES
from kopascore.session import cut_lineage, fresh_dir
from kopascore.sources.tables import TRANSACTIONS, typed_transactions
from kopascore.streaming.files import read_table_stream

KEY = "CustomerId"
# Buckets of a new store; an existing one keeps its own number.
BUCKETS = 256
STATE_SCHEMA = f"{KEY} string, n bigint, total decimal(38,6), rest double, m2 double, last timestamp_ntz"


def batch_state(tx: DataFrame) -> DataFrame:
    """Mergeable per-customer state of a batch of typed transactions (NULL key kept)."""
    amt = nan_to_null("Amount")
    return tx.groupBy(KEY).agg(
        F.count(amt).alias("n"),
        F.sum(exact_money("Amount")).alias("total"),
        F.coalesce(F.sum(inexact_money("Amount")), F.lit(0.0)).alias("rest"),
        (F.coalesce(F.var_pop(amt), F.lit(0.0)) * F.count(amt)).alias("m2"),
        F.max("TransactionStartTime").alias("last"),
    )


def _amount_total(side: str = "") -> Column:
    """The summed amounts of a state as a double."""
    return F.coalesce(F.col(f"{side}total").cast("double"), F.lit(0.0)) + F.coalesce(F.col(f"{side}rest"), F.lit(0.0))


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two state tables key by key (NULL key matched to NULL key)."""
    a, b = old.alias("a"), new.alias("b")
    joined = a.join(b, a[KEY].eqNullSafe(b[KEY]), "full_outer")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    ta, tb = F.col("a.total"), F.col("b.total")
    n = na + nb
    mean_a = _amount_total("a.") / na
    mean_b = _amount_total("b.") / nb
    delta = mean_b - mean_a
    cross = F.when((na > 0) & (nb > 0), delta * delta * na * nb / n).otherwise(F.lit(0.0))
    m2 = F.coalesce(F.col("a.m2"), F.lit(0.0)) + F.coalesce(F.col("b.m2"), F.lit(0.0)) + cross
    total = F.when(ta.isNull(), tb).when(tb.isNull(), ta).otherwise(ta + tb)
    return joined.select(
        F.coalesce(F.col(f"a.{KEY}"), F.col(f"b.{KEY}")).alias(KEY),
        n.alias("n"),
        total.cast(MONEY).alias("total"),
        (F.coalesce(F.col("a.rest"), F.lit(0.0)) + F.coalesce(F.col("b.rest"), F.lit(0.0))).alias("rest"),
        m2.alias("m2"),
        F.greatest(F.col("a.last"), F.col("b.last")).alias("last"),
    )


def _progress(spark: SparkSession, store: str) -> tuple[int, list[str | None]]:
    """The latest recorded batch and the folder that holds each bucket, from the commit table."""
    try:
        row = spark.read.parquet(os.path.join(store, "_commits")).orderBy(F.desc("batch")).first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        row = None
    return (row["batch"], row["folders"]) if row else (-1, [None] * BUCKETS)


def _record(spark: SparkSession, store: str, batch_id: int, folders: list[str | None]) -> None:
    """Append the batch's commit row; as a single file, it appears at once or not at all."""
    row = spark.createDataFrame([(batch_id, folders)], "batch bigint, folders array<string>")
    row.coalesce(1).write.mode("append").parquet(os.path.join(store, "_commits"))


def _read_buckets(spark: SparkSession, store: str, folders: list[str | None], buckets: Iterable[int]) -> DataFrame:
    """The stored state of some buckets."""
    paths = [os.path.join(store, folders[b], f"bucket={b}") for b in buckets if folders[b]]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def merge_batch(store: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw transactions into the state stored in ``store``.

    Skips a batch already recorded, so replays are harmless.  Buckets without
    a customer of the batch are neither read nor written.
    """
    spark = batch.sparkSession
    done, folders = _progress(spark, store)
    if batch_id <= done:
        return
    bucket = F.pmod(F.xxhash64(KEY), F.lit(len(folders))).cast("int")
    new = cut_lineage(batch_state(typed_transactions(batch)), "batch-state")
    touched = [row[0] for row in new.select(bucket).distinct().collect()]
    if touched:
        merged = merge_states(_read_buckets(spark, store, folders, touched), new)
        # A folder of its own for each attempt: one cut short is never read.
        folder = f"v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(os.path.join(store, folder))
        folders = [folder if b in touched else old for b, old in enumerate(folders)]
    _record(spark, store, batch_id, folders)


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The stored table as customer features, recency against the current snapshot."""
    folders = _progress(spark, store)[1]
    state = _read_buckets(spark, store, folders, range(len(folders)))
    snap = state.agg(F.max("last").alias("_snapshot"))
    n = F.col("n")
    return (
        state.where(F.col(KEY).isNotNull())
        .crossJoin(F.broadcast(snap))
        .select(
            KEY,
            n.alias("Transaction_Count"),
            _amount_total().alias("Total_Amount"),
            F.when(n > 0, _amount_total() / n).alias("Average_Amount"),
            F.when(n >= 2, F.sqrt(F.col("m2") / (n - 1))).otherwise(F.lit(0.0)).alias("Std_Amount"),
            elapsed_days(F.col("last"), plus_one_day(F.col("_snapshot"))).alias("RecencyDays"),
        )
        .select(KEY, *FEATURES)
    )


def start_upsert(spark: SparkSession, source_dir: str, store: str, max_files: int | None = None):
    """Feed arriving transaction files, batch by batch, into ``merge_batch``."""
    stream = read_table_stream(spark, source_dir, TRANSACTIONS, max_files)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(store, df, batch_id))
        .option("checkpointLocation", os.path.join(store, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def upsert_customer_features(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all arrived transaction files into the stored table; returns it."""
    path = store or fresh_dir(spark, "feature-store")
    start_upsert(spark, data_dir, path).awaitTermination()
    return read_features(spark, path)
