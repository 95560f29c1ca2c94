"""Scoring requests as they arrive.

Each micro-batch validates and scores its deliveries in one projection, with
the production model loaded once per run and inlined as literals, and
writes them to a delivery log (one folder per batch, written idempotently,
so a replayed batch replaces its own output).  The quarantine lists rejected
requests with their raw body and errors.

Requests may be redelivered, out of order and late.  The scored table is
the earliest delivery of every request id (smallest ``received_at``, then
smallest body, NULL last) when it was accepted, read from the log, so it is
the same whatever the arrival order, batch sizes or restarts.  Every
``COMPACT_EVERY`` batches the earliest delivery per id is written as a
compacted snapshot, and reads start from the newest one.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.operators import scoring
from kopascore.session import fresh_dir
from kopascore.sources import requests as req
from kopascore.sources.tables import MODEL_TERMS, MODEL_VERSIONS, SCORE_REQUESTS, read_table
from kopascore.streaming.files import read_table_stream

SCORED_COLUMNS = ["request_id", "received_at", "CustomerId", "risk_score", "is_high_risk", "risk_band"]
COMPACT_EVERY = 50


def _sink(output: str, model: scoring.LogisticModel):
    def write(batch: DataFrame, batch_id: int) -> None:
        scored = scoring.score(req.validate_bodies(batch), model).withColumn("_batch", F.lit(batch_id))
        scored.write.mode("overwrite").parquet(os.path.join(output, "deliveries", f"batch={batch_id}"))
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(batch.sparkSession, output)

    return write


def start_request_stream(spark: SparkSession, source_dir: str, output: str, model: scoring.LogisticModel,
                         max_files: int | None = None):
    stream = read_table_stream(spark, source_dir, SCORE_REQUESTS, max_files)
    return (
        stream.writeStream.foreachBatch(_sink(output, model))
        .option("checkpointLocation", os.path.join(output, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def earliest_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Earliest delivery per request id: newest compacted snapshot plus later batches."""
    log = spark.read.parquet(os.path.join(output, "deliveries")).drop("batch")
    try:
        snaps = spark.read.parquet(os.path.join(output, "compacted"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        snaps = None
    if snaps is not None:
        upto = snaps.agg(F.max("upto")).first()[0]
        base = snaps.where(F.col("upto") == F.lit(upto)).drop("upto")
        log = log.where(F.col("_batch") > F.lit(upto)).unionByName(base)
    rest = [c for c in log.columns if c not in ("request_id", "received_at", "body")]
    first = F.min(F.struct("received_at", F.col("body").isNull().alias("_null_body"), "body", *rest))
    return log.groupBy("request_id").agg(first.alias("d")).select("request_id", "d.*").drop("_null_body")


def compact(spark: SparkSession, output: str) -> None:
    """Write the earliest delivery per request id as a new snapshot folder (nothing is deleted)."""
    rows = earliest_deliveries(spark, output)
    upto = rows.agg(F.max("_batch")).first()[0]
    if upto is not None:
        rows.write.mode("overwrite").parquet(os.path.join(output, "compacted", f"upto={upto}"))


def scored_requests(spark: SparkSession, output: str) -> DataFrame:
    """Earliest delivery per request id, when accepted, with its score."""
    return earliest_deliveries(spark, output).where(F.col("accepted")).select(*SCORED_COLUMNS)


def quarantined_requests(spark: SparkSession, output: str) -> DataFrame:
    """Earliest delivery per request id, when rejected, with its raw body and errors."""
    return req.rejects(earliest_deliveries(spark, output))


def score_request_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate and score all arrived requests as a stream; returns the scored table."""
    out = output or fresh_dir(spark, "request-stream")
    model = scoring.load_model(read_table(spark, data_dir, MODEL_VERSIONS), read_table(spark, data_dir, MODEL_TERMS))
    start_request_stream(spark, data_dir, out, model).awaitTermination()
    return scored_requests(spark, out)


__all__ = ["score_request_stream", "start_request_stream", "scored_requests", "quarantined_requests"]
