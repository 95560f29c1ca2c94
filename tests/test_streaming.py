"""Streams and incremental merges: arrival in pieces, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import Window, functions as F

from kopascore.operators import scoring
from kopascore.plans import customers
from kopascore.plans.ingest import INGEST_TRANSACTIONS_SQL
from kopascore.plans.scoring import production_model
from kopascore.sources import requests as req
from kopascore.sources.tables import SCHEMAS
from kopascore.streaming import features as stream_features
from kopascore.streaming import ingest as stream_ingest
from kopascore.streaming import requests as stream_requests
from kopascore.streaming import upsert
from tests.conftest import assert_same_rows, duck_rows


def _split_into_files(spark, src_dir: str, name: str, parts: int, landing: str, order=None):
    """Write table ``name`` as ``parts`` files in file order; returns their paths in arrival order.

    The test tables are small, so one ordered window over them is fine here.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{src_dir}/{name}.parquet")
    pieces = df.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("_pos"))
    )
    staged = []
    for i in range(1, parts + 1):
        path = os.path.join(landing, "_staging", f"{name}-{i:04d}")
        pieces.where(F.col("_part") == i).drop("_pos", "_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return [staged[i] for i in (order or range(parts))]


def _arrive(staged_dir: str, landing: str, name: str, index: int) -> None:
    files = [f for f in os.listdir(staged_dir) if f.endswith(".parquet")]
    os.rename(os.path.join(staged_dir, files[0]), os.path.join(landing, f"{name}-{index:04d}.parquet"))


@pytest.mark.parametrize("compact_every", [1, 50])
def test_feature_stream_restarts_as_files_arrive(spark, odd_dir, monkeypatch, compact_every):
    monkeypatch.setattr(stream_features, "COMPACT_EVERY", compact_every)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="features-")
    staged = _split_into_files(spark, odd_dir, "transactions", 4, landing)
    for i, path in enumerate(staged):
        _arrive(path, landing, "transactions", i)
        stream_features.start_feature_stream(spark, landing, out, max_files=1).awaitTermination()
    got = stream_features.current_features(spark, out).collect()
    assert_same_rows(got, duck_rows(customers.CUSTOMER_FEATURES_SQL, odd_dir))
    assert os.path.isdir(os.path.join(out, "compacted")) == (compact_every == 1)


def test_upsert_merges_batches_and_ignores_replays(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    store = tempfile.mkdtemp(prefix="store-")
    staged = _split_into_files(spark, odd_dir, "transactions", 3, landing)
    for i, path in enumerate(staged):
        _arrive(path, landing, "transactions", i)
    upsert.start_upsert(spark, landing, store, max_files=1).awaitTermination()
    first = spark.read.parquet(os.path.join(landing, "transactions-0000.parquet"))
    upsert.merge_batch(store, first, 0)  # a replay of a recorded batch changes nothing
    got = upsert.read_features(spark, store).collect()
    assert_same_rows(got, duck_rows(customers.CUSTOMER_FEATURES_SQL, odd_dir))


def test_upsert_rewrites_only_buckets_of_the_batch(spark, monkeypatch):
    monkeypatch.setattr(upsert, "BUCKETS", 8)
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "features")

    def batch(*rows):
        given = spark.createDataFrame([(c, a, "2024-01-01T00:00:00Z") for c, a in rows], "CustomerId string, Amount double, TransactionStartTime string")
        return given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["transactions"]))

    upsert.merge_batch(store, batch(*((f"C{i}", 1.0) for i in range(60)), (None, 5.0)), 0)
    before = upsert._progress(spark, store)[1]
    upsert.merge_batch(store, batch(("C7", 3.0)), 1)
    monkeypatch.setattr(upsert, "BUCKETS", 4)  # an existing store keeps its buckets
    upsert.merge_batch(store, batch(), 2)
    done, after = upsert._progress(spark, store)
    assert done == 2 and None not in before
    assert sum(a != b for a, b in zip(before, after, strict=True)) == 1
    found = {r["CustomerId"]: (r["Transaction_Count"], r["Total_Amount"]) for r in upsert.read_features(spark, store).collect()}
    assert found == {f"C{i}": (1, 1.0) for i in range(60)} | {"C7": (2, 4.0)}


def test_ingest_stream_equals_batch_after_restart(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-")
    for name in ("transactions", "legacy_transactions"):
        for i, path in enumerate(_split_into_files(spark, odd_dir, name, 2, landing)):
            _arrive(path, landing, name, i)
        if name == "transactions":
            for q in stream_ingest.start_ingest(spark, landing, out):
                q.awaitTermination()
    for q in stream_ingest.start_ingest(spark, landing, out):
        q.awaitTermination()
    got = spark.read.parquet(os.path.join(out, "transactions")).select(*stream_ingest.INGESTED_COLUMNS).collect()
    assert_same_rows(got, duck_rows(INGEST_TRANSACTIONS_SQL, odd_dir))


@pytest.mark.parametrize("compact_every", [1, 50])
def test_request_stream_equals_batch_whatever_the_order(spark, odd_dir, monkeypatch, compact_every):
    monkeypatch.setattr(stream_requests, "COMPACT_EVERY", compact_every)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="requests-")
    model = production_model(spark, odd_dir)
    staged = _split_into_files(spark, odd_dir, "score_requests", 3, landing, order=[2, 0, 1])
    for i, path in enumerate(staged):
        _arrive(path, landing, "score_requests", i)
        stream_requests.start_request_stream(spark, landing, out, model, max_files=1).awaitTermination()
    got = stream_requests.scored_requests(spark, out).collect()
    batch = req.validate_requests(spark.read.schema(SCHEMAS["score_requests"]).parquet(
        f"{odd_dir}/score_requests.parquet"))
    want = scoring.score(batch.where("accepted"), model).select(*stream_requests.SCORED_COLUMNS).collect()
    assert_same_rows(got, [tuple(r) for r in want])
    quarantined = stream_requests.quarantined_requests(spark, out)
    assert_same_rows(quarantined.collect(), [tuple(r) for r in req.rejects(batch).collect()])
