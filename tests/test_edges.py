"""Inputs at the edge: huge amounts, folders of part files, empty feeds, busy customers, malformed requests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kopascore.operators.features import customer_stats
from kopascore.plans import customers, profiling
from kopascore.sources.requests import validate_bodies
from kopascore.sources.tables import SCHEMAS
from kopascore.streaming.upsert import upsert_customer_features

# Made-up bodies; FULL is a valid one without its closing brace.
FULL = '{"CustomerId": "C1", "Transaction_Count": 3, "Total_Amount": 5, "Average_Amount": 1.5, "Std_Amount": 0, "RecencyDays": 2'
BODIES = [
    (FULL + "}", []),
    (FULL + "} garbage", ["body"]),
    (FULL + "}" + FULL + "}", ["body"]),
    (FULL + "},0", ["body"]),
    (FULL + ', "note": 1, "note": 2}', []),
    (FULL.replace(": 3,", ": 3.00000000000000000001,") + "}", ["Transaction_Count"]),
    (FULL.replace(": 3,", ": 9223372036854775000.0,") + "}", []),
    (FULL.replace("C1", "C\u0001") + "}", ["body"]),
    (FULL.replace(": 5,", ": NaN,") + "}", ["Total_Amount"]),
]


def test_malformed_requests(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "request_id long, body string")
    found = {r.request_id: r.errors for r in validate_bodies(df).collect()}
    assert found == {i: errors for i, (_, errors) in enumerate(BODIES)}


def test_no_amount_is_lost(spark):
    rows = [("a", 1e33), ("a", 1.0), ("b", 1e-7), ("c", float("inf")), ("d", 0.1), ("d", 0.2), ("e", None)]
    stats = {r.CustomerId: r for r in customer_stats(spark.createDataFrame(rows, "CustomerId string, Amount double")).collect()}
    assert {k: r.Total_Amount for k, r in stats.items()} == {"a": 1e33, "b": 1e-7, "c": float("inf"), "d": 0.3, "e": 0.0}
    assert stats["a"].Average_Amount == 5e32 and stats["e"].Average_Amount is None


@pytest.fixture(scope="module")
def parted(spark, small_dir):
    """The small transactions as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="parted-")
    tx = spark.read.schema(SCHEMAS["transactions"]).parquet(os.path.join(small_dir, "transactions.parquet"))
    tx.repartition(3).write.parquet(os.path.join(folder, "transactions.parquet"))
    return folder


def test_streams_read_folders_of_part_files(spark, parted):
    streamed = {r.CustomerId: r.Transaction_Count for r in upsert_customer_features(spark, parted).collect()}
    assert streamed == {r.CustomerId: r.Transaction_Count for r in customers.customer_features(spark, parted).collect()}
    assert len(streamed) > 100


EMPTY_JOBS = [customers.riskiest_tenth, customers.top_quantile_labels, customers.customer_features, profiling.amount_outliers]


@pytest.mark.parametrize("job", EMPTY_JOBS, ids=[j.__name__ for j in EMPTY_JOBS])
def test_an_empty_feed_gives_no_rows(spark, job):
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], SCHEMAS["transactions"]).write.parquet(os.path.join(folder, "transactions.parquet"))
    assert job(spark, folder).count() == 0


def test_a_feed_without_time_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="timeless-")
    spark.createDataFrame([("T1",)], "TransactionId string").write.parquet(os.path.join(folder, "legacy_transactions.parquet"))
    with pytest.raises(ValueError, match="no event time column"):
        customers.resolve_event_time(spark, folder)


def test_the_busiest_customer_is_split(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    ids = F.when(F.col("id") % 2 == 0, "busy").otherwise(F.col("id").cast("string"))
    tx = spark.range(0, 200_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("TransactionId"), ids.alias("CustomerId"), F.rand(1).alias("Amount"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = customers.feat.attach_customer_stats(tx)
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
