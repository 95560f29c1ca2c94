"""The transaction ledger, weight of evidence and score drift, on worked examples and whole tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kopascore.plans.ingest import INGESTED_COLUMNS, ingest_transactions, latest_versions, reconcile_transactions
from kopascore.plans.monitoring import score_drift_by_month
from kopascore.plans.preparation import predictor_woe, weight_of_evidence
from kopascore.plans.scoring import score_customers


def ledger_rows(spark, rows):
    """Ingested rows made up from (TransactionId, BatchId, Amount, Value)."""
    df = spark.createDataFrame(rows, "TransactionId string, BatchId string, Amount double, Value double")
    others = {"CountryCode": "bigint", "PricingStrategy": "bigint", "TransactionStartTime": "timestamp_ntz"}
    return df.select(*(c if c in df.columns else F.lit(None).cast(others.get(c, "string")).alias(c) for c in INGESTED_COLUMNS))


def test_latest_version(spark):
    rows = [
        ("a", "BatchId_9", 1.0, None), ("a", "BatchId_010", 2.0, None), ("a", "BatchId_x99", 3.0, None),
        ("b", "BatchId_7", None, 5.0), ("b", "BatchId_7", 1.0, 0.0), ("b", "BatchId_7", 1.0, 0.0),
        ("c", "BatchId_99999999999999999999", 4.0, None), ("c", "BatchId_100000000000000000000", 3.0, None),
        ("d", "other", None, None), ("d", "BatchId_0", None, None),
    ]
    found = latest_versions(ledger_rows(spark, rows)).select("TransactionId", "BatchId", "Amount", "Value", "n_exports", "n_amounts")
    assert sorted(map(tuple, found.collect())) == [
        ("a", "BatchId_010", 2.0, None, 3, 3),
        ("b", "BatchId_7", 1.0, 0.0, 3, 1),
        ("c", "BatchId_100000000000000000000", 3.0, None, 2, 2),
        ("d", "BatchId_0", None, None, 2, 0),
    ]


def test_ledger_of_both_feeds(spark, odd_dir, tmp_path):
    ledger = reconcile_transactions(spark, odd_dir, str(tmp_path))
    rows = ingest_transactions(spark, odd_dir)
    assert ledger.agg(F.sum("n_exports")).first()[0] == rows.count()
    assert ledger.count() == rows.select("TransactionId").distinct().count()
    kept = ledger.select(*INGESTED_COLUMNS)
    replaced = spark.read.parquet(str(tmp_path / "replaced"))
    assert replaced.count() > 0 and replaced.intersect(kept).isEmpty()
    assert kept.exceptAll(latest_versions(kept).select(*INGESTED_COLUMNS)).isEmpty()


def test_weight_of_evidence(spark):
    rows = [(1.0, 1), (2.0, 0), (2.0, 0), (3.0, 0), (4.0, 1), (4.0, 1), (None, 1)]
    df = spark.createDataFrame(rows, "x double, is_high_risk int")
    low, high = weight_of_evidence(df, {"x": [1.0, 2.0, 4.0]}).orderBy("bin").collect()
    woe = [math.log((2.5 / 3) / (1.5 / 3)), math.log((1.5 / 3) / (2.5 / 3))]
    value = (2 / 3 - 1 / 3) * woe[0] + (1 / 3 - 2 / 3) * woe[1]
    assert tuple(low)[:6] == ("x", 0, 1.0, 2.0, 1, 2) and tuple(high)[:6] == ("x", 1, 2.0, 4.0, 2, 1)
    assert (low.woe, high.woe) == pytest.approx(woe)
    assert low.information_value == high.information_value == pytest.approx(value)
    one_class = weight_of_evidence(df.where("is_high_risk = 1"), {"x": [1.0, 2.0, 4.0]}).collect()
    assert all(r.woe is None and r.information_value is None for r in one_class)


def test_predictors_replaced_by_their_weight(spark, small_dir, tmp_path):
    bins = predictor_woe(spark, small_dir, str(tmp_path)).collect()
    customers = spark.read.parquet(str(tmp_path / "customers"))
    for name in {b.feature for b in bins}:
        counts = dict(customers.where(F.col(name).isNotNull()).groupBy(F.round(name, 9)).count().collect())
        expected = {}
        for b in bins:
            if b.feature == name:
                expected[round(b.woe, 9)] = expected.get(round(b.woe, 9), 0) + b.n_high + b.n_low
        assert sum(counts.values()) == sum(expected.values()) and len(counts) == len(expected)


def test_score_drift(spark, small_dir):
    months = score_drift_by_month(spark, small_dir).collect()
    scores = [r[0] for r in score_customers(spark, small_dir).where("risk_score is not null").select("risk_score").collect()]
    assert sum(m.n_customers for m in months) == len(scores)
    assert min(m.min_score for m in months) == min(scores) and max(m.max_score for m in months) == max(scores)
    for m in months:
        assert m.month.day == 1 and m.min_score <= m.q1 <= m.median <= m.q3 <= m.max_score
        assert (m.n_labelled == 0) == (m.label_rate is None) and (m.n_customers == 1) == (m.std_score is None)
