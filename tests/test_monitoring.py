"""Monthly activity and label conflicts, on worked examples."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from kopascore.operators.features import FEATURES
from kopascore.plans.customers import customer_features
from kopascore.plans.monitoring import label_conflicts, monthly_customer_activity, predictor_drift, request_drift
from kopascore.plans.scoring import validated_requests
from kopascore.sources.tables import SCHEMAS, START_TIME


def test_monthly_activity(spark):
    rows = [
        ("a", 1.5, "2025-06-01T00:00:00Z"), ("a", -0.5, "2025-06-01T23:59:59Z"), ("a", None, "2025-06-30T23:30:00Z"),
        ("a", 7.0, "2025-07-01T00:00:00Z"), ("a", 9.0, None), (None, 9.0, "2025-07-01T00:00:00Z"), ("b", float("nan"), "2025-07-02T00:00:00Z"),
    ]
    folder = tempfile.mkdtemp(prefix="months-")
    tx = spark.createDataFrame(rows, f"CustomerId string, Amount double, {START_TIME} string")
    tx = tx.select(*(F.col(f.name) if f.name in tx.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["transactions"].fields))
    tx.write.parquet(os.path.join(folder, "transactions.parquet"))
    assert sorted(map(tuple, monthly_customer_activity(spark, folder).collect())) == [
        ("a", date(2025, 6, 1), 2, 1.0, 2), ("a", date(2025, 7, 1), 1, 7.0, 1), ("b", date(2025, 7, 1), 0, 0.0, 1),
    ]


def test_months_add_up_to_the_customer(spark, small_dir):
    months = monthly_customer_activity(spark, small_dir).groupBy("CustomerId").agg(F.sum("Transaction_Count").alias("n"))
    both = months.join(customer_features(spark, small_dir), "CustomerId")
    assert both.where("n > Transaction_Count").count() == 0 and both.where("n = Transaction_Count").count() > 100


def test_label_conflicts(spark):
    day = lambda n: datetime(2025, 6, n)
    rows = [("a", 1, "y", day(2)), ("a", 0, "x", day(2)), ("a", None, "z", day(1)), ("b", 1, "x", day(1)), ("b", None, "x", day(2)), ("c", 0, "x", day(1))]
    folder = tempfile.mkdtemp(prefix="labels-")
    spark.createDataFrame(rows, SCHEMAS["risk_labels"]).write.parquet(os.path.join(folder, "risk_labels.parquet"))
    (found,) = label_conflicts(spark, folder).collect()
    assert (found.CustomerId, found.n_decisions) == ("a", 3)
    assert [tuple(d) for d in found.decisions] == [(day(1), "z", None), (day(2), "x", 0), (day(2), "y", 1)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_request_drift_matches_plain_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    base = customer_features(spark, folder).collect()
    sent = validated_requests(spark, folder).where("accepted").collect()
    expected = {}
    for feature in FEATURES:
        known = np.array([r[feature] for r in base if r[feature] is not None], float)
        edges = np.unique(np.quantile(known, [0, 0.2, 0.4, 0.6, 0.8, 1]))
        if len(edges) < 2:
            continue
        counts = lambda values: np.bincount(np.searchsorted(edges[1:-1], values), minlength=len(edges) - 1)
        customers = counts(known)
        for month in {r["received_at"].date().replace(day=1) for r in sent}:
            own = counts([r[feature] for r in sent if r["received_at"].date().replace(day=1) == month])
            r, c = ((n + 0.5) / (n + 0.5).sum() for n in (own, customers))
            psi = ((r - c) * np.log(r / c)).sum()
            expected |= {(month, feature, i): (own[i], customers[i], pytest.approx(psi)) for i in range(len(own))}
    found = request_drift(spark, folder).collect()
    assert {(r["month"], r["feature"], r["bin"]): (r["n_requests"], r["n_customers"], r["psi"]) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_request_drift_without_customers(spark):
    rows = spark.createDataFrame([(date(2025, 6, 1), 1.0, 1.0, 1.0, 1.0, 1.0)], ["month", *FEATURES])
    assert predictor_drift(rows, rows.limit(0)).collect() == predictor_drift(rows.limit(0), rows).collect() == []
