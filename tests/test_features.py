"""Customer features on small frames built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kopascore.operators import features as feat
from kopascore.sources.tables import resolve_event_time, typed_transactions


def _tx(spark, rows, schema):
    return typed_transactions(spark.createDataFrame(rows, schema))


def test_time_parts_read_as_written(spark):
    df = resolve_event_time(spark.createDataFrame([("2025-12-30T15:45:00Z",)], "TransactionStartTime string"))
    row = feat.time_features(df).first()
    assert (row.TransactionHour, row.TransactionDay, row.TransactionMonth, row.TransactionYear) == (15, 30, 12, 2025)


def test_time_parts_of_bad_text_are_null(spark):
    df = resolve_event_time(
        spark.createDataFrame([("2025-02-30T00:00:00Z",), ("junk",), (None,)], "TransactionStartTime string")
    )
    assert all(r.TransactionHour is None for r in feat.time_features(df).collect())


def test_customer_stats_two_rows(spark):
    df = spark.createDataFrame([("User1", 100), ("User1", 200)], "CustomerId string, Amount long")
    row = feat.customer_stats(df).first()
    assert (row.Total_Amount, row.Average_Amount, row.Transaction_Count) == (300.0, 150.0, 2)
    assert math.isclose(row.Std_Amount, 70.710678, rel_tol=1e-6)
    attached = feat.attach_customer_stats(df).collect()
    assert len(attached) == 2 and all(r.Total_Amount == 300.0 for r in attached)


def test_customer_features_three_rows(spark):
    rows = [
        ("U1", 100.0, "2025-12-30T10:00:00Z"),
        ("U1", 200.0, "2025-12-31T12:00:00Z"),
        ("U2", 50.0, "2025-12-29T09:00:00Z"),
    ]
    tx = _tx(spark, rows, "CustomerId string, Amount double, TransactionStartTime string")
    got = {r.CustomerId: r for r in feat.customer_features(tx).collect()}
    assert got["U1"].Transaction_Count == 2 and got["U1"].Total_Amount == 300.0
    assert math.isclose(got["U1"].Std_Amount, 70.710678, rel_tol=1e-6)
    assert got["U1"].RecencyDays == 1 and got["U2"].RecencyDays == 3
    assert got["U2"].Std_Amount == 0.0
    spans = {r.CustomerId: r.ActiveDays for r in feat.activity_span(tx).collect()}
    assert spans == {"U1": 2, "U2": 1}


def test_customer_features_single_and_empty(spark):
    one = _tx(spark, [("S1", 123.45, "2025-12-30T15:45:00Z")], "CustomerId string, Amount double, TransactionStartTime string")
    row = feat.customer_features(one).first()
    assert (row.Std_Amount, row.Transaction_Count, row.RecencyDays) == (0.0, 1, 1)
    empty = _tx(spark, [], "CustomerId string, Amount double, TransactionStartTime string")
    out = feat.customer_features(empty)
    assert out.count() == 0
    assert out.columns == ["CustomerId", *feat.FEATURES]


def test_nan_and_null_amounts_are_missing(spark):
    rows = [("A", 1.0, "2025-06-01T00:00:00Z"), ("A", float("nan"), "2025-06-01T00:00:00Z"),
            ("B", None, "2025-06-02T00:00:00Z")]
    tx = _tx(spark, rows, "CustomerId string, Amount double, TransactionStartTime string")
    got = {r.CustomerId: r for r in feat.customer_stats(tx).collect()}
    assert (got["A"].Transaction_Count, got["A"].Total_Amount) == (1, 1.0)
    assert (got["B"].Total_Amount, got["B"].Transaction_Count, got["B"].Average_Amount, got["B"].Std_Amount) == (
        0.0, 0, None, 0.0)


def test_null_customer_sets_snapshot_but_forms_no_group(spark):
    rows = [("A", 1.0, "2025-06-01T00:00:00Z"), (None, 5.0, "2025-06-11T00:00:00Z")]
    tx = _tx(spark, rows, "CustomerId string, Amount double, TransactionStartTime string")
    got = feat.customer_features(tx).collect()
    assert [r.CustomerId for r in got] == ["A"]
    assert got[0].RecencyDays == 11
    assert feat.rfm(tx.withColumn("TransactionId", F.lit("t"))).first().Recency == 10
    attached = feat.attach_customer_stats(tx).collect()
    assert len(attached) == 2
    assert [r.Total_Amount for r in attached if r.CustomerId is None] == [None]


def test_active_days_are_elapsed_periods(spark):
    rows = [("A", 1.0, "2025-06-01T23:00:00Z"), ("A", 1.0, "2025-06-02T01:00:00Z")]
    tx = _tx(spark, rows, "CustomerId string, Amount double, TransactionStartTime string")
    assert feat.activity_span(tx).first().ActiveDays == 1


def test_event_time_resolution(spark):
    legacy = spark.createDataFrame([("2025-06-01 10:11:12",)], "TransactionTime string")
    assert resolve_event_time(legacy).first().TransactionStartTime == dt.datetime(2025, 6, 1, 10, 11, 12)
    with pytest.raises(ValueError, match="TransactionStartTime"):
        resolve_event_time(spark.createDataFrame([(1,)], "x int"))


def test_keys_compare_exactly(spark):
    rows = [("a", 1.0, "2025-06-01T00:00:00Z"), ("A", 2.0, "2025-06-01T00:00:00Z"),
            ("a ", 3.0, "2025-06-01T00:00:00Z")]
    tx = _tx(spark, rows, "CustomerId string, Amount double, TransactionStartTime string")
    assert feat.customer_stats(tx).count() == 3
