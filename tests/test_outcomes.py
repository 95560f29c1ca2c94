"""Features as they stood in the past, against the features of the transactions up to then."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kopascore.operators import features, history, scoring
from kopascore.operators.features import FEATURES
from kopascore.plans.outcomes import (
    _production_model, backtest_production_model, default_curves, default_shares, final_outcomes, latest_reports, point_in_time_training_set,
    risk_band_migration, served_score_outcomes, split_by_time, with_last_score,
)
from kopascore.sources.tables import LOAN_OUTCOMES, MODEL_TERMS, MODEL_VERSIONS, TRANSACTIONS, read_table, read_transactions

NOON = datetime(2025, 3, 9, 12)


def at_time(t):
    """A wall-clock time; Spark would move a datetime to the session's time zone."""
    return F.lit(str(t)).cast("timestamp_ntz")


def assert_same_features(found, expected):
    assert [found[c] for c in FEATURES] == [pytest.approx(expected[c], rel=1e-9, abs=1e-9) if expected[c] is not None else None for c in FEATURES]


def test_only_earlier_transactions_count(spark):
    rows = [
        ("a", 5.0, NOON - timedelta(days=40)), ("a", 7.5, NOON - timedelta(minutes=5)), ("a", 1e6, NOON), ("a", 1e15, NOON + timedelta(hours=1)),
        ("a", None, NOON - timedelta(days=2)), ("a", 3.0, None), ("b", None, NOON - timedelta(days=1)), (None, 1.0, NOON - timedelta(seconds=1)),
        ("c", 1.0, NOON + timedelta(days=1)),
    ]
    tx = spark.createDataFrame(rows, "CustomerId string, Amount double, TransactionStartTime timestamp_ntz")
    times = [NOON, NOON - timedelta(days=30), NOON + timedelta(days=9)]
    asked = [(i, c, t) for i, (c, t) in enumerate((c, t) for c in ("a", "b", "c", "d", None) for t in times)]
    asked = spark.createDataFrame([*asked, asked[0]], "id int, CustomerId string, at timestamp_ntz")
    found = history.features_before(tx, asked).collect()
    expected = 0
    for t in times:
        now = {r["CustomerId"]: r for r in features.customer_features(tx.where(F.col("TransactionStartTime") < at_time(t))).collect()}
        some = [r for r in found if r["at"] == t]
        assert {r["CustomerId"] for r in some} == set(now)
        for r in some:
            assert_same_features(r, now[r["CustomerId"]])
        expected += len(some)
    assert len(found) == expected and sum(r["id"] == 0 for r in found) == 2


def test_last_reports_and_split_by_time(spark):
    def day(n):
        return datetime(2025, 1, 1) + timedelta(days=n)

    rows = [(i, "x", day(i), 0, day(i + 2), day(i + 3)) for i in range(10)]
    rows += [(0, "x", day(0), 1, day(20), day(30)), rows[5], (10, None, day(50), 1, None, day(51)), (11, "x", day(50), None, None, day(51))]
    loans = spark.createDataFrame(rows, "loan_id long, CustomerId string, granted_at timestamp_ntz, defaulted int, observed_at timestamp_ntz, reported_at timestamp_ntz")
    found = {r["loan_id"]: (r["defaulted"], r["split"]) for r in split_by_time(final_outcomes(loans)).collect()}
    assert found == {0: (1, "unused")} | {i: (0, "train" if i < 5 else "unused" if i < 8 else "test") for i in range(1, 10)}
    assert split_by_time(final_outcomes(loans.limit(0))).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_training_set_and_backtest(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = point_in_time_training_set(spark, folder).collect()
    assert len({r["loan_id"] for r in rows}) == len(rows) > 0
    tx = read_transactions(spark, folder).cache()
    for r in rows[:: len(rows) // 3]:
        past = tx.where(F.col("TransactionStartTime") < at_time(r["granted_at"]))
        assert_same_features(r, features.customer_features(past).where(F.col("CustomerId") == r["CustomerId"]).first())
    tx.unpersist()
    deciles = backtest_production_model(spark, folder).orderBy("decile").collect()
    complete = [r for r in rows if None not in [r[c] for c in FEATURES]]
    assert sum(d["n_loans"] for d in deciles) == len(complete)
    assert sum(d["n_defaults"] for d in deciles) == sum(r["defaulted"] for r in complete)
    assert deciles[-1]["captured_share"] in (1, None)
    assert all(a["min_score"] > b["max_score"] for a, b in zip(deciles, deciles[1:]))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_band_migration(spark, folder, request):
    folder = request.getfixturevalue(folder)
    tx = read_transactions(spark, folder).cache()
    model, before, expected = _production_model(spark, folder), {}, {}
    first, last = tx.agg(F.min("TransactionStartTime"), F.max("TransactionStartTime")).first()
    month = date(first.year, first.month, 1)
    while month <= last.date():
        after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        table = scoring.score(features.customer_features(tx.where(F.col("TransactionStartTime") < F.lit(after))), model)
        now = {r["CustomerId"]: r["risk_band"] or "UNSCORED" for r in table.collect()}
        for customer, band in now.items():
            move = month, before.get(customer, "NEW"), band
            expected[move] = expected.get(move, 0) + 1
        month, before = after, now
    tx.unpersist()
    assert {tuple(r)[:3]: r["n_customers"] for r in risk_band_migration(spark, folder).collect()} == expected


def test_no_transactions(spark, small_dir, tmp_path):
    for name in (LOAN_OUTCOMES, TRANSACTIONS, MODEL_VERSIONS, MODEL_TERMS):
        table = read_table(spark, small_dir, name)
        (table.limit(0) if name == TRANSACTIONS else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (point_in_time_training_set, backtest_production_model, risk_band_migration):
        assert job(spark, str(tmp_path)).collect() == []


def test_default_shares_count_open_loans(spark):
    """Four loans of one month: defaulted after 10 days, repaid after 20, defaulted after 30, and one open for 25."""
    def day(n):
        return datetime(2025, 1, 1) + timedelta(days=n)

    rows = [(1, None, day(0), 1, day(10), day(11)), (2, "x", day(0), 0, day(20), day(21)), (3, "x", day(0), 1, day(30), day(30)),
            (4, "x", day(5), None, None, day(6)), (4, "x", day(5), None, None, day(6)), (5, "x", day(9), 1, day(8), day(9)), (6, "x", day(9), 0, None, day(9))]
    loans = spark.createDataFrame(rows, "loan_id long, CustomerId string, granted_at timestamp_ntz, defaulted int, observed_at timestamp_ntz, reported_at timestamp_ntz")
    found = [tuple(r)[1:] for r in default_shares(loans).orderBy("age").collect()]
    shares = [1 / 4, 1 / 4, 1 / 4 + 3 / 4 * 2 / 3]
    assert found == [(10, 4, 1, 0, pytest.approx(shares[0])), (20, 3, 0, 1, pytest.approx(shares[1])), (30, 1, 1, 0, pytest.approx(shares[2]))]
    assert default_shares(loans.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_curves_without_open_loans_end_at_the_default_rate(spark, folder, request):
    loans = read_table(spark, request.getfixturevalue(folder), LOAN_OUTCOMES)
    closed = latest_reports(loans).where("defaulted is not null and observed_at >= granted_at")
    rates = {r["m"]: r["rate"] for r in closed.groupBy(F.expr("trunc(cast(granted_at as date), 'month')").alias("m")).agg(F.avg("defaulted").alias("rate")).collect()}
    last = default_shares(closed).groupBy("month").agg(F.max_by("default_share", "age").alias("share")).collect()
    assert {r["month"]: r["share"] for r in last} == {m: pytest.approx(rate) for m, rate in rates.items()}
    assert default_curves(spark, request.getfixturevalue(folder)).count() > 0


def test_loans_get_the_last_score_before_the_grant(spark):
    times = [NOON - timedelta(days=3), NOON - timedelta(minutes=9), NOON, NOON, NOON + timedelta(seconds=1)]
    scores = [(i, t, "a", i / 10, False) for i, t in enumerate(times)] + [(9, NOON, "A", 0.9, True), (8, NOON, None, 0.9, True)]
    scores = spark.createDataFrame(scores, "request_id long, received_at timestamp_ntz, CustomerId string, risk_score double, is_high_risk boolean")
    asked = [("a", NOON), ("a", NOON - timedelta(hours=5)), ("a", NOON - timedelta(days=9)), ("A ", NOON), (None, NOON), ("a", NOON + timedelta(days=1))]
    loans = spark.createDataFrame([(i, c, t, None) for i, (c, t) in enumerate(asked)], "loan_id long, CustomerId string, granted_at timestamp_ntz, defaulted int")
    found = {r["loan_id"]: r["request_id"] for r in with_last_score(loans, scores).collect()}
    assert found == {0: 3, 1: 0, 2: None, 3: None, 5: 4}


def test_every_loan_with_a_customer_has_one_row(spark, odd_dir):
    rows = served_score_outcomes(spark, odd_dir).collect()
    loans = latest_reports(read_table(spark, odd_dir, LOAN_OUTCOMES)).where("CustomerId is not null")
    assert sorted(r["loan_id"] for r in rows) == sorted(r["loan_id"] for r in loans.collect())
    assert all(r["received_at"] <= r["granted_at"] for r in rows if r["request_id"] is not None)
