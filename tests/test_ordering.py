"""Exact ranks and quantiles, including the bucketed path, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kopascore.functions import ordering


def test_fractional_rank_ties(spark):
    df = spark.createDataFrame([(10,), (20,), (20,), (30,), (None,)], "v long")
    got = sorted((r.v, r.frac_rank) for r in ordering.fractional_rank_table(df, "v").collect())
    assert got == [(10, 0.25), (20, 0.625), (30, 1.0)]
    ranked = {r.v: r.rank for r in ordering.add_fractional_rank(df, "v", "rank").collect()}
    assert ranked[None] is None


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    got = {r.p: r.quantile for r in ordering.exact_quantiles(df, "v", [0.0, 0.5, 0.9, 1.0]).collect()}
    assert got[0.5] == 2.5 and got[0.0] == 1.0 and got[1.0] == 10.0
    assert abs(got[0.9] - 7.9) < 1e-12


@pytest.mark.parametrize("rows_per_bucket", [7, 1000])
def test_bucketed_ladder_matches_brute_force(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", rows_per_bucket)
    rng = random.Random(7)
    rows = [(g, float(rng.choice([rng.randint(0, 40), rng.random() * 100, 5]))) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double")
    lad = {(r.g, r.v): (r.cnt, r.cum_lt, r.n) for r in ordering.value_ladder(df, "v", ["g"]).collect()}
    for g in ("a", "b"):
        values = [v for gg, v in rows if gg == g]
        for v in set(values):
            assert lad[(g, v)] == (values.count(v), sum(1 for x in values if x < v), len(values))
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    q = {(r.g, r.p): r.quantile for r in ordering.exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("a", "b"):
        values = np.array([v for gg, v in rows if gg == g])
        for p in probs:
            assert abs(q[(g, p)] - np.quantile(values, p)) < 1e-9


def test_only_buckets_with_wanted_ranks_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 10)
    df = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    found, sizes = ordering.values_at_ranks(df, "v", lambda n: [0, n // 2])
    assert sizes == {(): 1000} and {r["rank"]: r["v"] for r in found.collect()} == {0: 0.0, 500: 500.0}
    places = ordering.buckets_with_ranks(df, "v", lambda n: [0, n // 2])[0]
    assert 0 < places.count() <= 40
    assert ordering.exact_quantiles(df.limit(0), "v", [0.5]).collect() == []
