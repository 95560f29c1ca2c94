"""Whole jobs: approximate answers within their bounds, written outputs, odd inputs."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kopascore.operators import profile
from kopascore.plans import customers, ingest, preparation, profiling
from kopascore.sources.tables import SCHEMAS


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    got = profiling.approx_amount_quantiles(spark, mid_dir).collect()
    tx = spark.read.parquet(f"{mid_dir}/transactions.parquet")
    for col in ("Amount", "Value"):
        values = np.sort(np.array([r[0] for r in tx.select(col).collect() if r[0] is not None and r[0] == r[0]]))
        n = len(values)
        for r in (x for x in got if x.column_name == col):
            lo = np.searchsorted(values, r.quantile, "left")
            hi = np.searchsorted(values, r.quantile, "right")
            target = r.p * n
            assert lo <= target + 0.001 * n + 1 and hi >= target - 0.001 * n - 1, (col, r.p)


def test_approx_top_labels_differ_only_between_cutoffs(spark, mid_dir):
    exact = {r.CustomerId: r for r in customers.top_quantile_labels(spark, mid_dir).collect()}
    approx = customers.approx_top_quantile_labels(spark, mid_dir).collect()
    for r in approx:
        e = exact[r.CustomerId]
        if r.is_high_risk != e.is_high_risk:
            lo, hi = sorted([r.cutoff, e.cutoff])
            assert lo <= r.proxy_score <= hi


def test_approx_distinct_close_to_exact(spark, odd_dir):
    exact = {r.column_name: r.n_distinct for r in profiling.profile_transactions(spark, odd_dir).collect()}
    for r in profiling.approx_distinct_values(spark, odd_dir).collect():
        n = exact[r.column_name]
        if n <= 100:
            assert r.n_distinct_approx == n, r.column_name
        else:
            assert abs(r.n_distinct_approx - n) <= 0.05 * n, r.column_name


def test_approx_distinct_is_exact_for_few_values(spark):
    rows = [(f"v{i % 99}" if i % 7 else "", float(i % 90) if i % 5 else float("nan"), i % 100) for i in range(5000)]
    got = {r.column_name: r.n_distinct_approx for r in profile.approx_distinct(spark.createDataFrame(rows, "a string, b double, c int")).collect()}
    assert got == {"a": 100, "b": len({r[1] for r in rows if r[1] == r[1]}), "c": 100}


def test_batches_without_a_number_rank_alike(spark, small_dir):
    one = ingest.ingest_transactions(spark, small_dir).limit(1)
    one = one.withColumns({"source": F.lit("a"), "BatchId": F.lit("other")})
    both = one.unionByName(one.withColumns({"source": F.lit("b"), "BatchId": F.lit(None).cast("string")}))
    assert ingest.latest_versions(both).first().source == "b"


def test_ingest_reports_missing_input_and_bad_times(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    with pytest.raises(FileNotFoundError, match="transactions"):
        ingest.ingest_transactions(spark, folder)
    # Made-up feed rows; one time text is impossible, one is in the wrong layout.
    row = ("T1", "B1", "A1", "C1", "KES", 254, "airtime", "ChannelId_1", 1.0, 1.0)
    spark.createDataFrame(
        [(*row, "2025-06-01T10:00:00Z", 1), (*row, "2025-02-30T10:00:00Z", 1), (*row, "2025-06-01 10:00:00", 1),
         (*row, None, 1)],
        SCHEMAS["transactions"],
    ).write.parquet(os.path.join(folder, "transactions.parquet"))
    spark.createDataFrame([(*row, "2025-06-01 10:00:00", 2)], SCHEMAS["legacy_transactions"]).write.parquet(
        os.path.join(folder, "legacy_transactions.parquet")
    )
    out = tempfile.mkdtemp(prefix="ingest-")
    table = ingest.ingest_transactions(spark, folder, out)
    assert table.count() == 5 and table.where("TransactionStartTime IS NULL").count() == 3
    rejects = spark.read.parquet(os.path.join(out, "time_rejects"))
    assert sorted(r.time_text for r in rejects.collect()) == ["2025-02-30T10:00:00Z", "2025-06-01 10:00:00"]


def test_prepare_dataset_writes_labelled_csv(spark, small_dir):
    out = tempfile.mkdtemp(prefix="prepared-")
    rows = preparation.prepare_dataset(spark, small_dir, out)
    n = spark.read.parquet(f"{small_dir}/transactions.parquet").count()
    assert rows.count() == n
    csv = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(
        os.path.join(out, "labelled")
    )
    assert csv.count() == n and csv.columns == rows.columns
    labelled = rows.where("is_high_risk IS NOT NULL")
    assert labelled.where("CustomerId IS NULL").count() == 0
    assert labelled.select("is_high_risk").distinct().count() == 2
    for part in ("feature_ranking", "preprocessed", "label_distribution"):
        assert spark.read.parquet(os.path.join(out, part)).count() > 0


def test_prepare_dataset_with_two_customers_has_null_labels(spark, small_dir):
    tx = spark.read.schema(SCHEMAS["transactions"]).parquet(f"{small_dir}/transactions.parquet")
    names = [r[0] for r in tx.where("CustomerId is not null").select("CustomerId").distinct().limit(2).collect()]
    data, out = tempfile.mkdtemp(prefix="two-customers-"), tempfile.mkdtemp(prefix="prepared-")
    given = tx.where(F.col("CustomerId").isin(names))
    given.write.parquet(os.path.join(data, "transactions.parquet"))
    rows = preparation.prepare_dataset(spark, data, out).collect()
    assert len(rows) == given.count() and {r.is_high_risk for r in rows} == {None}
    assert all(r.Transaction_Count is not None for r in rows)
    assert spark.read.parquet(f"{out}/label_distribution").count() == 0
