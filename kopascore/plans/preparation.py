"""Model-ready transaction tables: imputation, scaling, encoding, bins, rankings."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kopascore.functions.cleaning import nan_to_null
from kopascore.functions.ordering import attach_by_key
from kopascore.operators import features as feat
from kopascore.operators import labels as lab
from kopascore.operators import prep
from kopascore.operators.segments import K
from kopascore.plans.customers import (
    CUSTOMER_FEATURES_SQL,
    CUSTOMER_LABELS_SQL,
    CUSTOMER_STATS_SQL,
    TYPED_TRANSACTIONS_SQL,
)
from kopascore.plans.modelling import label_lowest_value_cluster, segment
from kopascore.session import cut_lineage, fresh_dir
from kopascore.sources.files import write_csv_table
from kopascore.sources.tables import LEGACY_TRANSACTIONS, RISK_LABELS, TRANSACTIONS, TYPED_COLUMNS, read_table, read_transactions

MONEY_COLUMNS = ["Amount", "Value"]
CATEGORIES = ["ProductCategory", "ChannelId"]
NUMERIC_INPUTS = ["Amount", "Value", "Total_Amount", "Average_Amount", "Transaction_Count", "Std_Amount"]

IMPUTE_MEDIAN_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL})
SELECT TransactionId, coalesce(Amount, (SELECT median(Amount) FROM t)) AS Amount,
       coalesce(Value, (SELECT median(Value) FROM t)) AS Value
FROM t
"""

IMPUTE_CONSTANT_SQL = """
SELECT TransactionId, coalesce(ProductCategory, 'missing') AS ProductCategory,
       coalesce(ChannelId, 'missing') AS ChannelId
FROM transactions
"""

STANDARDIZE_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT CustomerId,
  (Transaction_Count - (SELECT avg(Transaction_Count) FROM f))
    / (SELECT coalesce(nullif(stddev_pop(Transaction_Count), 0), 1) FROM f) AS z_Transaction_Count,
  (Total_Amount - (SELECT avg(Total_Amount) FROM f))
    / (SELECT coalesce(nullif(stddev_pop(Total_Amount), 0), 1) FROM f) AS z_Total_Amount,
  (Average_Amount - (SELECT avg(Average_Amount) FROM f))
    / (SELECT coalesce(nullif(stddev_pop(Average_Amount), 0), 1) FROM f) AS z_Average_Amount,
  (Std_Amount - (SELECT avg(Std_Amount) FROM f))
    / (SELECT coalesce(nullif(stddev_pop(Std_Amount), 0), 1) FROM f) AS z_Std_Amount,
  (RecencyDays - (SELECT avg(RecencyDays) FROM f))
    / (SELECT coalesce(nullif(stddev_pop(RecencyDays), 0), 1) FROM f) AS z_RecencyDays
FROM f
"""

ONE_HOT_SQL = """
WITH t AS (SELECT TransactionId, coalesce(ProductCategory, 'missing') AS pc, coalesce(ChannelId, 'missing') AS ch
           FROM transactions),
v AS (SELECT (SELECT list(DISTINCT pc ORDER BY pc) FROM t) AS pcs, (SELECT list(DISTINCT ch ORDER BY ch) FROM t) AS chs)
SELECT TransactionId,
       list_transform(v.pcs, lambda x: CASE WHEN x = t.pc THEN 1 ELSE 0 END) AS ProductCategory_vec,
       list_transform(v.chs, lambda x: CASE WHEN x = t.ch THEN 1 ELSE 0 END) AS ChannelId_vec
FROM t CROSS JOIN v
"""

QUANTILE_BINS_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(Amount, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges FROM t),
b AS (SELECT TransactionId, Amount,
             CASE WHEN Amount IS NOT NULL THEN greatest(len(list_filter(edges, lambda x: x < Amount)) - 1, 0) END AS amount_bin,
             edges FROM t CROSS JOIN e)
SELECT TransactionId, Amount, CAST(amount_bin AS INTEGER) AS amount_bin,
       CASE WHEN amount_bin IS NOT NULL THEN edges[amount_bin + 1] END AS bin_low,
       CASE WHEN amount_bin IS NOT NULL THEN edges[amount_bin + 2] END AS bin_high
FROM b
"""

TARGET_RATE_BY_BIN_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(Amount, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges FROM t),
b AS (SELECT t.CustomerId, greatest(len(list_filter(edges, lambda x: x < t.Amount)) - 1, 0) AS amount_bin, edges
      FROM t CROSS JOIN e WHERE t.Amount IS NOT NULL),
l AS ({CUSTOMER_LABELS_SQL})
SELECT CAST(amount_bin AS INTEGER) AS amount_bin, any_value(edges[amount_bin + 1]) AS bin_low,
       any_value(edges[amount_bin + 2]) AS bin_high, count(*) AS n_rows,
       avg(CASE WHEN l.is_high_risk = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM b JOIN l USING (CustomerId) WHERE l.is_high_risk IS NOT NULL
GROUP BY amount_bin
"""

_ENRICHED_SQL = f"""
SELECT t.*, CAST(hour(t.TransactionStartTime) AS INTEGER) AS TransactionHour,
       CAST(day(t.TransactionStartTime) AS INTEGER) AS TransactionDay,
       CAST(month(t.TransactionStartTime) AS INTEGER) AS TransactionMonth,
       CAST(year(t.TransactionStartTime) AS INTEGER) AS TransactionYear,
       s.Total_Amount, s.Average_Amount, s.Transaction_Count, s.Std_Amount, l.is_high_risk
FROM ({TYPED_TRANSACTIONS_SQL}) t
LEFT JOIN ({CUSTOMER_STATS_SQL}) s USING (CustomerId)
LEFT JOIN ({CUSTOMER_LABELS_SQL}) l USING (CustomerId)
"""

# Candidate predictors of the ranking: binned numbers and exact-value categories.
_BINNED = ["Amount", "Value", "PricingStrategy", "Total_Amount", "Average_Amount", "Transaction_Count", "Std_Amount"]
_EXACT = ["ProductCategory", "ChannelId", "TransactionHour", "TransactionDay", "TransactionMonth", "TransactionYear"]


def _importance_sql(binned: list[str], exact: list[str]) -> str:
    edges = ", ".join(
        f"list_sort(list_distinct(quantile_cont({c}, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e_{c}" for c in binned
    )
    parts = [
        f"SELECT '{c}' AS Feature, CAST(greatest(len(list_filter(e_{c}, lambda x: x < {c})) - 1, 0) AS VARCHAR) AS bin, "
        f"is_high_risk AS y FROM e CROSS JOIN edges WHERE {c} IS NOT NULL"
        for c in binned
    ] + [f"SELECT '{c}', CAST({c} AS VARCHAR), is_high_risk FROM e WHERE {c} IS NOT NULL" for c in exact]
    varying = " UNION ALL ".join(
        f"SELECT '{c}' AS Feature, count(DISTINCT {c}) AS n FROM e" for c in binned + exact
    )
    return f"""
WITH e AS ({_ENRICHED_SQL}),
edges AS (SELECT {edges} FROM e),
long AS ({" UNION ALL ".join(parts)}),
rates AS (SELECT Feature, bin, avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) AS rate FROM long
          WHERE y IS NOT NULL GROUP BY Feature, bin),
v AS ({varying})
SELECT v.Feature, (SELECT stddev_samp(rate) FROM rates r WHERE r.Feature = v.Feature) AS Importance_Score
FROM v WHERE v.n >= 2
ORDER BY Importance_Score DESC NULLS LAST, Feature
"""


FEATURE_IMPORTANCE_SQL = _importance_sql(_BINNED, _EXACT)

PREPROCESS_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
m AS (SELECT median(Amount) AS Amount, median(Value) AS Value, median(Total_Amount) AS Total_Amount,
             median(Average_Amount) AS Average_Amount, median(Transaction_Count) AS Transaction_Count,
             median(Std_Amount) AS Std_Amount FROM e),
f AS (SELECT e.TransactionId,
             coalesce(e.Amount, m.Amount) AS a1, coalesce(e.Value, m.Value) AS a2,
             coalesce(e.Total_Amount, m.Total_Amount) AS a3, coalesce(e.Average_Amount, m.Average_Amount) AS a4,
             coalesce(CAST(e.Transaction_Count AS DOUBLE), m.Transaction_Count) AS a5,
             coalesce(e.Std_Amount, m.Std_Amount) AS a6,
             coalesce(e.ProductCategory, 'missing') AS pc, coalesce(e.ChannelId, 'missing') AS ch
      FROM e CROSS JOIN m),
s AS (SELECT avg(a1) AS m1, coalesce(nullif(stddev_pop(a1), 0), 1) AS s1, avg(a2) AS m2,
             coalesce(nullif(stddev_pop(a2), 0), 1) AS s2, avg(a3) AS m3, coalesce(nullif(stddev_pop(a3), 0), 1) AS s3,
             avg(a4) AS m4, coalesce(nullif(stddev_pop(a4), 0), 1) AS s4, avg(a5) AS m5,
             coalesce(nullif(stddev_pop(a5), 0), 1) AS s5, avg(a6) AS m6, coalesce(nullif(stddev_pop(a6), 0), 1) AS s6,
             list(DISTINCT pc ORDER BY pc) AS pcs, list(DISTINCT ch ORDER BY ch) AS chs FROM f)
SELECT TransactionId,
       list_concat([(a1 - m1) / s1, (a2 - m2) / s2, (a3 - m3) / s3, (a4 - m4) / s4, (a5 - m5) / s5, (a6 - m6) / s6],
                   list_transform(pcs, lambda x: CASE WHEN x = pc THEN 1.0 ELSE 0.0 END),
                   list_transform(chs, lambda x: CASE WHEN x = ch THEN 1.0 ELSE 0.0 END)) AS features
FROM f CROSS JOIN s
"""


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir, TRANSACTIONS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing Amount and Value filled with each column's exact median."""
    tx = _typed(spark, data_dir).select("TransactionId", *MONEY_COLUMNS)
    return prep.impute_median(tx, MONEY_COLUMNS)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing product category and channel replaced by 'missing'."""
    tx = read_table(spark, data_dir, TRANSACTIONS).select("TransactionId", *CATEGORIES)
    return prep.impute_constant(tx, CATEGORIES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer predictors centred and scaled by mean and population deviation."""
    features = cut_lineage(feat.customer_features(_typed(spark, data_dir)), "features")
    return prep.standardize(features, feat.FEATURES).select("CustomerId", *[f"z_{c}" for c in feat.FEATURES])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per sorted category value of product category and channel."""
    tx = prep.impute_constant(read_table(spark, data_dir, TRANSACTIONS).select("TransactionId", *CATEGORIES), CATEGORIES)
    return prep.one_hot(tx, CATEGORIES).select("TransactionId", *[f"{c}_vec" for c in CATEGORIES])


def prepared_matrix(enriched: DataFrame) -> DataFrame:
    """``TransactionId, features``: imputed, scaled numbers then one-hot categories.

    ``enriched`` holds the raw columns and the customer statistics.  Medians,
    scaling and vocabularies are fitted on ``enriched`` itself.
    """
    path = fresh_dir(enriched.sparkSession, "preprocessor")
    base = enriched.select("TransactionId", *NUMERIC_INPUTS, *CATEGORIES)
    prep.fit_preprocessor(base, NUMERIC_INPUTS, CATEGORIES, path)
    return prep.apply_preprocessor(base, CATEGORIES, path).select("TransactionId", "features")


def apply_fitted_preprocessor(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The legacy feed as model-ready numbers, by a preprocessor fitted on the current feed.

    The fitted values are written to ``<output>/preprocessor``, where any later
    run can read and apply them.
    """
    path = os.path.join(output or fresh_dir(spark, "fitted-preprocessor"), "preprocessor")
    columns = ["TransactionId", "CustomerId", *MONEY_COLUMNS, *CATEGORIES]
    feeds = [read_transactions(spark, data_dir, name).select(*columns) for name in (TRANSACTIONS, LEGACY_TRANSACTIONS)]
    current, legacy = (feat.attach_customer_stats(feed) for feed in feeds)
    prep.fit_preprocessor(cut_lineage(current, "enriched"), NUMERIC_INPUTS, CATEGORIES, path)
    return prep.apply_preprocessor(legacy, CATEGORIES, path).select("TransactionId", "features")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready numeric matrix of transactions."""
    tx = _typed(spark, data_dir).select("TransactionId", "CustomerId", *MONEY_COLUMNS, *CATEGORIES)
    enriched = cut_lineage(feat.attach_customer_stats(tx), "enriched")
    return prepared_matrix(enriched)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Amount in one of five equal-frequency bins, duplicate edges merged."""
    tx = _typed(spark, data_dir).select("TransactionId", "Amount")
    return prep.quantile_bins(tx, "Amount")


def target_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded high-risk rate of transactions per Amount quantile bin."""
    tx = _typed(spark, data_dir).select("TransactionId", "CustomerId", "Amount")
    binned = prep.quantile_bins(tx, "Amount")
    # Counted per customer and bin first, so the busiest customer is a few rows of the join.
    binned = binned.where(F.col("amount_bin").isNotNull()).groupBy("CustomerId", "amount_bin")
    counted = binned.agg(F.first("bin_low").alias("bin_low"), F.first("bin_high").alias("bin_high"), F.count(F.lit(1)).alias("n"))
    labels = lab.customer_labels(read_table(spark, data_dir, RISK_LABELS)).where(F.col("is_high_risk").isNotNull())
    return counted.join(labels, "CustomerId").groupBy("amount_bin").agg(
        F.first("bin_low").alias("bin_low"),
        F.first("bin_high").alias("bin_high"),
        F.sum("n").alias("n_rows"),
        (F.sum(F.when(F.col("is_high_risk") == 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("positive_rate"),
    )


def with_customers(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Typed transactions with time parts, and the statistics and label of their customer.

    Both are joined per customer first, so that transactions are joined once.
    """
    customers = cut_lineage(feat.customer_stats(tx).join(labels.select("CustomerId", "is_high_risk"), "CustomerId", "left"), "customers")
    return attach_by_key(feat.time_features(tx), customers, ["CustomerId"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors ranked by how much the recorded high-risk rate varies across their bins."""
    labelled = with_customers(_typed(spark, data_dir), lab.customer_labels(read_table(spark, data_dir, RISK_LABELS)))
    # Only candidate predictors and the label are kept for the ranking's passes.
    candidates = prep.select_predictors(labelled, prep.NOT_PREDICTORS)
    return prep.feature_importance(cut_lineage(candidates, "ranking-input"))


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched transactions with the cluster-derived label of their customer, written once.

    With fewer customers than clusters there is nothing to compare, so all labels are null.
    """
    tx = _typed(spark, data_dir)
    rfm = cut_lineage(feat.rfm(tx), "rfm")
    if len(rfm.where(F.col("Recency").isNotNull()).take(K)) == K:
        labels = label_lowest_value_cluster(segment(rfm))
    else:
        labels = rfm.withColumn("is_high_risk", F.lit(None).cast("int"))
    times = ["TransactionHour", "TransactionDay", "TransactionMonth", "TransactionYear"]
    return cut_lineage(with_customers(tx, labels).select(*TYPED_COLUMNS, *times, *feat.STATS, "is_high_risk"), "labelled")


def prepare_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Enriched, cluster-labelled transactions, written as a header CSV folder.

    Also written under ``output``: the feature ranking against the cluster
    label, the preprocessed matrix and the label distribution.
    """
    out = output or fresh_dir(spark, "prepare-dataset")
    labelled = labelled_transactions(spark, data_dir)
    # The four outputs are independent jobs; submitting them from separate
    # driver threads lets Spark schedule their tasks side by side.
    outputs = [
        lambda: write_csv_table(labelled, f"{out}/labelled"),
        lambda: prep.feature_importance(labelled).write.mode("overwrite").parquet(f"{out}/feature_ranking"),
        lambda: prepared_matrix(labelled).write.mode("overwrite").parquet(f"{out}/preprocessed"),
        lambda: labelled.where(F.col("is_high_risk").isNotNull())
        .groupBy("is_high_risk")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("CustomerId").alias("n_customers"))
        .write.mode("overwrite")
        .parquet(f"{out}/label_distribution"),
    ]
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(job) for job in outputs]:
            done.result()
    return labelled


def weight_of_evidence(customers: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Per predictor and bin: customers of each label, weight of evidence and the predictor's information value.

    Both measures are NULL where a label has no customer.
    """
    bins = [
        F.struct(
            F.lit(name).alias("feature"),
            prep.bin_index(F.col(name), e).cast("int").alias("bin"),
            F.array(*map(F.lit, e)).alias("edges"),
        )
        for name, e in edges.items()
    ]
    counts = (
        customers.select("is_high_risk", F.inline(F.array(*bins)))
        .where("bin is not null")
        .groupBy("feature", "bin", F.get("edges", F.col("bin")).alias("bin_low"), F.get("edges", F.col("bin") + 1).alias("bin_high"))
        .agg(F.count_if(F.col("is_high_risk") == 1).alias("n_high"), F.count_if(F.col("is_high_risk") == 0).alias("n_low"))
    )
    # A predictor has five bins at most.
    feature = Window.partitionBy("feature")
    all_high, all_low = (F.nullif(F.sum(n).over(feature), F.lit(0)) for n in ("n_high", "n_low"))
    woe = F.ln(((F.col("n_low") + 0.5) / all_low) / ((F.col("n_high") + 0.5) / all_high))
    value = (F.col("n_low") / all_low - F.col("n_high") / all_high) * F.col("woe")
    return counts.withColumn("woe", woe).withColumn("_part", value).select(
        *counts.columns, "woe", F.sum("_part").over(feature).alias("information_value")
    )


def predictor_woe(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weight of evidence and information value of each customer predictor, to screen scorecard predictors.

    Predictors are cut at their quantiles; one with a single value is left
    out.  Writes the table to ``<output>/bins`` and the customers, each
    predictor replaced by its bin's weight of evidence, to
    ``<output>/customers``; returns the table.
    """
    out = output or fresh_dir(spark, "predictor-woe")
    table = lab.training_table(feat.customer_features(_typed(spark, data_dir)), read_table(spark, data_dir, RISK_LABELS))
    as_numbers = {name: nan_to_null(F.col(name).cast("double")) for name in feat.FEATURES}
    customers = cut_lineage(table.withColumns(as_numbers), "labelled-customers")
    edges = {name: e for name, e in prep.fit_bin_edges(customers, feat.FEATURES).items() if len(e) > 1}
    bins_path = os.path.join(out, "bins")
    empty = "feature string, bin int, bin_low double, bin_high double, n_high bigint, n_low bigint, woe double, information_value double"
    found = weight_of_evidence(customers, edges) if edges else spark.createDataFrame([], empty)
    found.coalesce(1).write.mode("overwrite").parquet(bins_path)
    found = spark.read.parquet(bins_path)
    by_bin = {(r["feature"], r["bin"]): r["woe"] for r in found.collect()}
    replaced = {
        name: F.get(
            F.array(*(F.lit(by_bin.get((name, i))).cast("double") for i in range(len(edges[name]) - 1))),
            prep.bin_index(F.col(name), edges[name]),
        ) if name in edges else F.lit(None).cast("double")
        for name in feat.FEATURES
    }
    customers.withColumns(replaced).write.mode("overwrite").parquet(os.path.join(out, "customers"))
    return found
