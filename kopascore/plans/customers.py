"""Customer features, ranks and labels from the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.functions.cleaning import money_sum
from kopascore.operators import features as feat
from kopascore.session import cut_lineage
from kopascore.operators import labels as lab
from kopascore.sources.tables import (
    LEGACY_TRANSACTIONS,
    RISK_LABELS,
    TRANSACTIONS,
    read_table,
    read_transactions,
)
from kopascore.sources.tables import resolve_event_time as resolve_time_column, table_path

# Typed transactions in SQL: NaN amounts as NULL, event time read as written.
TYPED_TRANSACTIONS_SQL = """
SELECT TransactionId, BatchId, AccountId, CustomerId, CurrencyCode, CountryCode,
       ProductCategory, ChannelId,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
       CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
       try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') AS TransactionStartTime,
       PricingStrategy
FROM transactions
"""

CUSTOMER_AGGREGATE_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL}),
snap AS (SELECT max(TransactionStartTime) AS latest FROM t)
SELECT CustomerId,
       count(Amount) AS Transaction_Count,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS Total_Amount,
       CAST(sum(CAST(Amount AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(Amount), 0) AS Average_Amount,
       CASE WHEN count(Amount) >= 2 THEN stddev_samp(Amount) ELSE 0.0 END AS Std_Amount,
       date_sub('day', max(TransactionStartTime), (SELECT latest FROM snap) + INTERVAL 1 DAY) AS RecencyDays,
       date_sub('day', max(TransactionStartTime), (SELECT latest FROM snap)) AS Recency,
       count(TransactionId) AS Frequency
FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""

CUSTOMER_STATS_SQL = f"""
SELECT CustomerId, Total_Amount, Average_Amount, Transaction_Count, Std_Amount
FROM ({CUSTOMER_AGGREGATE_SQL})
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT CustomerId, Transaction_Count, Total_Amount, Average_Amount, Std_Amount, RecencyDays
FROM ({CUSTOMER_AGGREGATE_SQL})
"""

RFM_SQL = f"""
SELECT CustomerId, Recency, Frequency, Total_Amount AS Monetary
FROM ({CUSTOMER_AGGREGATE_SQL})
"""

ACTIVITY_SPAN_SQL = f"""
SELECT CustomerId, min(TransactionStartTime) AS first_event, max(TransactionStartTime) AS last_event,
       date_sub('day', min(TransactionStartTime), max(TransactionStartTime)) + 1 AS ActiveDays
FROM ({TYPED_TRANSACTIONS_SQL}) WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""

TIME_FEATURES_SQL = f"""
SELECT TransactionId, TransactionStartTime,
       CAST(hour(TransactionStartTime) AS INTEGER) AS TransactionHour,
       CAST(day(TransactionStartTime) AS INTEGER) AS TransactionDay,
       CAST(month(TransactionStartTime) AS INTEGER) AS TransactionMonth,
       CAST(year(TransactionStartTime) AS INTEGER) AS TransactionYear
FROM ({TYPED_TRANSACTIONS_SQL})
"""

LEGACY_EVENT_TIME_SQL = """
SELECT TransactionId, try_strptime(TransactionTime, '%Y-%m-%d %H:%M:%S') AS TransactionStartTime
FROM legacy_transactions
"""

ATTACH_CUSTOMER_STATS_SQL = f"""
SELECT t.TransactionId, t.CustomerId, t.Amount,
       s.Total_Amount, s.Average_Amount, s.Transaction_Count, s.Std_Amount
FROM ({TYPED_TRANSACTIONS_SQL}) t LEFT JOIN ({CUSTOMER_STATS_SQL}) s USING (CustomerId)
"""

CUSTOMER_LABELS_SQL = """
SELECT CustomerId, CAST(max(is_high_risk) AS INTEGER) AS is_high_risk, count(*) AS n_decisions
FROM risk_labels GROUP BY CustomerId
"""

ATTACH_LABELS_SQL = f"""
SELECT t.TransactionId, t.CustomerId, l.is_high_risk
FROM transactions t LEFT JOIN ({CUSTOMER_LABELS_SQL}) l USING (CustomerId)
"""

TRAINING_TABLE_SQL = f"""
SELECT f.*, l.is_high_risk
FROM ({CUSTOMER_FEATURES_SQL}) f JOIN ({CUSTOMER_LABELS_SQL}) l USING (CustomerId)
WHERE l.is_high_risk IS NOT NULL
"""

# Average ascending rank over n non-null values, divided by n.
FRACTIONAL_RANK_SQL = f"""
WITH f AS (SELECT *, CAST(Total_Amount AS DECIMAL(38,6)) AS exact_total FROM ({CUSTOMER_FEATURES_SQL}))
SELECT CustomerId, Total_Amount,
       CASE WHEN exact_total IS NOT NULL THEN
         (rank() OVER (ORDER BY exact_total) - 1
          + (count(*) OVER (PARTITION BY exact_total) + 1) / 2.0)
         / count(exact_total) OVER () END AS amount_rank,
       RecencyDays,
       CASE WHEN RecencyDays IS NOT NULL THEN
         (rank() OVER (ORDER BY RecencyDays) - 1
          + (count(*) OVER (PARTITION BY RecencyDays) + 1) / 2.0)
         / count(RecencyDays) OVER () END AS recency_rank
FROM f
"""

RISKIEST_TENTH_SQL = f"""
WITH r AS (
  SELECT f.*, k.recency_rank, k.amount_rank,
         6e-1 * k.recency_rank + 4e-1 * (1.0 - k.amount_rank) AS proxy_score
  FROM ({CUSTOMER_FEATURES_SQL}) f JOIN ({FRACTIONAL_RANK_SQL}) k USING (CustomerId)),
c AS (SELECT quantile_cont(proxy_score, 0.9) AS cutoff FROM r)
SELECT CustomerId, Transaction_Count, Total_Amount, Average_Amount, Std_Amount, RecencyDays,
       recency_rank, amount_rank, proxy_score,
       CASE WHEN proxy_score >= (SELECT cutoff FROM c) THEN 1 ELSE 0 END AS is_high_risk
FROM r
"""

RANK_RISK_SCORE_SQL = f"SELECT CustomerId, proxy_score FROM ({RISKIEST_TENTH_SQL})"

TOP_QUANTILE_LABELS_SQL = f"""
SELECT CustomerId, proxy_score,
       (SELECT quantile_cont(proxy_score, 0.9) FROM ({RISKIEST_TENTH_SQL})) AS cutoff,
       is_high_risk
FROM ({RISKIEST_TENTH_SQL})
"""

RESOLVE_LABELS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
rec AS (SELECT l.CustomerId, l.is_high_risk FROM ({CUSTOMER_LABELS_SQL}) l
        WHERE l.is_high_risk IS NOT NULL AND l.CustomerId IN (SELECT CustomerId FROM f)),
branch AS (SELECT (SELECT count(*) FROM rec WHERE is_high_risk = 1)
                  >= greatest(2, (SELECT count(*) FROM f) // 20) AS use_given)
SELECT CustomerId, is_high_risk, 'given' AS label_source FROM rec WHERE (SELECT use_given FROM branch)
UNION ALL
SELECT CustomerId, is_high_risk, 'proxy' AS label_source FROM ({RISKIEST_TENTH_SQL})
WHERE NOT (SELECT use_given FROM branch)
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT is_high_risk, count(*) AS n_rows, count(DISTINCT CustomerId) AS n_customers
FROM ({ATTACH_LABELS_SQL}) WHERE is_high_risk IS NOT NULL
GROUP BY is_high_risk ORDER BY n_rows DESC
"""

CATEGORY_RISK_RATES_SQL = f"""
WITH t AS (SELECT x.ProductCategory, x.ChannelId, l.is_high_risk
           FROM transactions x JOIN ({CUSTOMER_LABELS_SQL}) l USING (CustomerId)
           WHERE l.is_high_risk IS NOT NULL)
SELECT 'ProductCategory' AS column_name, ProductCategory AS value, count(*) AS n_rows,
       avg(CAST(is_high_risk AS DOUBLE)) AS positive_rate
FROM t WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory
UNION ALL
SELECT 'ChannelId', ChannelId, count(*), avg(CAST(is_high_risk AS DOUBLE))
FROM t WHERE ChannelId IS NOT NULL GROUP BY ChannelId
"""

TRANSACTIONS_BY_HOUR_SQL = f"""
SELECT CAST(hour(TransactionStartTime) AS INTEGER) AS TransactionHour, count(*) AS n_rows,
       count(DISTINCT CustomerId) AS n_customers,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_amount
FROM ({TYPED_TRANSACTIONS_SQL}) WHERE TransactionStartTime IS NOT NULL
GROUP BY 1
"""


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir, TRANSACTIONS)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month and year of every transaction's event time."""
    tx = _tx(spark, data_dir).select("TransactionId", "TransactionStartTime")
    return feat.time_features(tx)


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy feed's ``TransactionTime`` text as a uniform event-time column."""
    # The file's own columns: the declared schema would fill in a missing time column.
    legacy = spark.read.parquet(table_path(data_dir, LEGACY_TRANSACTIONS))
    return resolve_time_column(legacy).select("TransactionId", "TransactionStartTime")


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer total, mean, count and sample deviation of amounts."""
    return feat.customer_stats(_tx(spark, data_dir))


def attach_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's amount statistics."""
    tx = _tx(spark, data_dir).select("TransactionId", "CustomerId", "Amount")
    return feat.attach_customer_stats(tx)


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer recency, frequency and monetary value."""
    return feat.rfm(_tx(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer model predictors."""
    return feat.customer_features(_tx(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer first and last event and active days."""
    return feat.activity_span(_tx(spark, data_dir).select("CustomerId", "TransactionStartTime"))


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per customer from the recorded decisions."""
    return lab.customer_labels(read_table(spark, data_dir, RISK_LABELS))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's recorded label."""
    tx = read_table(spark, data_dir, TRANSACTIONS).select("TransactionId", "CustomerId")
    return lab.attach_labels(tx, read_table(spark, data_dir, RISK_LABELS))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer predictors joined to recorded labels."""
    return lab.training_table(customer_features(spark, data_dir), read_table(spark, data_dir, RISK_LABELS))


def fractional_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional ranks of customers by exact total amount and by recency."""
    ranked = lab.fractional_ranks(cut_lineage(customer_features(spark, data_dir), "features"))
    return ranked.select("CustomerId", "Total_Amount", "amount_rank", "RecencyDays", "recency_rank")


def rank_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy risk score per customer from recency and spend ranks."""
    features = cut_lineage(customer_features(spark, data_dir), "features")
    return lab.rank_risk_score(features).select("CustomerId", "proxy_score")


def riskiest_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in the riskiest tenth by proxy score, with the features behind it."""
    scored = lab.rank_risk_score(cut_lineage(customer_features(spark, data_dir)))
    labelled = lab.label_top_quantile(scored)
    return labelled.select(
        "CustomerId", *feat.FEATURES, "recency_rank", "amount_rank", "proxy_score", "is_high_risk"
    )


def top_quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy labels: score at or above the exact 90th percentile."""
    scored = lab.rank_risk_score(cut_lineage(customer_features(spark, data_dir)))
    return lab.label_top_quantile(scored).select("CustomerId", "proxy_score", "cutoff", "is_high_risk")


def approx_top_quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy labels with a one-pass approximate 90th-percentile cutoff."""
    scored = lab.rank_risk_score(cut_lineage(customer_features(spark, data_dir)))
    cutoff = lab.approximate_cutoff(scored)
    return lab.label_top_quantile(scored, cutoff=cutoff).select(
        "CustomerId", "proxy_score", "cutoff", "is_high_risk"
    )


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded labels when they hold enough positives, else proxy labels."""
    return lab.resolve_labels(customer_features(spark, data_dir), read_table(spark, data_dir, RISK_LABELS))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and customers per recorded label value, most rows first."""
    # Counted per customer first, so the busiest one is a single row of the join.
    per_customer = read_table(spark, data_dir, TRANSACTIONS).groupBy("CustomerId").agg(F.count(F.lit(1)).alias("n"))
    labels = lab.customer_labels(read_table(spark, data_dir, RISK_LABELS)).where(F.col("is_high_risk").isNotNull())
    return (
        per_customer.join(labels, "CustomerId")
        .groupBy("is_high_risk")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_customers"))
        .orderBy(F.desc("n_rows"), "is_high_risk")
    )


def category_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk rate of transactions per product category and per channel."""
    tx = read_table(spark, data_dir, TRANSACTIONS).select("CustomerId", "ProductCategory", "ChannelId")
    labels = lab.customer_labels(read_table(spark, data_dir, RISK_LABELS)).where(
        F.col("is_high_risk").isNotNull()
    )
    long = tx.unpivot("CustomerId", ["ProductCategory", "ChannelId"], "column_name", "value")
    # Counted per customer and value first, so the busiest customer is a few rows of the join.
    counted = long.where(F.col("value").isNotNull()).groupBy("CustomerId", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(labels, "CustomerId").groupBy("column_name", "value").agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.col("n") * F.col("is_high_risk")) / F.sum("n")).alias("positive_rate"),
    )


def transactions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, distinct customers and total amount per hour of day."""
    tx = feat.time_features(_tx(spark, data_dir).select("CustomerId", "Amount", "TransactionStartTime"))
    return (
        tx.where(F.col("TransactionStartTime").isNotNull())
        .groupBy("TransactionHour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("CustomerId").alias("n_customers"),
            F.coalesce(money_sum("Amount"), F.lit(0.0)).alias("total_amount"),
        )
    )
