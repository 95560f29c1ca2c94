"""Exploratory profiles of the raw transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.operators import profile as prof
from kopascore.plans.customers import TYPED_TRANSACTIONS_SQL
from kopascore.sources.tables import TRANSACTIONS, read_table, read_transactions

NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy"]
MONEY_COLUMNS = ["Amount", "Value"]
CATEGORIES = ["ChannelId", "ProductCategory", "CurrencyCode", "CountryCode"]
# Probabilities of the fixed quantile report.
QUANTILE_PROBS = [0.0, 0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9, 1.0]

COLUMN_PROFILE_SQL = """
WITH c AS (SELECT * FROM (VALUES
 (1, 'TransactionId', 'string'), (2, 'BatchId', 'string'), (3, 'AccountId', 'string'),
 (4, 'CustomerId', 'string'), (5, 'CurrencyCode', 'string'), (6, 'CountryCode', 'bigint'),
 (7, 'ProductCategory', 'string'), (8, 'ChannelId', 'string'), (9, 'Amount', 'double'),
 (10, 'Value', 'double'), (11, 'TransactionStartTime', 'string'), (12, 'PricingStrategy', 'bigint')
) AS v(position, column_name, spark_type)),
n AS (SELECT count(*) AS n_rows, 12 AS n_columns FROM transactions),
p AS (UNPIVOT (SELECT count(TransactionId) AS TransactionId, count(BatchId) AS BatchId,
                  count(AccountId) AS AccountId, count(CustomerId) AS CustomerId,
                  count(CurrencyCode) AS CurrencyCode, count(CountryCode) AS CountryCode,
                  count(ProductCategory) AS ProductCategory, count(ChannelId) AS ChannelId,
                  count(Amount) FILTER (WHERE NOT isnan(Amount)) AS Amount,
                  count(Value) FILTER (WHERE NOT isnan(Value)) AS Value,
                  count(TransactionStartTime) AS TransactionStartTime,
                  count(PricingStrategy) AS PricingStrategy FROM transactions)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT c.position, c.column_name, c.spark_type, n.n_rows, n.n_columns, p.non_null, n.n_rows - p.non_null AS missing
FROM c CROSS JOIN n JOIN p USING (column_name)
"""

_LONG_NUMERIC_SQL = f"""
SELECT column_name, v FROM (
  UNPIVOT (SELECT CAST(CountryCode AS DOUBLE) AS CountryCode, Amount, Value,
                  CAST(PricingStrategy AS DOUBLE) AS PricingStrategy FROM ({TYPED_TRANSACTIONS_SQL}))
  ON CountryCode, Amount, Value, PricingStrategy INTO NAME column_name VALUE v)
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(v) AS count,
       CAST(sum(CAST(v AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(v), 0) AS mean,
       stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM ({_LONG_NUMERIC_SQL}) GROUP BY column_name
"""

_LONG_MONEY_SQL = f"""
SELECT column_name, v FROM (
  UNPIVOT (SELECT Amount, Value FROM ({TYPED_TRANSACTIONS_SQL}))
  ON Amount, Value INTO NAME column_name VALUE v)
"""

AMOUNT_QUANTILES_SQL = f"""
SELECT column_name, unnest({QUANTILE_PROBS}::DOUBLE[]) AS p,
       unnest(quantile_cont(v, {QUANTILE_PROBS}::DOUBLE[])) AS quantile
FROM ({_LONG_MONEY_SQL}) GROUP BY column_name
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH l AS ({_LONG_MONEY_SQL}),
r AS (SELECT column_name,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM l GROUP BY column_name),
w AS (SELECT column_name, lo, (hi - lo) / 50 AS w FROM r),
g AS (SELECT column_name, lo, w, CAST(b AS INTEGER) AS bin FROM w CROSS JOIN range(50) t(b)),
c AS (SELECT g.column_name, g.bin, count(l.v) AS n_rows
      FROM g LEFT JOIN l ON l.column_name = g.column_name
       AND l.v >= g.lo + g.bin * g.w AND (l.v < g.lo + (g.bin + 1) * g.w OR g.bin = 49)
      GROUP BY g.column_name, g.bin)
SELECT g.column_name, g.bin, g.lo + g.bin * g.w AS bin_low, g.lo + (g.bin + 1) * g.w AS bin_high, c.n_rows
FROM g JOIN c USING (column_name, bin)
"""

AMOUNT_DENSITY_SQL = f"""
WITH l AS ({_LONG_MONEY_SQL}),
s AS (SELECT column_name, count(*) AS n, min(v) AS lo, max(v) AS hi,
             stddev_samp(v) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h FROM l GROUP BY column_name),
g AS (SELECT s.*, CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 199 AS x FROM s CROSS JOIN range(200) t(k)),
d AS (SELECT g.column_name, g.point, any_value(g.x) AS x, any_value(g.n) AS n, any_value(g.lo) AS lo,
             any_value(g.hi) AS hi,
             sum(exp(-(((g.x - l.v) / g.h) * ((g.x - l.v) / g.h)) / 2.0) * (1.0 / sqrt(2.0 * pi())) / g.h) AS s
      FROM g JOIN l USING (column_name) GROUP BY g.column_name, g.point)
SELECT column_name, point, x, s / n AS density, s / n * n * (hi - lo) / 50 AS curve FROM d
"""

CORRELATION_MATRIX_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL}),
x AS (SELECT CAST(CountryCode AS DOUBLE) AS CountryCode, Amount, Value,
             CAST(PricingStrategy AS DOUBLE) AS PricingStrategy FROM t),
names AS (SELECT unnest(['CountryCode', 'Amount', 'Value', 'PricingStrategy']) AS c),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM names a CROSS JOIN names b),
long AS (SELECT p.col_a, p.col_b,
                CASE p.col_a WHEN 'CountryCode' THEN x.CountryCode WHEN 'Amount' THEN x.Amount
                             WHEN 'Value' THEN x.Value ELSE x.PricingStrategy END AS va,
                CASE p.col_b WHEN 'CountryCode' THEN x.CountryCode WHEN 'Amount' THEN x.Amount
                             WHEN 'Value' THEN x.Value ELSE x.PricingStrategy END AS vb
         FROM pairs p CROSS JOIN x)
SELECT col_a, col_b, count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE va IS NOT NULL AND vb IS NOT NULL) >= 2
             AND var_pop(va) FILTER (WHERE vb IS NOT NULL) > 0
             AND var_pop(vb) FILTER (WHERE va IS NOT NULL) > 0
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE corr(va, vb) END END AS corr
FROM long GROUP BY col_a, col_b
"""

AMOUNT_BOX_SUMMARY_SQL = f"""
WITH l AS ({_LONG_MONEY_SQL}),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.column_name, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(iqr) AS iqr,
       min(v) FILTER (WHERE v >= lo_f) AS lower_whisker, max(v) FILTER (WHERE v <= hi_f) AS upper_whisker,
       count(*) FILTER (WHERE v < lo_f) AS n_low, count(*) FILTER (WHERE v > hi_f) AS n_high
FROM l JOIN f USING (column_name) GROUP BY f.column_name
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL}),
q AS (SELECT quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.75) AS q3 FROM t),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT TransactionId, CustomerId, Amount, CASE WHEN Amount < lo_f THEN 'low' ELSE 'high' END AS side
FROM t CROSS JOIN f WHERE Amount < lo_f OR Amount > hi_f
"""

CATEGORY_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n_rows FROM (
  UNPIVOT (SELECT ChannelId, ProductCategory, CurrencyCode, CAST(CountryCode AS VARCHAR) AS CountryCode
           FROM transactions)
  ON ChannelId, ProductCategory, CurrencyCode, CountryCode INTO NAME column_name VALUE value)
GROUP BY column_name, value ORDER BY column_name, n_rows DESC
"""

VARYING_COLUMNS_SQL = """
SELECT column_name, n > 1 AS varies FROM (
  UNPIVOT (SELECT count(DISTINCT TransactionId) AS TransactionId, count(DISTINCT BatchId) AS BatchId,
                  count(DISTINCT AccountId) AS AccountId, count(DISTINCT CustomerId) AS CustomerId,
                  count(DISTINCT CurrencyCode) AS CurrencyCode, count(DISTINCT CountryCode) AS CountryCode,
                  count(DISTINCT ProductCategory) AS ProductCategory, count(DISTINCT ChannelId) AS ChannelId,
                  count(DISTINCT Amount) FILTER (WHERE NOT isnan(Amount)) AS Amount,
                  count(DISTINCT Value) FILTER (WHERE NOT isnan(Value)) AS Value,
                  count(DISTINCT TransactionStartTime) AS TransactionStartTime,
                  count(DISTINCT PricingStrategy) AS PricingStrategy FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE n)
"""

PREVIEW_TRANSACTIONS_SQL = f"""
SELECT * FROM ({TYPED_TRANSACTIONS_SQL})
ORDER BY TransactionStartTime NULLS LAST, TransactionId, BatchId, AccountId, CustomerId, CurrencyCode,
         CountryCode, ProductCategory, ChannelId, Amount, Value, PricingStrategy
LIMIT 5
"""

PROFILE_TRANSACTIONS_SQL = f"""
WITH c AS ({COLUMN_PROFILE_SQL}),
d AS (
  UNPIVOT (SELECT count(DISTINCT TransactionId) AS TransactionId, count(DISTINCT BatchId) AS BatchId,
                  count(DISTINCT AccountId) AS AccountId, count(DISTINCT CustomerId) AS CustomerId,
                  count(DISTINCT CurrencyCode) AS CurrencyCode, count(DISTINCT CountryCode) AS CountryCode,
                  count(DISTINCT ProductCategory) AS ProductCategory, count(DISTINCT ChannelId) AS ChannelId,
                  count(DISTINCT Amount) FILTER (WHERE NOT isnan(Amount)) AS Amount,
                  count(DISTINCT Value) FILTER (WHERE NOT isnan(Value)) AS Value,
                  count(DISTINCT TransactionStartTime) AS TransactionStartTime,
                  count(DISTINCT PricingStrategy) AS PricingStrategy FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE n_distinct),
s AS ({DESCRIBE_NUMERIC_SQL})
SELECT c.column_name, c.spark_type, c.n_rows, c.non_null, c.missing, d.n_distinct,
       s.mean, s.std, s.min, s.q25 AS q1, s.q50 AS median, s.q75 AS q3, s.max
FROM c JOIN d USING (column_name) LEFT JOIN s USING (column_name)
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir, TRANSACTIONS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and per column its type, present and missing counts."""
    return prof.column_profile(_raw(spark, data_dir))


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, counts, distinct values and numeric summary."""
    return prof.profile(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric column."""
    return prof.numeric_summary(_raw(spark, data_dir).select(*NUMERIC), NUMERIC)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of Amount and Value at the fixed probabilities."""
    return prof.quantiles(_raw(spark, data_dir).select(*MONEY_COLUMNS), MONEY_COLUMNS, QUANTILE_PROBS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quantiles of Amount and Value."""
    return prof.approx_quantiles(_raw(spark, data_dir).select(*MONEY_COLUMNS), MONEY_COLUMNS, QUANTILE_PROBS)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of Amount and Value."""
    return prof.histogram(_raw(spark, data_dir).select(*MONEY_COLUMNS), MONEY_COLUMNS)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of Amount and Value."""
    return prof.kernel_density(_raw(spark, data_dir).select(*MONEY_COLUMNS), MONEY_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return prof.correlation_matrix(_raw(spark, data_dir).select(*NUMERIC), NUMERIC)


def amount_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of Amount and Value."""
    return prof.box_summary(_raw(spark, data_dir).select(*MONEY_COLUMNS), MONEY_COLUMNS)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose Amount lies outside the box-plot whiskers."""
    tx = _typed(spark, data_dir).select("TransactionId", "CustomerId", "Amount")
    fences = prof.box_fences(tx.select("Amount"), ["Amount"]).first()
    # Without a present amount there are no fences, and so no outliers.
    lo, hi = (F.lit(fences[x] if fences else None).cast("double") for x in ("_fence_lo", "_fence_hi"))
    a = F.col("Amount")
    return tx.where((a < lo) | (a > hi)).withColumn("side", F.when(a < lo, F.lit("low")).otherwise(F.lit("high")))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per value of channel, product category, currency and country."""
    return prof.value_counts(_raw(spark, data_dir).select(*CATEGORIES), CATEGORIES)


def varying_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns hold more than one distinct present value."""
    return prof.varying_columns(_raw(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass estimate of distinct present values per column."""
    return prof.approx_distinct(_raw(spark, data_dir))


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest transactions (top-k per partition, then merged)."""
    tx = _typed(spark, data_dir)
    order = [F.col("TransactionStartTime").asc_nulls_last(), "TransactionId", "BatchId"]
    rest = [c for c in tx.columns if c not in ("TransactionStartTime", "TransactionId", "BatchId")]
    return tx.orderBy(*order, *[F.col(c).asc_nulls_first() for c in rest]).limit(5)
