"""Scoring customers and requests with registered models, and evaluating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopascore.operators import features as feat
from kopascore.operators import labels as lab
from kopascore.operators import metrics, scoring
from kopascore.plans.customers import CUSTOMER_LABELS_SQL, TYPED_TRANSACTIONS_SQL
from kopascore.session import cut_lineage, fresh_dir
from kopascore.sources import requests as req
from kopascore.sources.tables import (
    LEGACY_TRANSACTIONS,
    MODEL_TERMS,
    MODEL_VERSIONS,
    RISK_LABELS,
    SCORE_REQUESTS,
    TRANSACTIONS,
    TYPED_COLUMNS,
    read_table,
    read_transactions,
)

# Both feeds in SQL, typed the same way.
BOTH_FEEDS_SQL = f"""
{TYPED_TRANSACTIONS_SQL}
UNION ALL
SELECT TransactionId, BatchId, AccountId, CustomerId, CurrencyCode, CountryCode, ProductCategory, ChannelId,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END, CASE WHEN isnan(Value) THEN NULL ELSE Value END,
       try_strptime(TransactionTime, '%Y-%m-%d %H:%M:%S'), PricingStrategy
FROM legacy_transactions
"""

_PRODUCTION_SQL = """
(SELECT version_id, intercept FROM model_versions WHERE model_name = 'customer_risk' AND alias = 'production')
"""


def _features_sql(source_sql: str) -> str:
    return f"""
WITH t AS ({source_sql}), snap AS (SELECT max(TransactionStartTime) AS latest FROM t)
SELECT CustomerId, count(Amount) AS Transaction_Count,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS Total_Amount,
       CAST(sum(CAST(Amount AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(Amount), 0) AS Average_Amount,
       CASE WHEN count(Amount) >= 2 THEN stddev_samp(Amount) ELSE 0.0 END AS Std_Amount,
       date_sub('day', max(TransactionStartTime), (SELECT latest FROM snap) + INTERVAL 1 DAY) AS RecencyDays
FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def _margin_sql(version: str) -> str:
    """Log-odds of version ``version`` (an SQL expression) over feature columns of ``f``."""
    terms = []
    for name in feat.FEATURES:
        terms.append(
            f"(SELECT weight FROM model_terms WHERE version_id = {version} AND feature = '{name}') * "
            f"((CAST(f.{name} AS DOUBLE) - (SELECT mean FROM model_terms WHERE version_id = {version} "
            f"AND feature = '{name}')) / (SELECT scale FROM model_terms WHERE version_id = {version} "
            f"AND feature = '{name}'))"
        )
    return "(" + " + ".join(terms) + ")"


SCORE_CUSTOMERS_SQL = f"""
WITH f AS ({_features_sql(BOTH_FEEDS_SQL)}),
m AS {_PRODUCTION_SQL},
s AS (SELECT f.*, 1.0 / (1.0 + exp(-((SELECT intercept FROM m) + {_margin_sql('(SELECT version_id FROM m)')})))
             AS risk_score FROM f)
SELECT CustomerId, Transaction_Count, Total_Amount, Average_Amount, Std_Amount, RecencyDays, risk_score,
       risk_score > 0.5 AS is_high_risk,
       CASE WHEN risk_score > 0.5 THEN 'HIGH RISK' WHEN risk_score <= 0.5 THEN 'LOW RISK' END AS risk_band
FROM s
"""

RISK_BAND_SUMMARY_SQL = f"""
SELECT risk_band, count(*) AS n_customers, avg(risk_score) AS mean_score, min(risk_score) AS min_score,
       max(risk_score) AS max_score
FROM ({SCORE_CUSTOMERS_SQL}) GROUP BY risk_band
"""

PRODUCTION_MODEL_REPORT_SQL = f"""
SELECT m.version_id, m.intercept, t.feature, t.mean, t.scale, t.weight, t.weight / t.scale AS weight_per_unit,
       exp(t.weight) AS odds_ratio
FROM {_PRODUCTION_SQL} m JOIN (SELECT DISTINCT * FROM model_terms) t USING (version_id)
"""

_TRAINING_ROWS_SQL = f"""
SELECT f.*, l.is_high_risk FROM ({_features_sql(TYPED_TRANSACTIONS_SQL)}) f
JOIN ({CUSTOMER_LABELS_SQL}) l USING (CustomerId)
WHERE l.is_high_risk IS NOT NULL AND f.Transaction_Count IS NOT NULL AND f.Total_Amount IS NOT NULL
  AND f.Average_Amount IS NOT NULL AND f.Std_Amount IS NOT NULL AND f.RecencyDays IS NOT NULL
"""

# Exact AUC: positives outscoring negatives, ties counting half.
_EVALUATION_BODY_SQL = """
SELECT {keys} count(*) AS n_customers, count(*) FILTER (WHERE is_high_risk = 1) AS n_positive,
  CASE WHEN count(*) FILTER (WHERE is_high_risk = 1) > 0 AND count(*) FILTER (WHERE is_high_risk <> 1) > 0 THEN
    (sum(CASE WHEN is_high_risk = 1 THEN rk END)
     - count(*) FILTER (WHERE is_high_risk = 1) * (count(*) FILTER (WHERE is_high_risk = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE is_high_risk = 1) * count(*) FILTER (WHERE is_high_risk <> 1)) END AS roc_auc,
  coalesce(count(*) FILTER (WHERE flag AND is_high_risk = 1) / nullif(count(*) FILTER (WHERE flag), 0), 0.0)
    AS precision,
  coalesce(count(*) FILTER (WHERE flag AND is_high_risk = 1)
    / nullif(count(*) FILTER (WHERE is_high_risk = 1), 0), 0.0) AS recall,
  coalesce(2.0 * count(*) FILTER (WHERE flag AND is_high_risk = 1)
    / nullif(count(*) FILTER (WHERE flag) + count(*) FILTER (WHERE is_high_risk = 1), 0), 0.0) AS f1,
  count(*) FILTER (WHERE flag = (is_high_risk = 1)) / count(*) AS accuracy
FROM s {group}
"""

EVALUATE_PRODUCTION_MODEL_SQL = f"""
WITH f AS ({_TRAINING_ROWS_SQL}),
m AS {_PRODUCTION_SQL},
p AS (SELECT f.*, 1.0 / (1.0 + exp(-((SELECT intercept FROM m) + {_margin_sql('(SELECT version_id FROM m)')})))
             AS risk_score FROM f),
s AS (SELECT *, risk_score > 0.5 AS flag,
             rank() OVER (ORDER BY risk_score) + (count(*) OVER (PARTITION BY risk_score) - 1) / 2.0 AS rk FROM p)
{_EVALUATION_BODY_SQL.format(keys="", group="")}
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH f AS ({_TRAINING_ROWS_SQL}),
v AS (SELECT * FROM model_versions),
p AS (SELECT v.version_id, v.model_name, v.version, v.alias, f.is_high_risk,
             1.0 / (1.0 + exp(-(v.intercept + {_margin_sql('v.version_id')}))) AS risk_score
      FROM f CROSS JOIN v),
s AS (SELECT *, risk_score > 0.5 AS flag,
             rank() OVER (PARTITION BY version_id ORDER BY risk_score)
             + (count(*) OVER (PARTITION BY version_id, risk_score) - 1) / 2.0 AS rk FROM p)
SELECT version_id, model_name, version, alias, roc_auc, precision, recall, f1, accuracy FROM (
{_EVALUATION_BODY_SQL.format(keys="version_id, any_value(model_name) AS model_name, any_value(version) AS version, "
                             "any_value(alias) AS alias,", group="GROUP BY version_id")})
"""

SCORE_CONTRIBUTIONS_SQL = f"""
WITH f AS ({_features_sql(TYPED_TRANSACTIONS_SQL)}),
m AS {_PRODUCTION_SQL},
t AS (SELECT DISTINCT t.* FROM model_terms t JOIN m USING (version_id)),
long AS (SELECT CustomerId, 'Transaction_Count' AS feature, CAST(Transaction_Count AS DOUBLE) AS value FROM f
         UNION ALL SELECT CustomerId, 'Total_Amount', Total_Amount FROM f
         UNION ALL SELECT CustomerId, 'Average_Amount', Average_Amount FROM f
         UNION ALL SELECT CustomerId, 'Std_Amount', Std_Amount FROM f
         UNION ALL SELECT CustomerId, 'RecencyDays', CAST(RecencyDays AS DOUBLE) FROM f)
SELECT l.CustomerId, l.feature, l.value, (l.value - t.mean) / t.scale AS z,
       t.weight * ((l.value - t.mean) / t.scale) AS contribution
FROM long l JOIN t USING (feature)
"""

VALIDATE_REQUESTS_COLUMNS = [
    "request_id", "received_at", "accepted", "errors", "CustomerId", "Transaction_Count",
    "Total_Amount", "Average_Amount", "Std_Amount", "RecencyDays",
]


def both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both transaction feeds, typed alike, as one frame."""
    cur = read_transactions(spark, data_dir, TRANSACTIONS)
    old = read_transactions(spark, data_dir, LEGACY_TRANSACTIONS)
    return cur.select(*TYPED_COLUMNS).unionByName(old.select(*TYPED_COLUMNS))


def production_model(spark: SparkSession, data_dir: str) -> scoring.LogisticModel:
    return scoring.load_model(read_table(spark, data_dir, MODEL_VERSIONS), read_table(spark, data_dir, MODEL_TERMS))


def score_customers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every customer of both feeds with the production model and write the table.

    The score table is written keyed by customer (hash-partitioned, sorted
    within files) to ``output``, replacing old output, and read back.
    """
    model = production_model(spark, data_dir)
    features = feat.customer_features(both_feeds(spark, data_dir))
    scored = scoring.score(features, model)
    path = output or fresh_dir(spark, "customer-scores")
    scored.sortWithinPartitions("CustomerId").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and score summary per production risk band."""
    scored = score_customers(spark, data_dir)
    return scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("risk_score").alias("mean_score"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )


def production_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each production predictor's standardisation, weight, weight per unit and odds ratio."""
    versions = read_table(spark, data_dir, MODEL_VERSIONS)
    production = (F.col("model_name") == scoring.PRODUCTION_NAME) & (F.col("alias") == scoring.PRODUCTION_ALIAS)
    return scoring.model_report(versions.where(production), read_table(spark, data_dir, MODEL_TERMS))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's production score split into per-predictor contributions."""
    model = production_model(spark, data_dir)
    features = feat.customer_features(read_transactions(spark, data_dir, TRANSACTIONS))
    return scoring.contributions(features, model)


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: customers with all five predictors and a recorded label."""
    features = feat.customer_features(read_transactions(spark, data_dir, TRANSACTIONS))
    table = lab.training_table(features, read_table(spark, data_dir, RISK_LABELS))
    complete = F.lit(True)
    for c in feat.FEATURES:
        complete = complete & F.col(c).isNotNull()
    return table.where(complete)


def evaluate(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: rows, positives, AUC and threshold metrics of ``risk_score`` and ``_flag`` against ``is_high_risk``."""
    auc = metrics.roc_auc(scored, "risk_score", "is_high_risk", groups)
    cls = metrics.classification_metrics(scored, "_flag", "is_high_risk", groups)
    counts = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("is_high_risk") == 1).alias("n_positive")
    )
    if groups:
        return counts.join(auc, groups, "left").join(cls, groups, "left")
    return counts.crossJoin(auc).crossJoin(cls)


def evaluate_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the production model's scores recover the recorded labels."""
    model = production_model(spark, data_dir)
    rows = cut_lineage(labelled_customers(spark, data_dir), "labelled")
    p = scoring.probability(scoring.margin(model))
    scored = rows.select("is_high_risk", p.alias("risk_score")).withColumn("_flag", F.col("risk_score") > 0.5)
    return evaluate(scored, []).select(
        "n_customers", "n_positive", "roc_auc", "precision", "recall", "f1", "accuracy"
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version evaluated on the same labelled customers.

    All versions score the customers in one pass: each customer row meets
    the (small, fixed) list of versions, and metrics group by version.
    """
    versions = read_table(spark, data_dir, MODEL_VERSIONS)
    models = scoring.load_all_models(versions, read_table(spark, data_dir, MODEL_TERMS))
    rows = cut_lineage(labelled_customers(spark, data_dir), "labelled")
    per_version = [
        F.struct(F.lit(v["version_id"]).alias("version_id"),
                 scoring.probability(scoring.margin(m)).alias("risk_score"))
        for v, m in models
    ]
    scored = rows.select("is_high_risk", F.inline(F.array(*per_version))).withColumn(
        "_flag", F.col("risk_score") > 0.5
    )
    # Every version has a row, also where no customer has a label.
    shares = ["precision", "recall", "f1"]
    result = versions.select("version_id", "model_name", "version", "alias").join(evaluate(scored, ["version_id"]), "version_id", "left")
    return result.fillna(0.0, shares).select("version_id", "model_name", "version", "alias", "roc_auc", *shares, "accuracy")


def validate_requests(spark: SparkSession, data_dir: str, rejects_output: str | None = None) -> DataFrame:
    """Each request's earliest delivery, parsed and checked, with reasons for rejects.

    The rejected requests, with raw body and errors, are written to
    ``rejects_output`` (a fresh folder by default).
    """
    validated = validated_requests(spark, data_dir)
    req.rejects(validated).write.mode("overwrite").parquet(rejects_output or fresh_dir(spark, "request-rejects"))
    return validated.select(*VALIDATE_REQUESTS_COLUMNS)


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated earliest deliveries, written once under the checkpoint folder.

    Filtering the validation result directly would let the optimizer push the
    filter into the parsing and evaluate it again per field; the written
    table is parsed once and read by each consumer.
    """
    return cut_lineage(req.validate_requests(read_table(spark, data_dir, SCORE_REQUESTS)), "validated-requests")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table: rejected requests with raw body and errors."""
    return req.rejects(validated_requests(spark, data_dir))


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per failing field."""
    return req.error_counts(validated_requests(spark, data_dir))
