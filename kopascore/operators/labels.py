"""Customer labels: recorded decisions and proxy labels from ranks.

Recorded decisions may repeat and disagree; a customer's label is the highest
one given, so any high-risk decision wins.  When too few positives are on
record, a proxy label marks the customers whose blend of recency rank and
inverse spend rank falls in the top tenth.  The proxy is derived from the
predictors themselves, so a model trained on it measures recovery of the
proxy, not of real default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kopascore.functions.ordering import attach_by_key, exact_quantiles, fractional_rank_table
from kopascore.session import cut_lineage

KEY = "CustomerId"
LABEL = "is_high_risk"

# Blend of the proxy score: recency rank weighs 0.6, inverse spend rank 0.4.
RECENCY_WEIGHT = 0.6
AMOUNT_WEIGHT = 0.4
# Proxy positives are the scores at or above this quantile.
TOP_QUANTILE = 0.9
# Recorded labels are kept when positives reach max(2, floor(0.05 x customers)).
MIN_POSITIVES = 2
MIN_SHARE_DIVISOR = 20  # floor(0.05 x customers), in exact integer arithmetic


def customer_labels(labels: DataFrame, key: str = KEY) -> DataFrame:
    """One row per labelled customer: highest non-null label and number of decisions."""
    return labels.groupBy(key).agg(
        F.max(LABEL).cast("int").alias(LABEL), F.count(F.lit(1)).alias("n_decisions")
    )


def attach_labels(tx: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Every transaction with its customer's label; row count unchanged."""
    # Written first, so that adaptive execution can split the busiest customer's part of the join.
    return attach_by_key(tx, cut_lineage(customer_labels(labels, key).select(key, LABEL), "labels"), [key])


def training_table(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Customers with both features and a non-null recorded label."""
    lab = customer_labels(labels, key).where(F.col(LABEL).isNotNull()).select(key, LABEL)
    return features.join(lab, key, "inner")


def fractional_ranks(features: DataFrame, key: str = KEY) -> DataFrame:
    """Add ``amount_rank`` (of exact totals) and ``recency_rank`` to customer features.

    Totals are sums of exact amounts, so equal totals tie.  Both columns are
    ranked in one pass over their distinct values.
    """
    exact = "double"
    long = features.select(
        F.col("Total_Amount").cast(exact).alias("amount_rank"),
        F.col("RecencyDays").cast(exact).alias("recency_rank"),
    ).unpivot([], ["amount_rank", "recency_rank"], "_rank", "_v")
    ranks = fractional_rank_table(long.where(F.col("_v").isNotNull()), "_v", ["_rank"])
    out = features
    for name, source in (("amount_rank", "Total_Amount"), ("recency_rank", "RecencyDays")):
        r = ranks.where(F.col("_rank") == name).select(F.col("_v"), F.col("frac_rank").alias(name))
        out = attach_by_key(out.withColumn("_v", F.col(source).cast(exact)), r, ["_v"]).drop("_v")
    return out


def proxy_score_column():
    return F.lit(RECENCY_WEIGHT) * F.col("recency_rank") + F.lit(AMOUNT_WEIGHT) * (
        F.lit(1.0) - F.col("amount_rank")
    )


def rank_risk_score(features: DataFrame) -> DataFrame:
    """Add ranks and ``proxy_score``; higher means long inactive and low spend."""
    return fractional_ranks(features).withColumn("proxy_score", proxy_score_column())


def label_top_quantile(
    scored: DataFrame, score: str = "proxy_score", quantile: float = TOP_QUANTILE, cutoff: DataFrame | None = None
) -> DataFrame:
    """Add ``cutoff`` and ``is_high_risk`` = score at or above the cutoff.

    The cutoff is the exact interpolated quantile of non-null scores unless a
    one-row frame with column ``cutoff`` is given.  Ties at the cutoff are all
    positive; a NULL score is negative.
    """
    if cutoff is None:
        cutoff = exact_quantiles(scored.select(score), score, [quantile]).select(
            F.col("quantile").alias("cutoff")
        )
    found = cutoff.first()  # no row if no score is present
    value = found["cutoff"] if found else None
    cut = F.lit(value).cast("double")
    flag = F.when(F.col(score) >= cut, 1).otherwise(0)
    return scored.withColumns({"cutoff": cut, LABEL: flag.cast("int")})


def approximate_cutoff(scored: DataFrame, score: str = "proxy_score", quantile: float = TOP_QUANTILE,
                       accuracy: int = 10000) -> DataFrame:
    """One-row frame with an approximate quantile cutoff (rank error 1/accuracy)."""
    return scored.agg(F.percentile_approx(score, quantile, accuracy).cast("double").alias("cutoff"))


def resolve_labels(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Recorded labels if they hold enough positives, else proxy labels for all.

    Returns ``CustomerId, is_high_risk, label_source`` with source ``given`` or
    ``proxy``.  The branch is chosen by one small aggregate; the proxy labels
    are computed only when needed.
    """
    recorded = (
        customer_labels(labels, key)
        .where(F.col(LABEL).isNotNull())
        .join(features.select(key), key, "left_semi")
        .select(key, LABEL)
    )
    n_featured = features.count()
    positives = recorded.where(F.col(LABEL) == 1).count()
    need = max(MIN_POSITIVES, n_featured // MIN_SHARE_DIVISOR)
    if positives >= need:
        return recorded.withColumn("label_source", F.lit("given"))
    proxy = label_top_quantile(rank_risk_score(features))
    return proxy.select(key, LABEL, F.lit("proxy").alias("label_source"))
