"""Customer-level features from transaction rows.

All per-customer measures come from one shared aggregate, so a job that needs
statistics, recency and activity span shuffles the transactions once.  Rows
without a customer form no group and are dropped before the shuffle, but
their event times still move the snapshot: that is a global ``max`` over the
time column alone, computed map-side (one value per task, no row shuffle).

Aggregates are combinable (count, exact decimal sum, sample deviation, min,
max), so a customer owning a large share of the rows is reduced map-side and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kopascore.functions.cleaning import money_sum, nan_to_null
from kopascore.functions.ordering import attach_by_key
from kopascore.functions.timeparse import elapsed_days, plus_one_day
from kopascore.session import cut_lineage

KEY = "CustomerId"
TIME = "TransactionStartTime"
FEATURES = ["Transaction_Count", "Total_Amount", "Average_Amount", "Std_Amount", "RecencyDays"]
STATS = ["Total_Amount", "Average_Amount", "Transaction_Count", "Std_Amount"]


def customer_aggregate(tx: DataFrame, key: str = KEY, amount: str = "Amount") -> DataFrame:
    """One row per key value of ``tx`` with the raw per-customer measures.

    Columns: key, ``_n_amount``, ``_sum_amount``, ``_sd_amount``,
    ``_n_ids`` (non-null TransactionId, when present), ``_first``, ``_last``
    (event time, when present).
    """
    amt = nan_to_null(amount)
    aggs = [
        F.count(amt).alias("_n_amount"),
        money_sum(amount).alias("_sum_amount"),
        F.stddev_samp(amt).alias("_sd_amount"),
    ]
    if "TransactionId" in tx.columns:
        aggs.append(F.count("TransactionId").alias("_n_ids"))
    if TIME in tx.columns:
        aggs += [F.min(TIME).alias("_first"), F.max(TIME).alias("_last")]
    return tx.groupBy(key).agg(*aggs)


def _stats_columns(key: str) -> list:
    n = F.col("_n_amount")
    total = F.coalesce(F.col("_sum_amount"), F.lit(0.0))
    return [
        F.col(key),
        total.alias("Total_Amount"),
        F.when(n > 0, F.col("_sum_amount") / n).alias("Average_Amount"),
        n.alias("Transaction_Count"),
        F.when(n >= 2, F.col("_sd_amount")).otherwise(F.lit(0.0)).alias("Std_Amount"),
    ]


def customer_stats(tx: DataFrame, key: str = KEY, amount: str = "Amount") -> DataFrame:
    """Per customer: total, mean, count and sample deviation of present amounts.

    Total is 0 and mean NULL for a customer without a present amount; the
    deviation is 0 below two amounts.  NULL keys form no customer.
    """
    agg = customer_aggregate(tx.select(key, amount).where(F.col(key).isNotNull()), key, amount)
    return agg.select(*_stats_columns(key))


def snapshot_of(tx: DataFrame) -> DataFrame:
    """One row: the latest event time over all rows, customer or not (``_snapshot``)."""
    return tx.agg(F.max(TIME).alias("_snapshot"))


def customer_features(tx: DataFrame, key: str = KEY) -> DataFrame:
    """Per customer: the five model predictors.

    ``RecencyDays`` counts whole days from the customer's last event to one
    day after the latest event of the whole feed, so it is at least 1.
    """
    agg = customer_aggregate(tx.select(key, "Amount", TIME).where(F.col(key).isNotNull()), key)
    snap = snapshot_of(tx)
    stats = _stats_columns(key)
    recency = elapsed_days(F.col("_last"), plus_one_day(F.col("_snapshot")))
    return (
        agg.where(F.col(key).isNotNull())
        .crossJoin(F.broadcast(snap))
        .select(
            stats[0],
            stats[3],
            stats[1],
            stats[2],
            stats[4],
            recency.alias("RecencyDays"),
        )
    )


def rfm(tx: DataFrame, key: str = KEY) -> DataFrame:
    """Per customer: Recency (days before the latest event), Frequency, Monetary."""
    agg = customer_aggregate(tx.select(key, "TransactionId", "Amount", TIME).where(F.col(key).isNotNull()), key)
    snap = snapshot_of(tx)
    return (
        agg.where(F.col(key).isNotNull())
        .crossJoin(F.broadcast(snap))
        .select(
            F.col(key),
            elapsed_days(F.col("_last"), F.col("_snapshot")).alias("Recency"),
            F.col("_n_ids").alias("Frequency"),
            F.coalesce(F.col("_sum_amount"), F.lit(0.0)).alias("Monetary"),
        )
    )


def activity_span(tx: DataFrame, key: str = KEY) -> DataFrame:
    """Per customer: first and last event and the whole days between them plus one."""
    agg = tx.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(TIME).alias("first_event"), F.max(TIME).alias("last_event")
    )
    return agg.select(
        key,
        "first_event",
        "last_event",
        (elapsed_days(F.col("first_event"), F.col("last_event")) + 1).alias("ActiveDays"),
    )


def time_features(tx: DataFrame, time: str = TIME) -> DataFrame:
    """Add hour, day of month, month and year of the wall-clock event time."""
    t = F.col(time)
    return tx.withColumns(
        {
            "TransactionHour": F.hour(t),
            "TransactionDay": F.dayofmonth(t),
            "TransactionMonth": F.month(t),
            "TransactionYear": F.year(t),
        }
    )


def attach_customer_stats(tx: DataFrame, key: str = KEY, amount: str = "Amount") -> DataFrame:
    """Every transaction with its customer's statistics; row count unchanged.

    A join against the aggregate rather than a window, so the busiest customer
    is reduced map-side.  The statistics are written first: adaptive execution
    splits a skewed join only if both sides come straight from a shuffle.
    """
    return attach_by_key(tx, cut_lineage(customer_stats(tx, key, amount), "customer-stats"), [key])
