"""Customer features as they stood at earlier times.

Transactions are reduced to one row per customer and stretch of time, and
running totals over those rows give the features at the end of every stretch.
A customer has no more rows than there are stretches, however busy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from kopascore.functions.cleaning import exact_money, inexact_money, nan_to_null
from kopascore.functions.timeparse import elapsed_days, plus_one_day

KEY, TIME = "CustomerId", "TransactionStartTime"
TOTALS = ["n", "exact", "inexact", "shift", "shift2"]


def with_amount_parts(tx: DataFrame) -> DataFrame:
    """``tx`` with the amount as a number, as exact money and what that leaves out."""
    amount = nan_to_null("Amount")
    return tx.select(KEY, TIME, amount.alias("amount"), exact_money("Amount").alias("exact"), inexact_money("Amount").alias("inexact"))


def measures(over=None) -> dict[str, Column]:
    """Aggregates of amounts and times, of a group or over a window."""
    found = {
        "n": F.count("amount"),
        "exact": F.sum("exact"),
        "inexact": F.sum("inexact"),
        "mean": F.avg("amount"),
        "variance": F.var_pop("amount"),
        "last": F.max(TIME),
    }
    return found if over is None else {name: c.over(over) for name, c in found.items()}


def shifted(df: DataFrame) -> DataFrame:
    """Replace mean and variance by sums of the differences from ``origin`` and of their squares, which add up."""
    away = F.col("mean") - F.col("origin")
    return df.withColumns({"shift": F.col("n") * away, "shift2": F.col("n") * (F.col("variance") + away * away)}).drop("mean", "variance")


def running(tx: DataFrame, stretch: str, end: int) -> DataFrame:
    """Totals per customer and ``stretch`` of all stretches up to the one ``end`` rows on (0: itself, -1: the one before).

    ``origin`` is the customer's earliest amount: every later history holds it, so
    differences from it keep the deviation accurate.
    """
    earliest = F.min(F.when(F.col("amount").isNotNull(), F.struct(TIME, "amount"))).alias("earliest")
    parts = tx.groupBy(KEY, stretch).agg(*(c.alias(name) for name, c in measures().items()), earliest)
    customer = Window.partitionBy(KEY)
    parts = shifted(parts.withColumn("origin", F.min("earliest").over(customer)["amount"]))
    so_far = customer.orderBy(stretch).rowsBetween(Window.unboundedPreceding, end)
    return parts.select(
        KEY, stretch, "origin", *(F.sum(c).over(so_far).alias(c) for c in TOTALS), F.max("last").over(so_far).alias("last")
    )


def features(latest: Column) -> list[Column]:
    """The model predictors from totals, with ``latest`` as the latest event of all customers."""
    n, total = F.col("n"), F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.coalesce("inexact", F.lit(0.0))
    squares = F.greatest(F.col("shift2") - F.col("shift") * F.col("shift") / n, F.lit(0.0))
    return [
        n.alias("Transaction_Count"),
        total.alias("Total_Amount"),
        F.when(n > 0, total / n).alias("Average_Amount"),
        F.when(n >= 2, F.sqrt(squares / (n - 1))).otherwise(0.0).alias("Std_Amount"),
        elapsed_days(F.col("last"), plus_one_day(latest)).alias("RecencyDays"),
    ]


def hour_of(time: str) -> Column:
    """Hours of wall-clock time since 1970."""
    return F.unix_date(F.col(time).cast("date")) * 24 + F.hour(time)


def latest_before(tx: DataFrame, asked: DataFrame) -> DataFrame:
    """Per distinct time ``at`` of ``asked``: the latest event before it, of any row of ``tx``, as ``latest``."""
    events = tx.where(F.col(TIME).isNotNull()).select(F.col(TIME).alias("at"), F.col(TIME).alias("event")).distinct()
    both = events.unionByName(asked.select("at", F.lit(None).cast("timestamp_ntz").alias("event")).distinct())
    both = both.withColumn("hour", hour_of("at"))
    inside = Window.partitionBy("hour").orderBy("at", F.asc_nulls_first("event")).rowsBetween(Window.unboundedPreceding, 0)
    # One task orders the hours: one small row for each hour of the calendar.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("hour").agg(F.max("event").alias("event")).select("hour", F.max("event").over(before).alias("earlier"))
    found = both.select("hour", "at", "event", F.max("event").over(inside).alias("same_hour")).where("event is null")
    return found.join(hours, "hour").select("at", F.coalesce("same_hour", "earlier").alias("latest"))


def features_before(tx: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``asked`` with their customer's features from transactions before the time ``at``.

    Rows whose customer is null or had no transaction by then are left out.
    """
    own = F.struct(*asked.columns).alias("asked")
    events = with_amount_parts(tx).where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
    rows = events.withColumn("at", F.col(TIME)).unionByName(
        asked.where(F.col(KEY).isNotNull()).select(KEY, "at", own), allowMissingColumns=True
    ).withColumn("hour", hour_of("at"))
    # Within its hour a row sees the transactions before it; of equal times, the asking row comes first.
    inside = Window.partitionBy(KEY, "hour").orderBy("at", F.asc_nulls_first(TIME)).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select(KEY, "hour", "asked", *(c.alias(name) for name, c in measures(inside).items())).where("asked is not null")
    earlier = running(rows, "hour", -1)
    earlier = earlier.select(KEY, "hour", "origin", *(F.col(c).alias(f"earlier_{c}") for c in [*TOTALS, "last"]))
    found = shifted(found.join(earlier, [KEY, "hour"]))
    sums = {c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"earlier_{c}"), F.lit(0)) for c in TOTALS}
    found = found.withColumns(sums | {"last": F.coalesce("last", "earlier_last")}).where("last is not null")
    found = found.withColumn("at", F.col("asked.at")).join(latest_before(tx, asked), "at")
    return found.select("asked.*", *features(F.col("latest")))
