"""Jobs on observed loan outcomes and on customers as they stood in the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kopascore.functions.ordering import value_ladder
from kopascore.functions.timeparse import elapsed_days
from kopascore.operators import history, scoring
from kopascore.operators.features import FEATURES
from kopascore.session import cut_lineage, fresh_dir
from kopascore.sources.tables import LOAN_OUTCOMES, MODEL_TERMS, MODEL_VERSIONS, read_table, read_transactions
from kopascore.streaming.requests import score_request_stream


def _micros(time: str) -> Column:
    """Microseconds of wall-clock time since 1970."""
    second = (F.expr(f"extract(second from {time})") * 1_000_000).cast("long")
    return (history.hour_of(time).cast("long") * 60 + F.minute(time)) * 60_000_000 + second


def latest_reports(loans: DataFrame) -> DataFrame:
    """One row per loan, as last reported."""
    report = F.struct(*(c for c in loans.columns if c != "loan_id"))
    return loans.groupBy("loan_id").agg(F.max_by(report, "reported_at").alias("r")).select("loan_id", "r.*")


def final_outcomes(loans: DataFrame) -> DataFrame:
    """One row per loan, as last reported; without loans that lack the customer or are still open."""
    return latest_reports(loans).where("CustomerId is not null and defaulted is not null")


def split_by_time(loans: DataFrame) -> DataFrame:
    """Add ``split``: the fifth granted last is 'test'; others are 'train' if reported before it began, else 'unused'."""
    grants = value_ladder(loans.select(_micros("granted_at").alias("granted")), "granted")
    fifth, later = F.ceil(F.col("n") / 5), F.col("n") - F.col("cum_lt")
    start = grants.where((later >= fifth) & (later - F.col("cnt") < fifth)).first()
    start = F.lit(start and start["granted"])
    split = F.when(_micros("granted_at") >= start, "test").when(_micros("reported_at") < start, "train").otherwise("unused")
    return loans.withColumn("split", split)


def point_in_time_training_set(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Observed loan outcomes with the borrower's predictors from transactions before the grant, split by time.

    Nothing that happened after a grant has an influence on its row.  Loans of
    customers without an earlier transaction are left out.  Writes the set to
    ``output`` and returns it.
    """
    loans = final_outcomes(read_table(spark, data_dir, LOAN_OUTCOMES)).withColumn("at", F.col("granted_at"))
    rows = cut_lineage(history.features_before(read_transactions(spark, data_dir), loans), "loans-with-features")
    found = split_by_time(rows).select(
        "loan_id", "CustomerId", "granted_at", *FEATURES, "defaulted", "observed_at", "reported_at", "split"
    )
    path = output or fresh_dir(spark, "point-in-time-training-set")
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _production_model(spark: SparkSession, data_dir: str) -> scoring.LogisticModel:
    return scoring.load_model(read_table(spark, data_dir, MODEL_VERSIONS), read_table(spark, data_dir, MODEL_TERMS))


def backtest_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults per decile of the production score at the time of the grant; decile 1 is the riskiest.

    A good model finds most defaults in the first deciles, as ``captured_share``
    shows.  Equal scores share a decile.
    """
    loans = point_in_time_training_set(spark, data_dir).dropna(subset=FEATURES)
    scored = scoring.score(loans, _production_model(spark, data_dir)).select(
        "defaulted", "risk_score", F.round("risk_score", 12).alias("rounded")
    )
    scored = cut_lineage(scored, "scored-loans")
    higher = F.col("n") - F.col("cum_lt") - F.col("cnt")
    deciles = value_ladder(scored.select("rounded"), "rounded").select(
        "rounded", (F.floor(10 * higher / F.col("n")) + 1).cast("int").alias("decile")
    )
    found = scored.join(deciles, "rounded").groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(F.col("defaulted") == 1).alias("n_defaults"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
        F.avg("risk_score").alias("mean_score"),
    )
    # Ten rows at most.
    so_far, all_rows = Window.orderBy("decile"), Window.partitionBy()
    return found.select(
        "*",
        (F.col("n_defaults") / F.col("n_loans")).alias("default_rate"),
        (F.sum("n_defaults").over(so_far) / F.nullif(F.sum("n_defaults").over(all_rows), F.lit(0))).alias("captured_share"),
    )


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by their risk band at a month's end and at the end of the month before.

    Bands come from the production model and the transactions up to each
    month's end.  Customers are 'NEW' before their first transaction and
    'UNSCORED' while a predictor is missing.
    """
    tx = history.with_amount_parts(read_transactions(spark, data_dir)).where("TransactionStartTime is not null")
    tx = tx.withColumn("month", F.trunc(F.col("TransactionStartTime").cast("date"), "month"))
    events = cut_lineage(tx.groupBy("month").agg(F.max("TransactionStartTime").alias("latest")), "months")
    span = events.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    end = F.lit(span.first()["last"]).cast("date")
    month = F.expr("interval 1 month")
    # One row for each month of the calendar.
    months = span.select(F.explode(F.sequence("first", "last", month)).alias("month")).join(events, "month", "left")
    months = months.select("month", F.max("latest").over(Window.orderBy("month")).alias("latest"))
    customer = Window.partitionBy("CustomerId").orderBy("month")
    totals = history.running(tx.where("CustomerId is not null"), "month", 0)
    # Totals hold until the customer's next month with a transaction.
    until = F.coalesce(F.add_months(F.lead("month").over(customer), -1), end)
    totals = totals.withColumn("until", until).withColumn("month", F.explode(F.sequence("month", "until", month)))
    tables = totals.join(F.broadcast(months), "month").select("CustomerId", "month", *history.features(F.col("latest")))
    bands = scoring.score(tables, _production_model(spark, data_dir)).select(
        "CustomerId", "month", F.coalesce("risk_band", F.lit("UNSCORED")).alias("to_band")
    )
    moves = bands.withColumn("from_band", F.lag("to_band", 1, "NEW").over(customer))
    return moves.groupBy("month", "from_band", "to_band").agg(F.count(F.lit(1)).alias("n_customers"))


def default_shares(loans: DataFrame) -> DataFrame:
    """Per month of grant and age in days, the share of loans defaulted by that age.

    ``loans`` has reports on loans.  An open loan counts among those at risk up
    to its age at the latest report of the table, so that young months compare
    fairly with old ones.
    """
    until = loans.agg(F.max("reported_at").alias("until"))
    ended = latest_reports(loans).crossJoin(F.broadcast(until))
    ended = ended.withColumn("end", F.when(F.col("defaulted").isNull(), F.col("until")).otherwise(F.col("observed_at")))
    month = F.trunc(F.col("granted_at").cast("date"), "month")
    ages = ended.where("end >= granted_at").groupBy(month.alias("month"), elapsed_days(F.col("granted_at"), F.col("end")).alias("age")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("defaulted") == 1).alias("n_defaults"),
        F.count_if(F.col("defaulted") == 0).alias("n_repaid"),
    )
    # One row for each day of age at most, however many loans a month has.
    by_age = Window.partitionBy("month").orderBy("age")
    older = Window.partitionBy("month").orderBy(F.desc("age"))
    closed = ages.withColumn("n_at_risk", F.sum("n").over(older)).where("n_defaults + n_repaid > 0")
    stays = F.product(1 - (F.col("n_defaults") + F.col("n_repaid")) / F.col("n_at_risk"))
    before = F.coalesce(stays.over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    closed = closed.withColumn("part", before * F.col("n_defaults") / F.col("n_at_risk"))
    return closed.select("month", "age", "n_at_risk", "n_defaults", "n_repaid", F.sum("part").over(by_age).alias("default_share"))


def default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans defaulted by age, per month of grant."""
    return default_shares(read_table(spark, data_dir, LOAN_OUTCOMES))


def with_last_score(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """``loans`` with the last of the customer's ``scores`` received by the time of the grant, null where there is none.

    Of scores received at one time the highest request_id counts.
    """
    score = F.struct("received_at", "request_id", "risk_score", "is_high_risk").alias("score")
    rows = scores.where(F.col("CustomerId").isNotNull()).select("CustomerId", F.col("received_at").alias("at"), score)
    asked = loans.where(F.col("CustomerId").isNotNull()).select("CustomerId", F.col("granted_at").alias("at"), F.struct(*loans.columns).alias("loan"))
    both = rows.unionByName(asked, allowMissingColumns=True).withColumn("hour", history.hour_of("at"))
    # A busy customer's rows are ordered within each hour; hours then pass their last score on.
    inside = Window.partitionBy("CustomerId", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("same_hour", F.max("score").over(inside)).where("loan is not null")
    before = Window.partitionBy("CustomerId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("CustomerId", "hour").agg(F.max("score").alias("score"))
    hours = hours.select("CustomerId", "hour", F.max("score").over(before).alias("earlier"))
    found = found.join(hours, ["CustomerId", "hour"]).withColumn("last", F.coalesce("same_hour", "earlier"))
    return found.select("loan.*", "last.request_id", "last.received_at", "last.risk_score", "last.is_high_risk")


def served_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan with the last score served for its customer before the grant, to audit the decisions given."""
    loans = latest_reports(read_table(spark, data_dir, LOAN_OUTCOMES)).select("loan_id", "CustomerId", "granted_at", "defaulted")
    return with_last_score(loans, score_request_stream(spark, data_dir))
