"""Jobs for watching the data behind the model: activity, scores and scoring requests by month, and labels that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kopascore.functions.cleaning import money_sum, nan_to_null
from kopascore.functions.ordering import exact_quantiles
from kopascore.operators import prep
from kopascore.operators.features import FEATURES, customer_features
from kopascore.operators.labels import customer_labels
from kopascore.plans.scoring import both_feeds, score_customers, validated_requests
from kopascore.session import cut_lineage
from kopascore.sources.tables import RISK_LABELS, read_table, read_transactions


def monthly_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and calendar month: transactions with an amount, spend, and days with a transaction.

    Rows without a customer or an event time are left out.
    """
    tx = read_transactions(spark, data_dir).select("CustomerId", "Amount", "TransactionStartTime")
    tx = tx.where(F.col("CustomerId").isNotNull() & F.col("TransactionStartTime").isNotNull())
    month = F.trunc(F.col("TransactionStartTime").cast("date"), "month")
    return tx.groupBy("CustomerId", month.alias("month")).agg(
        F.count(nan_to_null("Amount")).alias("Transaction_Count"),
        F.coalesce(money_sum("Amount"), F.lit(0.0)).alias("Total_Amount"),
        F.count_distinct(F.col("TransactionStartTime").cast("date")).alias("active_days"),
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with both a high-risk and a low-risk decision, and all their decisions in order of time."""
    decision = F.struct("labelled_at", "label_source", "is_high_risk")
    found = read_table(spark, data_dir, RISK_LABELS).groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("n_decisions"),
        F.sort_array(F.collect_list(decision)).alias("decisions"),
        F.min("is_high_risk").alias("lowest"),
        F.max("is_high_risk").alias("highest"),
    )
    return found.where("CustomerId is not null and lowest <> highest").drop("lowest", "highest")


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production scores per month of the customers' last activity, beside the recorded risk rate.

    Customers without a score are left out.  Scores drifting away from
    ``label_rate`` among the labelled customers show a model that no longer
    fits.
    """
    last = both_feeds(spark, data_dir).where("CustomerId is not null").groupBy("CustomerId").agg(
        F.trunc(F.max("TransactionStartTime").cast("date"), "month").alias("month")
    )
    scored = score_customers(spark, data_dir).where("risk_score is not null")
    scored = scored.select("CustomerId", "risk_score", "is_high_risk").join(last, "CustomerId")
    labels = customer_labels(read_table(spark, data_dir, RISK_LABELS)).select("CustomerId", F.col("is_high_risk").alias("label"))
    scored = cut_lineage(scored.join(labels, "CustomerId", "left"), "scores-by-month")
    quartiles = exact_quantiles(scored, "risk_score", [0.25, 0.5, 0.75], ["month"]).groupBy("month").agg(
        *(F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
    )
    return (
        scored.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.avg("risk_score").alias("mean_score"),
            F.stddev_samp("risk_score").alias("std_score"),
            F.min("risk_score").alias("min_score"),
            F.max("risk_score").alias("max_score"),
            F.avg(F.col("is_high_risk").cast("int")).alias("high_risk_share"),
            F.count("label").alias("n_labelled"),
            F.avg(F.when(F.col("label").isNotNull(), F.col("risk_score"))).alias("labelled_mean_score"),
            F.avg((F.col("label") == 1).cast("int")).alias("label_rate"),
        )
        .join(quartiles, "month")
        .select(
            "month", "n_customers", "mean_score", "std_score", "min_score", "q1", "median", "q3", "max_score",
            "high_risk_share", "n_labelled", "labelled_mean_score", "label_rate",
        )
    )


def _bin_counts(df: DataFrame, edges: dict[str, list[float]], keys: list[str], out: str) -> DataFrame:
    """Per ``keys``: ``out``, the number of rows, then that in each bin of each predictor; outer bins take all beyond them."""
    # A missing value has no bin; ``least`` alone would pass over the null.
    binned = df.select(*keys, *(
        F.when(F.col(c).isNotNull(), F.least(prep.bin_index(F.col(c).cast("double"), e), F.lit(len(e) - 2))).alias(c) for c, e in edges.items()
    ))
    each = [F.count_if(F.col(c) == i) for c, e in edges.items() for i in range(len(e) - 1)]
    return binned.groupBy(*keys).agg(F.array(F.count(F.lit(1)), *each).alias(out))


def predictor_drift(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month, predictor and bin: requests and customers in the bin, and the predictor's population stability index.

    ``requests`` has the predictors and ``month``.  Bins hold about a fifth of
    the customers each; a predictor that doesn't vary among them has none.  An
    index above 0.25 is commonly taken as a shift that the model should be
    checked for.
    """
    edges = {c: e for c, e in prep.fit_bin_edges(customers, FEATURES).items() if len(e) > 1}
    bins = [(c, i, e[i], e[i + 1]) for c, e in edges.items() for i in range(len(e) - 1)]
    bins = customers.sparkSession.createDataFrame([(at, *b) for at, b in enumerate(bins, 1)], "at int, feature string, bin int, bin_low double, bin_high double")
    # Every side is a few rows: the bins, one row for all customers, and one for each month.
    months = _bin_counts(requests, edges, ["month"], "requests").crossJoin(F.broadcast(_bin_counts(customers, edges, [], "customers")))
    found = months.crossJoin(F.broadcast(bins)).select(
        "month", "feature", "bin", "bin_low", "bin_high",
        F.get("requests", F.col("at")).alias("n_requests"), F.get("customers", F.col("at")).alias("n_customers"),
    )
    predictor = Window.partitionBy("month", "feature")
    r, c = (
        (F.col(n) + 0.5) / (F.sum(n).over(predictor) + 0.5 * F.count(F.lit(1)).over(predictor)) for n in ("n_requests", "n_customers")
    )
    found = found.withColumns({"r": r, "c": c})
    return found.withColumn("psi", F.sum((F.col("r") - F.col("c")) * F.log(F.col("r") / F.col("c"))).over(predictor)).drop("r", "c")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the predictors that clients send for scoring still look like those of the customer base, per month."""
    customers = cut_lineage(customer_features(read_transactions(spark, data_dir)).select(*FEATURES), "customer-base")
    month = F.trunc(F.col("received_at").cast("date"), "month").alias("month")
    return predictor_drift(validated_requests(spark, data_dir).where("accepted").select(month, *FEATURES), customers)
