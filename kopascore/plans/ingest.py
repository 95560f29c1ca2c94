"""Loading the raw transaction feeds into one typed table."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from kopascore.session import cut_lineage, fresh_dir
from kopascore.sources.files import RECORD, UNREADABLE, read_csv_records
from kopascore.sources.tables import (
    LEGACY_TIME,
    LEGACY_TRANSACTIONS,
    SCHEMAS,
    START_TIME,
    TRANSACTIONS,
    TYPED_COLUMNS,
    read_table,
    typed_transactions,
)

INGESTED_COLUMNS = ["source", *TYPED_COLUMNS]

INGEST_TRANSACTIONS_SQL = """
SELECT 'transactions' AS source, TransactionId, BatchId, AccountId, CustomerId, CurrencyCode, CountryCode,
       ProductCategory, ChannelId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
       CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
       try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') AS TransactionStartTime, PricingStrategy
FROM transactions
UNION ALL
SELECT 'legacy_transactions', TransactionId, BatchId, AccountId, CustomerId, CurrencyCode, CountryCode,
       ProductCategory, ChannelId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END,
       CASE WHEN isnan(Value) THEN NULL ELSE Value END,
       try_strptime(TransactionTime, '%Y-%m-%d %H:%M:%S'), PricingStrategy
FROM legacy_transactions
"""


def tag_and_type(raw: DataFrame, source: str) -> DataFrame:
    """A raw feed typed, tagged with ``source``, keeping the raw time text as ``_time_text``."""
    text_col = START_TIME if START_TIME in raw.columns else LEGACY_TIME
    typed = typed_transactions(raw.withColumn("_time_text", F.col(text_col)))
    return typed.select(F.lit(source).alias("source"), *TYPED_COLUMNS, "_time_text")


def time_rejects(tagged: DataFrame) -> DataFrame:
    """Rows whose non-null time text did not parse, with the raw text."""
    return tagged.where(F.col("_time_text").isNotNull() & F.col(START_TIME).isNull()).select(
        "source", "TransactionId", "BatchId", F.col("_time_text").alias("time_text")
    )


def ingest_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Both feeds read with explicit schemas into one typed, source-tagged table.

    Writes the table to ``<output>/transactions`` and rows whose time text
    does not parse to ``<output>/time_rejects``; returns the written table.
    A missing input raises ``FileNotFoundError``.
    """
    out = output or fresh_dir(spark, "ingest-transactions")
    tagged = tag_and_type(read_table(spark, data_dir, TRANSACTIONS), TRANSACTIONS).unionByName(
        tag_and_type(read_table(spark, data_dir, LEGACY_TRANSACTIONS), LEGACY_TRANSACTIONS)
    )
    table_path = os.path.join(out, "transactions")
    # Two independent writes, submitted side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(lambda: tagged.drop("_time_text").write.mode("overwrite").parquet(table_path)),
            pool.submit(
                lambda: time_rejects(tagged).write.mode("overwrite").parquet(os.path.join(out, "time_rejects"))
            ),
        ]
        for job in jobs:
            job.result()
    return spark.read.parquet(table_path).select(*INGESTED_COLUMNS)


def marked_versions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``is_latest``, ``is_replaced``, ``n_exports`` and ``n_amounts``.

    Of the rows of a TransactionId one is the latest: that of the highest batch
    number; a BatchId without a number ranks lowest, and ties go to the
    greatest row by column order.  Rows that differ from it are replaced.
    ``n_exports`` counts the id's rows and ``n_amounts`` its distinct amounts,
    more than one where the amount was corrected.  One shuffle serves them all.
    """
    digits = F.coalesce(F.regexp_extract("BatchId", r"\ABatchId_0*([0-9]+)\z", 1), F.lit(""))
    # Of two numbers without leading zeros the longer one is greater, whatever their size.
    order = [F.length(digits).desc(), digits.desc(), *(F.col(c).desc_nulls_last() for c in INGESTED_COLUMNS)]
    exports = Window.partitionBy("TransactionId")
    latest = exports.orderBy(*order)
    whole = latest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct(*INGESTED_COLUMNS)
    # Moved before the window, whose helper columns would otherwise double what is moved.
    return rows.repartition("TransactionId").select(
        *INGESTED_COLUMNS,
        (F.row_number().over(latest) == 1).alias("is_latest"),
        (~row.eqNullSafe(F.first(row).over(whole))).alias("is_replaced"),
        F.count(F.lit(1)).over(whole).alias("n_exports"),
        # Adding zero makes both zeros one amount.
        F.size(F.collect_set(F.col("Amount") + F.lit(0.0)).over(whole)).cast("long").alias("n_amounts"),
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per TransactionId: its latest version, ``n_exports`` and ``n_amounts``."""
    return marked_versions(rows).where("is_latest").drop("is_latest", "is_replaced")


def reconcile_transactions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A ledger of both feeds that holds every transaction once, in its latest version.

    Writes the ledger to ``<output>/ledger`` and the replaced rows that differ
    from the kept one to ``<output>/replaced``; returns the written ledger.
    """
    out = output or fresh_dir(spark, "reconcile-transactions")
    marked = cut_lineage(marked_versions(ingest_transactions(spark, data_dir)), "versions")
    ledger_path = os.path.join(out, "ledger")
    marked.where("is_latest").drop("is_latest", "is_replaced").write.mode("overwrite").parquet(ledger_path)
    marked.where("is_replaced").select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(os.path.join(out, "replaced"))
    return spark.read.parquet(ledger_path)


def load_csv_transactions(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load a transaction feed from CSV exports into a typed table, bad rows set aside.

    Columns are matched by header, whatever their order in a file.  Writes the
    typed rows to ``<output>/transactions`` and those with a number or time
    that can't be read to ``<output>/rejects``, as the text of the record and
    the names of its bad fields; returns the written table.
    """
    out = output or fresh_dir(spark, "load-csv-transactions")
    fields = [StructField(f.name, TimestampNTZType() if f.name == START_TIME else f.dataType) for f in SCHEMAS[TRANSACTIONS].fields]
    # Written first, so that the files are parsed once for both outputs.
    records = cut_lineage(read_csv_records(spark, path, StructType(fields)), "csv-records")
    records.where(F.size(UNREADABLE) > 0).select(RECORD, UNREADABLE).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    table_path = os.path.join(out, "transactions")
    records.where(F.size(UNREADABLE) == 0).drop(RECORD, UNREADABLE).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
