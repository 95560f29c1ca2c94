"""Explicit schemas and readers for the input tables.

Every table is read with its declared schema, never an inferred one, so a
changed or truncated export fails loudly instead of silently changing types.
A folder of tables holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kopascore.functions.cleaning import nan_to_null
from kopascore.functions.timeparse import ISO_Z, PLAIN, parse_wall_clock

TRANSACTIONS = "transactions"
LEGACY_TRANSACTIONS = "legacy_transactions"
RISK_LABELS = "risk_labels"
SCORE_REQUESTS = "score_requests"
MODEL_VERSIONS = "model_versions"
MODEL_TERMS = "model_terms"
LOAN_OUTCOMES = "loan_outcomes"

START_TIME = "TransactionStartTime"
LEGACY_TIME = "TransactionTime"


def _feed_schema(time_column: str) -> StructType:
    return StructType(
        [
            StructField("TransactionId", StringType()),
            StructField("BatchId", StringType()),
            StructField("AccountId", StringType()),
            StructField("CustomerId", StringType()),
            StructField("CurrencyCode", StringType()),
            StructField("CountryCode", LongType()),
            StructField("ProductCategory", StringType()),
            StructField("ChannelId", StringType()),
            StructField("Amount", DoubleType()),
            StructField("Value", DoubleType()),
            StructField(time_column, StringType()),
            StructField("PricingStrategy", LongType()),
        ]
    )


SCHEMAS: dict[str, StructType] = {
    TRANSACTIONS: _feed_schema(START_TIME),
    LEGACY_TRANSACTIONS: _feed_schema(LEGACY_TIME),
    RISK_LABELS: StructType(
        [
            StructField("CustomerId", StringType()),
            StructField("is_high_risk", IntegerType()),
            StructField("label_source", StringType()),
            StructField("labelled_at", TimestampNTZType()),
        ]
    ),
    SCORE_REQUESTS: StructType(
        [
            StructField("request_id", LongType()),
            StructField("received_at", TimestampNTZType()),
            StructField("body", StringType()),
        ]
    ),
    MODEL_VERSIONS: StructType(
        [
            StructField("version_id", LongType()),
            StructField("model_name", StringType()),
            StructField("version", LongType()),
            StructField("alias", StringType()),
            StructField("registered_at", TimestampNTZType()),
            StructField("reg_c", DoubleType()),
            StructField("intercept", DoubleType()),
        ]
    ),
    MODEL_TERMS: StructType(
        [
            StructField("version_id", LongType()),
            StructField("feature", StringType()),
            StructField("mean", DoubleType()),
            StructField("scale", DoubleType()),
            StructField("weight", DoubleType()),
        ]
    ),
    LOAN_OUTCOMES: StructType(
        [
            StructField("loan_id", LongType()),
            StructField("CustomerId", StringType()),
            StructField("granted_at", TimestampNTZType()),
            StructField("defaulted", IntegerType()),
            StructField("observed_at", TimestampNTZType()),
            StructField("reported_at", TimestampNTZType()),
        ]
    ),
}

# Columns of a typed transaction table, as produced by ``typed_transactions``.
TYPED_COLUMNS = [f.name for f in SCHEMAS[TRANSACTIONS].fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema.

    A missing input raises ``FileNotFoundError`` naming the path.
    """
    path = table_path(data_dir, name)
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table {name!r} not found at {path}") from exc
        raise


def resolve_event_time(tx: DataFrame) -> DataFrame:
    """Give a feed one ``TransactionStartTime`` timestamp column.

    Uses ``TransactionStartTime`` when the feed has it (ISO text with 'T' and
    'Z', or already a timestamp), else ``TransactionTime`` (space-separated
    text), which it replaces.  A feed with neither raises ``ValueError``.
    """
    fields = {f.name: f.dataType.simpleString() for f in tx.schema.fields}
    if START_TIME in fields:
        source, layout = START_TIME, ISO_Z
    elif LEGACY_TIME in fields:
        source, layout = LEGACY_TIME, PLAIN
    else:
        raise ValueError(
            f"no event time column: expected {START_TIME!r} or {LEGACY_TIME!r}, "
            f"found {sorted(fields)}"
        )
    if fields[source] == "string":
        parsed = parse_wall_clock(F.col(source), layout)
    else:
        parsed = F.col(source).cast("timestamp_ntz")
    cols = [parsed.alias(START_TIME) if c == source else F.col(c) for c in tx.columns]
    return tx.select(*cols)


def clean_amounts(tx: DataFrame, columns=("Amount", "Value")) -> DataFrame:
    """Replace NaN by NULL in the money columns that the frame has."""
    present = [c for c in columns if c in tx.columns]
    return tx.withColumns({c: nan_to_null(c) for c in present}) if present else tx


def typed_transactions(tx: DataFrame) -> DataFrame:
    """A raw feed with parsed event time and NaN money as NULL, in feed order of columns."""
    return clean_amounts(resolve_event_time(tx))


def read_transactions(spark: SparkSession, data_dir: str, name: str = TRANSACTIONS) -> DataFrame:
    """A transaction feed, typed: parsed ``TransactionStartTime``, NaN money as NULL."""
    return typed_transactions(read_table(spark, data_dir, name))
