"""Scoring requests: JSON bodies parsed into typed, validated rows.

A request is accepted when all six fields are present with the right types
and ranges:

* ``CustomerId``: a JSON string, kept exactly as given;
* ``Transaction_Count`` and ``RecencyDays``: integers >= 0;
* ``Total_Amount`` and ``Average_Amount``: finite numbers;
* ``Std_Amount``: a finite number >= 0.

An integer is a JSON number with no fractional part, or text of an optional
sign and digits; a number is a JSON number or text in JSON number syntax;
surrounding white space in text is allowed; booleans are neither.  Extra
fields are ignored.  Each failing field adds its name to ``errors`` (sorted);
a body that is NULL or not a JSON object gives ``['body']``.

Parsing uses Spark's variant type, so the work stays inside the JVM; bare
``NaN`` and ``Infinity`` tokens, which strict JSON lacks, are first rewritten
to JSON ``null`` outside string literals (a non-finite value fails its field
either way).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

STRING_FIELD = "CustomerId"
INTEGER_FIELDS = ["Transaction_Count", "RecencyDays"]
NUMBER_FIELDS = ["Total_Amount", "Average_Amount", "Std_Amount"]
NON_NEGATIVE = {"Transaction_Count", "RecencyDays", "Std_Amount"}
FIELDS = [STRING_FIELD, "Transaction_Count", "Total_Amount", "Average_Amount", "Std_Amount", "RecencyDays"]

_MARK = "\u0001"
# A JSON string literal, or a bare non-finite token outside one.
_LITERAL_OR_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?Infinity|NaN)'
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _strict_json(body: Column) -> Column:
    """Rewrite bare NaN / Infinity tokens to null, leaving string literals alone."""
    marked = F.regexp_replace(body, _LITERAL_OR_TOKEN, f"$1{_MARK}$2")
    nulled = F.regexp_replace(marked, f"{_MARK}(?:-?Infinity|NaN)", "null")
    # The mark is a control character, which no JSON text may hold as it is.
    return F.when(~F.contains(body, F.lit(_MARK)), F.regexp_replace(nulled, _MARK, ""))


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _field_columns(name: str) -> dict[str, Column]:
    """Stage 1 of a field: its sub-variant, type name and stripped text."""
    x = F.try_variant_get(F.col("_v"), f"$.{name}", "variant")
    return {f"_x_{name}": x}


def _field_types(name: str) -> dict[str, Column]:
    x = F.col(f"_x_{name}")
    return {
        f"_t_{name}": F.schema_of_variant(x),
        f"_s_{name}": F.try_variant_get(x, "$", "string"),
        f"_d_{name}": F.try_variant_get(x, "$", "double"),
    }


def _field_value(name: str) -> Column:
    """Stage 2: the parsed value, NULL when the field fails."""
    x, t = F.col(f"_x_{name}"), F.col(f"_t_{name}")
    raw, dbl = F.col(f"_s_{name}"), F.col(f"_d_{name}")
    is_text = t == "STRING"
    is_int = t.isin(_INTEGER_TYPES)
    is_num = is_int | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    text = _strip(raw)
    if name == STRING_FIELD:
        return F.when(is_text, raw)
    if name in INTEGER_FIELDS:
        # A decimal is judged by its digits; a double would round small fractions away.
        whole = is_int | F.when(t.startswith("DECIMAL"), raw.rlike(r"^-?[0-9]+(\.0*)?$")).otherwise(
            is_num & _finite(dbl) & (dbl == F.floor(dbl))
        )
        value = (
            F.when(is_num & whole, F.try_variant_get(x, "$", "bigint"))
            .when(is_text & text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
        )
    else:
        value = F.when(is_num, dbl).when(is_text & text.rlike(_NUMBER_TEXT), text.try_cast("double"))
        value = F.when(_finite(value), value)
    if name in NON_NEGATIVE:
        value = F.when(value >= 0, value)
    return value


def earliest_delivery(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: the delivery with the smallest ``received_at``,
    then the smallest body, NULL bodies last.

    A plain aggregate of a struct minimum, so redeliveries are combined
    map-side and late arrivals need no ordering of the input.
    """
    first = F.min(F.struct("received_at", F.col("body").isNull().alias("_null_body"), "body"))
    return requests.groupBy("request_id").agg(first.alias("_d")).select(
        "request_id", F.col("_d.received_at").alias("received_at"), F.col("_d.body").alias("body")
    )


def validate_bodies(requests: DataFrame) -> DataFrame:
    """Add ``accepted``, ``errors`` and the six parsed fields; keeps ``body``.

    Built in stages (body, field variants, field types, values, errors) so
    each variant extraction is computed once and generated code stays small.
    """
    # A repeated key is no reason to reject a body.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the first of exactly two elements, so that nothing may follow the body.
    pair = F.try_parse_json(F.concat(F.lit("["), _strict_json(F.col("body")), F.lit(",0]")))
    staged = requests.withColumn("_pair", pair)
    alone = F.try_variant_get("_pair", "$[2]", "variant").isNull()
    staged = staged.withColumn("_v0", F.when(alone, F.try_variant_get("_pair", "$[0]", "variant")))
    staged = staged.withColumn("_v", F.when(F.schema_of_variant("_v0").startswith("OBJECT"), F.col("_v0")))
    for name in FIELDS:
        staged = staged.withColumns(_field_columns(name))
    for name in FIELDS:
        staged = staged.withColumns(_field_types(name))
    typed = {
        STRING_FIELD: "string",
        "Transaction_Count": "bigint",
        "Total_Amount": "double",
        "Average_Amount": "double",
        "Std_Amount": "double",
        "RecencyDays": "bigint",
    }
    staged = staged.withColumns({name: _field_value(name).cast(typed[name]) for name in FIELDS})
    body_ok = F.col("_v").isNotNull()
    failures = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in FIELDS]))
    errors = F.when(body_ok, F.array_sort(failures)).otherwise(F.array(F.lit("body")))
    out = staged.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)
    helpers = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helpers)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Earliest delivery of each request, validated; the raw ``body`` is kept."""
    return validate_bodies(earliest_delivery(requests)).select(
        "request_id", "received_at", "accepted", "errors", *FIELDS, "body"
    )


def rejects(validated: DataFrame) -> DataFrame:
    """Quarantine rows: rejected requests with their raw body and errors."""
    return validated.where(~F.col("accepted")).select("request_id", "received_at", "body", "errors")


def error_counts(validated: DataFrame) -> DataFrame:
    """Rejected requests per failing field."""
    return (
        validated.select(F.explode("errors").alias("error"))
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


__all__ = ["validate_requests", "validate_bodies", "earliest_delivery", "rejects", "error_counts"]
