"""Logistic risk models: parameters, registry lookup and scoring.

A fitted model is a handful of numbers: per predictor a mean, a scale and a
weight on the standardised value, plus an intercept.  Scoring is a plain
projection with those numbers as literals, so it runs inside generated code
with no Python in the row path and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopascore.operators.features import FEATURES

PRODUCTION_NAME = "customer_risk"
PRODUCTION_ALIAS = "production"
THRESHOLD = 0.5
HIGH_BAND = "HIGH RISK"
LOW_BAND = "LOW RISK"


@dataclass(frozen=True)
class Term:
    feature: str
    mean: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    terms: tuple[Term, ...]
    version_id: int | None = None
    reg_c: float | None = None

    def ordered_terms(self) -> list[Term]:
        by_name = {t.feature: t for t in self.terms}
        return [by_name[f] for f in FEATURES if f in by_name] + [
            t for t in self.terms if t.feature not in FEATURES
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per predictor plus an ``intercept`` row: term, mean, scale, weight."""
        rows = [(t.feature, t.mean, t.scale, t.weight) for t in self.ordered_terms()]
        rows.append(("intercept", None, None, self.intercept))
        return spark.createDataFrame(rows, "term string, mean double, scale double, weight double")


def load_model(versions: DataFrame, terms: DataFrame, name: str = PRODUCTION_NAME,
               alias: str = PRODUCTION_ALIAS) -> LogisticModel:
    """The version of model ``name`` holding ``alias``, with its terms.

    The registry is small and does not grow with the data; only the chosen
    version's rows reach the driver.
    """
    chosen = versions.where((F.col("model_name") == name) & (F.col("alias") == alias)).collect()
    if len(chosen) != 1:
        raise LookupError(f"expected one version of {name!r} with alias {alias!r}, found {len(chosen)}")
    return _model_of(chosen[0], terms)


def _model_of(version_row, terms: DataFrame) -> LogisticModel:
    vid = version_row["version_id"]
    rows = terms.where(F.col("version_id") == vid).dropDuplicates(["feature"]).collect()
    ts = tuple(Term(r["feature"], r["mean"], r["scale"], r["weight"]) for r in rows)
    return LogisticModel(version_row["intercept"], ts, vid, version_row["reg_c"])


def load_all_models(versions: DataFrame, terms: DataFrame) -> list[tuple]:
    """Every registered version: ``(version_row, LogisticModel)`` pairs."""
    return [(v, _model_of(v, terms)) for v in versions.orderBy("version_id").collect()]


def margin(model: LogisticModel) -> Column:
    """Log-odds: intercept + sum of weight x (x - mean) / scale over the predictors."""
    m = F.lit(model.intercept)
    for t in model.ordered_terms():
        z = (F.col(t.feature).cast("double") - F.lit(t.mean)) / F.lit(t.scale)
        m = m + F.lit(t.weight) * z
    return m


def probability(m: Column) -> Column:
    """Logistic function; exp overflows to infinity and gives 0, never an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def score(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``risk_score``, ``is_high_risk`` (score > 0.5) and ``risk_band``.

    A row with a NULL predictor gets NULL in all three.
    """
    p = probability(margin(model))
    flag = p > F.lit(THRESHOLD)
    band = F.when(flag, F.lit(HIGH_BAND)).when(~flag, F.lit(LOW_BAND))
    return df.withColumn("risk_score", p).withColumn("is_high_risk", flag).withColumn("risk_band", band)


def contributions(df: DataFrame, model: LogisticModel, key: str = "CustomerId") -> DataFrame:
    """One row per customer and predictor: value, standardised value and weight x z."""
    structs = []
    for t in model.ordered_terms():
        value = F.col(t.feature).cast("double")
        z = (value - F.lit(t.mean)) / F.lit(t.scale)
        structs.append(
            F.struct(
                F.lit(t.feature).alias("feature"),
                value.alias("value"),
                z.alias("z"),
                (F.lit(t.weight) * z).alias("contribution"),
            )
        )
    return df.select(key, F.inline(F.array(*structs)))


def model_report(versions: DataFrame, terms: DataFrame) -> DataFrame:
    """Per version and predictor: standardisation, weight, weight per raw unit and odds ratio."""
    per_unit, odds = F.try_divide("weight", "scale").alias("weight_per_unit"), F.exp("weight").alias("odds_ratio")
    parts = versions.select("version_id", "intercept").join(terms.distinct(), "version_id")
    return parts.select("version_id", "intercept", "feature", "mean", "scale", "weight", per_unit, odds)
