"""Profiles of a raw table: counts, summaries, distributions and correlations.

Each chart of an exploratory notebook becomes the table behind it.  Every
profile is one or two aggregate passes; quantiles are exact and come from the
distributed ordering machinery, never from a single buffer of all values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from kopascore.functions.cleaning import is_present, money_sum
from kopascore.functions.ordering import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def present(df: DataFrame, c: str) -> Column:
    return is_present(c, numeric=_is_float(df, c))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def type_name(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, v)`` with the present values of ``columns`` as doubles."""
    parts = df.select(*[F.when(present(df, c), F.col(c).cast("double")).alias(c) for c in columns])
    return parts.unpivot([], list(columns), "column_name", "v").where(F.col("v").isNotNull())


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, table rows and columns, present and missing counts."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(present(df, c), 1)).alias(f"_p{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(type_name(df, c)).alias("spark_type"),
                F.col("_rows").alias("n_rows"),
                F.lit(len(cols)).alias("n_columns"),
                F.col(f"_p{i}").alias("non_null"),
                (F.col("_rows") - F.col(f"_p{i}")).alias("missing"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(rows))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, quartiles, max.

    Means are exact decimal sums divided by the count.
    """
    moments = df.agg(
        *[
            F.struct(
                F.count(F.when(present(df, c), 1)).alias("count"),
                money_sum(F.when(present(df, c), F.col(c)).cast("double")).alias("sum"),
                F.stddev_samp(F.when(present(df, c), F.col(c).cast("double"))).alias("std"),
                F.min(F.when(present(df, c), F.col(c).cast("double"))).alias("min"),
                F.max(F.when(present(df, c), F.col(c).cast("double"))).alias("max"),
            ).alias(c)
            for c in columns
        ]
    )
    long = moments.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.*")) for c in columns]))
    )
    q = exact_quantiles(long_values(df, columns), "v", QUARTILES, ["column_name"])
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
    )
    return long.join(wide, "column_name", "left").select(
        "column_name",
        "count",
        (F.col("sum").cast("double") / F.when(F.col("count") > 0, F.col("count"))).alias("mean"),
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, counts, exact distinct present values and numeric summary."""
    cols = df.columns
    numeric = numeric_columns(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(present(df, c), 1)).alias(f"_p{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("_pos"),
                F.lit(c).alias("column_name"),
                F.lit(type_name(df, c)).alias("spark_type"),
                F.col("_rows").alias("n_rows"),
                F.col(f"_p{i}").alias("non_null"),
                (F.col("_rows") - F.col(f"_p{i}")).alias("missing"),
            )
            for i, c in enumerate(cols)
        ]
    )
    # One aggregate for each column reads that column alone; all in one would copy every row once a column.
    distinct = [
        df.where(present(df, c)).agg(F.lit(c).alias("column_name"), F.count_distinct(F.col(c)).alias("n_distinct")) for c in cols
    ]
    base = counts.select(F.inline(rows)).join(F.broadcast(reduce(DataFrame.unionByName, distinct)), "column_name")
    stats = numeric_summary(df, numeric).select(
        "column_name",
        "mean",
        "std",
        "min",
        F.col("q25").alias("q1"),
        F.col("q50").alias("median"),
        F.col("q75").alias("q3"),
        "max",
    )
    return base.join(F.broadcast(stats), "column_name", "left").orderBy("_pos").drop("_pos")


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles: ``column_name, p, quantile``."""
    return exact_quantiles(long_values(df, columns), "v", probs, ["column_name"])


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles with rank error at most ``1/accuracy``."""
    agg = df.agg(
        *[
            F.percentile_approx(F.when(present(df, c), F.col(c).cast("double")), list(probs), accuracy).alias(c)
            for c in columns
        ]
    )
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        F.inline(
            F.flatten(
                F.array(
                    *[
                        F.arrays_zip(
                            F.array_repeat(F.lit(c), len(probs)).alias("column_name"),
                            p_arr.alias("p"),
                            F.col(c).alias("quantile"),
                        )
                        for c in columns
                    ]
                )
            )
        )
    ).select("column_name", "p", "quantile")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width counts over each column's range, empty bins included.

    Bin i covers lo + i w <= x < lo + (i + 1) w; the last bin also holds the
    maximum.  A constant column spans lo - 0.5 to lo + 0.5.
    """
    spark = df.sparkSession
    long = long_values(df, columns)
    rng = long.groupBy("column_name").agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    rng = rng.select(
        "column_name",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("lo") + i * F.col("w")

    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    b = long.join(F.broadcast(rng), "column_name").withColumn("_b", guess)
    b = b.withColumn(
        "_b",
        F.when(F.col("v") < edge(F.col("_b")), F.col("_b") - 1)
        .when(F.col("v") >= edge(F.col("_b") + 1), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    ).withColumn("bin", F.least(F.greatest(F.col("_b"), F.lit(0)), F.lit(bins - 1)))
    counts = b.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n_rows"))
    grid = rng.crossJoin(spark.range(bins).select(F.col("id").cast("int").alias("bin")))
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            edge(F.col("bin")).alias("bin_low"),
            edge(F.col("bin") + 1).alias("bin_high"),
            F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
        )
    )


# Beyond this many bandwidths a Gaussian kernel term underflows to exactly 0.0
# in double precision (exp(-x) is 0 for x > 745.2, i.e. |u| > 38.6).
KERNEL_REACH = 40.0
# Cells for each bandwidth, and terms of the series around a cell's centre.
CELLS_PER_BANDWIDTH = 8
SERIES_TERMS = 28


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density at evenly spaced points over each column's range.

    Bandwidth is the sample deviation times n^(-1/5).  ``curve`` rescales the
    density to the counts of a ``bins``-bin histogram.

    Values are grouped in cells of an eighth of a bandwidth.  For a value s and
    a point t bandwidths from its cell's centre, the kernel exp(-(t - s)^2 / 2)
    is exp(-t^2 / 2) exp(-s^2 / 2) exp(s t), and exp(s t) is the series of
    (s t)^k / k!.  So a cell needs only its sums of exp(-s^2 / 2) s^k / k!, and
    work after that pass grows with the occupied cells instead of the values.
    As |s| <= 1/16 and |t| <= 40 + 1/16, |s t| < 2.51, and what 28 terms leave
    out is below 2.51^28 / 28! x exp(2 x 2.51) < 1e-16 of the kernel's value.
    """
    spark = df.sparkSession
    long = long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.stddev_samp("v").alias("sd"),
    ).withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    # Each cell's number counts from the smallest value.
    away = (F.col("v") - F.col("lo")) / F.col("h")
    placed = long.join(F.broadcast(stats), "column_name").where(F.col("h") > 0).select(
        "column_name", F.floor(away * CELLS_PER_BANDWIDTH).alias("cell"), away.alias("away")
    )
    s = F.col("away") - (F.col("cell") + 0.5) / CELLS_PER_BANDWIDTH
    placed = placed.select("column_name", "cell", s.alias("s"), F.exp(-s * s / 2).alias("w"))
    sums = [F.sum(F.col("w") * F.pow("s", F.lit(float(k)))).alias(f"m{k}") for k in range(SERIES_TERMS)]
    cells = placed.groupBy("column_name", "cell").agg(*sums)

    # Each cell meets the points within reach; points are ``step`` bandwidths apart.
    step = (F.col("hi") - F.col("lo")) / F.col("h") / (points - 1)
    cells = cells.join(F.broadcast(stats), "column_name").withColumn("step", step)
    cells = cells.withColumn("centre", (F.col("cell") + 0.5) / CELLS_PER_BANDWIDTH)
    first = F.greatest(F.lit(0), F.ceil((F.col("centre") - KERNEL_REACH) / F.col("step")))
    last = F.least(F.lit(points - 1), F.floor((F.col("centre") + KERNEL_REACH) / F.col("step")))
    near = cells.withColumns({"first": first.cast("int"), "last": last.cast("int")}).where("first <= last")
    near = near.withColumn("point", F.explode(F.sequence("first", "last")))
    near = near.withColumn("t", F.col("point") * F.col("step") - F.col("centre"))
    series = F.lit(0.0)
    for k in reversed(range(SERIES_TERMS)):
        series = series * F.col("t") / (k + 1) + F.col(f"m{k}")
    near = near.select("column_name", "point", (series * F.exp(-F.col("t") * F.col("t") / 2)).alias("kernels"))
    found = near.groupBy("column_name", "point").agg(F.sum("kernels").alias("kernels"))

    grid = stats.crossJoin(spark.range(points).select(F.col("id").cast("int").alias("point"))).withColumn(
        "x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    )
    dens = grid.join(found, ["column_name", "point"], "left")
    scale = F.lit(math.sqrt(2.0 * math.pi)) * F.col("h") * F.col("n")
    density = F.when(F.col("h") > 0, F.coalesce(F.col("kernels"), F.lit(0.0)) / scale)
    return dens.select(
        "column_name",
        "point",
        "x",
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("curve"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    NULL when fewer than two such rows or when either side is constant on
    them.  Each unordered pair is computed once, so the matrix is exactly
    symmetric, and the diagonal is exactly 1 wherever it is defined.
    """
    clean = df.select(*[F.when(present(df, c), F.col(c).cast("double")).alias(c) for c in columns])
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            k = len(pairs)
            pairs.append((a, b))
            aggs += [
                F.regr_count(F.col(a), F.col(b)).alias(f"n{k}"),
                F.regr_sxy(F.col(a), F.col(b)).alias(f"sxy{k}"),
                F.regr_sxx(F.col(a), F.col(b)).alias(f"sbb{k}"),
                F.regr_syy(F.col(a), F.col(b)).alias(f"saa{k}"),
            ]
    agg = clean.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        defined = (F.col(f"n{k}") >= 2) & (F.col(f"saa{k}") > 0) & (F.col(f"sbb{k}") > 0)
        r = F.col(f"sxy{k}") / F.sqrt(F.col(f"saa{k}") * F.col(f"sbb{k}"))
        corr = F.when(defined, F.lit(1.0) if a == b else r)
        for x, y in {(a, b), (b, a)}:
            structs.append(
                F.struct(
                    F.lit(x).alias("col_a"),
                    F.lit(y).alias("col_b"),
                    F.col(f"n{k}").alias("n_pairs"),
                    corr.cast("double").alias("corr"),
                )
            )
    return agg.select(F.inline(F.array(*structs)))


def box_fences(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Per column: quartiles, IQR and the fences at ``whisker`` IQR (small frame)."""
    q = quantiles(df, columns, QUARTILES)
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in zip(QUARTILES, ["q1", "median", "q3"])]
    )
    return wide.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "_fence_lo": F.col("q1") - F.lit(whisker) * F.col("iqr"),
            "_fence_hi": F.col("q3") + F.lit(whisker) * F.col("iqr"),
        }
    )


def box_summary(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within the fences, outlier counts.

    Rows below the lower whisker are exactly the rows below the lower fence,
    since no present value lies between the two; likewise above.
    """
    fences = box_fences(df, columns, whisker)
    long = long_values(df, columns).join(F.broadcast(fences), "column_name")
    v = F.col("v")
    agg = long.groupBy("column_name").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(v >= F.col("_fence_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_fence_hi"), v)).alias("upper_whisker"),
        F.count(F.when(v < F.col("_fence_lo"), 1)).alias("n_low"),
        F.count(F.when(v > F.col("_fence_hi"), 1)).alias("n_high"),
    )
    return agg


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column, values as text, most frequent first."""
    text = df.select(*[F.col(c).cast(StringType()).alias(c) for c in columns])
    long = text.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("column_name", F.desc("n_rows"), "value")
    )


def varying_columns(df: DataFrame) -> DataFrame:
    """Per column: whether it holds at least two distinct present values."""
    cols = df.columns
    agg = df.agg(
        *[F.min(F.when(present(df, c), F.col(c))).alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.when(present(df, c), F.col(c))).alias(f"_hi{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"_lo{i}") != F.col(f"_hi{i}"), F.lit(False)).alias("varies"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(rows))


def approx_distinct(df: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per column: one-pass estimate of distinct present values by a theta sketch.

    The sketch keeps the hashes of up to 2 ** ``lg_entries`` values, so counts
    up to that are exact; larger ones carry a relative error near 0.8%.
    """
    def sketch_input(c: str) -> Column:
        col = F.when(present(df, c), F.col(c))
        t = df.schema[c].dataType
        if isinstance(t, (DoubleType, FloatType)):
            # Text of the value, with -0.0 folded into 0.0 as in comparisons.
            return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
        if isinstance(t, StringType):
            # The sketch skips empty text.
            return F.concat(F.lit("="), col)
        return col.cast("long")

    cols = df.columns
    agg = df.agg(
        *[F.theta_sketch_estimate(F.theta_sketch_agg(sketch_input(c), lg_entries)).alias(f"_d{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n_distinct_approx")) for i, c in enumerate(cols)]
    )
    return agg.select(F.inline(rows))
