"""Exact ranks, cumulative counts and quantiles over the whole table.

A global ``ORDER BY`` window sends every row to one task.  Instead, rows are
first reduced to one row per distinct value (a combinable count, so a value
held by a third of the table is still one row), and the distinct values are
split into buckets at approximate quantile edges.  A running sum inside each
bucket plus the sum of all lower buckets gives the exact number of rows below
every value.  Only the bucket edges (a fixed number of doubles per group) and
the per-bucket totals travel through the driver; neither grows with the data.

The result, a "ladder", has one row per ``(groups..., value)`` with:

* ``cnt``      rows holding the value,
* ``cum_lt``   rows of the group holding a smaller value,
* ``n``        rows of the group,

and, for each extra measure ``m`` that is summed, ``m``, ``m_lt`` and
``m_total`` with the same meaning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from kopascore.session import cut_lineage

# Distinct values per bucket: each bucket's running sum is one window
# partition, so this bounds the rows a single task sorts.
ROWS_PER_BUCKET = 500_000
# Upper bound on buckets per group (edges per group travel through the driver).
N_BUCKETS = 512
# Accuracy of the approximate edges; only balance depends on it, not results.
EDGE_ACCURACY = 10000


def _bucket_index(df: DataFrame, key: str, edges: str, n_edges: int, out: str) -> DataFrame:
    """Number of edges strictly below ``key``, by binary lifting.

    Each step is a plain projection, so the search stays inside generated code
    and costs log2(n_edges) comparisons per row.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1
    while step * 2 <= n_edges:
        step *= 2
    while step >= 1:
        probe = F.get(F.col(edges), F.col(out) + (step - 1))
        df = df.withColumn(out, F.col(out) + F.when(probe < F.col(key), step).otherwise(0))
        step //= 2
    return df


def value_buckets(
    df: DataFrame, value: str, groups: Sequence[str] = (), measures: Sequence[str] = ()
) -> tuple[DataFrame, list[dict]]:
    """Distinct ``(groups, value)`` with counts and sums, each in a ``_bucket`` of its group, and the buckets' totals.

    Higher buckets hold larger values.  The table is written once and not
    sorted; the totals are at most ``N_BUCKETS`` for each group.
    """
    spark = df.sparkSession
    groups = list(groups)
    sums = ["cnt", *measures]
    counts = cut_lineage(
        df.groupBy(*groups, value).agg(
            F.count(F.lit(1)).alias("cnt"), *[F.sum(m).alias(m) for m in measures]
        )
    )
    group_fields = [counts.schema[g] for g in groups]
    per_group = counts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_distinct"), *[F.sum(s).alias(s) for s in sums]
    ).collect()
    largest = max((r["_distinct"] for r in per_group), default=0)
    n_buckets = min(N_BUCKETS, -(-largest // ROWS_PER_BUCKET))
    if n_buckets <= 1:
        bucketed = counts.withColumn("_bucket", F.lit(0))
        return bucketed, [{**r.asDict(), "_bucket": 0} for r in per_group]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    key = F.col(value).cast("double")
    edge_rows = counts.groupBy(*groups).agg(
        F.percentile_approx(key, probs, EDGE_ACCURACY).alias("_edges")
    ).collect()
    edge_schema = StructType([*group_fields, StructField("_edges", ArrayType(DoubleType()))])
    edges = spark.createDataFrame([tuple(r) for r in edge_rows], edge_schema)
    if groups:
        with_edges = counts.join(F.broadcast(edges), groups)
    else:
        with_edges = counts.crossJoin(F.broadcast(edges))
    bucketed = _bucket_index(
        with_edges.withColumn("_key", key), "_key", "_edges", n_buckets - 1, "_bucket"
    ).drop("_edges", "_key")

    totals = bucketed.groupBy(*groups, "_bucket").agg(
        *[F.sum(s).alias(s) for s in sums]
    ).collect()
    return bucketed, [r.asDict() for r in totals]


def value_ladder(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Per distinct ``(groups, value)``: counts and exact cumulative sums.

    ``df`` must hold non-null values.  ``groups`` must be a handful of keys
    (columns of a profile, classes, model candidates): their bucket edges and
    bucket totals reach the driver, at most ``N_BUCKETS`` rows per group.

    The distinct-value table is checkpointed once, so the upstream plan runs
    once even though edges, totals and running sums all read it.  A group
    with at most ``ROWS_PER_BUCKET`` distinct values is a single bucket: its
    running sum is one window partition, bounded by that constant.
    """
    spark = df.sparkSession
    groups = list(groups)
    sums = ["cnt", *measures]
    bucketed, total_rows = value_buckets(df, value, groups, measures)
    group_fields = [bucketed.schema[g] for g in groups]
    # Per-bucket totals are small; their running offsets are summed on the driver.
    running: dict[tuple, list] = {}
    group_total: dict[tuple, list] = {}
    offset_rows = []
    for r in sorted(total_rows, key=lambda r: (tuple(r[g] for g in groups), r["_bucket"])):
        g = tuple(r[x] for x in groups)
        acc = running.setdefault(g, [0] * len(sums))
        offset_rows.append((*g, r["_bucket"], *acc))
        running[g] = [a + (r[s] or 0) for a, s in zip(acc, sums)]
    for g, acc in running.items():
        group_total[g] = acc
    offset_rows = [(*row, *group_total[tuple(row[: len(groups)])]) for row in offset_rows]
    sum_types = [bucketed.schema[s].dataType for s in sums]
    offset_schema = StructType(
        [
            *group_fields,
            StructField("_bucket", IntegerType()),
            *[StructField(f"_{s}_off", t) for s, t in zip(sums, sum_types)],
            *[StructField(f"_{s}_all", t) for s, t in zip(sums, sum_types)],
        ]
    )
    offsets = spark.createDataFrame(offset_rows, offset_schema)

    below = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucketed = bucketed.select(
        "*", *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"_{s}_in") for s in sums]
    )
    out = bucketed.join(F.broadcast(offsets), [*groups, "_bucket"])
    names = {"cnt": ("cum_lt", "n")}
    for m in measures:
        names[m] = (f"{m}_lt", f"{m}_total")
    cols = [*groups, value, *sums]
    for s in sums:
        lt, total = names[s]
        cols.append((F.col(f"_{s}_off") + F.col(f"_{s}_in")).alias(lt))
        cols.append(F.col(f"_{s}_all").alias(total))
    return out.select(*cols)


def fractional_rank_table(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per distinct value: average ascending rank divided by the row count.

    Ties share the mean of their positions; 10, 20, 20, 30 give 0.25, 0.625,
    0.625 and 1.
    """
    lad = value_ladder(df.where(F.col(value).isNotNull()).select(*groups, value), value, groups)
    frac = (F.col("cum_lt") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)) / F.col("n")
    return lad.select(*groups, value, frac.alias("frac_rank"))


def attach_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` that keeps rows with a NULL key out of the shuffle.

    NULL keys never match; routing them around the join avoids piling them all
    into one shuffle partition.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    extra = [c for c in right.columns if c not in keys]
    matched = left.where(~null_key).join(right, keys, "left").select(*left.columns, *extra)
    unmatched = left.where(null_key).select(
        "*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra]
    )
    return matched.unionByName(unmatched)


def add_fractional_rank(df: DataFrame, value: str, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add the fractional rank of ``value`` as column ``out``; NULL stays NULL."""
    ranks = fractional_rank_table(df, value, groups).withColumnRenamed("frac_rank", out)
    return attach_by_key(df, ranks, [*groups, value])


def buckets_with_ranks(
    df: DataFrame, value: str, ranks: Callable[[int], Iterable[int]], groups: Sequence[str] = ()
) -> tuple[DataFrame, dict[tuple, int]]:
    """The distinct values of those buckets that hold wanted places, with ``_start`` and ``_ranks``, and the groups' row counts."""
    bucketed, totals = value_buckets(df, value, groups)
    sizes: dict[tuple, int] = {}
    ranges = []
    for t in sorted(totals, key=itemgetter("_bucket")):
        group = tuple(t[g] for g in groups)
        start = sizes.get(group, 0)
        sizes[group] = start + (t["cnt"] or 0)
        ranges.append((group, t["_bucket"], start, sizes[group]))
    wanted = {group: sorted(set(ranks(n))) for group, n in sizes.items()}
    places = [(*group, bucket, start, [r for r in wanted[group] if start <= r < stop]) for group, bucket, start, stop in ranges]
    places = [place for place in places if place[-1]]
    fields = [StructField("_bucket", IntegerType()), StructField("_start", LongType()), StructField("_ranks", ArrayType(LongType()))]
    places = df.sparkSession.createDataFrame(places, StructType([*(bucketed.schema[g] for g in groups), *fields]))
    return bucketed.join(F.broadcast(places), [*groups, "_bucket"]), sizes


def values_at_ranks(
    df: DataFrame, value: str, ranks: Callable[[int], Iterable[int]], groups: Sequence[str] = ()
) -> tuple[DataFrame, dict[tuple, int]]:
    """The values at some places of each group's sorted order: ``(groups..., rank, value)``, and the groups' row counts.

    ``ranks`` gives the wanted places, from 0, for a number of rows.  Counts
    per bucket of values tell which buckets hold them; only those are sorted.
    """
    groups = list(groups)
    held, sizes = buckets_with_ranks(df, value, ranks, groups)
    so_far = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("_stop", F.col("_start") + F.sum("cnt").over(so_far))
    here = F.filter("_ranks", lambda r: (r < F.col("_stop")) & (r >= F.col("_stop") - F.col("cnt")))
    return held.select(*groups, F.explode(here).alias("rank"), value), sizes


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Linear-interpolation quantiles at ``probs`` of the non-null values.

    Quantile p is interpolated at position p x (n - 1) of the sorted values.
    Returns one row per ``(groups, p)`` with column ``quantile`` (double).
    """
    groups = list(groups)

    def around(n: int) -> list[int]:
        return [side(p * (n - 1)) for p in probs for side in (math.floor, math.ceil)]

    found, sizes = values_at_ranks(df.where(F.col(value).isNotNull()).select(*groups, value), value, around, groups)
    asked = [(*group, float(p), p * (n - 1)) for group, n in sizes.items() for p in probs]
    fields = [StructField("p", DoubleType()), StructField("_pos", DoubleType())]
    asked = df.sparkSession.createDataFrame(asked, StructType([*(found.schema[g] for g in groups), *fields]))
    # At most two values for each quantile asked for.
    low, high = F.floor("_pos"), F.ceil("_pos")
    pairs = asked.withColumn("rank", F.explode(F.array_distinct(F.array(low, high)))).join(F.broadcast(found), [*groups, "rank"])
    v = F.col(value).cast("double")
    ends = pairs.groupBy(*groups, "p", "_pos").agg(F.min(v).alias("_vlo"), F.max(v).alias("_vhi"))
    between = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - low)
    return ends.select(*groups, "p", F.when(F.col("_pos") == low, F.col("_vlo")).otherwise(between).alias("quantile"))
