"""Exact and approximate quantiles and equal-width histograms.

Exact quantiles follow the discrete definition: the q-quantile of n values is
the value at 1-based rank ceil(q * n) in ascending order, a data value that is
never interpolated. Probabilities are turned into exact fractions through
their decimal text, so 0.07 means 7/100 and the rank is computed in integers.

The plan never gathers the values in one place:

1. values are counted per distinct value (map-side combine, so a value held
   by a third of the rows is one row after the first stage);
2. distinct values fall into at most ``buckets`` buckets, whose edges come from
   a quantile sketch of the distinct values, so each bucket holds about the
   same number of them however the values are spread;
3. per-bucket totals (at most ``buckets`` rows) get running offsets;
4. each target rank is matched to its bucket, and running counts are taken
   inside the target buckets only, one bucket per task;
5. the value whose running count first covers the rank is the answer.

The small per-measure tables (bucket edges, bucket offsets, wanted ranks)
are broadcast; their sizes are fixed by the number of columns, buckets and
probabilities. Fitted numbers that a row-level plan needs afterwards
(histogram edges, fences, cut points) re-enter it as scalar subqueries,
evaluated once and shipped to tasks as constants.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tablekit.functions.scalar import count_below

# Functions of this module run inside Python workers (per-batch histograms);
# ship them by value so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BUCKETS = 1024


def _fraction(q) -> Fraction:
    frac = q if isinstance(q, Fraction) else Fraction(str(q))
    if not 0 <= frac <= 1:
        raise ValueError(f"probability {q} is outside [0, 1]")
    return frac


def known_values(df: DataFrame, col: str | Column) -> DataFrame:
    """Column ``v``: the non-NULL, non-NaN values of ``col`` as doubles."""
    v = (F.col(col) if isinstance(col, str) else col).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def _edges_below(v: Column, edges: Column, buckets: int) -> Column:
    """How many of the ascending ``edges`` (fewer than ``buckets``) lie below
    ``v``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(buckets.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(edges, found + step - 1) < v, found + step).otherwise(found))


def exact_quantiles(
    df: DataFrame,
    col: str | Column,
    probs: Sequence,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row ``(q_index, q, value)`` per probability, over the non-NULL,
    non-NaN values of ``col`` with repeats counted. No rows when there are no
    values."""
    c = F.col(col) if isinstance(col, str) else col
    res = exact_quantiles_of_columns(df, {"value": c}, probs, buckets=buckets)
    return res.select("q_index", "q", "value")


def exact_quantiles_of_columns(
    df: DataFrame,
    columns: Mapping[str, Column],
    probs: Sequence,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles of several columns in one plan: one row ``(measure,
    q_index, q, value)`` per named column and probability, each over that
    column's non-NULL, non-NaN values. A column without values has no rows.

    The columns are stacked into (measure, value) rows in one scan and every
    step of ``exact_quantiles`` runs per measure; the per-measure tables
    (edges, bucket offsets, wanted ranks) have one row per measure, bucket or
    probability, a size fixed by the arguments, so they are broadcast.
    """
    fracs = [_fraction(q) for q in probs]
    spark = df.sparkSession
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), c.cast("double").alias("v"))
        for name, c in columns.items()
    ])))
    vals = stacked.where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = vals.groupBy("measure", "v").agg(F.count(F.lit(1)).alias("c"))

    inner = [k / buckets for k in range(1, buckets)]
    edges = (F.percentile_approx("v", inner, 8 * buckets) if inner
             else F.first(F.array().cast("array<double>")))
    ranges = counts.groupBy("measure").agg(edges.alias("edges"), F.sum("c").alias("n"))
    # the filter keeps the counts in use here, so both sides share one scan
    keyed = counts.join(F.broadcast(ranges.where("n > 0")), "measure").select(
        "measure", "v", "c", _edges_below(F.col("v"), F.col("edges"), buckets).alias("bucket"))

    sizes = keyed.groupBy("measure", "bucket").agg(F.sum("c").alias("bc"))
    before = Window.partitionBy("measure").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("off", F.coalesce(F.sum("bc").over(before), F.lit(0)))

    rows = [(name, i, float(f), f.numerator, f.denominator)
            for name in columns for i, f in enumerate(fracs)]
    wanted = spark.createDataFrame(rows, "measure string, q_index int, q double, num long, den long")
    n_dec = F.col("n").cast("decimal(38,0)")
    num, den = F.col("num").cast("decimal(38,0)"), F.col("den").cast("decimal(38,0)")
    a = n_dec * num + (den - F.lit(1))
    rank = F.greatest(F.lit(1).cast("long"), ((a - a % den) / den).cast("long"))
    targets = (
        F.broadcast(wanted).join(ranges.select("measure", "n").where(F.col("n") > 0), "measure")
        .select("measure", "q_index", "q", rank.alias("r"))
    )
    located = offsets.join(
        F.broadcast(targets),
        (offsets["measure"] == targets["measure"])
        & (F.col("r") > F.col("off")) & (F.col("r") <= F.col("off") + F.col("bc")),
    ).select(offsets["measure"], "q_index", "q", "r", "bucket", "off")

    running = Window.partitionBy("measure", "bucket").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    targets_at = F.broadcast(located)
    inside = (
        keyed.join(targets_at, ["measure", "bucket"], "left_semi")
        .withColumn("cum", F.sum("c").over(running))
    )
    hit = (F.col("off") + F.col("cum") - F.col("c") < F.col("r")) & (
        F.col("r") <= F.col("off") + F.col("cum")
    )
    return (
        inside.join(targets_at, ["measure", "bucket"])
        .where(hit)
        .select("measure", "q_index", "q", F.col("v").alias("value"))
    )


def quantile_row(
    df: DataFrame,
    col: str | Column,
    probs: Sequence,
    names: Sequence[str],
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles as one row with a column per probability, NULL when
    there are no values."""
    res = exact_quantiles(df, col, probs, buckets=buckets)
    return res.agg(
        *[F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(name)
          for i, name in enumerate(names)]
    )


def quantile_cuts(df: DataFrame, col: str | Column, x: int, *, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Scalar subquery: the array of the k/x-quantiles for k = 1..x, ascending."""
    res = exact_quantiles(df, col, [Fraction(k, x) for k in range(1, x + 1)], buckets=buckets)
    return res.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("q_index", "value"))),
            lambda s: s.getField("value"),
        ).alias("cuts")
    ).scalar()


def approx_quantiles(
    df: DataFrame, col: str | Column, probs: Sequence[float], relative_error: float
) -> DataFrame:
    """One row ``(q, value)`` per probability from a mergeable quantile sketch
    whose rank error is at most ``relative_error * n``. Values are data
    values. No rows when there are no values."""
    accuracy = max(1, math.ceil(1.0 / relative_error))
    vals = known_values(df, col)
    sketch = vals.agg(
        F.percentile_approx("v", [float(q) for q in probs], accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        sketch.where(F.col("n") > 0)
        .select(F.posexplode("vals").alias("i", "value"))
        .select(F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("i") + 1).alias("q"),
                "value")
    )


def quantiles(df: DataFrame, col: str | Column, probs: Sequence, relative_error: float = 0.0,
              *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row ``(q, value)`` per probability: exact discrete quantiles when
    ``relative_error`` is 0, otherwise a sketch with that rank error."""
    if relative_error == 0:
        exact = exact_quantiles(df, col, probs, buckets=buckets)
        return exact.select("q", "value")
    return approx_quantiles(df, col, probs, relative_error)


def histogram(
    df: DataFrame, col: str | Column, bins: int = 11, *, count_name: str = "count"
) -> DataFrame:
    """Global equal-width histogram with right-closed bins.

    Over the non-NULL, non-NaN values: lo and hi are the minimum and maximum,
    width w = (hi - lo) / bins (after widening lo and hi by 0.1% of |lo|, or by
    0.001 when lo is 0, if they are equal). Bin b spans (lo + b*w, lo + (b+1)*w];
    bin 0 also holds lo, and the last bin ends at hi itself. Every bin appears, empty ones with 0; no rows when
    there is no value. A value's bin is the number of inner edges below it,
    so it agrees with the listed edges exactly.
    """
    vals = known_values(df, col)
    lo0, hi0 = F.col("lo0"), F.col("hi0")
    pad = F.when(lo0 == 0, F.lit(0.001)).otherwise(F.abs(lo0) * F.lit(0.001))
    lo = F.when(lo0 == hi0, lo0 - pad).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + pad).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    params = (
        vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count(F.lit(1)).alias("n"))
        .select(lo.alias("lo"), hi.alias("hi"), width.alias("w"), "n")
        .select(F.struct(
            "lo", "hi", "w", "n",
            F.array(*[F.col("lo") + F.lit(float(k)) * F.col("w") for k in range(1, bins)]).alias("edges"),
        ).alias("h"))
        .scalar()
    )
    binned = vals.withColumn("_h", params).select(
        count_below(F.col("v"), F.col("_h.edges"), size=bins - 1).alias("bin")
    )
    counted = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    spark = df.sparkSession
    all_bins = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .withColumn("_h", params)
        .where(F.col("_h.n") > 0)
    )
    edge = F.col("_h.lo") + F.col("bin").cast("double") * F.col("_h.w")
    # rounding must not leave the maximum outside the last bin
    next_edge = F.when(F.col("bin") == bins - 1, F.col("_h.hi")).otherwise(
        F.col("_h.lo") + (F.col("bin").cast("double") + 1) * F.col("_h.w"))
    return (
        all_bins.join(counted, "bin", "left")
        .select(
            "bin",
            edge.alias("lower"),
            next_edge.alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
    )


BATCH_HISTOGRAM_SCHEMA = (
    "partition int, batch int, bin int, lower double, upper double, count long"
)


def batch_histogram(values: pd.Series, bins: int) -> pd.DataFrame:
    """Equal-width right-closed histogram of one batch of values, with the
    same edges and padding as ``pandas.cut(values, bins)``."""
    values = values.dropna()
    if values.empty:
        return pd.DataFrame({"bin": [], "lower": [], "upper": [], "count": []})
    lo, hi = float(values.min()), float(values.max())
    if lo == hi:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
    edges = np.linspace(lo, hi, bins + 1)
    idx = np.searchsorted(edges[1:-1], values.to_numpy(), side="left")
    counts = np.bincount(idx, minlength=bins)
    return pd.DataFrame(
        {"bin": np.arange(bins), "lower": edges[:-1], "upper": edges[1:], "count": counts}
    )


def per_batch_histogram(df: DataFrame, col: str, bins: int = 11) -> DataFrame:
    """Histogram of each Arrow batch on its own: every batch derives its own
    edges from its own minimum and maximum, so rows are per (partition,
    batch, bin) and are not meant to be added across batches."""
    vals = known_values(df, col)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        for i, pdf in enumerate(batches):
            out = batch_histogram(pdf["v"], bins)
            if out.empty:
                continue
            out.insert(0, "batch", i)
            out.insert(0, "partition", part)
            yield out.astype({"partition": "int32", "batch": "int32", "bin": "int32",
                              "count": "int64"})

    return vals.mapInPandas(per_batch, BATCH_HISTOGRAM_SCHEMA)
