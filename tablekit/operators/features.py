"""Numeric features: unit conversion, binarizing, outlier fences and flags,
cut-point indices, percentile scores, band counts and scaling.

Fitted numbers (quantiles, fences, deviations) come from distributed
aggregates and enter the row-level plan as scalar subqueries, so the fit and
the apply are one lazy plan and nothing passes through Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.scalar import count_below
from tablekit.operators.distribution import (
    DEFAULT_BUCKETS,
    exact_quantiles_of_columns,
    quantile_cuts,
    quantile_row,
)
from tablekit.operators.profile import quoted
from tablekit.operators.relational import range_join


def convert_units(df: DataFrame, col: str, out: str, factor: float = 0.4536) -> DataFrame:
    """``col * factor`` narrowed to a 32-bit float (pounds to kilograms by
    default). NULL stays NULL; sentinels are converted like any number."""
    return df.withColumn(out, (quoted(col) * F.lit(factor)).cast("float"))


def binarize_column(c: Column, threshold: float) -> Column:
    """1.0 when strictly above the threshold, else 0.0, also for NULL and NaN."""
    return F.when(~F.isnan(c) & (c > F.lit(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def binarize(df: DataFrame, col: str, out: str, threshold: float = 112.25) -> DataFrame:
    """Add ``out`` = 1.0 when ``col`` is strictly above ``threshold``, else 0.0."""
    return df.withColumn(out, binarize_column(quoted(col), threshold))


def _measured(df: DataFrame, col: str, sentinel) -> Column:
    c = quoted(col).cast("double")
    if sentinel is None:
        return c
    return F.when(c != F.lit(sentinel), c)


def fence_row(df: DataFrame, col: str, k: float = 1.5, sentinel=None,
              *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row: q1, q3, iqr, lower and upper fences of ``col`` over its
    non-NULL, non-NaN values (and not ``sentinel``); NULL fields when there
    is no value."""
    q = quantile_row(df, _measured(df, col, sentinel), [0.25, 0.75], ["q1", "q3"], buckets=buckets)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def iqr_bounds(df: DataFrame, cols: Sequence[str], k: float = 1.5, sentinel=None,
               *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per column: ``measure, q1, q3, iqr, lower, upper``, each over
    that column's non-NULL, non-NaN values (and not ``sentinel``); NULL fields
    for a column without values. All columns share one quantile plan."""
    spark = df.sparkSession
    columns = {c: _measured(df, c, sentinel) for c in cols}
    q = exact_quantiles_of_columns(df, columns, [0.25, 0.75], buckets=buckets)
    found = q.groupBy("measure").agg(
        F.max(F.when(F.col("q_index") == 0, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q_index") == 1, F.col("value"))).alias("q3"),
    )
    names = spark.createDataFrame([(c,) for c in cols], "measure string")
    iqr = F.col("q3") - F.col("q1")
    # one row per requested column, so the found table is at most that size
    return names.join(F.broadcast(found), "measure", "left").select(
        "measure", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def flag_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, sentinel=None,
                  *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<col>_out`` for each column: 0 inside the fences (ends included),
    else 1; NaN and NULL are outside. The fences of all columns come from one
    quantile plan and reach the rows as one constant map."""
    bounds = iqr_bounds(df, cols, k, sentinel, buckets=buckets)
    fences = bounds.agg(F.map_from_entries(F.collect_list(
        F.struct("measure", F.struct("lower", "upper"))
    )).alias("f")).scalar()
    flags = {}
    for c in cols:
        f = F.col("_fences").getItem(c)
        inside = quoted(c).between(f.getField("lower"), f.getField("upper"))
        flags[f"{c}_out"] = F.when(inside, F.lit(0)).otherwise(F.lit(1))
    return df.withColumn("_fences", fences).withColumns(flags).drop("_fences")


def threshold_index(df: DataFrame, col: str, thresholds: Sequence[float] | Column,
                    out: str) -> DataFrame:
    """Add ``out`` = number of thresholds strictly below the value; NULL for
    NULL or NaN."""
    return df.withColumn(out, count_below(quoted(col), thresholds))


def reverse_score(rank: Column | str, top: Column | str | int) -> Column:
    """``int(top) - int(rank)``: turns a rank into a score where rank 0 is best."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    top = F.lit(top) if isinstance(top, int) else (F.col(top) if isinstance(top, str) else top)
    return top.cast("int") - rank.cast("int")


def quantile_rank(df: DataFrame, col: str, buckets: int, out: str, invert: bool = True,
                  *, rank_col: str = "ranking") -> DataFrame:
    """Rank rows against the k/x-quantile cuts, k = 1..x (x = ``buckets``).

    ``rank_col`` = number of cuts strictly below the value (0 to x-1), so equal
    values always share a rank, unlike ``ntile``. With ``invert`` ``out`` is
    ``x - rank`` (the smallest values score x), else the rank itself. NULL and
    NaN give NULL. The cuts are exact quantiles of the non-NaN values of
    ``col`` in ``df``.
    """
    cuts_col = "_quantile_cuts"
    with_cuts = df.withColumn(cuts_col, quantile_cuts(df, quoted(col), buckets))
    # up to a few hundred cuts compile to a sum of comparisons; beyond that a
    # higher-order filter keeps the generated code small
    ranking = count_below(quoted(col), F.col(cuts_col), size=buckets if buckets <= 256 else None)
    scored = with_cuts.withColumn(rank_col, ranking).drop(cuts_col)
    score = reverse_score(F.col(rank_col), buckets) if invert else F.col(rank_col)
    return scored.withColumn(out, score.cast("int"))


def band_counts(df: DataFrame, col: str, bands: DataFrame, impute=None, *,
                label: str = "label", lo: str = "lo", hi: str = "hi",
                count_name: str = "count") -> DataFrame:
    """Rows per band label, unlabelled rows under NULL, sorted by label
    (NULL first). With ``impute`` NULL values are replaced first."""
    value = quoted(col)
    if impute is not None:
        value = F.coalesce(value, F.lit(impute))
    keyed = df.select(value.alias("_band_value"))
    joined = range_join(keyed, "_band_value", bands.select(lo, hi, label), lo, hi)
    return (
        joined.groupBy(label).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.asc(label))
    )


def standardize(df: DataFrame, col: str, out: str, with_mean: bool = False,
                with_std: bool = True) -> DataFrame:
    """Add ``out``: ``col`` scaled by the sample standard deviation of its
    non-NULL values, without centring by default (``with_mean`` subtracts the
    mean first). A zero or undefined deviation gives 0.0; NULL stays NULL."""
    c = quoted(col).cast("double")
    stats = df.agg(F.stddev_samp(c).alias("s"), F.avg(c).alias("m")).select(
        F.struct("s", "m").alias("st")).scalar()
    s, m = F.col("_scale.s"), F.col("_scale.m")
    centred = c - m if with_mean else c
    if with_std:
        scaled = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(centred / s)
        value = F.when(c.isNull(), F.lit(None).cast("double")).otherwise(scaled)
    else:
        value = centred
    return df.withColumn("_scale", stats).withColumn(out, value).drop("_scale")
