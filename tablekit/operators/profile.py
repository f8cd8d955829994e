"""Counts, distinct values, NULL profiles and summary statistics.

Profiles are one aggregate over one scan, but for exact distinct counts of
several columns, which scan each column by itself. Aggregates are combinable, so
Spark computes partial results next to the data and shuffles only one small
row per task and group; a group holding a third of the rows costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column by its exact name, even with spaces or dots in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns; NULL is one of the values."""
    return df.select(*[quoted(c) for c in cols]).distinct()


def count_distinct(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values of one column."""
    return df.agg(F.count_distinct(quoted(col)).alias(name or col))


def distinct_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the exact distinct non-NULL count of every column, under the
    column's own name. Each count reads its own column only, so no row is copied for
    every column."""
    def distinct(c: str) -> Column:
        return df.select(quoted(c)).distinct().agg(F.count(quoted(c))).scalar()

    return df.sparkSession.range(1).select(*[distinct(c).alias(c) for c in cols or df.columns])


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of NULLs in every column, under the column's own
    name. NaN, empty text and sentinel values are values, not NULLs."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(quoted(c).isNull()).alias(c) for c in cols])


def stat_columns(col: str | Column, prefix: str | None = None) -> list[Column]:
    """Min, max, mean, sum and sample standard deviation of a column, NULLs
    ignored. With one value the deviation is NULL; with none all are NULL."""
    c = quoted(col) if isinstance(col, str) else col
    p = prefix if prefix is not None else (col if isinstance(col, str) else "value")
    return [
        F.min(c).alias(f"min_{p}"),
        F.max(c).alias(f"max_{p}"),
        F.avg(c).alias(f"mean_{p}"),
        F.sum(c).alias(f"sum_{p}"),
        F.stddev_samp(c).alias(f"stddev_{p}"),
    ]


def summary_stats(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """One row of the five statistics of ``col``."""
    return df.agg(*stat_columns(col, prefix))


def grouped_stats(df: DataFrame, keys: Sequence[str], col: str, prefix: str | None = None) -> DataFrame:
    """The five statistics per group; NULL keys form a group of their own."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(*stat_columns(col, prefix))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Named aggregates per group."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def conditional_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    sums: Mapping[str, Column] = {},
    distinct_counts: Mapping[str, Column] = {},
) -> DataFrame:
    """Every sum and distinct count under every condition, in one scan.

    Output columns are ``<measure>_<condition>``. An empty sum is NULL and an
    empty distinct count is 0.
    """
    exprs = []
    for m, value in sums.items():
        for cname, cond in conditions.items():
            exprs.append(F.sum(F.when(cond, value)).alias(f"{m}_{cname}"))
    for m, value in distinct_counts.items():
        for cname, cond in conditions.items():
            exprs.append(F.count_distinct(F.when(cond, value)).alias(f"{m}_{cname}"))
    return df.groupBy(*[quoted(k) for k in keys]).agg(*exprs)
