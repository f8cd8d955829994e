"""Projections, filters, missing-value handling, joins and sorts.

These are thin, declarative wrappers: each returns a lazy DataFrame so that
Catalyst can push filters into the scan, prune columns and pick the join
strategy. Dates are compared as ranges on the column itself, which keeps the
predicate pushable to a Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ordered import running_max


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns in one projection; a reused name replaces the column."""
    return df.withColumns(dict(exprs))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, for instance to align join keys."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns."""
    return df.drop(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case-sensitive, no trimming)."""
    return df.filter(F.col(col) == F.lit(value))


def exclude_sentinel(df: DataFrame, col: str, sentinel=-99) -> DataFrame:
    """Drop rows holding the sentinel. NULL rows go too: ``NULL != x`` is not true."""
    return df.filter(F.col(col) != F.lit(sentinel))


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL (NaN and sentinels are values)."""
    return df.filter(F.col(col).isNull())


_COMPARISONS = {
    "<=": lambda c, v: c <= v,
    "<": lambda c, v: c < v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Rows passing ``col <op> value``; chained calls form a conjunction."""
    return df.filter(_COMPARISONS[op](F.col(col), F.lit(value)))


def date_range_condition(
    col: Column | str, start: dt.date | str, end: dt.date | str
) -> Column:
    """Whole days from ``start`` to ``end``, both inclusive, for a date or a
    timestamp column."""
    c = _col(col)
    after_end = _day(end) + dt.timedelta(days=1)
    return (c >= F.lit(_day(start))) & (c < F.lit(after_end))


def filter_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keep whole days from ``start`` to ``end``, both inclusive."""
    return df.filter(date_range_condition(col, start, end))


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Keep one calendar year, written as a range so it stays pushable."""
    return filter_date_range(df, col, dt.date(year, 1, 1), dt.date(year, 12, 31))


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN) in any listed column."""
    return df.dropna(subset=list(subset))


def fill_nulls(df: DataFrame, value=0) -> DataFrame:
    """Fill NULL and NaN in every numeric column; text is untouched."""
    return df.fillna(value)


def replace_sentinel(
    df: DataFrame, col: str, out: str, sentinel="-", replacement=None
) -> DataFrame:
    """Copy ``col`` into ``out`` with the exact marker value replaced
    (by a real NULL unless ``replacement`` says otherwise)."""
    c = F.col(col)
    return df.withColumn(out, F.when(c == F.lit(sentinel), F.lit(replacement)).otherwise(c))


def impute_constant(df: DataFrame, col: str, out: str, value=-99) -> DataFrame:
    """Copy ``col`` into ``out`` with NULL replaced by a constant."""
    return df.withColumn(out, F.coalesce(F.col(col), F.lit(value)))


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join on shared column names: the key comes first and
    once, duplicate keys multiply rows, NULL keys never match."""
    return left.join(right, on, "left")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join on shared column names."""
    return left.join(right, on, "inner")


def range_join(
    df: DataFrame, value: str | Column, bands: DataFrame, lo: str = "lo", hi: str = "hi"
) -> DataFrame:
    """Left join every row to each band with ``lo <= value < hi``.

    Rows in no band (NULL, NaN, gaps) keep NULL band columns; overlapping
    bands give a row several matches. Values and bands meet in cells of a
    regular grid, so this is an equi-join for a band table of any size. A cell
    is as wide as the average band, which makes at most three copies per band.
    """
    value_at, cell_at, grid_at = "_band_value", "_band_cell", "_band_grid"
    inf = F.lit(float("inf"))

    # bands without room for a value match nothing
    bands = bands.where(F.col(lo) < F.col(hi))
    at_lo, at_hi = F.col(lo).cast("double"), F.col(hi).cast("double")
    from_lo, to_hi = F.when(F.abs(at_lo) < inf, at_lo), F.when(F.abs(at_hi) < inf, at_hi)
    open_lo, open_hi = from_lo.isNull(), to_hi.isNull()
    ends = bands.agg(
        F.least(F.min(from_lo), F.min(to_hi)).alias("first"),
        F.greatest(F.max(from_lo), F.max(to_hi)).alias("last"), F.count(F.lit(1)).alias("n"),
        # widths of open bands count up to where the other bands end
        *[F.coalesce(F.sum(width), F.lit(0.0)).alias(name) for name, width in {
            "closed": to_hi - from_lo, "hi_alone": F.when(open_lo, to_hi),
            "lo_alone": F.when(open_hi, from_lo)}.items()],
        F.count_if(open_lo).alias("open_lo"), F.count_if(open_hi).alias("open_hi"),
    )
    total = (F.col("closed") + F.col("hi_alone") - F.col("lo_alone")
             + F.col("open_hi") * F.col("last") - F.col("open_lo") * F.col("first"))
    grid = ends.select(F.struct(
        F.coalesce("first", F.lit(0.0)).alias("first"), F.coalesce("last", F.lit(0.0)).alias("last"),
        F.when(total > 0, total / F.col("n")).otherwise(F.lit(1.0)).alias("width")).alias("g")).scalar()

    def inside(c: Column, first: Column, last: Column) -> Column:
        return F.least(F.greatest(c.cast("double"), first), last)

    def cell(c: Column) -> Column:
        g = F.col(grid_at)
        at = inside(c, g["first"], g["last"]) - g["first"]
        return F.when(c.isNotNull(), F.floor(at / g["width"]).cast("long"))

    placed = bands.withColumn(grid_at, grid).withColumn(
        cell_at, F.explode(F.sequence(cell(F.col(lo)), cell(F.col(hi))))).drop(grid_at)
    keyed = df.withColumn(value_at, _col(value)).withColumn(grid_at, grid).withColumn(
        cell_at, cell(F.col(value_at))).drop(grid_at)
    v = keyed[value_at]
    met = (keyed[cell_at] == placed[cell_at]) & (v >= placed[lo]) & (v < placed[hi])
    return keyed.join(placed, met, "left").drop(value_at, cell_at)


def with_band_label(df: DataFrame, bands: DataFrame, value: Column, out: str) -> DataFrame:
    """Add ``out``: label of the first band (by lo, hi, label) holding
    ``value``, NULL when none does; one output row per input row even if bands
    overlap.

    A band only counts from where all earlier bands have ended, which leaves
    pieces that do not overlap.
    """
    start, end, ended = "_piece_lo", "_piece_hi", "_ended"
    ordered = running_max(bands.where(F.col("lo") < F.col("hi")), "hi", ["lo", "hi", "label"], ended,
                          before=True)
    pieces = ordered.select(F.greatest("lo", ended).alias(start), F.col("hi").alias(end),
                            F.col("label").alias(out))
    return range_join(df, value, pieces, start, end).drop(start, end)


def sort_rows(df: DataFrame, by: Sequence[str] | str, descending: bool = False) -> DataFrame:
    """Global sort. NULL comes first ascending and last descending."""
    by = [by] if isinstance(by, str) else list(by)
    order = [F.desc(c) if descending else F.asc(c) for c in by]
    return df.orderBy(*order)


def top_k(
    df: DataFrame,
    by: str,
    k: int = 20,
    descending: bool = True,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The first ``k`` rows of a sort on ``by``, ties broken by ``tie_break``
    ascending. Planned as a per-partition top-k followed by a merge."""
    order = [F.desc(by) if descending else F.asc(by)] + [F.asc(c) for c in tie_break]
    return df.orderBy(*order).limit(k)
