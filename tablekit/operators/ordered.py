"""Operators that carry values along an order: running maxima and as-of joins.

A plain window over an ordered table sends the whole table, or the whole of one
frequent key, through a single task. Here the order is cut into ranges of about
equal size first. A maximum per range, carried over the few ranges, stands for
all that lies before a row's own range, so that only rows of one range and key
have to meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.scalar import count_below

DEFAULT_RANGES = 32


def running_max(df: DataFrame, value: str, order: Sequence[str], out: str, *,
                keys: Sequence[str] = (), before: bool = False,
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``out``: the largest ``value`` among the row and all rows ahead of it
    in ``order`` (only those ahead with ``before``), per combination of
    ``keys``; NULL where there is none.

    The first column of ``order`` is a number, date or timestamp; NULL comes
    first. ``value`` may be a struct. Rows equal in all of ``order`` stand in no
    fixed sequence, so ``order`` should tell rows apart where that matters.
    """
    place, part, carried = "_order_value", "_order_range", "_carried"
    kind, first = dict(df.dtypes)[order[0]], F.col(order[0])
    if kind in ("date", "timestamp_ntz"):
        day = F.unix_date(F.to_date(first)).cast("double")
        first = day if kind == "date" else day * 1440 + F.hour(first) * 60 + F.minute(first)
    placed = df.withColumn(place, first.cast("double"))
    cuts = placed.agg(F.percentile_approx(
        F.when(~F.isnan(place), F.col(place)), [k / ranges for k in range(1, ranges)], 4 * ranges
    ).alias("c")).select("c").scalar()
    # NULL and NaN have no range of their own: they sort before and after all others
    at = F.when(F.isnan(place), F.lit(ranges)).otherwise(
        F.coalesce(count_below(F.col(place), F.col("_cuts"), size=ranges - 1), F.lit(0)))
    placed = placed.withColumn("_cuts", cuts).withColumn(part, at).drop("_cuts", place)

    ahead = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys, part).agg(F.max(value).alias("_largest"))
    carry = totals.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col(part).alias("_at"),
                          F.max("_largest").over(ahead).alias(carried))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow)
    own = placed.withColumn(out, F.max(value).over(inside))
    same = F.col(part) == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    joined = own.join(carry, same, "left").withColumn(out, F.greatest(out, carried))
    return joined.drop(part, "_at", carried, *[f"_key_{k}" for k in keys])


def as_of_join(df: DataFrame, events: DataFrame, keys: Sequence[str], time: str,
               found: Sequence[str], *, event_time: str | None = None,
               ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Every row of ``df`` with the columns ``found`` of the latest event of the
    same ``keys`` whose time is not after the row's; NULLs where there is none.

    Among events at the same time the one with the smallest ``found`` values, in
    their order, is taken. Rows with a NULL key or time match nothing. Rows
    and events pass along the order of time together, and a key that holds much of
    the data is spread over ranges of time. Where few of the events' keys are asked
    for, a semi-join of the events beforehand saves most of the work.
    """
    event_time = event_time or time
    # events without a time stand first and have no values to hand on
    best = events.groupBy(*keys, F.col(event_time).alias("_time")).agg(
        F.min(F.struct(*found)).alias("_found"))
    marks = best.select(
        F.struct(*keys).alias("_keys"), "_time", F.lit(0).alias("_side"),
        F.when(F.col("_time").isNotNull(), F.struct(
            F.col("_time").alias("at"), F.col("_found").alias("values"))).alias("_event"))
    rows = df.select(F.struct(*keys).alias("_keys"), F.col(time).alias("_time"),
                     F.lit(1).alias("_side"), F.struct(*df.columns).alias("_row"))
    merged = marks.unionByName(rows, allowMissingColumns=True)
    latest = running_max(merged, "_event", ["_time", "_side"], "_latest", keys=["_keys"], ranges=ranges)
    known = F.col("_time").isNotNull()
    for k in keys:
        known = known & F.col(f"_keys.{k}").isNotNull()

    def value(name: str) -> Column:
        return F.when(known, F.col(f"_latest.values.{name}")).alias(name)

    return latest.where("_side = 1").select("_row.*", *[value(name) for name in found])
