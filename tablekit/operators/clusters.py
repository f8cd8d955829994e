"""Grouping rows by similar numbers."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.sources.files import stored

# Steps run in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every center."""
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def _nearest(axes: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest center, the first among equally near ones."""
    ranked = []
    for i, center in enumerate(centers):
        distance = F.lit(0.0)
        for axis, at in zip(axes, center, strict=True):
            distance = distance + (F.col(axis) - F.lit(float(at))) * (F.col(axis) - F.lit(float(at)))
        ranked.append(F.struct(distance.alias("d"), F.lit(i).alias("i")))
    return F.least(*ranked)["i"] if len(ranked) > 1 else F.lit(0)


def _with_far_points(points: np.ndarray, centers: list[np.ndarray], k: int) -> list[np.ndarray]:
    """``centers`` and the points farthest from them, one after the other, until
    there are ``k`` or no different point is left."""
    while len(centers) < k and len(points):
        gap = (_squared_distances(points, np.array(centers)).min(axis=1) if centers
               else np.ones(len(points)))
        if gap.max() == 0:
            break
        centers = [*centers, points[gap.argmax()]]
    return centers


def _first_centers(points: np.ndarray, rows: np.ndarray, k: int, steps: int) -> list[np.ndarray]:
    """Centers of a bounded number of points, to start from."""
    centers = _with_far_points(points, [], k)
    for _ in range(steps):
        group = _squared_distances(points, np.array(centers)).argmin(axis=1)
        held = [group == i for i in range(len(centers))]
        means = [np.average(points[h], axis=0, weights=rows[h]) for h in held if h.any()]
        means = _with_far_points(points, means, len(centers))
        if np.array_equal(means, centers):
            break
        centers = means
    return centers


def _grouped(points: DataFrame, axes: Sequence[str], centers: list[np.ndarray],
             before: list[np.ndarray] | None) -> list:
    """Per nearest center: rows, rows that were nearest to another center of
    ``before``, and the sums of their coordinates."""
    now, then = np.array(centers), None if before is None else np.array(before)
    sums = [f"sum_{i}" for i in range(len(axes))]

    def add_up(batches):
        for batch in batches:
            at, rows = batch[axes].to_numpy(float), batch["_rows"].to_numpy(float)
            group = _squared_distances(at, now).argmin(axis=1)
            moved = rows if then is None else rows * (_squared_distances(at, then).argmin(axis=1) != group)
            weighted = [rows, moved, *(at * rows[:, None]).T]
            totals = [np.bincount(group, w, len(now)) for w in weighted]
            found = pd.DataFrame(dict(zip(["rows", "moved", *sums], totals, strict=True)))
            yield found.assign(group=np.arange(len(now), dtype=np.int32))[found["rows"] > 0]

    schema = ", ".join(f"{c} double" for c in ["rows", "moved", *sums]) + ", group int"
    return points.mapInPandas(add_up, schema).groupBy("group").agg(
        *[F.sum(c).alias(c) for c in ["rows", "moved", *sums]]).collect()


def k_means(df: DataFrame, axes: Sequence[str], k: int, out: str, *, settled: float = 0.001,
            start_points: int = 10_000, max_steps: int = 300) -> DataFrame:
    """Add ``out``, a group number from 0 to ``k`` - 1, so that each group's
    center is the mean of its rows and every row is in the group whose center is
    nearest.

    Centers found among ``start_points`` different points, picked by a hash, are
    moved by all rows until at most the share ``settled`` of the rows lies nearer
    to the center of another group. Each step is one aggregation over the
    different points, of which ``k`` rows reach the driver. Equal rows share a
    group; with fewer than ``k`` different points there are as many groups as
    points. The columns ``axes`` hold no NULL or NaN. Fails if ``max_steps``
    steps do not settle.
    """
    axes = list(axes)
    points = stored(df.groupBy(*axes).agg(F.count(F.lit(1)).alias("_rows")), "points")
    some = points.orderBy(F.xxhash64(*axes), *axes).limit(start_points).toPandas()
    if some.empty:
        return df.withColumn(out, F.lit(None).cast("int"))
    known = some[axes].to_numpy(float)
    centers = _first_centers(known, some["_rows"].to_numpy(float), k, max_steps)
    before = None  # ``centers`` are the means of the groups around ``before``
    for _ in range(max_steps):
        groups = _grouped(points, axes, centers, before)
        if before and sum(g["moved"] for g in groups) <= settled * sum(g["rows"] for g in groups):
            return df.withColumn(out, _nearest(axes, before).cast("int"))
        found = {g["group"]: np.array([g[f"sum_{i}"] / g["rows"] for i in range(len(axes))]) for g in groups}
        if len(found) == len(centers):
            before, centers = centers, [found[i] for i in range(len(centers))]
        else:
            before, centers = None, _with_far_points(known, list(found.values()), len(centers))
    raise RuntimeError(f"groups did not settle in {max_steps} steps")
