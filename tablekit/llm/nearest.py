"""Exact top-k search by inner product as a Voronoi kNN join.

An extra coordinate gives all data vectors the same length, so the largest
inner products are the smallest distances. Data and queries fall into the
cells of a few pivots. From each cell's size and radius follows a distance
within which every query of a group finds its k neighbours; only data that can
lie that near is copied to the group, and each group is solved locally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.texts import shared_checkpoint

SLACK = 1e-6  # relative room for rounding in distances; it only adds candidates


def _stacked(packed, width: int) -> np.ndarray:
    """Vectors given as bytes, padded with zeros to ``width``, as rows."""
    return np.frombuffer(b"".join(p.ljust(8 * width, b"\0") for p in packed),
                         np.int64).reshape(-1, width)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products; through floats where these cannot round."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0))
    if most * data.shape[1] < 2**53:
        return (queries.astype(float) @ data.T.astype(float)).astype(np.int64)
    return queries @ data.T


def local_top_k(queries: pd.DataFrame, data: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The ``k`` best ids of ``data`` for each of the different ``queries``, ties
    to the smaller id, leaving out the query's own. An id with several rows
    counts by its best one."""
    data = data.sort_values("id", kind="stable")
    queries = queries.drop_duplicates(["query_id", "query_key"])
    vectors, found = _stacked(data["packed"], width), []
    ids, first = np.unique(data["id"].to_numpy(), return_index=True)
    for start in range(0, len(queries) if len(ids) else 0, 64):
        part = queries.iloc[start: start + 64]
        products = _scores(_stacked(part["query"], width), vectors)
        if len(ids) < len(vectors):
            products = np.maximum.reduceat(products, first, axis=1)
        for query, key, scores in zip(part["query_id"], part["query_key"], products):
            rows = np.flatnonzero(ids != query)
            if len(rows) > k:
                own = scores[rows]
                rows = rows[own >= np.partition(own, len(own) - k)[len(own) - k]]
            rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
            found += [(query, key, ids[r], scores[r]) for r in rows]
    return pd.DataFrame(found, columns=["query_id", "query_key", "id", "score"]).astype(np.int64)


def _located(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Each vector packed, with its cell and distance to the cell's pivot, as
    data (``cell``, ``distance``) and as a query (``query_cell``, ``query_distance``)."""
    width = pivots.shape[1] - 1

    def run(batches):
        import pyarrow as pa

        def nearest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            squares = ((points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T)
            cell = squares.argmin(1)
            return cell, np.linalg.norm(points - pivots[cell], axis=1)

        for batch in batches:
            packed = [np.array(v, np.int64).tobytes() for v in batch.column(1).to_pylist()]
            if packed:
                points = _stacked(packed, width).astype(float)
                last = np.sqrt(np.maximum(longest - (points**2).sum(1), 0))
                cell, distance = nearest(np.column_stack([points, last]))
                query_cell, query_distance = nearest(np.column_stack([points, 0 * last]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(packed, pa.binary()), pa.array(cell, pa.int32()),
                     pa.array(distance), pa.array(query_cell, pa.int32()), pa.array(query_distance)],
                    names=["id", "packed", "cell", "distance", "query_cell", "query_distance"])

    return vectors.mapInArrow(run, "id bigint, packed binary, cell int, distance double, "
                                   "query_cell int, query_distance double")


def top_k_products(vectors: DataFrame, is_query: Column, k: int, *, pivots: int = 32,
                   queries_per_group: int = 1000, rows_per_task: int = 20_000) -> DataFrame:
    """For each query the ``k`` rows with the largest inner products (all, if
    fewer): ``query_id, rank`` (from 1), ``id, score``; ties go to the smaller id.

    ``vectors`` has ``id`` (bigint) and ``vector`` (array of bigint, without
    nulls); ``is_query`` marks queries by ``id``. Rows with a null id or vector
    take no part, and rows with the query's own id are no candidates for it.
    Equal rows count once. Where an id has several vectors, each is a query of its
    own, and as a neighbour the id counts once, by its best vector.
    Shorter vectors count as padded with zeros. A group of queries meets data
    in shares of about ``rows_per_task`` rows, so equal vectors never gather.
    """
    vectors = vectors.select("id", "vector").where("id is not null and vector is not null")
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    schema = "query_id bigint, rank int, id bigint, score bigint"
    if not n:
        return spark.createDataFrame([], schema)
    chosen = vectors.orderBy(F.xxhash64("id", "vector")).limit(pivots).collect()
    centre = np.zeros((len(chosen), width + 1))
    for row, (_, vector) in zip(centre, chosen):
        row[: len(vector)] = vector
        row[-1] = np.sqrt(max(0.0, longest - (row[:-1] ** 2).sum()))
    located = shared_checkpoint(_located(vectors, centre, longest))

    # bounds per cell, from at most `pivots` summary rows
    size, radius = np.zeros(len(centre)), np.zeros(len(centre))
    for cell, far in located.groupBy("cell").agg(F.max("distance")).collect():
        radius[cell] = far
    once = located.groupBy("id").agg(F.min("cell").alias("cell"))  # an id is one neighbour
    for cell, count in once.groupBy("cell").count().collect():
        size[cell] = count
    asked = (located.where(is_query).groupBy("query_cell")
             .agg(F.count("*"), F.max("query_distance")).orderBy("query_cell").collect())
    between = np.linalg.norm(centre[:, None] - centre[None], axis=2)
    groups, least, filled = {}, [], queries_per_group
    for cell, count, far in asked:
        reach = between[cell] + far + radius
        order = np.argsort(reach)
        enough = min(np.searchsorted(np.cumsum(size[order]), k + 1), len(order) - 1)
        # data of each cell can matter from this distance to its own pivot on
        need = between[cell] - far - reach[order][enough]
        if filled + count > queries_per_group:
            least.append(need)
            filled = 0
        least[-1] = np.minimum(least[-1], need)
        filled += count
        groups[cell] = len(least) - 1
    if not groups:
        return spark.createDataFrame([], schema)
    slack = SLACK * (1 + float(between.max()) + float(longest) ** 0.5)
    wanted = spark.createDataFrame(
        [(g, c, float(need[c] - slack)) for g, need in enumerate(least) for c in range(len(centre))],
        "group int, cell int, from_distance double")
    group_of = spark.createDataFrame([*groups.items()], "query_cell int, group int")
    tasks, blocks = -(-n // rows_per_task), 1 + n // 1_000_000
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    # both lists are bounded by the number of pivots
    data = (located.join(F.broadcast(wanted), "cell").where("distance >= from_distance")
            .select("group", F.pmod(F.xxhash64("id"), F.lit(tasks)).alias("share"), "id", "packed"))
    queries = (located.where(is_query).join(F.broadcast(group_of), "query_cell")
               .select("group", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                       every(tasks).alias("share"), F.col("id").alias("query_id"),
                       F.xxhash64("packed").alias("query_key"), F.col("packed").alias("query")))
    keys = ["group", "block", "share"]
    found = queries.groupBy(*keys).cogroup(
        data.withColumn("block", every(blocks)).groupBy(*keys)).applyInPandas(
        lambda q, d: local_top_k(q, d, k, width), "query_id bigint, query_key bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark, tables: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth id,
    over components in whole 1024ths."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    x = F.col("embedding").cast("array<double>")
    odd = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    vectors = rows.where(x.isNotNull() & ~F.exists(x, odd)).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v * 1024)).alias("vector"))
    return top_k_products(vectors, F.col("id") % 100 == 0, 10).withColumnRenamed("id", "vec_id")
