"""Packing documents into training sequences by bin completion.

How many documents have each length is a short table, whatever the corpus. On
it, sequences are completed one kind at a time: around the largest length left,
fillings of the rest that no other filling dominates are enumerated, the best
is used as often as the counts allow, and the others are tried later as long as
a bound on the waste says that they can still win. Best-fit packing gives the
solution to beat. Spark then ranks the documents of each length and deals them
to the places of the plan.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.bpe import RankEncoder, load_encoder
from tablekit.llm.texts import map_texts, shared_checkpoint

#: lengths in one sequence, and how many sequences are filled that way
Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing on length counts: each document, longest first, goes
    to the fullest sequence that still takes it."""
    room: dict[int, Plan] = {}
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            space = min((r for r in room if r >= size), default=None)
            if space is None:
                items, bins, space = (), left, capacity
            else:
                items, bins = room[space].pop()
                if not room[space]:
                    del room[space]
            per = space // size
            used = min(bins, left // per)
            if used:
                room.setdefault(space - per * size, []).append((items + (size,) * per, used))
                left -= used * per
            elif left:
                room.setdefault(space - left * size, []).append((items + (size,) * left, 1))
                used, left = 1, 0
            if items and bins > used:
                room.setdefault(space, []).append((items, bins - used))
    return [kind for kinds in room.values() for kind in kinds]


def fewest(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed: for every small size, longer
    documents that cannot share a sequence count in full, and what does not fit
    beside them must fill further ones."""
    size = np.arange(capacity + 1)
    number, weight = np.cumsum(counts), np.cumsum(counts * size)
    half = capacity // 2
    small = np.arange(0, half + 1)
    alone = number[capacity] - number[capacity - small]
    shared = number[capacity - small] - number[half]
    room = shared * capacity - (weight[capacity - small] - weight[half])
    rest = weight[half] - np.where(small > 0, weight[small - 1], 0)
    return int(np.max(alone + shared + np.maximum(0, -((room - rest) // capacity))))


def fillings(counts: np.ndarray, space: int, most: int) -> list[tuple[int, ...]]:
    """Up to ``most`` undominated ways to fill ``space``, least waste first.
    One document that fits exactly dominates every other filling."""
    if space == 0 or counts[space]:
        return [(space,) if space else ()]
    sizes = np.flatnonzero(counts[: space + 1])[::-1]
    if not len(sizes):
        return [()]

    # a bit for each size that is left, from the smallest up and from the largest down
    bits = lambda left: int.from_bytes(np.packbits(left > 0, bitorder="little").tobytes(), "little")
    up, down, last = bits(counts), bits(counts[::-1]), len(counts) - 1

    def pairs(total: int, first: int) -> list[tuple[int, int]]:
        half, found = (total + 1) // 2, []
        both = up & (down >> (last - total)) & ((1 << (min(first, total - 1) + 1)) - 1)
        both = both >> half << half
        while both and len(found) < most:
            big = both.bit_length() - 1
            both ^= 1 << big
            if 2 * big > total or counts[big] > 1:
                found.append((big, total - big))
        return found

    exact: list[tuple[int, ...]] = list(pairs(space, space))
    for first in sizes.tolist():
        if len(exact) >= most:
            break
        exact += [(first, *two) for two in pairs(space - first, first)
                  if all(counts[s] >= (first, *two).count(s) for s in two)]
    if exact:
        return exact[:most]
    found = []
    for first in sizes[:most].tolist():
        items, left, free = [first], space - first, counts.copy()
        free[first] -= 1
        while left and len(fit := np.flatnonzero(free[: left + 1])):
            items.append(int(fit[-1]))
            free[fit[-1]] -= 1
            left -= int(fit[-1])
        found.append(tuple(items))
    return sorted(found, key=sum, reverse=True)


def complete_bins(counts: np.ndarray, capacity: int, *, branches: int = 2,
                  nodes: int = 20_000) -> Plan:
    """The best plan found in ``nodes`` steps of branch and bound; fewer if a
    plan meets the lower bound. ``counts[n]`` documents have length ``n``."""
    best = best_fit(counts, capacity)
    used, target = sum(n for _, n in best), fewest(counts, capacity)
    # (counts left, sequences so far, chain of kinds, fillings still to try)
    open_nodes = [(counts.copy(), 0, None, None)]
    while open_nodes and used > target and nodes:
        left, so_far, chain, ways = open_nodes.pop()
        if not left.any():
            if so_far < used:
                used, best = so_far, []
                while chain:
                    best.append(chain[0])
                    chain = chain[1]
            continue
        if so_far + fewest(left, capacity) >= used:
            continue
        nodes -= 1
        largest = int(np.flatnonzero(left)[-1])
        if ways is None:
            left[largest] -= 1
            ways = fillings(left, capacity - largest, branches)
            left[largest] += 1
        items = (largest, *ways[0])
        if len(ways) > 1:
            open_nodes.append((left.copy(), so_far, chain, ways[1:]))
        times = min(int(left[s]) // items.count(s) for s in set(items))
        for s in items:
            left[s] -= times
        open_nodes.append((left, so_far + times, ((items, times), chain), None))
    return best


def places(plan: Plan) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: documents of ``length`` ranked ``from_rank`` to
    ``to_rank`` (exclusive) go, ``per`` to a sequence, to sequences from
    ``sequence`` on, at ``place`` and after."""
    rank: dict[int, int] = {}
    out, sequence = [], 0
    for items, times in plan:
        place = 0
        for size in sorted(set(items), reverse=True):
            per, start = items.count(size), rank.get(size, 0)
            rank[size] = start + per * times
            out.append((size, start, rank[size], per, sequence, place))
            place += per * size
        sequence += times
    return out


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: rows of ``length`` 1 to
    ``capacity`` dealt into few sequences of at most ``capacity``. ``order``
    names columns that tell rows apart; equal rows may change places.

    Rows are ranked in shares of about the square root of their number, so a
    length that very many documents have is never sorted in one task.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length
        counts[length] = n
    shares = int(np.ceil(np.sqrt(counts.sum()))) or 1
    share = F.pmod(F.xxhash64(*order), F.lit(shares))
    by_length = Window.partitionBy("length").orderBy("share")
    before = (pieces.groupBy("length", share.alias("share")).count()
              .withColumn("before", F.sum("count").over(by_length) - F.col("count")).drop("count"))
    in_share = Window.partitionBy("length", "share").orderBy(*order)
    ranked = (pieces.withColumn("share", share).join(before, ["length", "share"])
              .withColumn("rank", F.row_number().over(in_share) - 1 + F.col("before")))
    # a plan has a few rows for each length, so its size is bounded by the capacity
    where = pieces.sparkSession.createDataFrame(
        places(complete_bins(counts, capacity)),
        "size bigint, from_rank bigint, to_rank bigint, per bigint, sequence bigint, place bigint")
    index = F.col("rank") - F.col("from_rank")
    return ranked.join(F.broadcast(where), (F.col("length") == F.col("size"))
                       & F.col("rank").between(F.col("from_rank"), F.col("to_rank") - 1)).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(index / F.col("per"))).alias("sequence_id"),
        (F.col("place") + index % F.col("per") * F.col("size")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, *, capacity: int = 2048,
                   separator: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``separator`` and pack all into
    sequences of at most ``capacity`` tokens.

    Longer documents are cut into pieces of ``capacity`` tokens; the last may
    be shorter. One row for each piece: the id, ``piece`` (from 0), ``start``
    (tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset``. Null and empty texts are
    a lone separator.
    """
    encoder = load_encoder(docs, tokenizer_file, RankEncoder)

    def setup():
        own, end = encoder(), separator.to_bytes(4, "little")

        def run(texts):
            out = []
            for ids in own.encode(texts):
                ids += end
                out.append([dict(length=len(part) // 4, ids_crc32=zlib.crc32(part))
                            for i in range(0, len(ids), 4 * capacity)
                            for part in [ids[i: i + 4 * capacity]]])
            return [out]

        return run

    cut = map_texts(docs, setup, "pieces array<struct<length:bigint,ids_crc32:bigint>>",
                    keep=[doc_id], text=text)
    pieces = shared_checkpoint(cut.select(doc_id, F.posexplode("pieces").alias("piece", "p")).select(
        doc_id, "piece", (F.col("piece").cast("bigint") * capacity).alias("start"),
        "p.length", "p.ids_crc32"))
    return pack(pieces, capacity, [doc_id, "piece", "ids_crc32"])


def packed_documents(spark, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
