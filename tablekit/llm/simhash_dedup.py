"""SimHash near-duplicates by the generalised pigeonhole principle.

The 64 fingerprint bits are dealt into parts. If part ``i`` gets a threshold
``t_i`` and the thresholds sum to ``radius - parts + 1``, two fingerprints
within ``radius`` bits differ in at most ``t_i`` bits of some part. Correlated
bits share a part, and a dynamic program gives each part the threshold that
keeps the estimated number of candidates low; -1 leaves a part out. Every
candidate is verified on all 64 bits, so the estimates steer cost, not results.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.texts import map_texts, shared_checkpoint

BITS = 64


def shingle_simhash(texts: list[str], words: int) -> np.ndarray:
    """SimHash of each text over shingles of ``words`` words: A-Z lower-cased,
    words split at ASCII white space, shingles hashed with XXH64 (seed 42). A
    bit is set if it is set in more than half of the hashes; no words give 0."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        tokens = text.encode().lower().split()
        if not tokens:
            continue
        joined = b" ".join(tokens)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
        n = max(1, len(tokens) - words + 1)
        starts = [0, *(ends[: n - 1] + 1).tolist()]
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())],
                          np.uint64)
        set_in = np.zeros(BITS, np.int64)
        for part in range(0, n, 65_536):
            octets = hashes[part: part + 65_536].view(np.uint8).reshape(-1, 8)
            set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0]
    return out


def _parts(sample: np.ndarray, n: int) -> list[int]:
    """Masks of ``n`` parts of about equal width, correlated bits together."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(0)
    like = np.abs(bits.T @ bits)
    free, masks = list(range(BITS)), []
    for part in range(n):
        chosen = [free.pop(0)]
        while len(chosen) < (BITS * (part + 1)) // n - (BITS * part) // n:
            chosen.append(free.pop(int(np.argmax(like[np.ix_(chosen, free)].sum(0)))))
        masks.append(sum(1 << b for b in chosen))
    return masks


def plan_probes(sample: np.ndarray, n: int, radius: int, most_flips: int = 2) -> list[tuple[int, int]]:
    """``(mask, threshold)`` of each part in use, for ``n`` fingerprints of
    which ``sample`` is a part."""
    def cost(mask: int, flips: int) -> float:
        if flips < 0:
            return 0.0
        width = mask.bit_count()
        probes = sum(comb(width, k) for k in range(flips + 1))
        near = np.bitwise_count((left ^ right) & np.uint64(mask)) <= flips
        # a probe is shuffled, a candidate only compared
        return 20 * n * probes + n * n / 2 * max(near.mean(), probes / 2**width)

    order = np.random.default_rng(0).integers(0, len(sample), (2, 200_000))
    left, right = sample[order[0]], sample[order[1]]
    left, right = left[left != right], right[left != right]
    if not len(left):
        left, right = np.zeros(1, np.uint64), np.full(1, 2**BITS - 1, np.uint64)
    best: tuple[float, list[tuple[int, int]]] | None = None
    for parts in range(2, radius + 2):
        # thresholds plus one, so that they sum to radius + 1
        plans: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for mask in _parts(sample, parts):
            costs = [cost(mask, flips) for flips in range(-1, most_flips + 1)]
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for total, (so_far, chosen) in plans.items():
                for flips, more in enumerate(costs, -1):
                    key = total + flips + 1
                    if key <= radius + 1 and (key not in step or so_far + more < step[key][0]):
                        step[key] = so_far + more, [*chosen, (mask, flips)]
            plans = step
        if radius + 1 in plans and (best is None or plans[radius + 1][0] < best[0]):
            best = plans[radius + 1]
    if best is None:
        raise ValueError(f"no probing plan for radius {radius}")
    return [(mask, flips) for mask, flips in best[1] if flips >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, most: int) -> list[int]:
    bits = [b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(1 << b for b in chosen))
            for k in range(most + 1) for chosen in combinations(bits, k)]


def fingerprint_links(distinct: DataFrame, radius: int, sample_size: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column
    ``fingerprint``) within ``radius`` bits of each other, directly or through
    other links.

    First fingerprints that share half of their bits are linked with the
    smallest of them, if near; then pairs that these links do not connect are
    probed. So a dense group costs a few links for each member, not all its pairs.
    ``sample_size`` fingerprints serve to estimate candidate counts.
    """
    n = distinct.count()
    picked = distinct.orderBy(F.xxhash64("fingerprint")).limit(sample_size).collect()
    sample = np.array([r[0] for r in picked] or [0], np.int64).view(np.uint64)
    plan = plan_probes(sample, n, radius)
    fp = F.col("fingerprint")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius
    part = lambda masks: F.explode(F.lit([_signed(m) for m in masks])).alias("mask")

    halves = [a | b for a, b in combinations(_parts(sample, 4), 2)]
    keyed = distinct.select(fp, part(halves)).withColumn("key", fp.bitwiseAND(F.col("mask")))
    centres = keyed.groupBy("mask", "key").agg(F.min(fp).alias("centre"), F.max(fp).alias("last"))
    links = shared_checkpoint(
        keyed.join(centres.where("centre < last"), ["mask", "key"])
        .where((fp != F.col("centre")) & near("fingerprint", "centre"))
        .select(fp.alias("a"), F.col("centre").alias("b")).distinct())
    groups = connected_components(links)
    grouped = shared_checkpoint(distinct.join(groups, fp == F.col("node"), "left").select(
        fp, F.coalesce("component", fp).alias("group")))

    own = grouped.select(fp, "group", part([m for m, _ in plan])).withColumn(
        "key", fp.bitwiseAND(F.col("mask")))
    probes = None
    for mask, flips in plan:
        some = grouped.select(
            fp.alias("other"), F.col("group").alias("other_group"),
            F.lit(_signed(mask)).alias("mask"), F.explode(F.lit(_flips(mask, flips))).alias("flip"),
        ).select("other", "other_group", "mask",
                 F.col("other").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key"))
        probes = some if probes is None else probes.union(some)
    pairs = own.alias("o").join(
        probes.alias("p"),
        (F.col("o.mask") == F.col("p.mask")) & (F.col("o.key") == F.col("p.key"))
        & (fp < F.col("other")) & (F.col("group") != F.col("other_group"))
        & near("fingerprint", "other"))
    return links.union(pairs.select(fp.alias("a"), F.col("other").alias("b")))


def _classes(docs: DataFrame, words: int, radius: int, doc_id: str, text: str) -> DataFrame:
    """The id, a hash of the text (``text_key``), ``fingerprint``, near-duplicate
    class (``component``) and its smallest id (``component_id``) of every row."""
    keyed = docs.select(doc_id, text, F.xxhash64(text).alias("text_key"))
    marked = shared_checkpoint(map_texts(
        keyed, lambda: lambda texts: [shingle_simhash(texts, words).view(np.int64)],
        "fingerprint bigint", keep=[doc_id, "text_key"], text=text))
    first = shared_checkpoint(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")))
    classes = connected_components(fingerprint_links(first.select("fingerprint"), radius))
    linked = first.join(classes, first["fingerprint"] == classes["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    linked = shared_checkpoint(linked)
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(linked.join(smallest, "component").drop("first"), "fingerprint")


def near_duplicates(docs: DataFrame, *, words: int = 4, radius: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and
    ``component_id``: the smallest id that it reaches over fingerprints
    differing in at most ``radius`` bits, its own included.

    Texts without words share fingerprint zero and link like any other. Copies
    fall together before any comparison. Rows with a null id are kept; their
    component is the smallest id among those they reach, null if there is none.
    """
    return _classes(docs, words, radius, doc_id, text).select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, words: int = 4, radius: int = 4,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that of its smallest
    id. Different texts under one id are told apart; rows without an id stay."""
    known = docs.where(F.col(doc_id).isNotNull())
    first = _classes(known, words, radius, doc_id, text).groupBy("component").agg(
        F.min(F.struct(doc_id, F.col("text_key").alias("__text_key"))).alias("first")).select("first.*")
    keys = [doc_id, "__text_key"]
    kept = known.withColumn("__text_key", F.xxhash64(text)).join(first, keys, "left_semi").dropDuplicates(keys)
    return kept.select(*docs.columns).union(docs.where(F.col(doc_id).isNull()))


def near_duplicate_classes(spark, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document, over shingles
    of four words and at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=4, radius=4)
