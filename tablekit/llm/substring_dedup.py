"""Removal of passages that repeat across documents.

A passage of ``n`` words is found by its grams, runs of about half as many
words. Of every stretch of grams the one with the smallest digest is a mark, so
two copies of a passage share a mark wherever they stand. Around shared marks
all grams are compared, which finds the passage up to its first and last word.
What documents with smaller ids hold is a repeat; they keep it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts, shared_checkpoint

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


# powers of ``BASE`` and of its inverse, by binary length of the longest text so far
POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of ``BASE`` and of its inverse, or more."""
    for known in POWERS:
        if known >= bits:
            return POWERS[known]
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    POWERS.clear()
    POWERS[bits] = both[0], both[1]
    return POWERS[bits]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def grams(text: str, width: int) -> tuple[np.ndarray, ...]:
    """The digest, first and last character (exclusive), and first and last
    half word of every run of ``width`` words. Words are split at ASCII white
    space; a character of scripts without spaces stands alone as half a word."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    white = (code == 32) | ((code >= 9) & (code <= 13))
    alone = code >= 0x2E80
    after = np.concatenate([[True], (white | alone)[:-1]])[: len(code)]
    starts = np.flatnonzero(~white & (after | alone))
    if len(starts) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    filled = np.flatnonzero(~white) + 1
    ends = filled[np.searchsorted(filled, np.append(starts[1:], len(code)), "right") - 1]
    halves = np.concatenate([[0], np.cumsum(2 - alone[starts])])
    powers, inverse = _powers(len(code).bit_length())
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(_mix(code + np.uint64(1)) * powers[: len(code)], out=sums[1:])
    first, last = starts[: len(starts) - width + 1], ends[width - 1:]
    digest = _mix((sums[last] - sums[first]) * inverse[first]).view(np.int64)
    return digest, first, last, halves[: len(first)], halves[width:]


def marks(digest: np.ndarray, stretch: int) -> np.ndarray:
    """Where the smallest digest of each ``stretch`` neighbours stands."""
    if len(digest) < stretch:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(digest, stretch)
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def _marked(width: int, stretch: int):
    def run(texts: list[str]) -> list[list]:
        digests = []
        for text in texts:
            digest = grams(text, width)[0]
            digests.append(digest[marks(digest, stretch)])
        return [digests]
    return run


def _near(places: np.ndarray, reach: int, size: int) -> np.ndarray:
    """Whether each of ``size`` places is at most ``reach`` from one of ``places``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.maximum(places - reach, 0), 1)
    np.add.at(edges, np.minimum(places + reach + 1, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _around(width: int, stretch: int):
    """A function that lists the grams around marks of later documents
    (``held``), and those around marks of earlier documents with their places.
    Grams between two such marks that overlap add nothing and are left out."""
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            held, columns = [], [[] for _ in range(3)]
            for text, earlier, later in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                found = grams(text, width)
                digest = found[0]
                held.append(np.unique(digest[_near(
                    np.flatnonzero(np.isin(digest, np.array(later, np.int64))), stretch - 1, len(digest))]))
                places = np.flatnonzero(np.isin(digest, np.array(earlier, np.int64)))
                asked = _near(places, stretch - 1, len(digest))
                for i in np.flatnonzero(np.diff(places) <= width).tolist():
                    asked[places[i] + 1: places[i + 1]] = False
                _, start, end, since, until = found
                # many grams are compared, so a place and its length share a number
                packed = digest, end - start << 32 | start, until - since << 32 | since
                for column, values in zip(columns, packed):
                    column.append(values[asked])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, kind) for c in (held, *columns)]],
                names=["doc_id", "text_key", "held", "digest", "place", "words"])
    return run


def _runs(least_words: int):
    """A function that joins overlapping and neighbouring repeats into passages."""
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            ids, keys, out = batch.column(0), batch.column(1), []
            for repeats in batch.column(2).to_pylist():
                passages: list[dict] = []
                for r in repeats:
                    if passages and r["since"] <= passages[-1]["until"]:
                        passages[-1] |= {"end": r["end"], "until": r["until"]}
                        passages[-1]["kept_in"].add(r["first"])
                    else:
                        passages.append(r | {"kept_in": {r["first"]}})
                out.append([{"start": p["start"], "end": p["end"], "n_words": (p["until"] - p["since"]) // 2,
                             "kept_in": sorted(p["kept_in"])} for p in passages
                            if p["until"] - p["since"] >= 2 * least_words])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                       ("n_words", pa.int32()), ("kept_in", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(out, kind)],
                                             names=["doc_id", "text_key", "passages"])
    return run


def repeated_passages(docs: DataFrame, *, least_words: int = 30, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, text_key`` (the text's XXH64) and ``passages`` of every document
    with repeated passages: ``start`` and ``end`` (characters, end
    exclusive), ``n_words``, and ``kept_in``, the documents that keep them.

    Every passage of ``least_words`` or more words is found, up to its first and
    last whole word; two characters of scripts without spaces count as a word.
    Passages repeated within one document only, and rows with a null id, are
    left alone; null and empty texts have no passages. Digests have 64 bits: a
    chance match is one gram, too short for a passage.
    """
    width = least_words // 2 + 1
    stretch = max(1, least_words - width + 1)
    known = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    marked = shared_checkpoint(map_texts(known, lambda: _marked(width, stretch), "digest array<bigint>"))
    placed = marked.select("doc_id", F.explode("digest").alias("digest"))
    shared = (placed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last"))
    places = placed.join(shared, "digest").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("first") < F.col("doc_id"), F.col("digest"))).alias("earlier"),
        F.collect_set(F.when(F.col("last") > F.col("doc_id"), F.col("digest"))).alias("later"))
    around = shared_checkpoint(
        known.where("text != ''").join(places, "doc_id").select("doc_id", "text_key", "text", "earlier", "later")
        .mapInArrow(_around(width, stretch), "doc_id bigint, text_key bigint, held array<bigint>, "
                    "digest array<bigint>, place array<bigint>, words array<bigint>"))
    repeated = around.select("doc_id", F.explode("held").alias("digest")).groupBy("digest").agg(
        F.min("doc_id").alias("first"))
    around = around.withColumn("row", F.monotonically_increasing_id())
    texts = around.select("row", "doc_id", "text_key")
    compared = around.select("row", F.inline(F.arrays_zip("digest", "place", "words")))
    found = compared.join(repeated, "digest").join(texts, "row").where("first < doc_id")

    def unpacked(column: str, start: str, end: str) -> list:
        low = F.col(column).bitwiseAND(F.lit((1 << 32) - 1))
        return [low.cast("int").alias(start), (low + F.shiftright(column, 32)).cast("int").alias(end)]

    repeats = found.select("doc_id", "text_key", "first", *unpacked("place", "start", "end"),
                           *unpacked("words", "since", "until"))
    by_document = repeats.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "since", "until", "first"))).alias("repeats"))
    return by_document.mapInArrow(
        _runs(least_words), "doc_id bigint, text_key bigint, passages "
        "array<struct<start:int,end:int,n_words:int,kept_in:array<bigint>>>").where("size(passages) > 0")


def drop_repeated_passages(docs: DataFrame, *, least_words: int = 30, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``docs`` without the passages that documents with smaller ids hold."""
    found = repeated_passages(docs, least_words=least_words, doc_id=doc_id, text=text)
    # what stands between the passages; the last gap has no end
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.col("passages.end")),
        F.concat(F.col("passages.start"), F.array(F.lit((1 << 31) - 1))),
        lambda a, b: F.struct(a.alias("start"), b.alias("end")))
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), gaps.alias("__gaps"))
    kept = F.array_join(F.transform(
        "__gaps", lambda g: F.substr(text, g["start"] + 1, g["end"] - g["start"])), "")
    joined = docs.join(found, (F.col(doc_id) == F.col("__id")) & (F.xxhash64(text) == F.col("__key")), "left")
    return joined.withColumn(text, F.when(F.col("__gaps").isNull(), F.col(text)).otherwise(kept)).select(
        *docs.columns)


def document_passages(spark, tables: str) -> DataFrame:
    """Every passage that an earlier document already holds, one row each."""
    found = repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.inline("passages"))
