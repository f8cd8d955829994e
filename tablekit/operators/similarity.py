"""Matching text that was typed differently on two sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts up to this length are matched by their deletion neighbourhoods, whose
# size grows with the square of the length; longer ones by shared pieces.
SHORT_TEXT = 40


def _without_one(texts: Column) -> Column:
    """Each text and every text that lacks one character of it."""
    def shorter(text: Column) -> Column:
        cut = F.transform(
            F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0),
            lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
        return F.concat(F.array(text), cut)

    return F.array_distinct(F.flatten(F.transform(texts, shorter)))


def _deletions(text: Column, distance: int) -> Column:
    found = F.array(text)
    for _ in range(distance):
        found = _without_one(found)
    return F.transform(found, lambda t: F.concat(F.lit("d"), t))


def _piece(text: Column, length: Column, i: int, parts: int, shift: Column) -> Column:
    """Piece ``i`` of ``parts`` about equal ones of a text of ``length``
    characters, taken from ``text`` moved by ``shift``, under a key that names
    the length and the piece."""
    start = F.floor(length * i / parts).cast("int")
    size = F.floor(length * (i + 1) / parts).cast("int") - start
    at = start + shift
    piece = F.substr(text, at + 1, size)
    return F.when((at >= 0) & (at + size <= F.length(text)), F.concat_ws(
        ":", F.lit("p"), length.cast("string"), F.lit(str(i)), piece))


def _match_keys(text: Column, distance: int, probing: bool) -> Column:
    """Keys of which two texts share one if they are at most ``distance`` edits
    apart: equal texts arise when each loses the characters that the other
    lacks, and of ``distance`` + 1 pieces of a text one stays untouched, moved by
    ``distance`` at most."""
    size, parts = F.length(text), distance + 1
    reach = distance if probing else 0
    short = F.when(size - reach <= SHORT_TEXT, _deletions(text, distance))
    lengths = F.filter(F.sequence(size - reach, size + reach), lambda n: n > SHORT_TEXT)
    shifts = F.sequence(F.lit(-reach), F.lit(reach))
    long = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        shifts, lambda s: F.array(*[_piece(text, n, i, parts, s) for i in range(parts)])))))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.filter(
        F.concat(F.coalesce(short, none), F.coalesce(long, none)), lambda k: k.isNotNull()))


def nearest_texts(texts: DataFrame, candidates: DataFrame, text: str, candidate: str,
                  distance: int = 2) -> DataFrame:
    """``text``, ``candidate`` and ``distance``: for every distinct text its
    nearest candidates, equally near ones in a row each; NULLs for a text
    without a candidate within ``distance``.

    The distance is the smallest number of inserted, deleted and substituted
    characters between the texts without outer spaces and in lower case. Only
    texts that share a key are compared, so the work grows with the number of
    similar texts, not with the number of pairs. NULL texts are left out.
    """
    def plain(name: str) -> Column:
        return F.lower(F.trim(F.col(name)))

    left = texts.select(text).where(F.col(text).isNotNull()).distinct().withColumn("_left", plain(text))
    right = candidates.select(candidate).where(F.col(candidate).isNotNull()).distinct().withColumn(
        "_right", plain(candidate))
    # A text has hundreds of keys: texts are dealt to many tasks before they are
    # made, and the keys, far larger than the texts, are never broadcast.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(side: DataFrame, name: str, probing: bool) -> DataFrame:
        dealt = side.select(name).repartition(tasks, name).distinct()
        keys = dealt.select(name, F.explode(_match_keys(F.col(name), distance, probing)).alias("_key"))
        return keys.select(name, F.xxhash64("_key").alias("_key"))

    met = keyed(left, "_left", True).hint("merge").join(keyed(right, "_right", False), "_key")
    apart = met.select("_left", "_right").distinct().withColumn(
        "distance", F.levenshtein("_left", "_right", distance)).where("distance >= 0")
    nearest = apart.groupBy("_left").agg(F.min("distance").alias("distance"))
    links = apart.join(nearest, ["_left", "distance"]).join(right, "_right")
    return left.join(links, "_left", "left").select(text, candidate, "distance")
