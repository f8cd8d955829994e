"""SimHash fingerprints of documents in DataFrame expressions alone.

Terms are pairs of neighbouring words. Each term's hash votes on 64 bits with
the term's length as weight, since longer terms tell more about a text. Near
fingerprints are found through permuted block tables: the bits are cut into
``radius + 2`` blocks, and one table for each choice of two blocks puts these
in front as the key. Two fingerprints within the radius agree in at least two
blocks, so they meet in some table, where the distance is checked.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.texts import shared_checkpoint

#: two counters in one bigint, 32 bits apart
LANES = (1 << 32) + 1
LOW = (1 << 32) - 1


def vote(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the ``fingerprint`` (bigint) of each group's texts. Texts
    without words get fingerprint zero."""
    words = F.split(F.lower(F.trim(F.col(text))), "[ \\t-\\r]+")
    pairs = texts.select(*keys, words.alias("w")).select(
        *keys, F.explode(F.arrays_zip(F.col("w").alias("a"),
                                      F.slice("w", F.lit(2), F.size("w")).alias("b"))).alias("t"))
    terms = pairs.select(*keys, F.xxhash64("t.a", "t.b").alias("h"),
                         F.least(F.length("t.a") + F.coalesce(F.length("t.b"), F.lit(0)), F.lit(24))
                         .cast("bigint").alias("weight"))
    votes = terms.groupBy(*keys).agg(
        F.sum("weight").alias("all"),
        *[F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"v{i}")
          for i in range(32)])

    def bit(count: Column, at: int) -> Column:
        value = (1 << at) - (1 << 64 if at == 63 else 0)
        return F.when(count * 2 > F.col("all"), F.lit(value).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    bits = [bit(F.col(f"v{i}").bitwiseAND(F.lit(LOW)), i) for i in range(32)]
    bits += [bit(F.shiftrightunsigned(f"v{i}", 32), i + 32) for i in range(32)]
    return votes.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def block_tables(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` once for each table, with ``table`` and the ``key`` of the
    two blocks that stand in front there."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    fronts = [a | b for a, b in combinations(masks, 2)]
    tables = F.lit([m - (1 << 64) if m >> 63 else m for m in fronts])
    return prints.select("*", F.explode(tables).alias("table")).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("table")))


def find_near(queries: DataFrame, prints: DataFrame, radius: int = 3, how: str = "inner") -> DataFrame:
    """Pairs of a row of ``queries`` and a different ``fingerprint`` of
    ``prints`` within ``radius`` bits, as ``fingerprint, near``; with ``how``
    ``left_semi`` only the queries that have one."""
    asked = block_tables(queries.select("fingerprint").distinct(), radius)
    known = block_tables(prints.select("fingerprint").distinct(), radius).select(
        F.col("fingerprint").alias("near"), F.col("table").alias("near_table"), F.col("key").alias("near_key"))
    found = asked.join(known, (F.col("table") == F.col("near_table")) & (F.col("key") == F.col("near_key"))
                       & (F.col("fingerprint") != F.col("near"))
                       & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= radius), how)
    return found.select("fingerprint", *["near"] * (how == "inner")).distinct()


def with_next(docs: DataFrame, doc_id: str, text: str, ranges: int = 64,
              rows_per_bucket: int = 500) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and ``print_key``, a hash of the text)
    with ``next_id``, ``next_key`` and ``next_text`` of the following document
    in descending order of id; the first follows the last. ``bucket`` and
    ``place`` number the rows, equal ones included.

    Ids are cut into buckets of about equal size at approximate quantiles, the
    first document of each bucket is copied to the end of the one before, and
    each bucket is ordered by itself, so no task sees all documents.
    """
    key = F.col(doc_id)
    n, least, bounds = docs.agg(F.count("*"), F.min(key), F.percentile_approx(
        key, [(i + 1) / ranges for i in range(ranges)], 10_000)).first()
    bounds = sorted(set(bounds or [0]))
    lows = [least or 0, *[b + 1 for b in bounds[:-1]]]
    parts = min(1024, 1 + n // (len(bounds) * rows_per_bucket))

    def bucket(a: int, b: int) -> Column:
        if a < b:
            middle = (a + b) // 2
            return F.when(key <= bounds[middle], bucket(a, middle)).otherwise(bucket(middle + 1, b))
        share = (key - F.lit(lows[a])) / F.lit(float(bounds[a] - lows[a] + 1))
        return F.lit(a * parts) + F.least(F.floor(share * parts), F.lit(parts - 1))

    # rows without an id come last
    placed = docs.withColumn("bucket", F.when(key.isNull(), F.lit(-1)).otherwise(
        bucket(0, len(bounds) - 1)).cast("bigint"))
    head = F.max(F.struct(F.col(doc_id), "print_key")).alias("head")
    heads = [(b, *h) for b, h in placed.groupBy("bucket").agg(head).orderBy("bucket").collect()]
    # at most `ranges` * 1024 buckets
    copies = docs.sparkSession.createDataFrame(
        [(b, i, k, heads[(at + 1) % len(heads)][0]) for at, (b, i, k) in enumerate(heads)],
        "head_bucket bigint, head_id bigint, head_key bigint, target bigint")
    is_head = ((F.col("bucket") == F.col("head_bucket")) & F.col(doc_id).eqNullSafe(F.col("head_id"))
               & (F.col("print_key") == F.col("head_key")))
    spread = placed.join(F.broadcast(copies), is_head, "left").select(
        doc_id, text, "print_key", F.posexplode(
            F.when(F.col("target").isNull(), F.array("bucket")).otherwise(F.array("bucket", "target"))
        ).alias("copy", "bucket"))
    order = Window.partitionBy("bucket").orderBy("copy", F.desc(doc_id), F.desc("print_key"))
    ahead = lambda c: F.lead(c).over(order)
    return spread.select(
        doc_id, text, "print_key", "copy", "bucket", F.row_number().over(order).alias("place"), ahead(doc_id).alias("next_id"),
        ahead("print_key").alias("next_key"), ahead(text).alias("next_text")).where("copy = 0")


def edit_likeness(docs: DataFrame, *, radius: int = 3, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose second half is
    taken from the next document (descending id, the first after the last).

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (16 hex digits), ``near_edited`` and ``near_next``
    (share of bits equal to the edited copy's and the next document's), and
    ``has_near``: whether a different fingerprint lies within ``radius`` bits.
    Null texts count as empty; ids may repeat or be null, and every row, also one
    that repeats another, has a row in the result.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    placed = with_next(plain.withColumn("print_key", F.xxhash64("text")), "doc_id", "text")
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - half),
                      F.substr("next_text", F.lit(1), half))
    keys = ["bucket", "place", "doc_id", "print_key", "next_id", "next_key", "n_chars", "edited_sha256"]
    both = (placed.withColumn("edited", edited)
            .withColumns({"n_chars": size.cast("bigint"), "edited_sha256": F.sha2("edited", 256)})
            .select(*keys, F.posexplode(F.array("text", "edited")).alias("side", "body")))
    voted = vote(both, [*keys, "side"], "body")
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("fingerprint")))
    prints = shared_checkpoint(voted.groupBy(*keys).agg(
        of(0).alias("fingerprint"), of(1).alias("edited_fingerprint")))
    following = prints.select(F.col("doc_id").alias("f_id"), F.col("print_key").alias("f_key"),
                              F.col("fingerprint").alias("next_fingerprint")).distinct()
    near = find_near(prints, prints, radius, "left_semi").withColumn("near", F.lit(True))
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0")).alias(c)
    return (prints.join(following, F.col("next_id").eqNullSafe(F.col("f_id"))
                        & (F.col("next_key") == F.col("f_key")))
            .join(near, "fingerprint", "left")
            .select(F.col("doc_id").alias(doc_id), "n_chars", "edited_sha256", hexed("fingerprint"),
                    hexed("edited_fingerprint"),
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next"),
                    F.coalesce("near", F.lit(False)).alias("has_near")))


def document_fingerprints(spark, tables: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced copies of them."""
    return edit_likeness(spark.read.parquet(f"{tables}/documents.parquet"))
