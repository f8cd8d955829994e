"""Items that often occur together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(rows: DataFrame, basket: str, item: str,
                   min_share: str | Fraction = "0.01") -> DataFrame:
    """Pairs of items that share at least ``min_share`` of all baskets:
    ``item_a`` < ``item_b``, the baskets holding both and each, and ``baskets``.

    A basket is the set of distinct items of its rows; NULL baskets and items
    are left out. A pair can only be frequent if both its items are, so rare
    items go before any pair is formed. As an item must be in ``min_share`` of
    the baskets to stay, at most (mean basket size / ``min_share``) items do,
    which bounds what one huge basket can hold.
    """
    share = Fraction(min_share)
    enough = F.lit(share.denominator)

    def frequent(count: str, total: str):
        return F.col(count) * enough >= F.col(total) * F.lit(share.numerator)

    held = rows.select(F.col(basket).alias("_basket"), F.col(item).alias("_item")).where(
        F.col("_basket").isNotNull() & F.col("_item").isNotNull()).distinct()
    baskets = rows.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).agg(
        F.count_distinct(basket).alias("n")).scalar()
    items = (
        held.groupBy("_item").agg(F.count(F.lit(1)).alias("_in"))
        .withColumn("baskets", baskets).where(frequent("_in", "baskets"))
    )
    sets = held.join(items.select("_item"), "_item", "left_semi").groupBy("_basket").agg(
        F.sort_array(F.collect_list("_item")).alias("_items")).where(F.size("_items") > 1)
    firsts = sets.select("_items", F.posexplode("_items").alias("_at", "item_a"))
    pairs = firsts.select("item_a", F.explode(
        F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("both"))
    of_a = items.select(F.col("_item").alias("item_a"), F.col("_in").alias("with_a"), "baskets")
    of_b = items.select(F.col("_item").alias("item_b"), F.col("_in").alias("with_b"))
    return (
        both.join(of_a, "item_a").where(frequent("both", "baskets")).join(of_b, "item_b")
        .select("item_a", "item_b", "both", "with_a", "with_b", "baskets")
    )
