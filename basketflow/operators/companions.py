"""Items that shoppers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
#: Pairs of items that one task counts for one shopper; larger shoppers are dealt to several tasks.
SHOPPER_PAIRS = 5_000_000


def baskets(orders: DataFrame) -> DataFrame:
    """``record_key``, ``day`` and the sorted ``items`` ordered on that UTC day, for days with several items.

    A basket is at most as long as the list of products, however often each was ordered."""
    ms = F.col("transaction_ms")
    day = F.expr(f"transaction_ms div {DAY_MS}") - (ms % DAY_MS < 0).cast("long")  # days before 1970 round down, too
    return (orders.where("record_key is not null and item_name is not null and quantity > 0")
            .groupBy("record_key", day.alias("day")).agg(F.sort_array(F.collect_set("item_name")).alias("items"))
            .where(F.size("items") > 1))


def shoppers_in_common(found: DataFrame, least: int = 1) -> DataFrame:
    """``a``, ``b`` and ``shoppers``: how many had both items in one of their baskets, for every pair with ``a`` before
    ``b`` that at least ``least`` share.

    All baskets of a shopper meet in one task, so pairs are told apart and
    counted there, and only the counts are exchanged. A shopper with very large
    baskets is split by the first item of the pair.

    The largest shopper, such as a reseller, can have more pairs than all others
    together. Where a pair needs two shoppers, theirs are not listed: what they share
    is among the others' pairs, and the days on which they had each item tell which."""
    pairs = F.sum(F.size("items").cast("double") * F.size("items") / 2)
    large = found.groupBy("record_key").agg(F.ceil(pairs / SHOPPER_PAIRS).cast("int").alias("parts")).where("parts > 1")
    largest = large.orderBy(F.desc("parts"), "record_key").limit(1 if least > 1 else 0).select("record_key")
    days = (found.join(F.broadcast(largest), "record_key", "left_semi").select("day", F.explode("items").alias("item"))
            .groupBy("item").agg(F.collect_set("day").alias("days")))
    others = (found.join(F.broadcast(largest), "record_key", "left_anti").select("record_key", "day", F.explode("items").alias("item"))
              .join(days, "item", "left").groupBy("record_key", "day").agg(F.sort_array(F.collect_list(F.struct("item", "days"))).alias("items")))

    parts = F.coalesce("parts", F.lit(1))
    dealt = others.join(large, "record_key", "left").select(
        "record_key", "items", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")).repartition("record_key", "part")
    firsts = dealt.select("record_key", "part", "parts", "items", F.posexplode("items").alias("at", "a")).where(
        F.pmod(F.xxhash64("a.item"), F.col("parts")) == F.col("part"))
    both = firsts.select("record_key", "part", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    by_largest = F.coalesce(F.arrays_overlap("a.days", "b.days"), F.lit(False)).cast("int")
    return (both.select("record_key", "part", F.col("a.item").alias("a"), F.col("b.item").alias("b"), by_largest.alias("by_largest")).distinct()
            .groupBy("a", "b", "by_largest").agg(F.count(F.lit(1)).alias("others"))
            .select("a", "b", (F.col("others") + F.col("by_largest")).alias("shoppers")).where(F.col("shoppers") >= least))


def companions(orders: DataFrame, top_n: int = 10, least_shoppers: int = 2) -> DataFrame:
    """For each item the ``top_n`` others that most shoppers had in a basket with it.

    Pairs that fewer than ``least_shoppers`` share are left out; ties go to the
    name that comes first."""
    known = shoppers_in_common(baskets(orders), least_shoppers)
    ways = F.array(F.struct(F.col("a").alias("item_name"), F.col("b").alias("other_item")),
                   F.struct(F.col("b").alias("item_name"), F.col("a").alias("other_item")))
    order = Window.partitionBy("item_name").orderBy(F.desc("shoppers"), "other_item")
    return (known.select(F.inline(ways), "shoppers").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select("item_name", "rank", "other_item", "shoppers"))
