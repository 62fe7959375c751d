"""Ranking item totals and packing them into per-category results.

Items rank within their category by amount descending, then item name
ascending by code point (Spark compares strings by UTF-8 bytes, which is code
point order), numbered 1, 2, 3 with no ties. With a limit, Spark plans a
``WindowGroupLimit`` on both sides of the shuffle, so each task ships at most
``limit`` rows per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.payload import item_sum_struct, json_string_literal, to_json_keep_nulls

RANKED_COLUMNS = ["category", "rank", "item_name", "price", "quantity", "amount", "transaction_ms"]

#: Default length of a leaderboard.
TOP_N = 10


def rank_items(totals: DataFrame, limit: int | None = TOP_N, by: list[str] | None = None) -> DataFrame:
    """Rank totals within category (and ``by`` columns, e.g. a window start);
    keep ranks up to ``limit`` (None keeps all)."""
    by = by or []
    w = Window.partitionBy(*by, "category").orderBy(F.col("amount").desc(), F.col("item_name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select(*by, *RANKED_COLUMNS)


def rank_all_items(totals: DataFrame, steps: int = 16) -> DataFrame:
    """Rank every item within its category, with no limit, without putting a
    whole category in one task.

    A category is cut into slices by amount, ``steps`` for every doubling. An
    item's slice follows from its own amount, so however often Spark computes
    the totals, the slices agree. Each slice is numbered locally, and the slice
    sizes, a small table, give every slice its starting rank by a prefix sum.
    """
    order = [F.col("amount").desc(), F.col("item_name").asc()]
    amount = F.coalesce("amount", F.lit(float("-inf")))
    place = F.floor(F.log2(F.least(F.abs(amount), F.lit(1e300)) + 1) * steps)
    tagged = totals.withColumn("_slice", F.when(amount < 0, -place - 1).otherwise(place))
    local = tagged.withColumn("_n", F.row_number().over(Window.partitionBy("_slice", "category").orderBy(*order)))
    sizes = tagged.groupBy("_slice", "category").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("category").orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_slice", "category", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    ranked = local.join(starts, ["_slice", "category"])
    return ranked.select(*[c if c != "rank" else (F.col("_start") + F.col("_n")).cast("int").alias("rank")
                           for c in RANKED_COLUMNS])


def pack_leaderboard(ranked: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per category with its ranked rows as an array in rank order.

    The array holds at most ``limit`` rows per category (the input is already
    cut), so the collected group is bounded.
    """
    by = by or []
    entry = F.struct("rank", "item_name", "price", "quantity", "amount", "transaction_ms")
    return (ranked.groupBy(*by, "category")
            .agg(F.array_sort(F.collect_list(entry)).alias("top_items")))


def leaderboard_records(ranked: DataFrame) -> DataFrame:
    """One keyed JSON record per category: ``{"category", "topItems": [...]}``
    with each item as ``{itemName, category, price, count, ammount, rank,
    transactionDate}`` in rank order."""
    item = F.struct(F.col("rank").alias("_rank"), item_sum_struct(
        F.col("item_name"), F.col("category"), F.col("price"), F.col("quantity"),
        F.col("amount"), F.col("rank"), F.col("transaction_ms")).alias("_item"))
    grouped = ranked.groupBy("category").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    payload = F.struct(F.col("category"), F.transform("_items", lambda x: x["_item"]).alias("topItems"))
    return grouped.select(F.col("category").alias("record_key"),
                          to_json_keep_nulls(payload).alias("record_value"))


def category_state(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per category with a map of every item's totals (unranked).

    This is the aggregate state itself: its size is the category's item
    count, so it suits reporting, not unbounded categories. Entries are in
    item-name order, so the output is deterministic.
    """
    by = by or []
    entry = F.struct(F.col("item_name"), F.struct("price", "quantity", "amount", "transaction_ms"))
    return (totals.groupBy(*by, "category")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("items")))


def state_payload(totals: DataFrame, with_rank: bool = True, by: list[str] | None = None) -> DataFrame:
    """Per category (and ``by``), the JSON of its full state:
    ``{"category", "items": {item_name: {itemName, category, price, count,
    ammount, [rank,] transactionDate}}}`` as column ``state_json``. Ranks are
    printed as 0 (the state is unranked)."""
    by = by or []
    rank = F.lit(0) if with_rank else None
    entry = F.struct(F.col("item_name"), item_sum_struct(
        F.col("item_name"), F.col("category"), F.col("price"), F.col("quantity"),
        F.col("amount"), rank, F.col("transaction_ms")))
    grouped = totals.groupBy(*by, "category").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("items"))
    return grouped.select(*by, "category",
                          to_json_keep_nulls(F.struct("category", "items")).alias("state_json"))


def state_lines(totals: DataFrame) -> DataFrame:
    """Console line per category: the category as a JSON string, a hyphen,
    then its full state as JSON."""
    st = state_payload(totals)
    return st.select("category", F.concat(json_string_literal(F.col("category")), F.lit("-"),
                                          F.col("state_json")).alias("line"))
