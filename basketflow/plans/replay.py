"""Batch jobs over the three record logs, replayed from their start.

Each job takes a session and a data root (see :mod:`basketflow.sources.tables`)
and returns a lazy DataFrame; nothing is collected to the driver. They share
one pipeline:

    decode logs -> as-of enrichment -> leaderboard filter -> item totals
                -> rank -> leaderboard / state / records
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.payload import item_sum_struct, to_json_keep_nulls
from basketflow.functions.text import key_partition, null_text, shortest_double_text
from basketflow.operators import companions as C
from basketflow.operators import enrich as E
from basketflow.operators import ranking as R
from basketflow.operators import snapshots as S
from basketflow.operators import standings as M
from basketflow.operators import totals as T
from basketflow.operators import windows as W
from basketflow.operators.asof import DEFAULT_BUCKET_SECONDS
from basketflow.sources import records as D
from basketflow.sources.tables import read_corrections, read_log


# --- decoded inputs --------------------------------------------------------

def orders(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_orders(read_log(spark, root, "orders"))


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_shoppers(read_log(spark, root, "shoppers"))


def products(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_products(read_log(spark, root, "products"))


# --- snapshots and versions -------------------------------------------------

def shoppers_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each shopper; deleted shoppers are absent."""
    return S.latest(shoppers(spark, root), "user_name", E.USER_ATTRS)


def products_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each product; deleted products are absent."""
    return S.latest(products(spark, root), "item_name", E.ITEM_ATTRS)


def shopper_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper version with the interval during which it was current."""
    return S.versions(shoppers(spark, root), "user_name", E.USER_ATTRS)


def product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every product version with the interval during which it was current."""
    return S.versions(products(spark, root), "item_name", E.ITEM_ATTRS)


# --- enrichment against the final snapshots ---------------------------------

_ORDER_OUT = ["topic_partition", "record_offset", "record_key", "item_name", "transaction_ms", "quantity"]


def orders_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the buyer's current (final) shopper row, unmatched kept."""
    o = orders(spark, root).select(*_ORDER_OUT)
    return E.join_current(o, shoppers_latest(spark, root), "record_key", "user_name", E.USER_ATTRS)


def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """:func:`orders_with_users` plus the item's current (final) product row."""
    return E.join_current(orders_with_users(spark, root), products_latest(spark, root),
                          "item_name", "item_name", E.ITEM_ATTRS)


# --- enrichment as of arrival ----------------------------------------------

def enriched(spark: SparkSession, root: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Enriched orders with the internal ``_found`` flags.

    The logs are decoded without a separate de-duplication pass: order copies
    are dropped inside the first as-of lookup (same shuffle), and repeated
    dimension versions do not change which version is last.
    """
    raw = read_log(spark, root, "orders")
    o = D.decode_orders(raw, dedup=False)
    s = D.decode_shoppers(read_log(spark, root, "shoppers"), dedup=False)
    p = D.decode_products(read_log(spark, root, "products"), dedup=False)
    return E.enrich_asof(o, s, p, bucket_seconds, drop_order_copies=True, order_log=raw)


def _orders_with_copies(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_orders(read_log(spark, root, "orders"), dedup=False).select(*_ORDER_OUT, "record_time")


def orders_asof_users(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the buyer's shopper version current at its arrival
    (order copies are dropped inside the lookup)."""
    s = D.decode_shoppers(read_log(spark, root, "shoppers"), dedup=False)
    return (E.asof_users(_orders_with_copies(spark, root), s, drop_order_copies=True,
                         order_log=read_log(spark, root, "orders"))
            .select(*_ORDER_OUT, *E.USER_ATTRS))


def orders_asof_items(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the product version current at its arrival."""
    p = D.decode_products(read_log(spark, root, "products"), dedup=False)
    return (E.asof_items(_orders_with_copies(spark, root), p, drop_order_copies=True)
            .select(*_ORDER_OUT, *E.ITEM_ATTRS))


def enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact table: buyer and product as they stood at each arrival."""
    return enriched(spark, root).select(*E.ENRICHED_COLUMNS)


def qualifying_purchases(spark: SparkSession, root: str, min_age: int = E.MIN_AGE,
                         max_age: int = E.MAX_AGE) -> DataFrame:
    """Purchase lines that count toward the leaderboard."""
    return E.qualifying(enriched(spark, root), min_age, max_age)


def dropped_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Why each order that does not count was dropped."""
    return E.dropped(enriched(spark, root))


def purchase_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each counting purchase as ``<category>-<JSON line item>`` (rank 0)."""
    q = qualifying_purchases(spark, root)
    item = item_sum_struct(F.col("item_name"), F.col("category"), F.col("price"), F.col("quantity"),
                           F.col("amount"), F.lit(0), F.col("transaction_ms"))
    return q.select("topic_partition", "record_offset",
                    F.concat(null_text(F.col("category")), F.lit("-"), to_json_keep_nulls(item)).alias("line"))


def _segment_rows(spark: SparkSession, root: str) -> DataFrame:
    e = enriched(spark, root)
    kept = e.where(F.col("_user_found") & F.col("user_address").isNotNull()
                   & F.col("age").between(E.MIN_AGE, E.MAX_AGE))
    return kept.withColumn("segment", F.concat(F.col("user_address"), F.lit(","), null_text(F.col("gender"))))


def segment_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchases of in-band buyers with an address, keyed by ``address,gender``."""
    return _segment_rows(spark, root).select("topic_partition", "record_offset", "segment", "quantity", "amount")


def segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer segment (address and gender): purchases, distinct buyers
    (exact; Spark de-duplicates (segment, buyer) pairs map-side first), total
    quantity, revenue of purchases with a known product, and the share of
    purchases whose product was known."""
    rows = _segment_rows(spark, root)
    return rows.groupBy("segment", "user_address", "gender").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("record_key").alias("buyers"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.avg(F.col("_item_found").cast("double")).alias("known_item_share"))


def segment_top_items(spark: SparkSession, root: str, top_n: int = R.TOP_N) -> DataFrame:
    """Ten highest-revenue items per category within each buyer segment
    (address and gender), over the purchases that count toward the
    leaderboard, for targeting a segment."""
    e = enriched(spark, root)
    q = e.where(E.qualifies()).withColumn(
        "segment", F.concat(F.col("user_address"), F.lit(","), null_text(F.col("gender"))))
    t = T.item_totals(q, by=["segment"])
    return R.rank_items(t, limit=top_n, by=["segment"])


def recoverable_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Orders missing from the leaderboard only because their shopper or product was first recorded after they arrived."""
    s = D.decode_shoppers(read_log(spark, root, "shoppers"), dedup=False)
    p = D.decode_products(read_log(spark, root, "products"), dedup=False)
    return E.recoverable(enriched(spark, root), S.first_versions(s, "user_name", E.USER_ATTRS),
                         S.first_versions(p, "item_name", E.ITEM_ATTRS))


def price_period_sales(spark: SparkSession, root: str) -> DataFrame:
    """How each product sold at each price it has had, whoever bought it.

    Only the records at which a price begins or ends are looked up for the
    orders, so an order leads straight to its period."""
    start = ["start_partition", "start_offset"]
    points = S.change_points(products(spark, root), "item_name", "price").withColumns(
        {"start_partition": F.col("topic_partition"), "start_offset": F.col("record_offset")})
    sold = E.asof_items(_orders_with_copies(spark, root), points, drop_order_copies=True, attrs=start)
    sums = sold.where("_item_found").groupBy(*start).agg(F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity"))
    periods = S.versions(points, "item_name", ["price", *start]).join(sums, start, "left")
    quantity = F.coalesce("quantity", F.lit(0)).cast("bigint")
    return periods.select("topic_partition", "record_offset", "item_name", "price", "valid_from", "valid_to",
                          F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"), quantity.alias("quantity"),
                          (F.col("price") * quantity).alias("revenue"))


def also_bought_items(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """For each item the ten others that most shoppers bought on the same day, for recommendations on its page."""
    return C.companions(D.decode_orders(read_log(spark, root, "orders"), dedup=False), top_n)


# --- totals and leaderboards ------------------------------------------------

def totals(spark: SparkSession, root: str, keep_first: bool = False) -> DataFrame:
    q = E.qualifying(enriched(spark, root), keep_time=True)
    return T.item_totals(q, keep_first=keep_first)


def item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per category and item over all counting purchases."""
    return totals(spark, root)


def category_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per category with a map of all its item totals."""
    return R.category_state(totals(spark, root))


def item_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every item ranked within its category by revenue, no limit."""
    return R.rank_all_items(totals(spark, root))


def category_top_items(spark: SparkSession, root: str, top_n: int = R.TOP_N) -> DataFrame:
    """The ten highest-revenue items per category among in-band buyers with
    an address, replayed over the three record logs."""
    return R.rank_items(totals(spark, root), limit=top_n)


def daily_leaderboard_moves(spark: SparkSession, root: str, top_n: int = R.TOP_N) -> DataFrame:
    """Which items entered, left, climbed or fell in each category's top ten, day by day (by the orders' arrival)."""
    return M.moves(E.qualifying(enriched(spark, root), keep_time=True), top_n)


def decisive_orders(spark: SparkSession, root: str, top_n: int = R.TOP_N) -> DataFrame:
    """Single orders that alone keep an item in its category's top ten, to be checked for typing errors."""
    return M.decisive(E.qualifying(enriched(spark, root), keep_time=True), top_n)


def category_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each category's top ten packed into one row, in rank order."""
    return R.pack_leaderboard(category_top_items(spark, root))


def category_leaderboard_records(spark: SparkSession, root: str) -> DataFrame:
    """Each category's top ten as one keyed JSON record."""
    return R.leaderboard_records(category_top_items(spark, root))


def category_state_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each category's full unranked state as a console line."""
    return R.state_lines(totals(spark, root))


# --- merges and manual corrections ----------------------------------------

def merge_item_totals(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Totals of orders before and after a cut time, merged. ``cut`` defaults
    to the (approximate) median order record time; the result equals
    :func:`item_totals` for any cut."""
    q = E.qualifying(enriched(spark, root), keep_time=True)
    if cut is None:
        # A scalar subquery: planned once, evaluated distributed, no driver round trip.
        times = D.decode_orders(read_log(spark, root, "orders"), dedup=False).select(*S.POSITION).distinct()
        before = F.col("record_time") < T.earlier_later_cut(times).scalar()
    else:
        before = F.col("record_time") < F.lit(cut).cast("timestamp")
    # one pass over the purchases adds up both stretches
    return T.merge_sides(T.item_totals(q.withColumn("_side", F.when(before, 0).otherwise(1)), by=["_side"]))


def apply_total_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Totals with manual ``put`` corrections upserted."""
    return T.apply_overrides(totals(spark, root), read_corrections(spark, root))


def apply_total_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Totals with manual ``add`` corrections applied at the stored price."""
    adjusted, _rejected = T.apply_adjustments(totals(spark, root), read_corrections(spark, root))
    return adjusted


def rejected_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """``add`` corrections naming a pair that has no totals."""
    _adjusted, rejected = T.apply_adjustments(totals(spark, root), read_corrections(spark, root))
    return rejected


def corrected_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top ten per category after all manual corrections, in entry order."""
    corrected, _rejected = T.apply_corrections(totals(spark, root), read_corrections(spark, root))
    return R.rank_items(corrected, limit=R.TOP_N)


def rejected_corrections(spark: SparkSession, root: str) -> DataFrame:
    """``add`` corrections that :func:`corrected_leaderboard` leaves out: their pair had no totals when they were entered."""
    _corrected, rejected = T.apply_corrections(totals(spark, root), read_corrections(spark, root))
    return rejected


# --- console lines and partitioning ------------------------------------------

def item_change_lines(spark: SparkSession, root: str) -> DataFrame:
    """``Item info name-address-category-price`` per product version."""
    p = products(spark, root).where(~F.col("deleted"))
    line = F.concat(F.lit("Item info "), F.concat_ws(
        "-", null_text(F.col("item_name")), null_text(F.col("item_address")),
        null_text(F.col("category")), F.coalesce(shortest_double_text(F.col("price")), F.lit("null"))))
    return p.select("topic_partition", "record_offset", line.alias("line"))


def key_partitions(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """The log partition of every distinct record key of the three logs."""
    keys = None
    for log in ("orders", "shoppers", "products"):
        k = read_log(spark, root, log).select("record_key")
        keys = k if keys is None else keys.unionByName(k)
    return keys.distinct().select("record_key", key_partition(F.col("record_key"), partitions).alias("partition"))


# --- hopping windows ----------------------------------------------------------

def hopping_item_totals(spark: SparkSession, root: str, size_ms: int = W.HOUR_MS,
                        hop_ms: int = W.FIVE_SECONDS_MS) -> DataFrame:
    """Item totals per category for every hopping window (by transaction
    time), late purchases included."""
    q = E.qualifying(enriched(spark, root), keep_time=True)
    return W.hopping_totals(q, size_ms, hop_ms)


def hopping_top_items(spark: SparkSession, root: str, size_ms: int = W.HOUR_MS,
                      hop_ms: int = W.FIVE_SECONDS_MS, top_n: int = R.TOP_N) -> DataFrame:
    """Top ten items per category within each hopping window."""
    q = E.qualifying(enriched(spark, root), keep_time=True)
    return W.hopping_top(q, size_ms, hop_ms, top_n)


def hopping_state_records(spark: SparkSession, root: str, size_ms: int = W.HOUR_MS,
                          hop_ms: int = W.FIVE_SECONDS_MS) -> DataFrame:
    """Unranked totals per hopping window and category as keyed JSON records;
    the key is ``<category>@<window start in epoch ms>``."""
    q = E.qualifying(enriched(spark, root), keep_time=True)
    rows = W.expanded_by_block(q, size_ms, hop_ms)
    st = R.state_payload(rows, with_rank=False, by=["_blk", "window_start"])
    key = F.concat(F.col("category"), F.lit("@"), F.unix_millis("window_start").cast("string"))
    return st.select("window_start", "category", key.alias("record_key"),
                     F.col("state_json").alias("record_value"))
