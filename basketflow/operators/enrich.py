"""Enriching orders with buyer and product attributes, and the leaderboard
filter.

Two flavours:

* *as of arrival* (:func:`enrich_asof`): each order sees the shopper and
  product versions that arrived before it and is never revised;
* *current snapshot* (:func:`join_current`): each order is joined to the final
  snapshot, whatever its time. Spark picks the join strategy from the
  snapshot's measured size (broadcast when small, sort-merge otherwise with
  adaptive skew splitting for a hot buyer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.asof import DEFAULT_BUCKET_SECONDS, asof_lookup
from basketflow.sources.tables import LOG_RANK

USER_ATTRS = ["user_address", "gender", "age"]
ITEM_ATTRS = ["item_address", "category", "price"]

ENRICHED_COLUMNS = ["topic_partition", "record_offset", "record_time", "record_key", "item_name",
                    "transaction_ms", "quantity", "user_address", "gender", "age",
                    "item_address", "category", "price", "amount"]

#: Default age band of the buyers that count (both bounds inclusive).
MIN_AGE, MAX_AGE = 18, 35


def _order_position() -> list[Column]:
    return [F.col("record_time"), F.lit(LOG_RANK["orders"]), F.col("topic_partition"), F.col("record_offset")]


def _log_position(log: str) -> list[Column]:
    return [F.col("record_time"), F.lit(LOG_RANK[log]), F.col("topic_partition"), F.col("record_offset")]


def asof_users(orders: DataFrame, shoppers: DataFrame,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, drop_order_copies: bool = False,
               order_log: DataFrame | None = None) -> DataFrame:
    """Orders with the buyer's shopper version current at arrival; adds
    ``_user_found``. ``drop_order_copies`` removes stored copies of an order
    inside the lookup (orders need not be de-duplicated first); ``order_log``,
    the raw order log, lets the lookup take buyer keys and times without
    parsing payloads a second time."""
    times = None
    if order_log is not None:
        times = order_log.select(F.col("record_key").alias("_k"), F.col("record_time").alias("_t"))
    return asof_lookup(orders, F.col("record_key"), _order_position(),
                       shoppers, F.col("user_name"), _log_position("shoppers"),
                       F.col("deleted"), USER_ATTRS, bucket_seconds, found_col="_user_found",
                       drop_fact_copies=drop_order_copies, fact_times=times)


def asof_items(orders: DataFrame, products: DataFrame,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, drop_order_copies: bool = False,
               times: DataFrame | None = None, attrs: list[str] = ITEM_ATTRS) -> DataFrame:
    """Orders with ``attrs`` of the product version current at arrival; adds ``_item_found``.
    ``times``, the orders before any join, spares the lookup from computing
    ``orders`` twice."""
    if times is not None:
        times = times.select(F.col("item_name").alias("_k"), F.col("record_time").alias("_t"))
    return asof_lookup(orders, F.col("item_name"), _order_position(),
                       products, F.col("item_name"), _log_position("products"),
                       F.col("deleted"), attrs, bucket_seconds, found_col="_item_found",
                       drop_fact_copies=drop_order_copies, fact_times=times)


def enrich_asof(orders: DataFrame, shoppers: DataFrame, products: DataFrame,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, drop_order_copies: bool = False,
                order_log: DataFrame | None = None) -> DataFrame:
    """Decoded orders with buyer and product as they stood at arrival, plus
    ``amount = price * quantity`` and the two ``_found`` flags.
    ``drop_order_copies`` lets ``orders`` still hold stored copies; they are
    removed inside the first lookup, saving a shuffle of the order log."""
    o = orders.select("topic_partition", "record_offset", "record_time", "record_key",
                      "item_name", "transaction_ms", "quantity")
    with_users = asof_users(o, shoppers, bucket_seconds, drop_order_copies, order_log)
    with_items = asof_items(with_users, products, bucket_seconds, times=o)
    return with_items.withColumn("amount", F.col("price") * F.col("quantity"))


def qualifies(min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> Column:
    """The leaderboard filter: known buyer with a non-null address (empty
    passes) in the age band, and a known product with a category."""
    return (F.col("_user_found") & F.col("user_address").isNotNull()
            & F.col("age").between(min_age, max_age)
            & F.col("_item_found") & F.col("category").isNotNull())


QUALIFYING_COLUMNS = ["topic_partition", "record_offset", "category", "item_name", "price",
                      "quantity", "amount", "transaction_ms"]


def qualifying(enriched: DataFrame, min_age: int = MIN_AGE, max_age: int = MAX_AGE,
               keep_time: bool = False) -> DataFrame:
    """Purchase lines that count; ``keep_time`` also keeps ``record_time``
    (the arrival order of orders)."""
    cols = QUALIFYING_COLUMNS + (["record_time"] if keep_time else [])
    return enriched.where(qualifies(min_age, max_age)).select(*cols)


def drop_reason(min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> Column:
    """Why an enriched order does not count: the first reason that applies."""
    return (F.when(F.col("record_key").isNull(), "no_key")
            .when(~F.col("_user_found"), "unknown_user")
            .when(F.col("user_address").isNull(), "no_address")
            .when(~F.col("age").between(min_age, max_age), "age_out_of_band")
            .when(~F.col("_item_found"), "unknown_item")
            .when(F.col("category").isNull(), "no_category"))


def dropped(enriched: DataFrame, min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    return (enriched.where(~qualifies(min_age, max_age))
            .select("topic_partition", "record_offset", "record_key", "item_name",
                    drop_reason(min_age, max_age).alias("reason")))


def join_current(orders: DataFrame, snapshot: DataFrame, order_key: str, snapshot_key: str,
                 attrs: list[str]) -> DataFrame:
    """Left join of orders to a current snapshot on an exact key (null keys
    match nothing)."""
    snap = snapshot.select(F.col(snapshot_key).alias("_snap_key"), *attrs)
    joined = orders.join(snap, orders[order_key] == snap["_snap_key"], "left")
    return joined.drop("_snap_key")


def recoverable(enriched: DataFrame, first_shoppers: DataFrame, first_products: DataFrame) -> DataFrame:
    """Orders that don't count only because their buyer or product was first recorded after they arrived.

    ``first_shoppers`` and ``first_products`` come from
    :func:`~basketflow.operators.snapshots.first_versions`. A key with any record before
    the order keeps what the order saw."""
    rows = enriched.where(~qualifies() & ~(F.col("_user_found") & F.col("_item_found")))
    for first, key, name, side, attrs in ((first_shoppers, "record_key", "user_name", "_user", USER_ATTRS),
                                          (first_products, "item_name", "item_name", "_item", ITEM_ATTRS)):
        first = first.select(F.col(name).alias("_key"), "first_record", "first_version")
        late = (~F.col(f"{side}_found") & (F.col("first_record") > F.col("record_time")) & F.col("first_version").isNotNull())
        rows = (rows.join(first, F.col(key) == F.col("_key"), "left").withColumn(f"{side}_late", F.coalesce(late, F.lit(False)))
                .withColumns({a: F.when(F.col(f"{side}_late"), F.col(f"first_version.{a}")).otherwise(F.col(a)) for a in attrs})
                .withColumns({f"{side}_found": F.col(f"{side}_found") | F.col(f"{side}_late"),
                              f"{side}_time": F.when(F.col(f"{side}_late"), F.col("first_version.record_time"))})
                .drop("_key", "first_record", "first_version"))
    side = (F.when(F.col("_user_late") & F.col("_item_late"), "both").when(F.col("_user_late"), "shopper").otherwise("product"))
    return rows.where(qualifies()).select(
        "topic_partition", "record_offset", "category", "item_name", "price", "quantity", (F.col("price") * F.col("quantity")).alias("amount"),
        "transaction_ms", side.alias("late_side"), F.greatest("_user_time", "_item_time").alias("recoverable_at"))
