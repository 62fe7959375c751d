"""Decoding the three keyed record logs into typed rows.

Each log stores one row per record as ``(topic_partition, record_offset,
record_time, record_key, record_value)``. A run of records may be stored a
second time; rows equal in ``(topic_partition, record_offset)`` are one
record. Values are JSON objects; a value that is not a JSON object, or whose
known fields have the wrong JSON type, is *corrupt*: it is left out of the
typed tables and listed by :func:`corrupt_records` for quarantine.

Arrival order over all three logs is ``(record_time, log rank,
topic_partition, record_offset)`` with shoppers before products before orders
at equal record time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import payload as P
from basketflow.functions.rows import select_where
from basketflow.sources.tables import read_log

#: JSON field name and JSON type of each known payload field.
ORDER_FIELDS = {"userName": "string", "itemName": "string", "transactionDate": "long", "quantity": "int"}
SHOPPER_FIELDS = {"name": "string", "address": "string", "gender": "string", "age": "int"}
PRODUCT_FIELDS = {"itemName": "string", "address": "string", "type": "string", "price": "number"}

FIELDS = {"orders": ORDER_FIELDS, "shoppers": SHOPPER_FIELDS, "products": PRODUCT_FIELDS}

ORDER_COLUMNS = ["topic_partition", "record_offset", "record_time", "record_key",
                 "user_name", "item_name", "transaction_ms", "quantity"]
SHOPPER_COLUMNS = ["topic_partition", "record_offset", "record_time", "user_name", "deleted",
                   "user_address", "gender", "age"]
PRODUCT_COLUMNS = ["topic_partition", "record_offset", "record_time", "item_name", "deleted",
                   "item_address", "category", "price"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per stored record.

    Replayed copies share (partition, offset) and are identical in every
    column, so a plain ``distinct`` removes them: a hash aggregate on the
    whole row with map-side partial aggregation, cheaper than keeping an
    arbitrary row per key (which needs a sort-based aggregate).
    """
    return log.distinct()


def with_payload_check(records: DataFrame, log: str) -> DataFrame:
    """Add ``_v`` (the parsed payload) and ``_ok`` (payload decodes)."""
    v = P.parse_payload(F.col("record_value"))
    return (records.withColumn("_v", v)
            .withColumn("_ok", P.payload_ok(F.col("_v"), FIELDS[log])))


def _order_columns() -> list[Column]:
    v = F.col("_v")
    return [F.col("topic_partition"), F.col("record_offset"), F.col("record_time"), F.col("record_key"),
            P.field_value(v, "userName", "string").alias("user_name"),
            P.field_value(v, "itemName", "string").alias("item_name"),
            P.field_value(v, "transactionDate", "long").alias("transaction_ms"),
            P.field_value(v, "quantity", "int").alias("quantity")]


def decode_orders(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed orders from a raw order log (copies removed unless ``dedup`` is
    off for input already free of them; null and corrupt values left out)."""
    log = distinct_records(log) if dedup else log
    rec = with_payload_check(log.where(F.col("record_value").isNotNull()), "orders")
    return select_where(rec, F.col("_ok"), _order_columns())


def checked_orders(log: DataFrame) -> DataFrame:
    """Typed orders as in :func:`decode_orders` and the corrupt records as in :func:`corrupt_in`, from one look at each payload.

    ``corrupt_value`` is the payload of a corrupt record and null for an order. The log must be free of copies."""
    rec = with_payload_check(log.where(F.col("record_value").isNotNull()), "orders")
    return select_where(rec, F.lit(True), [*_order_columns(), F.when(~F.col("_ok"), F.col("record_value")).alias("corrupt_value")])


def _decode_changelog(log: DataFrame, kind: str, key: str,
                      values: list[tuple[str, str, str]], dedup: bool = True) -> DataFrame:
    rec = (distinct_records(log) if dedup else log).where(F.col("record_key").isNotNull())
    rec = with_payload_check(rec, kind)
    deleted = F.col("record_value").isNull()
    v = F.col("_v")
    cols = [F.when(~deleted, P.field_value(v, field, ftype)).alias(name)
            for field, ftype, name in values]
    return select_where(rec, deleted | F.col("_ok"), [
        F.col("topic_partition"), F.col("record_offset"), F.col("record_time"),
        F.col("record_key").alias(key), deleted.alias("deleted"), *cols])


def decode_shoppers(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Shopper versions and deletes (a null value deletes the key)."""
    return _decode_changelog(log, "shoppers", "user_name", [
        ("address", "string", "user_address"), ("gender", "string", "gender"), ("age", "int", "age")], dedup)


def decode_products(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Product versions and deletes; ``type`` is the category."""
    return _decode_changelog(log, "products", "item_name", [
        ("address", "string", "item_address"), ("type", "string", "category"),
        ("price", "number", "price")], dedup)


def corrupt_in(log: DataFrame, name: str, dedup: bool = True) -> DataFrame:
    """Records of one log whose non-null value does not decode."""
    log = distinct_records(log) if dedup else log
    rec = with_payload_check(log.where(F.col("record_value").isNotNull()), name)
    if name != "orders":
        rec = rec.where(F.col("record_key").isNotNull())
    return select_where(rec, ~F.col("_ok"), [
        F.lit(name).alias("log"), F.col("topic_partition"), F.col("record_offset"), F.col("record_time"),
        F.col("record_key"), F.col("record_value")])


def record_event_times(log: DataFrame, name: str) -> DataFrame:
    """Event time each record gets by its kind.

    A decodable order gets its transaction time; a shopper version and a
    product version get fixed times; anything else (null values, deletes,
    corrupt records) gets the fallback time.
    """
    rec = with_payload_check(distinct_records(log), name)
    usable = F.col("record_value").isNotNull() & F.col("_ok")
    if name == "orders":
        kind_time = F.timestamp_millis(P.field_value(F.col("_v"), "transactionDate", "long"))
    elif name == "shoppers":
        kind_time = F.timestamp_millis(F.lit(1449792010000))   # 2015-12-11 00:00:10 UTC
    else:
        kind_time = F.timestamp_millis(F.lit(1449795610000))   # 2015-12-11 01:00:10 UTC
    fallback = F.timestamp_millis(F.lit(1447113610000))        # 2015-11-10 00:00:10 UTC
    return rec.select(F.lit(name).alias("log"), "topic_partition", "record_offset",
                      F.when(usable, kind_time).otherwise(fallback).alias("event_time"))


# --- jobs over a data root -------------------------------------------------

def decode_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders, one per distinct stored record."""
    return decode_orders(read_log(spark, root, "orders"))


def decode_shopper_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed shopper versions and deletes, one per distinct record."""
    return decode_shoppers(read_log(spark, root, "shoppers"))


def decode_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed product versions and deletes, one per distinct record."""
    return decode_products(read_log(spark, root, "products"))


def corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the three logs whose payload cannot be decoded."""
    parts = [corrupt_in(read_log(spark, root, name), name) for name in ("orders", "shoppers", "products")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def record_event_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every distinct record of the three logs."""
    parts = [record_event_times(read_log(spark, root, n), n) for n in ("orders", "shoppers", "products")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
