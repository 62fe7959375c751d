"""Hopping windows and decoded orders, on made-up purchases and records."""

import os
import tempfile

import pytest
from basketflow.sources import records as D

SCHEMA = "category string, item_name string, price double, quantity int, transaction_ms long, at int"


def _purchases(spark, items):
    rows = [("toys", f"i{n:03}", 1.0 + n % 7, 1 + n % 3, n * 40_000 + k * 900_000, n * 9 + k) for n in range(items) for k in range(3)]
    return spark.createDataFrame(rows, SCHEMA)


def test_orders_and_corrupt_records_from_one_look(spark):
    log = spark.sql("""select 0 topic_partition, id record_offset, timestamp_seconds(id) record_time, 'ann' record_key,
        element_at(array('{"itemName":"tea","quantity":2}', '{"quantity":"two"}', 'tea', null), cast(id + 1 as int)) record_value from range(4)""")
    checked = D.checked_orders(log)
    assert checked.where("corrupt_value is null").drop("corrupt_value").collect() == D.decode_orders(log).collect()
    assert {r.corrupt_value for r in checked.where("corrupt_value is not null").collect()} == {'{"quantity":"two"}', "tea"}
