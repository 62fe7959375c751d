"""Small hand-built tables for tests: written as Parquet under a fresh
folder, in the layout the jobs read. All names and values are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

RECORD_SCHEMA = pa.schema([("topic_partition", pa.int32()), ("record_offset", pa.int64()),
                           ("record_time", pa.timestamp("us", tz="UTC")), ("record_key", pa.string()),
                           ("record_value", pa.string())])
LINE_SCHEMA = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int32()),
                         ("line", pa.string())])
CORRECTION_SCHEMA = pa.schema([("correction_id", pa.int64()), ("applied_at", pa.timestamp("us", tz="UTC")),
                               ("category", pa.string()), ("item_name", pa.string()), ("action", pa.string()),
                               ("price", pa.float64()), ("quantity", pa.int32())])

BASE = dt.datetime(2016, 11, 11, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


class Root:
    """A data folder being filled with tables."""

    def __init__(self):
        self.path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.logs = {"order_records": [], "shopper_records": [], "product_records": []}
        self.offsets = {}

    def record(self, table: str, key, value, when: dt.datetime, partition: int = 0) -> None:
        off = self.offsets.get((table, partition), 0)
        self.offsets[(table, partition)] = off + 1
        text = value if (value is None or isinstance(value, str)) else json.dumps(value)
        self.logs[table].append((partition, off, when, key, text))

    def user(self, name, address, gender, age, when, partition=0):
        self.record("shopper_records", name,
                    {"name": name, "address": address, "gender": gender, "age": age}, when, partition)

    def item(self, name, address, category, price, when, partition=0):
        self.record("product_records", name,
                    {"itemName": name, "address": address, "type": category, "price": price}, when, partition)

    def order(self, user, item, quantity, when, tx_ms=None, partition=0):
        tx = int(when.timestamp() * 1000) if tx_ms is None else tx_ms
        self.record("order_records", user,
                    {"userName": user, "itemName": item, "transactionDate": tx, "quantity": quantity},
                    when, partition)

    def write(self) -> str:
        for table, rows in self.logs.items():
            cols = list(zip(*rows)) if rows else [[] for _ in RECORD_SCHEMA]
            pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, RECORD_SCHEMA)],
                                    schema=RECORD_SCHEMA), os.path.join(self.path, f"{table}.parquet"))
        return self.path

    def lines(self, table: str, rows: list[tuple[str, int, str]]) -> None:
        """``rows`` of (file_name, line_no, line); line ids follow the list."""
        data = [(i, f, n, line) for i, (f, n, line) in enumerate(rows)]
        cols = list(zip(*data)) if data else [[] for _ in LINE_SCHEMA]
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, LINE_SCHEMA)],
                                schema=LINE_SCHEMA), os.path.join(self.path, f"{table}.parquet"))

    def corrections(self, rows: list[tuple]) -> None:
        cols = list(zip(*rows)) if rows else [[] for _ in CORRECTION_SCHEMA]
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, CORRECTION_SCHEMA)],
                                schema=CORRECTION_SCHEMA), os.path.join(self.path, "total_corrections.parquet"))
