"""Reading the raw tables the jobs start from.

A *data root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Only the columns a job selects are read: Catalyst prunes
the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The three keyed record logs (one per entity) and the log rank used to break
#: ties in arrival order at equal record time: shoppers, then products, then
#: orders.
LOG_TABLES = {
    "shoppers": "shopper_records",
    "products": "product_records",
    "orders": "order_records",
}
LOG_RANK = {"shoppers": 0, "products": 1, "orders": 2}

#: The three daily export tables (one row per physical line).
FILE_TABLES = {
    "orders": "order_file_lines",
    "shoppers": "shopper_file_lines",
    "products": "product_file_lines",
}

CORRECTIONS_TABLE = "total_corrections"

RECORD_COLUMNS = ["topic_partition", "record_offset", "record_time",
                  "record_key", "record_value"]
LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Read one record log (``orders``, ``shoppers`` or ``products``)."""
    return read_table(spark, root, LOG_TABLES[log]).select(*RECORD_COLUMNS)


def read_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Read one export-line table (``orders``, ``shoppers`` or ``products``)."""
    return read_table(spark, root, FILE_TABLES[kind]).select(*LINE_COLUMNS)


def read_corrections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CORRECTIONS_TABLE)
