"""Publishing rows as a keyed record log.

A record is ``(topic_partition, record_offset, record_key, record_value)``:
the key is a name, the value a JSON object, the partition comes from the
key's masked string hash (so equal keys share a partition), and offsets number
each partition's records from 0 in file order.

Dense per-partition numbering is done without a window over a whole
partition (a log has few partitions, so that would be a handful of huge
tasks): lines are grouped in fixed blocks of line numbers per file, block
sizes are counted and prefix-summed on that small table, and each line's
offset is its block's base plus its position inside the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.payload import to_json_keep_nulls
from basketflow.functions.text import key_partition

#: Lines per numbering block; bounds the rows of one window group.
BLOCK_LINES = 1 << 16

#: Default number of log partitions.
DEFAULT_PARTITIONS = 4

ORDER_PAYLOAD = {"userName": "user_name", "itemName": "item_name",
                 "transactionDate": "transaction_ms", "quantity": "quantity"}
SHOPPER_PAYLOAD = {"name": "user_name", "address": "user_address", "gender": "gender", "age": "age"}
PRODUCT_PAYLOAD = {"itemName": "item_name", "address": "item_address", "type": "category", "price": "price"}

RECORD_COLUMNS = ["line_id", "topic_partition", "record_offset", "record_key", "record_value"]


def payload(fields: dict[str, str]) -> Column:
    """JSON object with every field written (nulls as JSON null)."""
    return to_json_keep_nulls(F.struct(*[F.col(src).alias(name) for name, src in fields.items()]))


def number_in_file_order(rows: DataFrame, partition_col: str = "topic_partition",
                         base_offsets: DataFrame | None = None) -> DataFrame:
    """Add ``record_offset``: 0, 1, 2... per partition in (file_name, line_no)
    order. ``base_offsets`` (partition, next offset) continues an existing
    log."""
    blocked = rows.withColumn("_blk", F.floor(F.col("line_no") / BLOCK_LINES).cast("bigint"))
    sizes = blocked.groupBy(partition_col, "file_name", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(partition_col).orderBy("file_name", "_blk")
         .rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    if base_offsets is not None:
        bases = (bases.join(base_offsets.select(F.col(partition_col), F.col("next_offset")), partition_col, "left")
                 .withColumn("_base", F.col("_base") + F.coalesce("next_offset", F.lit(0))).drop("next_offset"))
    inner = Window.partitionBy(partition_col, "file_name", "_blk").orderBy("line_no")
    numbered = blocked.join(bases, [partition_col, "file_name", "_blk"])
    return (numbered.withColumn("record_offset", (F.col("_base") + F.row_number().over(inner) - 1).cast("bigint"))
            .drop("_blk", "_base"))


def publish(rows: DataFrame, key: str, fields: dict[str, str],
            partitions: int = DEFAULT_PARTITIONS, base_offsets: DataFrame | None = None) -> DataFrame:
    """Rows (with ``line_id``, ``file_name``, ``line_no``) as keyed JSON records."""
    keyed = rows.select("line_id", "file_name", "line_no",
                        key_partition(F.col(key), partitions).alias("topic_partition"),
                        F.col(key).alias("record_key"), payload(fields).alias("record_value"))
    return number_in_file_order(keyed, base_offsets=base_offsets).select(*RECORD_COLUMNS)


def write_log(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write a record log laid out by partition, so each partition's records
    sit together as a broker partition would hold them."""
    records.write.mode(mode).partitionBy("topic_partition").parquet(path)
