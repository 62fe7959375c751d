"""Loading exports into the record logs: a folder of text files as a whole, or only what the logs lack.

Each job writes below a folder ``out`` of its own, a new one unless given:
``logs/<log>`` holds the keyed records it publishes, laid out by partition, and
``rejected`` the lines that are no valid entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.text import is_blank
from basketflow.operators import publish as PUB
from basketflow.operators.enrich import ITEM_ATTRS, USER_ATTRS
from basketflow.operators.reload import missing, surplus
from basketflow.plans import files, replay
from basketflow.session import fresh_state_dir
from basketflow.sources import lines as L
from basketflow.sources import records as D
from basketflow.sources.tables import read_log

#: Key column and JSON fields of the records of each log.
RECORDS = {"orders": ("user_name", PUB.ORDER_PAYLOAD), "shoppers": ("user_name", PUB.SHOPPER_PAYLOAD),
           "products": ("item_name", PUB.PRODUCT_PAYLOAD)}


def load_export_folder(spark: SparkSession, folder: str, out: str | None = None,
                       partitions: int = PUB.DEFAULT_PARTITIONS) -> DataFrame:
    """Publish the text exports in ``<folder>/orders``, ``<folder>/shoppers`` and ``<folder>/products``.

    Returns a row per file that accounts for each of its lines: blank, dropped (not
    four fields), rejected (a bad time or number) or published. Files without any line give no row."""
    out = out or fresh_state_dir(spark, "load_export_folder")
    accounts = []
    for source, (key, fields) in RECORDS.items():
        lines = L.read_text_exports(spark, f"{folder}/{source}")
        # each line is judged once, and the three results below agree on it
        path = f"{out}/checked/{source}"
        L.CHECKERS[source](lines).drop("_f", "_four").write.parquet(path)
        checked = spark.read.parquet(path)
        L.rejected(checked, source).write.mode("append").parquet(f"{out}/rejected")
        valid = checked.where(F.col("_reason").isNull())
        PUB.write_log(PUB.publish(valid, key, fields, partitions), f"{out}/logs/{source}", mode="errorifexists")
        accounts.append(_account(lines, checked, source))
    return reduce(DataFrame.unionByName, accounts)


def _account(lines: DataFrame, checked: DataFrame, source: str) -> DataFrame:
    blank = lines.where(is_blank(F.col("line"))).select("file_name", F.lit("blank_lines").alias("kind"))
    kind = (F.when(F.col("_reason").isNull(), "published_lines").when(F.col("_reason") == "field_count", "dropped_lines")
            .otherwise("rejected_lines"))
    kinds = ["blank_lines", "dropped_lines", "rejected_lines", "published_lines"]
    every = blank.unionByName(checked.select("file_name", kind.alias("kind")))
    return every.groupBy("file_name").agg(F.count("kind").alias("lines"), *(F.count_if(F.col("kind") == k).alias(k) for k in kinds)).select(
        F.lit(source).alias("source"), "file_name", "lines", *kinds)


def _news(exported: DataFrame, current: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Exported entries that the current state lacks (``new``) or holds with another value (``changed``)."""
    now = current.select(F.col(key).alias("_key"), F.struct(*attrs).alias("_now"))
    same = reduce(lambda a, b: a & b, (F.col(a).eqNullSafe(F.col(f"_now.{a}")) for a in attrs))
    joined = exported.join(now, F.col(key) == F.col("_key"), "left")
    return joined.where(F.col("_key").isNull() | ~same).select(
        "line_id", key, *attrs, F.when(F.col("_key").isNull(), "new").otherwise("changed").alias("change"))


def sync_dimension_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish what the shopper and product exports hold newer than the logs, and list it.

    Names that the exports don't mention are left alone. The records continue each
    partition's offsets, so once ``logs/shoppers`` and ``logs/products`` are appended to
    the logs, their current state agrees with the exports and a second run finds nothing."""
    out = out or fresh_state_dir(spark, "sync_dimension_logs")
    listed = []
    for log, exported, current, attrs in (
            ("shoppers", files.shoppers_from_files, replay.shoppers_latest, USER_ATTRS),
            ("products", files.products_from_files, replay.products_latest, ITEM_ATTRS)):
        key, fields = RECORDS[log]
        _news(exported(spark, root), current(spark, root), key, attrs).write.parquet(f"{out}/entries/{log}")
        news = spark.read.parquet(f"{out}/entries/{log}")
        existing = read_log(spark, root, log)
        nexts = existing.groupBy("topic_partition").agg((F.max("record_offset") + 1).alias("next_offset"))
        rows = news.withColumns({"file_name": F.lit(""), "line_no": F.col("line_id")})
        # one partition count for the whole log keeps a name in its partition
        records = PUB.publish(rows, key, fields, PUB.DEFAULT_PARTITIONS, base_offsets=nexts)
        PUB.write_log(records.withColumn("record_time", F.current_timestamp()), f"{out}/logs/{log}", mode="errorifexists")
        rejected = L.rejected(L.CHECKERS[log](files.read_lines(spark, root, log)), log)
        rejected.write.mode("append").parquet(f"{out}/rejected")
        listed.append(news.select(F.lit(log).alias("log"), F.col(key).alias("record_key"), "change",
                                  F.col(attrs[0]).alias("address"), *attrs[1:]))
    return listed[0].unionByName(listed[1], allowMissingColumns=True).select(
        "log", "record_key", "change", "address", "gender", "age", "category", "price")


def resume_order_load(spark: SparkSession, lines: DataFrame, log: DataFrame, out: str | None = None) -> DataFrame:
    """Publish the orders of the export ``lines`` that the order ``log`` of an interrupted load still lacks.

    Writes them to ``logs/orders``, numbered on from each partition's last record, and the
    orders that the log holds too often to ``surplus``. Once they are appended, a second run finds nothing."""
    out = out or fresh_state_dir(spark, "resume_order_load")
    valid, held = L.parse_orders(lines), D.decode_orders(log)
    nexts = log.groupBy("topic_partition").agg((F.max("record_offset") + 1).alias("next_offset"))
    key, fields = RECORDS["orders"]
    records = PUB.publish(missing(valid, held), key, fields, base_offsets=nexts)
    PUB.write_log(records, f"{out}/logs/orders", mode="errorifexists")
    surplus(valid, held).write.parquet(f"{out}/surplus")
    return spark.read.schema(records.schema).parquet(f"{out}/logs/orders").select("line_id", "topic_partition", "record_key", "record_value")
