"""Streams that follow the logs which :class:`~basketflow.streaming.logs.LogStreamJob` publishes.

They know nothing of that job but the folder of its log, and keep a checkpoint
of their own: each can stop and go on without the other. Spark's state store
holds what they remember.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from basketflow.operators import ranking as R
from basketflow.operators import totals as T
from basketflow.streaming.logs import LEADERBOARD_SCHEMA, PURCHASE_SCHEMA, TOTALS_SCHEMA
from basketflow.streaming.store import VersionStore

#: The published form of a leaderboard, as far as it is read here.
_PUBLISHED = """struct<topItems:array<struct<itemName:string,category:string,price:double,count:bigint,ammount:double,
                transactionDate:bigint>>>"""
SHOP_COLUMNS = ["rank", "category", "item_name", "price", "quantity", "amount", "transaction_ms"]


class _Follower:
    """One aggregate over a published log, whose results are saved trigger by trigger."""

    schema: StructType
    mode: str

    def __init__(self, spark: SparkSession, log: str, state_dir: str):
        self.spark, self.log, self.state_dir = spark, log, state_dir.rstrip("/")
        self.store = VersionStore(spark, self.state_dir)

    def aggregated(self, log: DataFrame) -> DataFrame:
        raise NotImplementedError

    def result(self, changed: DataFrame) -> DataFrame:
        return changed

    def run(self, available_now: bool = True, processing_time: str = "10 seconds"):
        """Start the query; with ``available_now`` it processes everything present and stops."""
        rows = self.spark.readStream.schema(self.schema).parquet(self.log)
        writer = (self.aggregated(rows).writeStream.outputMode(self.mode).foreachBatch(self._save)
                  .option("checkpointLocation", f"{self.state_dir}/checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()

    def run_to_end(self) -> None:
        self.run().awaitTermination()

    def _save(self, changed: DataFrame, batch_id: int) -> None:
        self.store.begin(batch_id)
        self.store.write_version("results", self.result(changed))
        self.store.commit()


class RunningTotals(_Follower):
    """Item totals over all time, from the log of counting purchases; each trigger saves only the totals it changed."""

    schema, mode = PURCHASE_SCHEMA, "update"

    def aggregated(self, log: DataFrame) -> DataFrame:
        return T.item_totals(log)

    def totals(self) -> DataFrame:
        """The latest total of every item."""
        saved = self.store.read_all("results", TOTALS_SCHEMA)
        values = [c for c in T.TOTALS_COLUMNS if c not in T.KEY]
        return (saved.groupBy(*T.KEY).agg(F.max_by(F.struct(*values), "version").alias("_last"))
                .select(*T.KEY, *[F.col(f"_last.{c}").alias(c) for c in values]))


class ShopTopItems(_Follower):
    """The highest-revenue items over all categories, from the leaderboard log.

    Only items in their category's top ten can be among the shop's, so the latest
    leaderboards are enough. Records that are delivered again change nothing."""

    schema, mode = LEADERBOARD_SCHEMA, "complete"

    def __init__(self, spark: SparkSession, log: str, state_dir: str, top_n: int = R.TOP_N):
        super().__init__(spark, log, state_dir)
        self.top_n = top_n

    def aggregated(self, log: DataFrame) -> DataFrame:
        return log.groupBy("record_key").agg(F.max_by(F.struct("record_value"), "version").alias("latest"))

    def result(self, changed: DataFrame) -> DataFrame:
        items = (changed.select(F.from_json("latest.record_value", _PUBLISHED).alias("board")).select(F.inline("board.topItems"))
                 .select("category", F.col("itemName").alias("item_name"), "price", F.col("count").alias("quantity"),
                         F.col("ammount").alias("amount"), F.col("transactionDate").alias("transaction_ms")))
        order = [F.col("amount").desc(), F.col("item_name"), F.col("category")]
        # the window only sees the few rows that are left
        return (items.orderBy(*order).limit(self.top_n)
                .withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(*SHOP_COLUMNS))

    def top_items(self) -> DataFrame:
        """The shop's top items after the latest trigger."""
        schema = StructType([StructField("rank", IntegerType()), *TOTALS_SCHEMA.fields])
        return self.store.read_version("results", self.store.newest(), schema)
