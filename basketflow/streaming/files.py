"""Structured Streaming ingest of order export files.

Export lines arrive as files in a folder. Each micro-batch takes the lines
it has not seen before (each line of a file is published only once, even
across restarts and when a file arrives in parts), parses and validates them, quarantines rejected lines
and appends the orders to the record log, numbering each partition's offsets
after the ones already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from basketflow.operators import publish as PUB
from basketflow.sources import lines as L
from basketflow.streaming.ranges import extended, unseen
from basketflow.streaming.store import VersionStore

LINE_SCHEMA = StructType([StructField("line_id", LongType()), StructField("file_name", StringType()),
                          StructField("line_no", IntegerType()), StructField("line", StringType())])
SEEN_SCHEMA = StructType([StructField("file_name", StringType()), StructField("low", LongType()),
                          StructField("high", LongType())])
NEXT_SCHEMA = StructType([StructField("topic_partition", IntegerType()), StructField("next_offset", LongType())])
RECORD_SCHEMA = StructType([StructField("line_id", LongType()), StructField("topic_partition", IntegerType()),
                            StructField("record_offset", LongType()), StructField("record_key", StringType()),
                            StructField("record_value", StringType())])


class OrderFileIngestJob:
    """Publish order export files as they land, once each."""

    def __init__(self, spark: SparkSession, folder: str, glob: str, state_dir: str,
                 partitions: int = PUB.DEFAULT_PARTITIONS, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.folder = folder
        self.glob = glob
        self.state_dir = state_dir.rstrip("/")
        self.store = VersionStore(spark, self.state_dir)
        self.partitions = partitions
        self.max_files = max_files_per_trigger

    def run_to_end(self) -> None:
        reader = (self.spark.readStream.format("parquet").schema(LINE_SCHEMA)
                  .option("pathGlobFilter", self.glob))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        query = (reader.load(self.folder).writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", f"{self.state_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.store
        st.begin(batch_id)
        prev = st.last_committed(before=batch_id)
        seen = st.read_version("seen_lines", prev, SEEN_SCHEMA)
        new_lines = st.write_version("lines", unseen(batch.dropDuplicates(["file_name", "line_no"]), seen, ["file_name"], "line_no"))
        checked = L.checked_orders(new_lines)
        st.write_version("rejected", L.rejected(checked, "orders"))
        rows = L.valid(checked, L.ORDER_LINE_COLUMNS + ["file_name", "line_no"])
        nexts = st.read_version("next_offsets", prev, NEXT_SCHEMA)
        records = PUB.publish(rows, "user_name", PUB.ORDER_PAYLOAD, self.partitions, base_offsets=nexts)
        written = st.write_version("records", records)
        new_nexts = (nexts.unionByName(written.groupBy("topic_partition")
                                       .agg((F.max("record_offset") + 1).alias("next_offset")))
                     .groupBy("topic_partition").agg(F.max("next_offset").alias("next_offset")))
        st.write_version("next_offsets", new_nexts)
        st.write_version("seen_lines", extended(seen, new_lines, ["file_name"], "line_no"))
        st.commit()

    def records(self) -> DataFrame:
        return self.store.read_all("records", RECORD_SCHEMA).drop("version")

    def rejected(self) -> DataFrame:
        return self.store.read_all("rejected", StructType(
            [StructField(c, StringType()) for c in L.REJECT_COLUMNS])).drop("version")
