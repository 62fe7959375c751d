"""Rewriting the logs so that deleted shoppers can no longer be named."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.erasure import deleted_names, erased, new_secret
from basketflow.session import fresh_state_dir
from basketflow.sources import records as D
from basketflow.sources.tables import read_log


def erase_deleted_shoppers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the order and shopper logs to ``<out>/orders`` and ``<out>/shoppers`` with pseudonyms for deleted shoppers, and return both.

    A shopper has the same pseudonym in both logs, so all sales figures stay the same.
    Records that can't be decoded are left out, as they may hide a name."""
    out = out or fresh_state_dir(spark, "erase_deleted_shoppers")
    names, secret, written = deleted_names(D.decode_shoppers(read_log(spark, root, "shoppers"), dedup=False)), new_secret(), []
    for log, field in (("orders", "userName"), ("shoppers", "name")):
        records = D.distinct_records(read_log(spark, root, log))
        corrupt = D.corrupt_in(records, log, dedup=False).select("topic_partition", "record_offset")
        kept = records.join(corrupt, ["topic_partition", "record_offset"], "left_anti")
        erased(kept, names, field, secret).write.parquet(f"{out}/{log}")
        written.append(spark.read.parquet(f"{out}/{log}").select(F.lit(log).alias("log"), "*"))
    return written[0].unionByName(written[1])
