"""Intermediate tables and raw binary files in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.session import fresh_state_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage and computes the frame once: a lost executor costs only a
    re-read of the written files."""
    spark = df.sparkSession
    path = fresh_state_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_binary(df: DataFrame, path: str, between: str) -> None:
    """Write the binary column ``content`` to one raw file per partition, in row order.

    ``between`` follows every row; the file format must allow for it (an empty
    frame, say). Bytes pass through Spark's own committed file output, so any
    store that Spark can write works and a failed task leaves nothing behind.
    """
    (df.select(F.col("content").cast("string").alias("value"))
       .write.option("lineSep", between).option("compression", "none").text(path))


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as a row of ``path`` and ``content``, one file a task."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path", "content"))
