"""Finishing an interrupted load: which lines of the exports does the log still lack?

Orders carry no id, so lines and records are matched by their values: where n
lines and m records agree, the first m lines count as loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What makes two orders agree.
VALUES = ["user_name", "item_name", "transaction_ms", "quantity"]


def _numbered(lines: DataFrame) -> DataFrame:
    """Each line's number ``_n`` among those that agree with it, counted file by file so that no task holds all of a frequent order."""
    in_file = Window.partitionBy(*VALUES, "file_name").orderBy("line_no", "line_id")
    sizes = lines.groupBy(*VALUES, "file_name").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*VALUES).orderBy("file_name")) - F.col("_size")
    starts = sizes.select(*VALUES, "file_name", before.alias("_before"))
    return (lines.withColumn("_n", F.row_number().over(in_file)).join(starts, [*VALUES, "file_name"])
            .withColumn("_n", F.col("_n") + F.col("_before")).drop("_before"))


def missing(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The valid ``lines`` beyond those that ``records`` (decoded orders) already hold."""
    held = records.groupBy(*VALUES).agg(F.count(F.lit(1)).alias("_held"))
    return _numbered(lines).join(held, VALUES, "left").where(F.col("_n") > F.coalesce("_held", F.lit(0))).select(lines.columns)


def surplus(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Orders that the log holds more often than the exports, with both counts."""
    counts = [rows.select(*VALUES, F.lit(a).alias("exported"), F.lit(1 - a).alias("logged")) for rows, a in ((lines, 1), (records, 0))]
    sums = counts[0].unionByName(counts[1]).groupBy(*VALUES).agg(F.sum("exported").alias("exported"), F.sum("logged").alias("logged"))
    return sums.where("logged > exported")
