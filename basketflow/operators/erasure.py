"""Replacing the names of deleted shoppers in the record logs by pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.payload import parse_payload
from basketflow.operators.snapshots import POSITION


def deleted_names(shoppers: DataFrame) -> DataFrame:
    """``user_name`` of every shopper whose last record is a delete."""
    last = shoppers.groupBy("user_name").agg(F.max_by("deleted", F.struct(*POSITION)).alias("deleted"))
    return last.where("deleted").select("user_name")


def pseudonym(name: Column, secret: str) -> Column:
    """A stand-in for ``name``. Without the secret, which nothing keeps, it can't be worked out from the name."""
    return F.concat(F.lit("erased-"), F.sha2(F.concat(F.lit(secret), name), 256))


def erased(log: DataFrame, names: DataFrame, name_field: str, secret: str) -> DataFrame:
    """``log`` with the names in its keys, and in ``name_field`` of its values, replaced where they are among ``names``.

    ``erased`` tells which records named one. Other fields keep their values, unknown ones included;
    a value that names nobody to erase stays as it was written."""
    value = parse_payload(F.col("record_value"))
    rows = log.withColumn("_name", F.try_variant_get(value, f"$.{name_field}", "string"))
    for column, flag in (("record_key", "_in_key"), ("_name", "_in_value")):
        wanted = names.select(F.col("user_name").alias("_erase"), F.lit(True).alias(flag))
        rows = rows.join(wanted, F.col(column) == F.col("_erase"), "left").drop("_erase").withColumn(flag, F.coalesce(flag, F.lit(False)))
    fields = F.try_variant_get(parse_payload(F.col("record_value")), "$", "map<string,variant>")
    renamed = F.transform_values(fields, lambda k, v: F.when(k == name_field, pseudonym(F.col("_name"), secret).cast("variant")).otherwise(v))
    return rows.select(
        "topic_partition", "record_offset", "record_time",
        F.when(F.col("_in_key"), pseudonym(F.col("record_key"), secret)).otherwise(F.col("record_key")).alias("record_key"),
        F.when(F.col("_in_value"), F.to_json(renamed)).otherwise(F.col("record_value")).alias("record_value"),
        (F.col("_in_key") | F.col("_in_value")).alias("erased"))


def new_secret() -> str:
    return secrets.token_hex(32)
