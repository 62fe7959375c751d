"""Reducing a changelog to its current snapshot and to dated versions.

Both work on the decoded changelog rows (key, deleted, attributes, record
position). Order within a key is arrival order ``(record_time,
topic_partition, record_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.asof import DEFAULT_BUCKET_SECONDS

POSITION = ["record_time", "topic_partition", "record_offset"]


def latest(changelog: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Current row per key: the last record in arrival order, dropped when it
    is a delete. ``updated_at`` is that record's time.

    ``max_by`` aggregates map-side first, so a key with many records never
    lands whole in one task.
    """
    last = changelog.groupBy(key).agg(F.max_by(
        F.struct("deleted", *attrs, F.col("record_time").alias("updated_at")),
        F.struct(*POSITION)).alias("_last"))
    return (last.where(~F.col("_last.deleted"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in attrs], F.col("_last.updated_at")))


def versions(changelog: DataFrame, key: str, attrs: list[str],
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every non-delete record with the interval it was current:
    ``valid_from`` is its time, ``valid_to`` the time of the key's next record
    (version or delete), or null.

    The "next record" is found per ``(key, time bucket)`` with ``lead``; the
    last record of a bucket takes the first time of the key's next busy bucket,
    found on the small per-bucket table. No window spans a whole key.
    """
    b = F.floor(F.unix_micros("record_time") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = changelog.withColumn("_b", b)
    w = Window.partitionBy(key, "_b").orderBy(*POSITION)
    rows = rows.withColumn("_next", F.lead("record_time").over(w))

    firsts = rows.groupBy(key, "_b").agg(F.min("record_time").alias("_first"))
    wk = Window.partitionBy(key).orderBy("_b")
    following = firsts.select(key, "_b", F.lead("_first").over(wk).alias("_next_bucket_first"))

    out = rows.where(~F.col("deleted")).join(following, [key, "_b"], "left")
    return out.select(
        "topic_partition", "record_offset", key, *attrs,
        F.col("record_time").alias("valid_from"),
        F.coalesce("_next", "_next_bucket_first").alias("valid_to"))


def change_points(changelog: DataFrame, key: str, value: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The records at which a key's ``value`` changes: versions that differ from the one before or follow a delete, and all deletes.

    The record before is found per ``(key, time bucket)``; the first record of a
    bucket takes the last of the key's previous busy bucket. No window spans a whole key."""
    b = F.floor(F.unix_micros("record_time") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    rows = changelog.withColumn("_b", b)
    state = F.struct("deleted", F.col(value).alias("value"))
    lasts = rows.groupBy(key, "_b").agg(F.max_by(state, F.struct(*POSITION)).alias("_last"))
    earlier = lasts.select(key, "_b", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")).alias("_earlier"))
    before = F.coalesce(F.lag(state).over(Window.partitionBy(key, "_b").orderBy(*POSITION)), F.col("_earlier"))
    rows = rows.join(earlier, [key, "_b"]).withColumn("_before", before)
    same = F.coalesce(~F.col("_before.deleted") & F.col("_before.value").eqNullSafe(F.col(value)), F.lit(False))
    return rows.where(F.col("deleted") | ~same).select(changelog.columns)


def first_versions(changelog: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per key, the time of its first record of any kind (``first_record``) and its first version (``first_version``, null if it has none)."""
    version = F.when(~F.col("deleted"), F.struct(*POSITION, *attrs))
    return changelog.groupBy(key).agg(F.min("record_time").alias("first_record"), F.min(version).alias("first_version"))
