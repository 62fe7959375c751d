"""As-of lookup: attach to each fact the latest dimension version that arrived
before it, for the same key.

Spark has no as-of join, and the two obvious forms break at scale:

* a window over ``partitionBy(key)`` puts a hot key (one buyer can hold a
  tenth of all orders) into a single task;
* an equi-join on the key with a range condition fans out to
  facts x versions for keys that change often.

This operator splits the timeline of *busy* keys into fixed *buckets* and works per
``(key, bucket)``. Most keys have few rows: their whole timeline is one bucket, and
nothing is carried over. For the busy ones:

1. ``last_per_bucket``: the last version of each ``(key, bucket)`` (a hash
   aggregate with map-side partial aggregation);
2. ``carry``: for every ``(key, bucket)`` that holds facts, the last version
   from an *earlier* bucket. This runs on the small table of distinct
   ``(key, bucket)`` pairs; a key has at most one row per bucket, so its
   window is bounded by the time span, not by the data volume;
3. one window over ``partitionBy(key, bucket)`` ordered by arrival, seeded with
   the carried version, takes ``last(version, ignorenulls)`` at each fact.

A hot key is spread over as many tasks as it has busy buckets, there is no
fan-out, and every fact is kept (facts with a null key get no version).

Arrival order is a tuple of four columns shared by facts and versions:
``(_t timestamp, _r int, _p int, _o bigint)``; ties never occur between a
fact and a version because ``_r`` (the log rank) differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["_t", "_r", "_p", "_o"]

#: Default bucket width. Small enough that a hot key's bucket stays a modest
#: task at large scale, large enough that the carry table stays small.
DEFAULT_BUCKET_SECONDS = 60
#: Facts or versions of one key that a task takes at once; the timeline of a busier key is split.
KEY_ROWS = 500_000


def _bucket(t: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def asof_lookup(facts: DataFrame, fact_key: Column, fact_order: list[Column],
                versions: DataFrame, version_key: Column, version_order: list[Column],
                deleted: Column, payload: list[str],
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                found_col: str = "_found", drop_fact_copies: bool = False,
                fact_times: DataFrame | None = None) -> DataFrame:
    """Add ``payload`` columns of the last version before each fact.

    ``deleted`` marks version rows that delete the key. Payload columns are
    null when the key is null, has no earlier version, or was last deleted;
    ``found_col`` says whether a live version was found.

    With ``drop_fact_copies``, facts equal in their whole arrival position are
    copies of one record (identical rows) and only one is kept. They sit next
    to each other in the window's order, so this costs no extra shuffle or
    sort: the caller can skip a separate de-duplication pass over the facts.
    Repeated versions need no such care (the last one wins either way).

    ``fact_times`` (columns ``_k``, ``_t``) may give a cheaper superset of the
    facts' keys and times (for example straight from the raw log, before
    parsing); it only decides which buckets get a carried-in version.
    """
    fact_cols = facts.columns
    f = facts.select(
        fact_key.alias("_k"), *[c.alias(n) for c, n in zip(fact_order, ORDER)],
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"))
    ver = F.struct(deleted.alias("deleted"), *[F.col(c) for c in payload])
    v = versions.select(
        version_key.alias("_k"), *[c.alias(n) for c, n in zip(version_order, ORDER)],
        ver.alias("_ver")).where(F.col("_k").isNotNull())

    bucket = _bucket(F.col("_t"), bucket_seconds)
    times = fact_times if fact_times is not None else f
    facts_of, versions_of = (rows.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
                             .where(F.col("_n") > KEY_ROWS).select("_k") for rows in (times, v))
    busy = F.broadcast(facts_of.union(versions_of).distinct().withColumn("_busy", F.lit(True)))

    # Facts with a null key ride along in the main window (their own
    # (null, bucket) groups, where no version exists) and come out unmatched.
    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(busy, "_k", "left").withColumn("_b", F.when(F.col("_busy") | F.col("_k").isNull(), bucket).otherwise(0)).drop("_busy")

    keyed, placed_v = placed(f), placed(v)

    # 1. last version per (key, bucket)
    last_per_bucket = v.join(busy, "_k", "left_semi").groupBy("_k", bucket.alias("_b")).agg(
        F.max_by("_ver", F.struct(*ORDER)).alias("_ver"))

    # 2. version carried into each (key, bucket) that holds facts
    fact_buckets = times.join(busy, "_k", "left_semi").select("_k", bucket.alias("_b")).distinct()
    marks = (fact_buckets.select("_k", "_b", F.lit(1).alias("_is_fact"), F.lit(None).cast(ver_type(v)).alias("_ver"))
             .unionByName(last_per_bucket.select("_k", "_b", F.lit(0).alias("_is_fact"), "_ver")))
    w_carry = (Window.partitionBy("_k").orderBy(F.col("_b"), F.col("_is_fact").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (marks.withColumn("_seed", F.last("_ver", ignorenulls=True).over(w_carry))
             .where((F.col("_is_fact") == 1) & F.col("_seed").isNotNull())
             .select("_k", "_b", F.col("_seed").alias("_ver")))

    # 3. per (key, bucket): seed, versions and facts in arrival order
    null_fact = F.lit(None).cast(keyed.schema["_fact"].dataType)
    null_ver = F.lit(None).cast(ver_type(v))
    rows = (keyed.select("_k", "_b", *ORDER, null_ver.alias("_ver"), "_fact")
            .unionByName(placed_v.select("_k", "_b", *ORDER, "_ver", null_fact.alias("_fact")))
            .unionByName(carry.select("_k", "_b", *[F.lit(None).cast(keyed.schema[c].dataType).alias(c) for c in ORDER],
                                      "_ver", null_fact.alias("_fact"))))
    w = (Window.partitionBy("_k", "_b")
         .orderBy(F.col("_t").asc_nulls_first(), *[F.col(c) for c in ORDER[1:]])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    state = F.last("_ver", ignorenulls=True).over(w)
    w_rows = Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), *[F.col(c) for c in ORDER[1:]])
    rows = rows.withColumn("_state", state)
    keep = F.col("_fact").isNotNull()
    if drop_fact_copies:
        # Versions come from other logs (another ``_r``), so a row equal to
        # its predecessor in the whole position is a copy of the same fact.
        same = F.lit(True)
        for c in ORDER:
            same = same & F.coalesce(F.lag(c).over(w_rows) == F.col(c), F.lit(False))
        rows = rows.withColumn("_copy", same)
        keep = keep & ~F.col("_copy")
    both = rows.where(keep).select("_fact", "_state")
    found = F.col("_state").isNotNull() & ~F.col("_state.deleted")
    return both.select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        *[F.when(found, F.col(f"_state.{c}")).alias(c) for c in payload],
        found.alias(found_col))


def ver_type(v: DataFrame):
    return v.schema["_ver"].dataType
