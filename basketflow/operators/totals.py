"""Per-item running totals and the operations on them.

A totals row is ``(category, item_name, price, quantity, amount,
transaction_ms)``: quantity is the bigint sum of all counting purchases
(zero and negative included), price and transaction_ms are those of the
group's *first* purchase in arrival order, and ``amount = price * quantity``.
Later prices never change a total, and an item that changed category keeps a
row in each category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTALS_COLUMNS = ["category", "item_name", "price", "quantity", "amount", "transaction_ms"]
KEY = ["category", "item_name"]


def _finish(df: DataFrame) -> DataFrame:
    return df.select("category", "item_name", "price", F.col("quantity").cast("bigint").alias("quantity"),
                     (F.col("price") * F.col("quantity")).alias("amount"), "transaction_ms")


_DEC = "decimal(38,0)"


def log_position_key(time: str = "record_time", partition: str = "topic_partition",
                     offset: str = "record_offset") -> Column:
    """A record's log position (time, partition, offset) packed into one
    ``decimal(38,0)`` that orders exactly like the tuple.

    A single fixed-width ordering key keeps ``min_by`` in a hash aggregate
    (a struct key forces a sort-based one). It holds partitions below 10^4 and
    offsets below 10^15; a record outside that range fails the job rather than
    being ordered wrongly.
    """
    fits = F.col(partition).between(0, 9_999) & F.col(offset).between(0, 10 ** 15 - 1)
    packed = (F.unix_micros(F.col(time)).cast(_DEC) * F.expr(f"CAST('{10 ** 19}' AS {_DEC})")
              + F.col(partition).cast(_DEC) * F.expr(f"CAST('{10 ** 15}' AS {_DEC})") + F.col(offset).cast(_DEC))
    return F.when(fits, packed).otherwise(
        F.raise_error(F.lit("log partition or offset too large for the packed position")).cast(_DEC))


def item_totals(purchases: DataFrame, by: list[str] | None = None,
                order: list[str] | None = None, keep_first: bool = False) -> DataFrame:
    """Totals per category and item (and per ``by`` columns, placed first)
    from purchase lines.

    ``order`` names the arrival-order columns; by default the log position
    ``record_time, topic_partition, record_offset``, packed into one key so
    the aggregate stays hash-based. The aggregate is partial (map-side) before
    the shuffle, so a hot item costs one row per task to move. ``keep_first``
    keeps the first purchase's position as ``_first``.
    """
    by = by or []
    if order is None:
        pos = log_position_key()
        firsts = [F.min_by("price", pos).alias("_price"), F.min_by("transaction_ms", pos).alias("_ms")]
    else:
        pos = F.struct(*order)
        first = F.min_by(F.struct("price", "transaction_ms"), pos)
        firsts = [first.getField("price").alias("_price"), first.getField("transaction_ms").alias("_ms")]
    aggs = [F.sum("quantity").alias("quantity"), *firsts]
    if keep_first:
        aggs.append(F.min(pos).alias("_first"))
    agg = purchases.groupBy(*by, *KEY).agg(*aggs)
    return agg.select(*by, *KEY, F.col("_price").alias("price"),
                      F.col("quantity").cast("bigint").alias("quantity"),
                      (F.col("_price") * F.col("quantity")).alias("amount"),
                      F.col("_ms").alias("transaction_ms"),
                      *(["_first"] if keep_first else []))


def merge_totals(earlier: DataFrame, later: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Totals over two consecutive stretches of orders merged into one: sums
    add, the earlier stretch's price and time win when it has the pair.
    ``by`` names extra key columns placed first (e.g. a window start).

    A union and one aggregate (no outer join), so both inputs shuffle once.
    """
    by = by or []
    cols = [*by, *KEY, "price", "quantity", "transaction_ms"]
    both = (earlier.select(*cols, F.lit(0).alias("_side"))
            .unionByName(later.select(*cols, F.lit(1).alias("_side"))))
    return merge_sides(both, by)


def merge_sides(both: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The merge of :func:`merge_totals` for totals in one table, where ``_side`` is 0 for the earlier stretch and 1 for the later."""
    by = by or []
    agg = both.groupBy(*by, *KEY).agg(
        F.sum("quantity").alias("quantity"),
        F.min_by(F.struct("price", "transaction_ms"), "_side").alias("_f"))
    return agg.select(*by, *KEY, F.col("_f.price").alias("price"),
                      F.col("quantity").cast("bigint").alias("quantity"),
                      (F.col("_f.price") * F.col("quantity")).alias("amount"),
                      F.col("_f.transaction_ms").alias("transaction_ms"))


def _distinct_corrections(corrections: DataFrame) -> DataFrame:
    # Copies of a correction are identical rows: a hash distinct removes them.
    return corrections.distinct()


def put_corrections(corrections: DataFrame) -> DataFrame:
    return (_distinct_corrections(corrections)
            .where((F.col("action") == "put") & F.col("price").isNotNull()))


def add_corrections(corrections: DataFrame) -> DataFrame:
    return _distinct_corrections(corrections).where(F.col("action") == "add")


def apply_overrides(totals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``put`` corrections: the latest per pair (by applied_at, then
    correction_id) sets price and quantity with transaction_ms 0, inserting
    the pair if it is new."""
    latest = (put_corrections(corrections).groupBy(*KEY)
              .agg(F.max_by(F.struct("price", "quantity"), F.struct("applied_at", "correction_id")).alias("_p"))
              .select(*KEY, F.col("_p.price").alias("price"), F.col("_p.quantity").alias("quantity"),
                      F.lit(0).cast("bigint").alias("transaction_ms")))
    kept = totals.join(latest.select(*KEY), KEY, "left_anti")
    return kept.select(*TOTALS_COLUMNS).unionByName(_finish(latest))


def apply_adjustments(totals: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``add`` corrections to existing totals at their stored price.

    Returns ``(adjusted totals, rejected corrections)``; a correction whose
    pair has no totals is rejected and changes nothing.
    """
    adds = add_corrections(corrections)
    deltas = adds.groupBy(*KEY).agg(F.sum("quantity").alias("_delta"))
    adjusted = (totals.join(deltas, KEY, "left")
                .withColumn("quantity", F.col("quantity") + F.coalesce("_delta", F.lit(0))))
    rejected = adds.join(totals.select(*KEY), KEY, "left_anti")
    return _finish(adjusted), rejected


def _join_pairs(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the pair of category and item, a null category matching a null one."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in KEY})
    same = F.lit(True)
    for k in KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(renamed, same, how).drop(*(f"_right_{k}" for k in KEY))


def apply_corrections(totals: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``put`` and ``add`` corrections in the order they were entered
    (applied_at, then correction_id).

    Per pair the outcome only depends on the last put: after it, the pair
    holds the put's price and quantity plus every later add; with no put, the
    stored totals plus every add, or (for a pair with no totals) nothing, its
    adds being rejected. So one aggregate per pair replaces the sequential
    replay. Returns ``(corrected totals, rejected corrections)``.
    """
    ordered = F.struct("applied_at", "correction_id")
    puts = put_corrections(corrections).select(*KEY, "price", "quantity", "correction_id",
                                               "applied_at", F.lit("put").alias("action"))
    adds = add_corrections(corrections).select(*KEY, F.lit(None).cast("double").alias("price"), "quantity",
                                               "correction_id", "applied_at", F.lit("add").alias("action"))
    allc = puts.unionByName(adds).withColumn("_ord", ordered)
    last_put = (allc.where(F.col("action") == "put").groupBy(*KEY)
                .agg(F.max_by(F.struct("price", "quantity", "_ord"), "_ord").alias("_lp")))
    tagged = _join_pairs(allc, last_put, "left")
    after_put = F.col("_lp").isNotNull() & (F.col("_ord") > F.col("_lp._ord"))
    # Adds after the last put, or all adds when the pair saw no put.
    adds_counting = (F.col("action") == "add") & (F.col("_lp").isNull() | after_put)
    per_pair = tagged.groupBy(*KEY).agg(
        F.first("_lp", ignorenulls=True).alias("_lp"),
        F.sum(F.when(adds_counting, F.col("quantity")).otherwise(0)).alias("_delta"))

    base = totals.select(*KEY, "price", "quantity", "transaction_ms").withColumn("_has", F.lit(True))
    # grouping, unlike a plain join, also brings null categories together
    merged = base.unionByName(per_pair, allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("price", "quantity", "transaction_ms", "_has", "_lp", "_delta")])
    has_put = F.col("_lp").isNotNull()
    out = merged.where(has_put | F.col("_has").isNotNull()).select(
        *KEY,
        F.when(has_put, F.col("_lp.price")).otherwise(F.col("price")).alias("price"),
        (F.when(has_put, F.col("_lp.quantity")).otherwise(F.col("quantity"))
         + F.coalesce("_delta", F.lit(0))).alias("quantity"),
        F.when(has_put, F.lit(0).cast("bigint")).otherwise(F.col("transaction_ms")).alias("transaction_ms"))

    # An add is rejected when, at its time, the pair had no totals and no put.
    first_put = (allc.where(F.col("action") == "put").groupBy(*KEY).agg(F.min("_ord").alias("_fp")))
    rejected = (allc.where(F.col("action") == "add")
                .join(totals.select(*KEY), KEY, "left_anti")
                .transform(lambda adds: _join_pairs(adds, first_put, "left"))
                .where(F.col("_fp").isNull() | (F.col("_ord") < F.col("_fp")))
                .select("correction_id", "applied_at", *KEY, "action", "quantity"))
    return _finish(out), rejected


def earlier_later_cut(orders: DataFrame) -> DataFrame:
    """A one-row frame with the median record time of all orders (approximate
    percentile, computed distributed; the merge law holds for any cut)."""
    return orders.agg(F.percentile_approx(F.col("record_time").cast("double"), 0.5, 100000)
                      .alias("_cut")).select(F.timestamp_seconds("_cut").alias("_cut"))


def rank_window(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("amount").desc(), F.col("item_name").asc())
