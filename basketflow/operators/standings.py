"""How a leaderboard changed from day to day.

Totals grow day by day, and an item's total holds until its next active day.
Ranking every item again on every day would cost items times days. Instead,
each stretch of days with one total is cut into spans of 1, 2, 4, ... days that
start at multiples of their length, at most two of a length. Only the top items
of a span can be in the top of one of its days, so a day's standings follow from
the tops of the few spans that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators import totals as T

#: Span lengths are powers of two up to this one: 2^16 days are 179 years.
LEVELS = 17


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Item totals accumulated up to the end of ``day`` (days since 1970), which hold until before day ``until``."""
    days = purchases.withColumn("day", F.unix_date(F.to_date("record_time")))
    per_day = T.item_totals(days, by=["day"])
    last = days.agg((F.max("day") + 1).alias("end")).scalar()
    so_far = Window.partitionBy(*T.KEY).orderBy("day")  # a row a day at most
    quantity, price = F.sum("quantity").over(so_far), F.first("price").over(so_far)
    return per_day.select(*T.KEY, "day", F.coalesce(F.lead("day").over(so_far), last).alias("until"),
                          quantity.alias("quantity"), (price * quantity).alias("amount"))


def _spans(day: Column, until: Column) -> Column:
    """Spans (``level`` and number ``span``) of 2^level days that make up the days from ``day`` to before ``until``."""
    found = []
    for level in range(LEVELS):
        first, end = F.shiftright(day + (1 << level) - 1, level), F.shiftright(until, level)
        # a span is taken unless its whole parent, twice as long, fits in
        for span, odd in ((first, first), (end - 1, end)):
            found.append(F.when((first < end) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), span.alias("span"))))
    return F.array_compact(F.array(*found))


def daily_standings(totals: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` items of each category at the end of each day."""
    order = [F.col("amount").desc(), F.col("item_name")]
    spans = totals.select(*T.KEY, "quantity", "amount", F.inline(_spans(F.col("day"), F.col("until"))))
    of_span = Window.partitionBy("category", "level", "span").orderBy(*order)
    tops = spans.withColumn("rank", F.row_number().over(of_span)).where(F.col("rank") <= top_n)
    start = F.expr("shiftleft(span, level)")
    days = tops.select(*T.KEY, "quantity", "amount", F.explode(F.sequence(start, start + F.expr("shiftleft(1, level)") - 1)).alias("day"))
    of_day = Window.partitionBy("category", "day").orderBy(*order)
    return days.withColumn("rank", F.row_number().over(of_day)).where(F.col("rank") <= top_n)


def moves(purchases: DataFrame, top_n: int) -> DataFrame:
    """Items whose place in their category's top ``top_n`` at the end of a day differs from the day before."""
    totals = daily_totals(purchases)
    by_day = Window.partitionBy(*T.KEY).orderBy("day")
    placed = daily_standings(totals, top_n).select(
        *T.KEY, "day", "rank", F.when(F.lag("day").over(by_day) == F.col("day") - 1, F.lag("rank").over(by_day)).alias("previous_rank"),
        (F.lead("day").over(by_day) == F.col("day") + 1).alias("stays"))
    here = F.struct("day", "previous_rank", "rank")
    gone = F.struct((F.col("day") + 1).alias("day"), F.col("rank").alias("previous_rank"), F.lit(None).cast("int").alias("rank"))
    changed = placed.select(*T.KEY, F.inline(F.array_compact(F.array(
        F.when(~F.col("rank").eqNullSafe(F.col("previous_rank")), here), F.when(~F.coalesce("stays", F.lit(False)), gone)))))
    # nothing is known of the day after the last
    known = totals.withColumnsRenamed({"day": "since", **{k: f"_{k}" for k in T.KEY}})
    same = [F.col(k) == F.col(f"_{k}") for k in T.KEY]
    return (changed.join(known, [*same, F.col("day") >= F.col("since"), F.col("day") < F.col("until")])
            .select(F.date_from_unix_date("day").alias("day"), *T.KEY, "previous_rank", "rank", "quantity", "amount"))


def decisive(purchases: DataFrame, top_n: int) -> DataFrame:
    """Purchases without which their item would not be in its category's top ``top_n``.

    An item drops out if the first one below the top would then rank above it. Only the
    few top items' purchases are looked at again."""
    position = T.log_position_key()
    order = Window.partitionBy("category").orderBy(F.col("amount").desc(), F.col("item_name"))
    ranked = T.item_totals(purchases, keep_first=True).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n + 1)
    best = ranked.where(F.col("rank") <= top_n).select(*T.KEY, "rank", F.col("quantity").alias("_all"), F.col("price").alias("_price"), "_first")
    next_in = ranked.where(F.col("rank") > top_n).select("category", F.col("item_name").alias("_next"), F.col("amount").alias("_next_amount"))
    theirs = purchases.join(best, T.KEY).withColumn("_is_first", position == F.col("_first"))
    # without its first purchase, an item has the price of its second
    second = theirs.where(~F.col("_is_first")).groupBy(*T.KEY).agg(F.min_by("price", position).alias("_second"))
    left = F.when(F.col("_second").isNotNull(), F.when(F.col("_is_first"), F.col("_second")).otherwise(F.col("_price"))
                  * (F.col("_all") - F.col("quantity")))
    judged = theirs.join(second, T.KEY, "left").join(next_in, "category", "left").withColumn("amount_without", left)
    passed = (F.col("_next_amount") > F.col("amount_without")) | (
        (F.col("_next_amount") == F.col("amount_without")) & (F.col("_next") < F.col("item_name")))
    return judged.where(F.col("amount_without").isNull() | passed).select(
        "topic_partition", "record_offset", *T.KEY, "quantity", "rank", "amount_without", F.col("_next").alias("replaced_by"))
