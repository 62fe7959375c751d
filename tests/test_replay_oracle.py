"""The replay jobs against plain SQL statements of what they compute, on the dirty sample (nulls,
copies, repeated keys) and on a clean scale sample."""

import pytest

from basketflow.plans import replay
from basketflow.plans import replay_sql as SQL
from basketflow.sources.records import corrupt_records, record_event_times_job
from tests.oracle import assert_same, data_dir, duck

CASES = {
    "decode_order_records": (lambda s, r: replay.orders(s, r), SQL.DECODE_ORDER_RECORDS_SQL),
    "decode_shopper_records": (lambda s, r: replay.shoppers(s, r), SQL.DECODE_SHOPPER_RECORDS_SQL),
    "decode_product_records": (lambda s, r: replay.products(s, r), SQL.DECODE_PRODUCT_RECORDS_SQL),
    "shoppers_latest": (replay.shoppers_latest, SQL.SHOPPERS_LATEST_SQL),
    "products_latest": (replay.products_latest, SQL.PRODUCTS_LATEST_SQL),
    "shopper_versions": (replay.shopper_versions, SQL.SHOPPER_VERSIONS_SQL),
    "product_versions": (replay.product_versions, SQL.PRODUCT_VERSIONS_SQL),
    "orders_asof_users": (replay.orders_asof_users, SQL.ORDERS_ASOF_USERS_SQL),
    "orders_asof_items": (replay.orders_asof_items, SQL.ORDERS_ASOF_ITEMS_SQL),
    "enriched_orders": (replay.enriched_orders, SQL.ENRICHED_ORDERS_SQL),
    "qualifying_purchases": (replay.qualifying_purchases, SQL.QUALIFYING_PURCHASES_SQL),
    "dropped_purchases": (replay.dropped_purchases, SQL.DROPPED_PURCHASES_SQL),
    "item_totals": (replay.item_totals, SQL.ITEM_TOTALS_SQL),
    "item_ranks": (replay.item_ranks, SQL.ITEM_RANKS_SQL),
    "category_top_items": (replay.category_top_items, SQL.CATEGORY_TOP_ITEMS_SQL),
    "corrupt_records": (corrupt_records, SQL.CORRUPT_RECORDS_SQL),
    "record_event_times": (record_event_times_job, SQL.RECORD_EVENT_TIMES_SQL),
    "orders_with_users": (replay.orders_with_users, SQL.ORDERS_WITH_USERS_SQL),
    "orders_with_items": (replay.orders_with_items, SQL.ORDERS_WITH_ITEMS_SQL),
    "recoverable_purchases": (replay.recoverable_purchases, SQL.RECOVERABLE_PURCHASES_SQL),
    "price_period_sales": (replay.price_period_sales, SQL.PRICE_PERIOD_SALES_SQL),
    "also_bought_items": (replay.also_bought_items, SQL.ALSO_BOUGHT_ITEMS_SQL),
    "decisive_orders": (replay.decisive_orders, SQL.DECISIVE_ORDERS_SQL),
    "daily_leaderboard_moves": (replay.daily_leaderboard_moves, SQL.DAILY_LEADERBOARD_MOVES_SQL),
    "segment_purchase_lines": (replay.segment_purchase_lines, SQL.SEGMENT_PURCHASE_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_dirty_sample(spark, name):
    root = data_dir("odd")
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ["also_bought_items", "category_top_items", "enriched_orders", "shopper_versions"])
def test_scale_sample(spark, name):
    root = data_dir("sf0.01")
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)


def test_hopping_totals_against_sql(spark):
    root = data_dir("odd")
    assert_same(replay.hopping_item_totals(spark, root), duck(root), SQL.HOPPING_ITEM_TOTALS_SQL)


def test_hopping_top_items_rank_the_totals(spark):
    """The block-local ranking equals ranking the full window totals."""
    from basketflow.operators import ranking
    root = data_dir("odd")
    totals = replay.hopping_item_totals(spark, root)
    want = ranking.rank_items(totals, limit=10, by=["window_start", "window_end"])
    got = replay.hopping_top_items(spark, root)
    cols = got.columns
    assert got.exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got).count() == 0


def test_hopping_state_records_hold_the_totals(spark):
    import json
    root = data_dir("odd")
    size = {"size_ms": 60_000, "hop_ms": 5_000}   # short windows keep the check quick
    totals = {(str(r.window_start), r.category, r.item_name): r
              for r in replay.hopping_item_totals(spark, root, **size).collect()}
    seen = 0
    for rec in replay.hopping_state_records(spark, root, **size).collect():
        cat, start_ms = rec.record_key.rsplit("@", 1)
        assert cat == rec.category and int(start_ms) == int(rec.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)
        state = json.loads(rec.record_value)
        assert state["category"] == cat
        for name, item in state["items"].items():
            t = totals[(str(rec.window_start), cat, name)]
            assert item["count"] == t.quantity and item["transactionDate"] == t.transaction_ms
            assert "rank" not in item
            seen += 1
    assert seen == len(totals)


@pytest.mark.parametrize("steps", [1, 3, 16])
def test_distributed_ranking_equals_window_ranking(spark, steps):
    from basketflow.operators import ranking
    root = data_dir("odd")
    totals = replay.item_totals(spark, root)
    got = ranking.rank_all_items(totals, steps=steps)
    want = ranking.rank_items(totals, limit=None)
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("bucket_seconds", [1, 7, 3600, 86400 * 40])
def test_asof_result_does_not_depend_on_bucket_width(spark, monkeypatch, bucket_seconds):
    monkeypatch.setattr("basketflow.operators.asof.KEY_ROWS", 0)  # split every timeline
    root = data_dir("odd")
    base = replay.enriched(spark, root).select("topic_partition", "record_offset", "user_address", "age",
                                               "category", "price")
    other = replay.enriched(spark, root, bucket_seconds=bucket_seconds).select(*base.columns)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_leaderboard_does_not_depend_on_shuffle_width(spark, partitions):
    root = data_dir("odd")
    want = sorted(replay.category_top_items(spark, root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(replay.category_top_items(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == want
