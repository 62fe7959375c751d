"""Loading exports into the logs, and what the history of the logs tells. All rows that the tests build are made up."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from basketflow.operators import standings
from basketflow.plans import exports, privacy, replay
from basketflow.sources.tables import LOG_TABLES, RECORD_COLUMNS
from tests.builders import Root, at
from tests.oracle import data_dir


def _folder(files):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(text.encode())
    return folder


def test_load_accounts_for_every_line(spark):
    same = "x.csv"
    folder = _folder({
        f"orders/{same}": "u, i, 2016-11-05 10:00:00, 3\r\nu,i,2016-11-05 10:00:00,3\n \nu,i,3\nu,i,2016-11-05 10:00:00,three\nu,i,yesterday,1",
        "orders/empty.csv": "", f"shoppers/{same}": "u,street,F,20\rbad", f"products/{same}": "i,shelf,toys,2.5\n"})
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    found = {tuple(r) for r in exports.load_export_folder(spark, folder, out).collect()}
    assert found == {("orders", same, 6, 1, 1, 2, 2), ("shoppers", same, 2, 0, 1, 0, 1), ("products", same, 1, 0, 0, 0, 1)}
    orders = spark.read.parquet(f"{out}/logs/orders").orderBy("record_offset").collect()
    assert [(r.record_key, r.record_offset) for r in orders] == [("u", 0), ("u", 1)]
    assert orders[0].record_value == '{"userName":"u","itemName":"i","transactionDate":1478340000000,"quantity":3}'
    assert {(r.source, r.line, r.reason) for r in spark.read.parquet(f"{out}/rejected").collect()} == {
        ("orders", "u,i,3", "field_count"), ("orders", "u,i,2016-11-05 10:00:00,three", "bad_number"), ("orders", "u,i,yesterday,1", "bad_time"),
        ("shoppers", "bad", "field_count")}


def test_synced_logs_agree_with_the_exports(spark):
    root, out, after = data_dir("odd"), *(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out" for _ in range(2))
    found = exports.sync_dimension_logs(spark, root, out)
    assert found.where("change = 'new'").count() and found.where("change = 'changed'").count()
    for log, table in LOG_TABLES.items():
        rows = spark.read.parquet(f"{root}/{table}.parquet").select(*RECORD_COLUMNS)
        if log != "orders":
            rows = rows.unionByName(spark.read.parquet(f"{out}/logs/{log}").select(*RECORD_COLUMNS))
            assert rows.groupBy("topic_partition", "record_offset").agg(F.count_distinct("record_value").alias("n")).where("n > 1").count() == 0
        rows.write.parquet(f"{after}/{table}.parquet")
    for kind in ("shopper", "product"):
        spark.read.parquet(f"{root}/{kind}_file_lines.parquet").write.parquet(f"{after}/{kind}_file_lines.parquet")
    assert exports.sync_dimension_logs(spark, after).count() == 0


def test_recoverable_purchases_were_dropped_as_unknown(spark):
    root = data_dir("odd")
    reasons = replay.dropped_purchases(spark, root).where("reason in ('unknown_user', 'unknown_item')")
    key = ["topic_partition", "record_offset"]
    found = replay.recoverable_purchases(spark, root)
    assert found.count() and found.join(reasons, key, "left_anti").count() == 0


def test_a_price_period_ends_with_a_delete_or_another_price(spark):
    root = Root()
    for seconds, price in ((0, 2.0), (100, 2.0), (200, 3.0), (300, None), (301, None), (400, 3.0)):
        if price is None:
            root.record("product_records", "i", None, at(seconds))
        else:
            root.item("i", f"shelf {seconds}", "toys", price, at(seconds))
    for seconds, quantity in ((-5, 100), (50, 1), (150, 2), (200, 4), (299, -1), (350, 50), (500, 8)):
        root.order("nobody", "i", quantity, at(seconds))
    found = replay.price_period_sales(spark, root.write()).orderBy("valid_from").collect()
    assert [(r.record_offset, r.price, r.order_count, r.quantity, r.revenue, r.valid_to is None) for r in found] == [
        (0, 2.0, 2, 3, 6.0, False), (2, 3.0, 2, 3, 9.0, False), (5, 3.0, 1, 8, 24.0, True)]


def test_price_periods_hold_every_order_with_a_price(spark):
    root = data_dir("odd")
    priced = replay.orders_asof_items(spark, root).where("price is not null").count()
    assert replay.price_period_sales(spark, root).agg(F.sum("order_count")).first()[0] == priced


def test_moves_lead_to_the_final_leaderboard(spark):
    root = data_dir("odd")
    moves = replay.daily_leaderboard_moves(spark, root)
    last = moves.groupBy("category", "item_name").agg(F.max_by(F.struct("rank"), "day").alias("l")).select("category", "item_name", "l.rank").where("rank is not null")
    assert sorted(last.collect()) == sorted(replay.category_top_items(spark, root).select("category", "item_name", "rank").collect())


def test_spans_make_up_each_stretch_of_days(spark):
    stretches = [(a, b) for a in range(17000, 17040) for b in range(a + 1, 17042)]
    rows = spark.createDataFrame(stretches, "day int, until int").select("day", "until", F.explode(standings._spans(F.col("day"), F.col("until"))).alias("s"))
    found = {}
    for r in rows.collect():
        found.setdefault((r.day, r.until), []).extend(range(r.s.span << r.s.level, r.s.span + 1 << r.s.level))
    assert {k: sorted(v) for k, v in found.items()} == {(a, b): list(range(a, b)) for a, b in stretches}


def test_deleted_shoppers_are_erased_and_sales_stay(spark):
    root, out = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    privacy.erase_deleted_shoppers(spark, root, out)
    for log in ("orders", "shoppers"):
        os.rename(f"{out}/{log}", f"{out}/{LOG_TABLES[log]}.parquet")
    spark.read.parquet(f"{root}/product_records.parquet").write.parquet(f"{out}/product_records.parquet")
    assert sorted(replay.category_top_items(spark, out).collect()) == sorted(replay.category_top_items(spark, root).collect())


def test_erased_records_keep_all_but_the_name(spark):
    root = Root()
    root.user("ann", "street", "F", 20, at(0))
    root.user("bob", "street", "M", 20, at(0))
    root.record("shopper_records", "ann", None, at(9))
    root.record("order_records", "ann", {"quantity": 2, "userName": "ann", "extra": {"x": [1, None, "ann"]}, "itemName": None}, at(1))
    root.record("order_records", None, {"userName": "ann"}, at(2))
    root.record("order_records", "bob", '{"userName" : "bob","price":1.50}', at(3))
    root.record("order_records", "ann", "{cut", at(4))
    root.record("order_records", "ann", None, at(5))
    rows = privacy.erase_deleted_shoppers(spark, root.write()).collect()
    orders = {r.record_offset: r for r in rows if r.log == "orders"}
    shoppers = {r.record_offset: r for r in rows if r.log == "shoppers"}
    stand_in = orders[0].record_key
    assert stand_in != "ann" and len({stand_in, "ann", "bob"}) == 3 and sorted(orders) == [0, 1, 2, 4]
    assert json.loads(orders[0].record_value) == {"quantity": 2, "userName": stand_in, "extra": {"x": [1, None, "ann"]}, "itemName": None}
    assert (orders[1].record_key, json.loads(orders[1].record_value), orders[1].erased) == (None, {"userName": stand_in}, True)
    assert (orders[2].record_value, orders[2].erased) == ('{"userName" : "bob","price":1.50}', False)
    assert (orders[4].record_key, orders[4].record_value, orders[4].erased) == (stand_in, None, True)
    assert json.loads(shoppers[0].record_value) == {"name": stand_in, "address": "street", "gender": "F", "age": 20}
    assert [shoppers[i].erased for i in range(3)] == [True, False, True]
