"""Hand-built cases: the four-user sample shop, filter and ranking edges,
changelog timing, and dirty export lines."""

import json

import pytest

from basketflow.plans import replay
from tests.builders import Root, at

# The small sample shop: four buyers, four items each alone in its category,
# and sixteen orders as (buyer, item, seconds after 2016-11-11 00:00:00 UTC, quantity).
USERS = [("Jack", "BJ", "male", 23), ("Lily", "SH", "female", 21), ("Mike", "SZ", "male", 22),
         ("Lucy", "GZ", "female", 20)]
ITEMS = [("iphone", "BJ", "phone", 5388.88), ("ipad", "SH", "pad", 4888.88),
         ("iwatch", "SZ", "watch", 2668.88), ("ipod", "GZ", "pod", 1888.88)]
ORDERS = [
    ("Jack", "iphone", 1, 3),
    ("Jack", "ipad", 2, 4),
    ("Jack", "iwatch", 3, 5),
    ("Jack", "ipod", 4, 4),
    ("Lily", "ipad", 6, 3),
    ("Lily", "iwatch", 7, 4),
    ("Lily", "iphone", 8, 2),
    ("Lily", "ipod", 9, 3),
    ("Mike", "ipad", 11, 2),
    ("Mike", "iwatch", 12, 3),
    ("Mike", "iphone", 13, 4),
    ("Mike", "ipod", 14, 3),
    ("Lucy", "ipod", 16, 3),
    ("Lucy", "ipad", 17, 4),
    ("Lucy", "iwatch", 18, 3),
    ("Lucy", "iphone", 19, 5),
]


@pytest.fixture(scope="module")
def sample_root():
    r = Root()
    for i, (name, addr, gender, age) in enumerate(USERS):
        r.user(name, addr, gender, age, at(-100 + i))
    for i, (name, addr, cat, price) in enumerate(ITEMS):
        r.item(name, addr, cat, price, at(-50 + i))
    for user, item, seconds, quantity in ORDERS:
        r.order(user, item, quantity, at(seconds))
    return r.write()


def test_sample_leaderboard(spark, sample_root):
    rows = {r.category: r for r in replay.category_top_items(spark, sample_root).collect()}
    want = {"phone": ("iphone", 5388.88, 14, 75444.32, 1478822401000),
            "pad": ("ipad", 4888.88, 13, 63555.44, 1478822402000),
            "watch": ("iwatch", 2668.88, 15, 40033.20, 1478822403000),
            "pod": ("ipod", 1888.88, 13, 24555.44, 1478822404000)}
    assert set(rows) == set(want)
    for cat, (item, price, qty, amount, ms) in want.items():
        r = rows[cat]
        assert (r.rank, r.item_name, r.price, r.quantity, r.transaction_ms) == (1, item, price, qty, ms)
        assert r.amount == pytest.approx(amount)


def test_sample_leaderboard_payload(spark, sample_root):
    recs = {r.record_key: json.loads(r.record_value)
            for r in replay.category_leaderboard_records(spark, sample_root).collect()}
    phone = recs["phone"]
    assert phone["category"] == "phone"
    (item,) = phone["topItems"]
    assert item["itemName"] == "iphone" and item["count"] == 14 and item["rank"] == 1
    assert item["ammount"] == pytest.approx(75444.32) and item["transactionDate"] == 1478822401000


def test_sample_state_line(spark, sample_root):
    lines = {r.category: r.line for r in replay.category_state_lines(spark, sample_root).collect()}
    prefix, payload = lines["pod"].split("-", 1)
    assert prefix == '"pod"'
    state = json.loads(payload)
    assert state["category"] == "pod" and state["items"]["ipod"]["count"] == 13


@pytest.fixture(scope="module")
def edge_root():
    r = Root()
    users = [("a18", "BJ", 18), ("a35", "SH", 35), ("a17", "BJ", 17), ("a36", "BJ", 36),
             ("noaddr", None, 25), ("blank", "", 25)]
    for i, (name, addr, age) in enumerate(users):
        r.user(name, addr, "x", age, at(-100 + i))
    for i, (name, cat, price) in enumerate([("x", "c1", 10.0), ("y", "c1", 10.25), ("z", "c1", 10.0),
                                           ("nocat", None, 99.0)]):
        r.item(name, "R", cat, price, at(-50 + i))
    for i in range(1, 13):
        r.item(f"i{i:02d}", "R", "many", 10.0 * i, at(-30 + i))
    orders = [("a18", "x", 1), ("a35", "y", 2), ("a17", "x", 100), ("a36", "x", 100), ("noaddr", "x", 100),
              ("ghost", "x", 100), ("a18", "missing", 100), ("a18", "nocat", 100), ("blank", "x", 1),
              ("a35", "z", 5), ("a35", "z", -3)]
    for i, (u, it, q) in enumerate(orders):
        r.order(u, it, q, at(i + 1))
    for i in range(1, 13):
        r.order("a18", f"i{i:02d}", 1, at(100 + i))
    return r.write()


def test_filters_and_ties(spark, edge_root):
    rows = replay.category_top_items(spark, edge_root).where("category = 'c1'").orderBy("rank").collect()
    assert [(r.item_name, r.quantity, r.amount) for r in rows] == [("y", 2, 20.5), ("x", 2, 20.0), ("z", 2, 20.0)]


def test_limit_of_ten(spark, edge_root):
    rows = replay.category_top_items(spark, edge_root).where("category = 'many'").orderBy("rank").collect()
    assert [r.item_name for r in rows] == [f"i{i:02d}" for i in range(12, 2, -1)]
    assert [r.rank for r in rows] == list(range(1, 11))


def test_drop_reasons(spark, edge_root):
    reasons = {(r.record_key, r.item_name): r.reason for r in replay.dropped_purchases(spark, edge_root).collect()}
    assert reasons[("a17", "x")] == "age_out_of_band"
    assert reasons[("a36", "x")] == "age_out_of_band"
    assert reasons[("noaddr", "x")] == "no_address"
    assert reasons[("ghost", "x")] == "unknown_user"
    assert reasons[("a18", "missing")] == "unknown_item"
    assert reasons[("a18", "nocat")] == "no_category"
    kept = replay.qualifying_purchases(spark, edge_root).count()
    assert kept + len(reasons) == replay.enriched_orders(spark, edge_root).count()


@pytest.fixture(scope="module")
def changelog_root():
    r = Root()
    r.user("u", "BJ", "m", 30, at(1))
    r.item("x", "R", "c1", 10.0, at(2))
    r.order("u", "x", 1, at(3))
    r.item("x", "R", "c1", 20.0, at(4))
    r.order("u", "x", 2, at(5))
    r.item("x", "R", "c2", 20.0, at(6))
    r.order("u", "x", 1, at(7))
    r.order("u", "y", 1, at(8))
    r.item("y", "R", "c1", 5.0, at(9))
    r.record("product_records", "x", None, at(10))
    r.order("u", "x", 1, at(11))
    r.record("shopper_records", "u", None, at(12))
    r.order("u", "y", 1, at(13))
    return r.write()


def test_changelog_totals(spark, changelog_root):
    got = sorted((r.category, r.item_name, r.price, r.quantity, r.amount)
                 for r in replay.item_totals(spark, changelog_root).collect())
    assert got == [("c1", "x", 10.0, 3, 30.0), ("c2", "x", 20.0, 1, 20.0)]


def test_changelog_snapshots(spark, changelog_root):
    assert replay.shoppers_latest(spark, changelog_root).count() == 0
    assert [r.item_name for r in replay.products_latest(spark, changelog_root).collect()] == ["y"]
    versions = {(r.item_name, r.price, r.category): r.valid_to
                for r in replay.product_versions(spark, changelog_root).collect()}
    assert versions[("x", 10.0, "c1")] == at(4).replace(tzinfo=None)
    assert versions[("x", 20.0, "c2")] == at(10).replace(tzinfo=None)
    assert versions[("y", 5.0, "c1")] is None


def test_current_snapshot_join_uses_final_state(spark, changelog_root):
    rows = replay.orders_with_items(spark, changelog_root).collect()
    assert all(r.user_address is None for r in rows)          # the user was deleted
    assert {r.category for r in rows if r.item_name == "y"} == {"c1"}


def test_corrupt_payloads(spark):
    r = Root()
    # made-up corrupt payloads: cut short, number as string, wrong top-level type
    r.record("order_records", "u", '{"userName":"u","itemName":"i","transactionDate":1', at(1))
    r.record("order_records", "u", '{"userName":"u","itemName":"i","quantity":"3"}', at(2))
    r.record("order_records", "u", '[1, 2]', at(3))
    r.record("order_records", "u", '{"userName":"u","itemName":"i","extra":true}', at(4))
    r.record("order_records", None, '{"userName":"u","itemName":"i","quantity":2}', at(5))
    r.record("shopper_records", "s", '{"name":"s","age":"34"}', at(1))
    r.record("shopper_records", None, '{"name":"s","age":"bad"', at(2))
    r.record("product_records", "p", '{"itemName":"p","price":"9.99"}', at(1))
    r.record("product_records", "p2", '{"itemName":"p2","price":12}', at(2))
    root = r.write()
    from basketflow.sources.records import corrupt_records
    bad = sorted((row.log, row.record_offset) for row in corrupt_records(spark, root).collect())
    assert bad == [("orders", 0), ("orders", 1), ("orders", 2), ("products", 0), ("shoppers", 0)]
    orders = replay.orders(spark, root).orderBy("record_offset").collect()
    assert [(o.record_offset, o.quantity, o.transaction_ms) for o in orders] == [(3, 0, 0), (4, 2, 0)]
    assert [p.price for p in replay.products(spark, root).collect()] == [12.0]
