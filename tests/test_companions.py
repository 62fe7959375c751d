"""Items bought together, on made-up orders."""

import itertools
from collections import Counter

from basketflow.operators import companions as C

DAY = C.DAY_MS
SCHEMA = "record_key string, item_name string, transaction_ms long, quantity int"


def test_companions_count_shoppers_once(spark):
    rows = [("ann", "tea", 5, 1), ("ann", "mug", DAY - 1, 2), ("ann", "tea", DAY, 1), ("ann", "mug", DAY + 1, 1),  # two days, one shopper
            ("bob", "tea", -1, 1), ("bob", "mug", 0, 1),  # different days around 1970
            ("cat", "tea", -5, 1), ("cat", "mug", -DAY, 3), ("cat", "jam", -7, 0),
            (None, "tea", 1, 1), (None, "jam", 1, 1), ("dan", None, 1, 1), ("dan", "tea", 1, 1)]
    found = C.companions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("mug", 1, "tea", 2), ("tea", 1, "mug", 2)]
    assert C.companions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_baskets_are_counted_in_full_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(C, "SHOPPER_PAIRS", 100)
    bought = {("all", day): [f"i{k:03}" for k in range(day, 90)] for day in (0, 1)}
    bought |= {(f"s{n}", 0): [f"i{(n * k) % 97:03}" for k in range(1, 6)] for n in range(1, 40)}
    rows = [(who, item, day * DAY, 1) for (who, day), items in bought.items() for item in items]
    pairs = {(who, a, b) for (who, _), items in bought.items() for a, b in itertools.permutations(set(items), 2)}
    counts, want = Counter((a, b) for _, a, b in pairs), []
    for item, group in itertools.groupby(sorted((a, -n, b) for (a, b), n in counts.items() if n > 1), lambda r: r[0]):
        want += [(item, rank, other, -n) for rank, (_, n, other) in enumerate(itertools.islice(group, 10), 1)]
    assert sorted(map(tuple, C.companions(spark.createDataFrame(rows, SCHEMA)).collect())) == want


def test_largest_shopper_need_not_have_all_pairs_listed(spark):
    """One made-up shopper buys 60,000 items a day: 1.8 billion pairs, of which only a few are shared."""
    large = spark.range(120_000).selectExpr("'all' record_key", "concat('i', id % 60000) item_name", f"id div 60000 * {DAY} transaction_ms", "1 quantity")
    small = spark.createDataFrame([(who, item, 5 * DAY, 1) for who, items in (("ann", ("i1", "i2", "i3")), ("bob", ("i2", "i3", "x")))
                                   for item in items], SCHEMA)
    found = C.companions(large.union(small)).collect()
    assert sorted(map(tuple, found)) == [("i1", 1, "i2", 2), ("i1", 2, "i3", 2), ("i2", 1, "i3", 3), ("i2", 2, "i1", 2),
                                         ("i3", 1, "i2", 3), ("i3", 2, "i1", 2)]
