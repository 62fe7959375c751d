"""Versions as of a moment, on made-up orders."""

import pytest

from basketflow.operators import asof as A
from basketflow.operators import enrich as E


@pytest.mark.parametrize("key_rows", [A.KEY_ROWS, 20, 0])
def test_busy_and_quiet_keys_see_the_same_versions(spark, monkeypatch, key_rows):
    """``ann`` orders most and ``bob`` changes most; with 0 rows to a key, every timeline is split."""
    monkeypatch.setattr(A, "KEY_ROWS", key_rows)
    times = {"ann": range(0, 4000, 40), "bob": range(5, 4000, 900), "cat": [7, 3000], None: [9, 2000]}
    changes = {"ann": [30, 1500, 1501, 3900], "bob": range(100, 4000, 70), "cat": [10]}
    orders = [(0, n, who, t) for n, (who, t) in enumerate((who, t) for who, ts in times.items() for t in ts)]
    versions = [(0, n, who, t, t % 4 == 1) for n, (who, t) in enumerate((who, t) for who, ts in changes.items() for t in ts)]
    log = spark.createDataFrame(orders, "topic_partition int, record_offset long, record_key string, t long").selectExpr(
        "* except (t)", "timestamp_seconds(t) record_time", "t")
    shoppers = spark.createDataFrame(versions, "topic_partition int, record_offset long, user_name string, t long, deleted boolean").selectExpr(
        "* except (t)", "timestamp_seconds(t) record_time", "'x' user_address", "'f' gender", "cast(t as int) age")
    want = set()
    for _, n, who, t in orders:
        last = max((v for v in changes.get(who, []) if v <= t), default=None)
        want.add((n, None if last is None or last % 4 == 1 else last))
    found = E.asof_users(log, shoppers).select("record_offset", "age")
    assert sorted(map(str, found.collect())) == sorted(f"Row(record_offset={n}, age={age})" for n, age in want)
    done = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ("_seed" in done) == (key_rows <= 20)  # versions are only carried from bucket to bucket for busy keys
