"""Inputs that only larger or less orderly data bring: many items in a category, tables stored as
folders, files out of order, text after a payload. All rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from basketflow.functions import payload, text
from basketflow.operators import ranking, totals
from basketflow.plans import replay, run
from basketflow.streaming.files import OrderFileIngestJob
from tests.oracle import data_dir


def test_ranks_of_many_items(spark, tmp_path):
    items = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("category"), F.format_string("item %d", "id").alias("item_name"),
        F.lit(1.0).alias("price"), F.lit(1).cast("bigint").alias("quantity"),
        (F.pmod(F.xxhash64("id"), F.lit(90_000)) - 1000).cast("double").alias("amount"), F.col("id").alias("transaction_ms"))
    ranking.rank_all_items(items).write.parquet(f"{tmp_path}/ranks")
    order = Window.partitionBy("category").orderBy(F.desc("amount"), "item_name")
    want = items.withColumn("want", F.row_number().over(order)).select("item_name", "want")
    found = spark.read.parquet(f"{tmp_path}/ranks").join(want, "item_name")
    assert found.count() == 400_000 and found.where("rank <> want").isEmpty()


def test_text_after_an_object_is_no_payload(spark):
    good = ['{"a":1}', ' {"a":1} \n', '{"a":"}"}', '{"a":{"b":[1]}}', '{"a":"]}"}']
    bad = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] [{"b":2}', '{"a":1}} {"b":{"c":2}', "[1]", "1", "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    found = {r.v: r.ok for r in rows.select("v", payload.payload_ok(payload.parse_payload(F.col("v")), {}).alias("ok")).collect()}
    assert found == {v: True for v in good} | {v: False for v in bad}


def test_numbers_and_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("3", "2016-11-05 08:30:00"), ("3\r", "2016-11-05 08:30:00\r"), ("3\n", "2016-11-05 08:30:00\n")], "n string, t string")
    found = rows.select(text.strict_int(F.col("n")).alias("n"), text.strict_epoch_millis(F.col("t")).alias("t")).collect()
    assert found[0].n == 3 and found[0].t and [tuple(r) for r in found[1:]] == [(None, None)] * 2


def test_corrections_of_a_null_category(spark):
    have = spark.createDataFrame([("c", "x", 2.0, 3, 6.0, 1)], "category string, item_name string, price double, quantity bigint, amount double, transaction_ms bigint")
    rows = [(1, 1, None, "y", "put", 5.0, 2), (2, 2, None, "y", "add", None, 4), (3, 1, "c", "new", "add", None, 1), (4, 2, "c", "new", "put", 1.0, 1), (5, 3, "c", "new", "add", None, 6)]
    corrections = spark.createDataFrame(rows, "correction_id bigint, applied_at int, category string, item_name string, action string, price double, quantity int") \
        .withColumn("applied_at", F.timestamp_seconds("applied_at"))
    corrected, rejected = totals.apply_corrections(have, corrections)
    assert {(r.category, r.item_name, r.price, r.quantity) for r in corrected.collect()} == {("c", "x", 2.0, 3), (None, "y", 5.0, 6), ("c", "new", 1.0, 7)}
    assert [r.correction_id for r in rejected.collect()] == [3]


def test_enrichment_reads_the_orders_for_one_lookup_at_a_time(spark):
    plan = replay.enriched_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # per lookup one window carries versions between buckets and one orders rows within them
    assert plan.count("Window [last(") <= 4


def _as_folders(spark, root, to, tables):
    for table in tables:
        spark.read.parquet(f"{root}/{table}.parquet").repartition(2).write.parquet(f"{to}/{table}.parquet")


def _rows(df):
    return Counter(str(r) for r in df.collect())


def test_a_file_in_two_parts_is_published_whole_and_once(spark, tmp_path):
    lines = [(i, "orders_1.csv", i, f"ann, tea, 2016-11-05 08:30:0{i}, {i}") for i in range(1, 7)]
    table = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")
    job = lambda: OrderFileIngestJob(spark, f"{tmp_path}/in", "*.parquet", f"{tmp_path}/state", max_files_per_trigger=1)
    for ids in ("line_no in (4, 5)", "line_no in (1, 2, 5, 6)", "line_no in (2, 3)"):
        table.where(ids).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        job().run_to_end()
    assert sorted(r.line_id for r in job().records().collect()) == [1, 2, 3, 4, 5, 6]
