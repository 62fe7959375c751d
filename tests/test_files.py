"""Export-file jobs: the SQL oracle, and brute-force checks of publishing."""

import json

import pytest
from basketflow.plans import files_sql as SQL


def java_hash31(key: str) -> int:
    """Plain re-statement of the 32-bit string hash over UTF-16 code units."""
    h = 0
    data = key.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h & 0x7FFFFFFF


def test_hash_check_values(spark):
    from pyspark.sql import functions as F
    from basketflow.functions.text import java_string_hash31
    keys = ["Marlo_vip7", "orvix-x1-hot", "", "Jack", "北京", "x\U0001F600y", "polygenelubricants"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string")
           .select(java_string_hash31(F.col("k"))).collect()]
    assert got == [java_hash31(k) for k in keys]
    assert got[:3] == [2118644216, 1532854276, 0]
