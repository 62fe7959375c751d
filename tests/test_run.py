"""The command-line runner writes the job output and its quarantine."""

import os
import tempfile

from basketflow.plans.run import run
from tests.oracle import data_dir


def test_run_writes_output_and_quarantine(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    run(spark, "category_top_items", data_dir("odd"), out)
    assert spark.read.parquet(out).count() > 0
    assert spark.read.parquet(f"{out}/_quarantine").count() > 0
