"""Spark session settings the jobs rely on, and where jobs keep durable state.

Every job assumes a UTC session: epoch milliseconds, window starts and the
fixed event times of record kinds are all defined in UTC.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs expect. Adaptive execution re-plans joins at run
#: time (broadcast when a side turns out small, split skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.retainedExecutions": "1",
}


def build_session(master: str | None = None, app_name: str = "basketflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and saved state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder,
    or ``spark.sql.streaming.checkpointLocation``).
    On a cluster jobs never fall back to a machine-local folder: state must
    live where every executor and a restarted driver can reach it. A session
    that runs on one machine alone gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running "
            "stateful jobs")
    return root.rstrip("/")


def fresh_state_dir(spark: SparkSession, job: str) -> str:
    """A new, unique state folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/basketflow/{job}/{uuid.uuid4().hex}"


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 1 << 30, minimum: int = 200,
                           maximum: int = 100_000) -> int:
    """A ``spark.sql.shuffle.partitions`` value for jobs reading
    ``input_bytes``: one partition per ``target_bytes`` of input (the jobs'
    map-side aggregation and projection shuffle well under their input),
    between ``minimum`` and ``maximum`` so the shuffle's block count stays
    manageable. Adaptive execution then coalesces partitions that turn out
    small and splits skewed ones."""
    return min(maximum, max(minimum, -(-input_bytes // target_bytes)))


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Settings for a large run: shuffle width from the input size, 256 MiB
    scan splits, and adaptive skew handling for hot keys that escape the
    jobs' own spreading."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
