"""Run a job and write its output table, with its quarantine beside it.

    python -m basketflow.plans.run <job> <data_root> <output_folder> [--master local[8]]

Record logs (``publish_*``) are written partitioned by ``topic_partition``,
as a broker lays out a topic; other outputs are plain Parquet. Jobs that drop
malformed input also write the dropped rows to ``<output_folder>/_quarantine``
(corrupt records, rejected export lines, rejected corrections), so nothing is
lost silently. The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.publish import write_log
from basketflow.plans import files, replay, streams
from basketflow.session import build_session
from basketflow.sources import records

Job = Callable[[SparkSession, str], DataFrame]

#: Functions whose job has another name.
_NAMES = {"record_event_times": records.record_event_times_job}
#: What a job leaves out, where that is not the corrupt records or rejected lines of its input.
_QUARANTINES: dict[str, Job | None] = {
    "corrupt_records": None,
    "rejected_lines": None,
    "rejected_adjustments": None,
    "apply_total_adjustments": replay.rejected_adjustments,
    "corrected_leaderboard": replay.rejected_corrections,
}


def find(job: str) -> tuple[Job, Job | None]:
    """The function of a job and that of its quarantine, if it has one."""
    for module, quarantine in ((records, records.corrupt_records), (replay, records.corrupt_records),
                               (files, files.rejected_lines), (streams, None)):
        function = _NAMES.get(job) or getattr(module, job, None)
        if not job.startswith("_") and getattr(function, "__module__", None) == module.__name__:
            return function, _QUARANTINES.get(job, quarantine)
    raise ValueError(f"no job is named {job}")


def run(spark: SparkSession, job: str, root: str, out: str) -> None:
    """Run ``job`` over ``root`` and write its output (and quarantine) under ``out``."""
    out = out.rstrip("/")
    function, quarantine = find(job)
    if job.startswith("publish_"):
        write_log(function(spark, root), out, mode="errorifexists")
    else:
        function(spark, root).write.parquet(out)
    if quarantine:
        quarantine(spark, root).write.parquet(f"{out}/_quarantine")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_root")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.job, args.data_root, args.output)


if __name__ == "__main__":
    main()
