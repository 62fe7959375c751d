"""Sampling documents so that their tokens match target shares per source, language and topic.

Token totals per combination of the three are raked by iterative proportional
fitting until every marginal meets its target. A combination's fitted share of
its own tokens is the probability with which its documents are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.saved import saved, table
from basketflow.session import fresh_state_dir

DIMENSIONS = ("source", "lang", "topic")
#: So many combinations or fewer are raked in memory and go to every task; more are raked as a table.
FEW_CELLS = 50_000
#: Topics by the first pattern found in the text.
TOPICS = (("licence", r"(?i)\blicen[cs]ed?\b|all rights reserved"), ("contact", r"[\w.]@[\w.]|https?://"),
          ("symbols", r"[#$%&*!]{2}"))


def topic(text: Column) -> Column:
    """The topic of a text: the first of ``TOPICS`` whose pattern occurs, else ``prose``."""
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 500) -> np.ndarray:
    """The share of each cell to keep, in 0 to 1, so that kept tokens meet every marginal target.

    ``codes`` has the value number of each cell per dimension, ``targets`` the
    tokens wanted per value. A cell cannot give more than it has: where that
    makes a target unreachable, the closest reachable shares result."""
    keep = np.ones(len(tokens))
    for _ in range(rounds):
        before = keep
        for code, target in zip(codes, targets, strict=True):
            now = np.bincount(code, keep * tokens, len(target))
            keep = np.minimum(1.0, keep * np.divide(target, now, out=np.ones(len(target)), where=now > 0)[code])
        if np.abs(keep - before).max(initial=0) < 1e-10:
            break
    return keep


def rake_table(cells: DataFrame, rounds: int = 500) -> DataFrame:
    """``cells`` (see ``_cells``) with the ``probability`` that ``rake`` gives, for any number of them."""
    spark, made = cells.sparkSession, None
    cells = cells.withColumn("probability", F.lit(1.0))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("probability"))
        for dim in DIMENSIONS:
            now = cells.groupBy(f"{dim}_group").agg(F.sum(F.col("probability") * F.col("tokens")).alias("now"))
            factor = F.when(F.col("now") > 0, F.col(f"{dim}_target") / F.col("now")).otherwise(1.0)
            cells = cells.join(now, f"{dim}_group").withColumn("probability", F.least(F.lit(1.0), F.col("probability") * factor)).drop("now")
            path = fresh_state_dir(spark, "mixing")
            cells.write.parquet(path)
            cells = spark.read.schema(cells.schema).parquet(path)
            if made:  # the step before is not needed again
                old = spark._jvm.org.apache.hadoop.fs.Path(made)
                old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
            made = path
        moved = cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0]
        cells = cells.drop("before")
        if moved is None or moved < 1e-10:
            break
    return cells


def tempered(totals: np.ndarray, temperature: float) -> np.ndarray:
    """Shares moved from proportional (1) towards equal (0)."""
    powers = np.where(totals > 0, np.maximum(totals, 1e-9) ** temperature, 0)
    return powers / max(powers.sum(), 1e-9)


def mix(docs: DataFrame, targets: dict[str, dict[str | None, float]] | None = None, kept_share: float = 0.6,
        temperature: float = 0.8, seed: int = 17) -> DataFrame:
    """Add ``tokens``, ``probability`` and ``kept`` to ``docs``, which has ``doc_id``, ``text``, ``source``, ``lang``, ``topic``.

    Columns of ``docs`` that have the names of the added ones are replaced.

    ``targets`` gives the share of kept tokens per value of a dimension, with
    ``other`` for all values not named; without it, every value's share is its
    observed one, moved from proportional (``temperature`` 1) towards equal (0). ``kept_share`` of all tokens is kept
    in expectation. Null is a value like any other. Documents without tokens go
    with their combination. The draw depends on ``doc_id`` and ``seed`` alone,
    so a repeated run keeps the same documents."""
    docs = docs.drop("tokens", "probability", "kept")
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")
    rows = docs.select(*DIMENSIONS, tokens)
    cells = _cells(rows, targets or {}, kept_share, temperature)
    if cells.count() <= FEW_CELLS:
        few = cells.toPandas()
        codes, wanted = [], []
        for dim in DIMENSIONS:
            code, values = pd.factorize(few[f"{dim}_group"])
            wanted.append(np.zeros(len(values)))
            wanted[-1][code] = few[f"{dim}_target"]
            codes.append(code)
        few["probability"] = rake(few["tokens"].to_numpy(float), codes, wanted)
        fitted = F.broadcast(docs.sparkSession.createDataFrame(
            few[[*(f"{d}_key" for d in DIMENSIONS), "probability"]], ", ".join([*(f"{d}_key string" for d in DIMENSIONS), "probability double"])))
    else:
        fitted = rake_table(cells).select(*(f"{d}_key" for d in DIMENSIONS), "probability")
    # qualified names, as the documents may have columns named like the keys
    same = [_key(f"docs.{d}") == F.col(f"fitted.{d}_key") for d in DIMENSIONS]
    draw = F.pmod(F.xxhash64("docs.doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return docs.alias("docs").join(fitted.alias("fitted"), same, "left").select(
        "docs.*", tokens, "fitted.probability", (draw < F.col("fitted.probability")).alias("kept"))


def _key(dim: str) -> Column:
    """A value as a string that is never null, nor equal to the group ``other``."""
    return F.coalesce(F.concat(F.lit("="), F.col(dim)), F.lit("null"))


def _cells(rows: DataFrame, targets: dict, kept_share: float, temperature: float) -> DataFrame:
    """``tokens`` per combination of values, with each value's ``_key``, the ``_group`` it shares a target with, and that ``_target`` in tokens."""
    cells = saved(rows.groupBy(*(_key(d).alias(f"{d}_key") for d in DIMENSIONS)).agg(F.sum("tokens").alias("tokens")), "mixing")
    kept = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for dim in DIMENSIONS:
        key, group = f"{dim}_key", f"{dim}_group"
        if dim in targets:
            named = rows.sparkSession.createDataFrame(
                [("null" if v is None else v if v == "other" else f"={v}", float(x)) for v, x in targets[dim].items()], f"{group} string, share double")
            cells = cells.join(named.select(F.col(group).alias(key), group), key, "left").withColumn(group, F.coalesce(group, F.lit("other")))
            shares = cells.select(group).distinct().join(named, group, "left").select(group, F.coalesce("share", F.lit(0.0)).alias("share"))
        else:
            cells = cells.withColumn(group, F.col(key))
            shares = cells.groupBy(group).agg(F.sum("tokens").cast("double").alias("t")).select(
                group, F.when(F.col("t") > 0, F.pow("t", F.lit(temperature))).otherwise(0.0).alias("share"))
        total = shares.agg(F.sum("share")).first()[0] or 1.0
        cells = cells.join(shares.select(group, (F.col("share") * (kept / total)).alias(f"{dim}_target")), group)
    return saved(cells, "mixing")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its topic, its probability of being kept and whether it is."""
    docs = table(spark, root, "documents").select("doc_id", "source", "lang", "text", topic(F.coalesce("text", F.lit(""))).alias("topic"))
    return mix(docs).drop("text")
