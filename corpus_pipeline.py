"""From raw documents to token files: the stages of a training corpus, in order.

``STAGES`` names each stage and its function of ``(spark, docs, sf_dir)``. Every
stage works on all that the one before kept and, but for the last, returns the
columns it was given. ``run`` writes each stage's result to the shared
checkpoint folder and reads it back for the next, so a failure never repeats
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm import language, leaks, mixing, near_copies, token_files
from basketflow.llm.saved import saved, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled documents teach, letterless ones included."""
    model = language.fit(docs)
    rows = docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    kept = language.identify(rows, model, ["text", "row"]).where("not rejected")
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    kept = near_copies.near_copies(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null")).select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards more even shares of sources, languages and topics."""
    rows = docs.select("doc_id", "text", "source", "lang", mixing.topic(F.coalesce("text", F.lit(""))).alias("topic"),
                       F.struct(*docs.columns).alias("row"))
    return mixing.mix(rows).where("kept").select("row.*")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list each document's place in them."""
    return token_files.tokenized(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark leaks", without_benchmark),
    ("mixture", mixed),
    ("token files", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
