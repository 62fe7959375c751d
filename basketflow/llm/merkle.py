"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per group, in a given order. Runs of ``width``
neighbours are hashed into their parent until one node is left, the group's
root; the groups' roots, in the order of the groups, are the leaves of a last
tree, whose root stands for the whole dataset. With the digests beside its path
(its proof), any row can be checked against that root without reading others.

Every level is a self-join: each node is sent to the computed places of its
siblings, and the first node of a run then makes the parent. All groups' trees
grow at once, so there are as many levels as the largest group needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basketflow.llm.saved import saved, table

WIDTH = 8


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """The digest of a row's values: each with its length before it, so that no two rows are written alike; null is ``-``."""
    text = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` (0, 1, 2, ...) within ``tree`` in the given order, and the tree's size ``n``.

    Rows are sorted over all tasks and numbered within each; the numbers of rows
    per task and tree, a small table, say where each task's part of a tree begins."""
    placed = saved(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumn("seq", F.monotonically_increasing_id()).withColumn("part", F.shiftright("seq", 33)), "merkle")
    parts = placed.groupBy(tree, "part").agg(F.min("seq").alias("low"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    parts = parts.select(tree, "part", (before - F.col("low")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return placed.join(parts, [tree, "part"]).withColumn("at", F.col("seq") + F.col("shift")).drop("seq", "part", "shift")


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the digests of the others in their run, in order, as ``siblings``."""
    slot, shift = F.col("at") % width, F.col("shift")
    place = F.col("at").bitwiseXOR(shift) if width == 2 else F.col("at") - slot + (slot + shift) % width
    sent = (nodes.where("n > 1").select("tree", "at", "digest", F.explode(F.sequence(F.lit(1), F.lit(width - 1)).cast("array<long>")).alias("shift"))
            .select("tree", place.alias("at"), F.struct(F.col("at").alias("from"), "digest").alias("sibling")))
    kept = [F.first(c).alias(c) for c in nodes.columns if c not in ("tree", "at")]
    return (nodes.join(sent, ["tree", "at"], "left").groupBy("tree", "at").agg(*kept, F.sort_array(F.collect_list("sibling")).alias("siblings"))
            .withColumn("siblings", F.col("siblings.digest")))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def _joined(siblings: Column) -> Column:
    return F.array_join(F.transform(siblings, _hex), "")


def _parents(level: DataFrame, width: int) -> DataFrame:
    """What the first node of each run makes of it; the last node of a finished tree stays as it is."""
    made = F.unhex(digest(_hex(F.col("digest")), _joined(F.col("siblings"))))
    return level.where(F.col("at") % width == 0).select(
        "tree", F.floor(F.col("at") / width).alias("at"), F.ceil(F.col("n") / width).alias("n"),
        F.when(F.col("n") > 1, made).otherwise(F.col("digest")).alias("digest"))


def _grown(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels over ``nodes`` (``tree``, ``at``, ``n``, ``digest``), lowest first, and the last node of every tree."""
    most, levels = nodes.agg(F.max("n")).first()[0] or 0, []
    while most > 1:
        levels.append(saved(_with_siblings(nodes, width), "merkle"))
        nodes, most = _parents(levels[-1], width), -(-most // width)
    return levels, nodes


def _handed_down(levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """The lowest level with the columns of ``tops`` (``tree``, ``at`` and more) and each node's steps before their ``proof``."""
    for level in reversed(levels):
        above = tops.select(F.col("tree").alias("in_tree"), F.col("at").alias("above"), *(c for c in tops.columns if c not in ("tree", "at")))
        step = F.array(F.struct((F.col("at") % width).cast("int").alias("slot"), "siblings"))
        own = F.when(F.col("n") > 1, step).otherwise(F.slice(step, 1, 0))
        tops = (level.join(above, (F.col("tree") == F.col("in_tree")) & (F.floor(F.col("at") / width) == F.col("above")))
                .withColumn("proof", F.concat(own, "proof")).drop("in_tree", "above", "siblings", "n", "digest"))
    return tops


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str, width: int = WIDTH) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all, and a ``proof``: their place and siblings on every level.

    ``leaf`` names the column of row digests in hex. Nulls in ``group`` form a group
    of their own, the first; nulls in ``order`` come first; rows that tie are
    ordered by their digest. Repeated rows are leaves each. No rows give no rows."""
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)),
                         F.unhex(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    # written first, as sorting over all tasks reads its input twice
    nodes = numbered(saved(leaves, "merkle"), "tree", [*(f"order_{i}" for i in range(len(order))), "digest"])
    nodes = saved(nodes.select("tree", "at", "n", "digest", "row"), "merkle")
    levels, tops = _grown(nodes, width)
    groups = numbered(tops.select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
    groups = saved(groups.select(F.col("all").alias("tree"), "at", "n", "digest", F.struct(F.col("tree").alias("name"), "digest").alias("group")), "merkle")
    group_levels, top = _grown(groups, width)
    no_steps = F.array().cast("array<struct<slot:int,siblings:array<binary>>>")
    top = top.select("tree", "at", _hex(F.col("digest")).alias("root"), no_steps.alias("proof"))
    named = _handed_down(group_levels, top, width) if group_levels else groups.join(top, ["tree", "at"])
    tops = saved(named.select(F.col("group.name").alias("tree"), F.lit(0).cast("long").alias("at"), _hex(F.col("group.digest")).alias("subroot"),
                              "root", "proof"), "merkle")
    found = _handed_down(levels, tops, width) if levels else nodes.join(tops, ["tree", "at"])
    return found.select("row.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    def up(node: Column, step: Column) -> Column:
        siblings, slot = step["siblings"], step["slot"]
        return digest(_joined(F.slice(siblings, F.lit(1), slot)), node, _joined(F.slice(siblings, slot + 1, F.size(siblings))))
    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's up to the root's."""
    return digest(_joined(F.flatten(proof["siblings"])))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by language, with a trial: a third of them have their capitals lowered, which the root must show."""
    docs = table(spark, root, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    leaves = docs.select("doc_id", "lang", record_digest(*before, F.col("text")).alias("leaf"),
                         F.when(altered, record_digest(*before, lowered)).alias("altered"))
    found = manifest(leaves, "lang", ["doc_id"], "leaf")
    refolded = found.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    return refolded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                           (F.col("folded_root") == F.col("root")).alias("verified"))
