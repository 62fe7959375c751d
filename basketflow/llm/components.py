"""Connected components of a table of links, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketflow.llm.saved import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``links`` (``a``, ``b``).

    Each round points neighbours at the smallest node they can see, so stars
    form in a few rounds even from long chains. Rounds are written tables: no
    link reaches the driver, and a node with very many links is split by the
    joins. Self-links and repeated links are harmless; no links give no rows."""
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(),
                  "components")
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        large = _towards_least(both, F.col("u") > F.col("v"))
        small = saved(_towards_least(large, F.lit(True)), "components")
        changed = small.exceptAll(edges).limit(1).count() or edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                edges.select("u", "u").distinct())


def _towards_least(edges: DataFrame, moved) -> DataFrame:
    """Link the neighbours that ``moved`` selects, and each node itself, to its least neighbour."""
    least = edges.groupBy("v").agg(F.min("u").alias("u")).select(
        F.col("v").alias("of"), F.least("u", "v").alias("least"))
    near = edges.where(moved).join(least, F.col("v") == F.col("of")).select(F.col("u").alias("v"), F.col("least").alias("u"))
    own = least.select(F.col("of").alias("v"), F.col("least").alias("u"))
    return near.union(own).where("v <> u").distinct()
