"""Exact nearest neighbours by inner product, over Voronoi cells.

Vectors are dealt to the nearest of a few pivots. A cell's summary (its radius
around the pivot) bounds the inner product of a query with anything in it, and
a query's scores with the pivots, which are vectors themselves, give a score
that its k-th neighbour reaches at least. A query goes only to cells that can
still matter; there it is compared with all vectors, and the best of each
comparison are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basketflow.llm.saved import saved, table

#: Least number of pivots; from 65,536 vectors on, an eighth of the root of their number.
PIVOTS = 32
#: Vectors and queries compared at once.
ROWS, QUERIES = 1024, 256
#: Rows in a slice of a cell. Each slice is packed and searched on its own.
SLICE_ROWS = 200_000


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null for vectors with null or non-finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2 ** 53 else a @ b.T


def _dealing(pivots: np.ndarray) -> Callable:
    """Add each vector's nearest pivot and its distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = pivots.astype(float)
        for batch in batches:
            x = _matrix(batch.column("vec"), p.shape[1]).astype(float)
            square = (p * p).sum(1) - 2 * x @ p.T
            cell = square.argmin(1) if len(x) else np.zeros(0, np.int64)
            distance = np.sqrt(((x - p[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vec"), pa.array(cell, pa.int32()), pa.array(distance)],
                names=["vec_id", "vec", "cell", "distance"])
    return run


def _packing(width: int) -> Callable:
    """Blocks of vectors of one slice, from rows sorted by cell and slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, parts, ids = (batch.column(name).to_numpy() for name in ("cell", "slice", "vec_id"))
            vectors = _matrix(batch.column("vec"), width)
            cuts = [0, *(np.flatnonzero((np.diff(cells) != 0) | (np.diff(parts) != 0)) + 1).tolist(), len(cells)]
            for a, b in zip(cuts, cuts[1:]):
                for k in range(a, b, ROWS):
                    to = min(b, k + ROWS)
                    yield pa.RecordBatch.from_pydict({"cell": pa.array([cells[k]], pa.int32()), "slice": pa.array([parts[k]], pa.int32()),
                                                      "ids": [ids[k:to].tobytes()], "vectors": [vectors[k:to].tobytes()]})
    return run


def _asking(pivot_ids: np.ndarray, pivots: np.ndarray, cells: list[tuple[int, float]], k: int) -> Callable:
    """Blocks of queries, once for every cell that may hold one of their best ``k``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                part = batch.slice(at, QUERIES)
                ids, q = part.column("vec_id").to_numpy(), _matrix(part.column("vec"), pivots.shape[1])
                near = products(q, pivots)
                rivals = np.where(ids[:, None] == pivot_ids, np.iinfo(np.int64).min, near)
                floor = np.sort(rivals, 1)[:, -k].astype(float) if len(pivot_ids) > k else np.full(len(ids), -np.inf)
                length = np.sqrt((q.astype(float) ** 2).sum(1))
                for cell, radius in cells:
                    bound = near[:, cell] + length * radius
                    ask = bound + 1e-9 * np.abs(bound) + 1 >= floor
                    if ask.any():
                        yield pa.RecordBatch.from_pydict({"cell": pa.array([cell], pa.int32()), "query_ids": [ids[ask].tobytes()],
                                                          "queries": [q[ask].tobytes()]})
    return run


def _solving(width: int, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name: np.frombuffer(batch.column(name)[row].as_buffer(), np.int64)
                ids, query_ids = read("ids"), read("query_ids")
                score = products(read("queries").reshape(-1, width), read("vectors").reshape(-1, width))
                order = np.argsort(ids, kind="stable")
                # a stable sort of falling scores leaves ties in order of id; one more than k, as the query may be among them
                best = order[np.argsort(-score[:, order], 1, kind="stable")[:, :k + 1]]
                who = np.repeat(np.arange(len(query_ids)), best.shape[1])
                best = best.ravel()
                other = ids[best] != query_ids[who]
                yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (query_ids[who], ids[best], score[who, best])],
                                                 names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``vec`` of whole numbers) with the highest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a query never finds its own id. Null vectors and
    null ids take no part; a shorter vector counts as ending in zeros. Sums must
    fit 64 bits."""
    rows = saved(vectors.where("vec_id is not null and vec is not null").select(F.col("vec_id").cast("long"), "vec"), "nearest")
    width, total = rows.agg(F.max(F.size("vec")), F.count("*")).first()
    spark = vectors.sparkSession
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, width)
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(PIVOTS, math.isqrt(total) // 8)).toArrow()
    pivot_ids, pivots = chosen["vec_id"].to_numpy(), _matrix(chosen["vec"].combine_chunks(), width)
    dealt = saved(rows.mapInArrow(_dealing(pivots), "vec_id long, vec array<long>, cell int, distance double"), "nearest")
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
    slices = [1] * len(pivots)
    for c in cells:
        slices[c["cell"]] = -(-c["n"] // SLICE_ROWS)
    n_slices = F.get(F.lit(slices), F.col("cell"))
    dealt = dealt.withColumn("slice", F.pmod(F.xxhash64("vec_id"), n_slices).cast("int"))
    data = dealt.repartition("cell", "slice").sortWithinPartitions("cell", "slice").mapInArrow(
        _packing(width), "cell int, slice int, ids binary, vectors binary")
    asked = dealt.where(is_query).repartition("cell", "slice").mapInArrow(
        _asking(pivot_ids, pivots, [(c["cell"], c["radius"]) for c in cells], k), "cell int, query_ids binary, queries binary")
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    # a merge join: Spark can't tell that each query goes to many cells, and would send all of them to every task
    found = data.join(asked.hint("merge"), ["cell", "slice"]).mapInArrow(_solving(width, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vec"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
