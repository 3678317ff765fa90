"""Exact top-k search by inner product: a nearest-neighbour join over Voronoi
cells.

Vectors are grouped by their nearest pivot.  From each cell's summary (how far
its farthest and its k nearest members lie from the pivot) follow two bounds
for a query: the highest score any member can have, and a score that k members
reach for certain.  A query only travels to cells that can still hold one of
its k best; there, plain matrix products find them.  Large cells and large
query groups are split into blocks, so one frequent vector never fills a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurepanel.sources.workspace import reliable_checkpoint

# Rounding of the bounds, relative to the sizes involved.
_SLACK = 1e-9


def scaled_vector(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as doubles; null where the vector is
    null or has a null or non-finite component."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 64, block: int = 20_000) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of doubles); rows where
    either is null take no part, and shorter vectors count as ended by zeros.
    A query is never matched with rows of its own id; if a query's id is
    repeated, the smallest of its vectors is the query.  Ties go to the smaller
    id.  Returns query_id, rank (from 1), vec_id and score; queries without any
    partner have no row.  Scores are exact below 2**53.

    ``pivots`` bounds what is kept of the cells on the driver, ``block`` how
    many rows of each side one task compares.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").withColumn("is_query", is_query)
    width = vectors.agg(F.max(F.size("vector"))).head()[0] or 0
    result = "query_id long, vec_id long, score long"
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    zeros = F.array_repeat(F.lit(0.0), width)
    vectors = vectors.withColumn("vector", F.slice(F.concat("vector", zeros), 1, width))

    # Pivots are chosen by hash, whatever the order of the rows.
    chosen = vectors.select("vector").orderBy(F.xxhash64("vec_id"), "vector").limit(pivots).collect()
    centre = np.unique(np.array([row.vector for row in chosen]), axis=0)

    def place(batches):
        """Adds the nearest pivot and the distance from it."""
        for batch in batches:
            x = _matrix(batch.column("vector"))
            squares = (x**2).sum(axis=1)[:, None] - 2 * x @ centre.T + (centre**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            far = np.sqrt(((x - centre[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(far)], [*batch.schema.names, "cell", "far"])

    placed = reliable_checkpoint(
        vectors.select("vec_id", "vector", "is_query").mapInArrow(place, "vec_id long, vector array<double>, is_query boolean, cell int, far double")
    )
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).toPandas()
    # The k + 1 members nearest to each pivot: one may be the query itself.
    nearest = placed.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("part")).agg(F.min("far").alias("far"))
    order = Window.partitionBy("cell").orderBy("far")
    near = nearest.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k + 1).select("cell", "far").toPandas()
    cells, sizes, radius = (summary[c].to_numpy() for c in ("cell", "n", "radius"))
    slices = dict(zip(cells.tolist(), np.ceil(sizes / block).astype(int).tolist(), strict=True))

    queries = placed.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(queries.count() / block))

    def route(batches):
        """Sends each query to all parts of the cells that can still matter."""
        for batch in batches:
            q = _matrix(batch.column("vector"))
            length = np.sqrt((q**2).sum(axis=1))[:, None]
            slack = _SLACK * (1 + length * np.sqrt((centre**2).sum(axis=1).max() + radius.max() ** 2))
            sure = q @ centre[near["cell"]].T - length * near["far"].to_numpy()
            sure = -np.sort(-sure, axis=1)[:, k, None] if sure.shape[1] > k else np.full((len(q), 1), -np.inf)
            most = q @ centre[cells].T + length * radius
            rows, columns = np.nonzero(most + slack >= sure - slack)
            parts = np.array([slices[c] for c in cells.tolist()])[columns]
            rows, columns = np.repeat(rows, parts), np.repeat(columns, parts)
            part = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)
            sent = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cells[columns], pa.int32()), pa.array(part, pa.int32())], ["vec_id", "vector", "cell", "part"])

    def with_block(df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    asked = with_block(queries.mapInArrow(route, "vec_id long, vector array<double>, cell int, part int"))
    parts = F.create_map(*(F.lit(int(x)) for item in slices.items() for x in item))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), parts[F.col("cell")]).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = placed.select("vec_id", "vector", "cell", part.alias("part"), every_block.alias("block"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best k of one block of data for one block of queries."""
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(left) and len(right):
            right = right.sort_by("vec_id")
            ids, x = right["vec_id"].to_numpy(), _matrix(right["vector"])
            asked_ids, q = left["vec_id"].to_numpy(), _matrix(left["vector"])
            for at in range(0, len(q), 500):
                scores = q[at : at + 500] @ x.T
                own = asked_ids[at : at + 500]
                scores[own[:, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for query, row, cut in zip(own, scores, least, strict=True):
                    above = np.flatnonzero(row > cut)
                    best = np.append(above, np.flatnonzero(row == cut)[: k - len(above)])
                    best = best[np.isfinite(row[best])]
                    out.append((np.full(len(best), query), ids[best], row[best].astype(np.int64)))
        columns = [np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    unit = ["cell", "part", "block"]
    local = asked.groupBy(*unit).cogroup(held.groupBy(*unit)).applyInArrow(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
