"""Exact nearest vectors by inner product, over an index of pivots and distances.

Each vector is keyed by its nearest pivot and its distance from it. Vectors of one pivot, in order of that
distance, are cut into annuli. A query begins in the annuli that can hold the nearest vectors and goes on to
those that the triangle inequality doesn't exclude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.llm import vectors as vx
from changefeed.llm.scratch import Scratch

PIVOTS = 8


@dataclass(frozen=True)
class PivotIndex:
    """Pivots, and for each the distances at which its vectors are cut into annuli.

    Annuli are numbered from pivot to pivot and outwards.
    """

    space: vx.Space
    pivots: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, space: vx.Space, rows: pa.Table, pivots: int = PIVOTS) -> PivotIndex:
        """Choose pivots far from each other among sampled rows, and cuts that share the rows out evenly."""
        points = space.lifted(space.matrix(rows["vector"]))
        chosen, nearest = [0], np.full(len(points), np.inf)
        while len(chosen) < min(pivots, len(points)):
            nearest = np.minimum(nearest, vx.distances(points, points[chosen[-1:]])[:, 0])
            chosen.append(int(nearest.argmax()))
        far = vx.distances(points, points[chosen])
        own = far.argmin(1)
        annuli = max(vx.LEAST_BLOCKS, 2 * space.rows // vx.BLOCK_ROWS)
        cuts = []
        for pivot in range(len(chosen)):
            inside = far[own == pivot, pivot]
            share = max(1, round(annuli * len(inside) / len(points)))
            cuts.append(np.unique(np.quantile(inside, np.arange(1, share) / share)) if len(inside) else np.zeros(0))
        return cls(space, points[chosen], cuts)

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's annulus and its distance from the pivot."""
        first = np.cumsum([0, *(len(c) + 1 for c in self.cuts)])
        for batch in batches:
            far = vx.distances(self.space.lifted(self.space.matrix(batch["vector"])), self.pivots)
            own = far.argmin(1)
            distance = far[np.arange(len(own)), own]
            annulus = np.zeros(len(own), np.int32)
            for pivot, cuts in enumerate(self.cuts):
                annulus[own == pivot] = first[pivot] + np.searchsorted(cuts, distance[own == pivot], "right")
            columns = [batch["id"], batch["vector"], pa.array(annulus), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "block", "distance"])

    def pivot_of(self, annuli: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum([len(c) + 1 for c in self.cuts]), annuli, "right")


def route(index: PivotIndex, annuli: pa.Table, k: int, further: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send queries to annuli: to the first ones, or `further` to all others that can hold a better vector.

    annuli: `block`, `near`, `far` and `count`. In order of the least distance that the triangle inequality
    leaves open, the first ones are those up to k + 1 vectors. The others count up to the distance of the
    query's `floor`, the k-th best score so far.
    """
    block, near, far, count = (np.asarray(annuli[name]) for name in ("block", "near", "far", "count"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = index.space.matrix(batch["vector"])
            apart = vx.distances(np.column_stack([queries, np.zeros(len(queries))]), index.pivots)[:, index.pivot_of(block)]
            least = np.maximum(np.maximum(near - apart, apart - far), 0)
            order = np.argsort(least, 1, kind="stable")
            before = np.cumsum(count[order], 1) - count[order]
            wanted = np.zeros(least.shape, bool)
            np.put_along_axis(wanted, order, before <= k, 1)
            if further:
                floor = np.asarray(batch["floor"].fill_null(-np.inf), float)
                limit = index.space.distance_of(queries, floor) + index.space.slack
                wanted = ~wanted & (least <= limit[:, None])
            row, column = np.nonzero(wanted)
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(block[column]), batch["id"].take(taken), batch["vector"].take(taken)], ["block", "query", "vector"])

    return send


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the k vectors of the greatest inner product with it: `query_id`, `rank`, the id, `score`.

    Exact for whole numbers as long as products stay below 2^53. Equal scores are ordered by id. Rows of
    the query's own id are left out. Rows take no part where the id or vector is null or a component is
    null, infinite or NaN; a vector shorter than others goes on with zeros. Rows that repeat an id are
    candidates of their own. Without queries or vectors, the result is empty.

    The index learns its pivots from SAMPLE_ROWS rows and holds all. Where vectors lie evenly in many
    dimensions, the triangle inequality excludes little and queries visit nearly all annuli.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    vector = vectors.schema[vector_col].dataType.simpleString()
    schema = f"query {kind}, id {kind}, score double"
    with Scratch(vectors.sparkSession) as scratch:
        rows = vx.usable(vectors, id_col, vector_col)
        asked = vx.usable(queries, id_col, vector_col).dropDuplicates(["id"])
        space, of_queries = vx.measure(rows), vx.measure(asked)
        number = of_queries.rows
        if not (space.rows and number):
            return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
        space = replace(space, size=max(space.size, of_queries.size))
        index = PivotIndex.fit(space, vx.sample(rows))
        keyed = scratch.save(rows.mapInArrow(index.keys, f"id {kind}, vector {vector}, block int, distance double"))
        # One row for each 25,000 vectors or so.
        annuli = keyed.groupBy("block").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.count("*").alias("count")).toArrow()
        points = keyed.select("block", "id", "vector")

        def pick(scores: np.ndarray, block: pa.Table, visitors: pa.Table) -> dict[str, pa.Array]:
            row, column = vx.best(scores, k)
            return {"query": visitors["query"].take(pa.array(row)), "id": block["id"].take(pa.array(column)), "score": pa.array(scores[row, column])}

        def step(source: DataFrame, further: bool) -> DataFrame:
            visits = source.mapInArrow(route(index, annuli, k, further), f"block int, query {kind}, vector {vector}")
            return vx.visit(points, visits, space, number, pick, schema)

        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        first = scratch.save(step(asked, False))
        ranked = first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k)
        floors = ranked.select(F.col("query").alias("id"), F.col("score").alias("floor"))
        found = first.unionByName(step(asked.join(floors, "id", "left"), True))
        top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        return scratch.keep(top.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
