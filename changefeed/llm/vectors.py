"""Vectors of DataFrame rows as numpy matrices, with distances in which a greater inner product is nearer.

The triangle inequality needs distances, but searches ask for inner products. So each indexed vector x gets
one more component, the root of `reach`^2 - |x|^2, where `reach` is the length of the longest. A query q gets
a 0 there. Its squared distance from x is then |q|^2 + reach^2 - 2 q.x.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors of one block, which a single task compares with the queries that visit it, and queries of one visit.
BLOCK_ROWS = 50_000
#: Blocks that small tables are dealt to as well, so that many tasks share the work.
LEAST_BLOCKS = 24
#: Rows that an index learns its shape from. Every row is then indexed.
SAMPLE_ROWS = 4096
#: Scores that a task holds at once.
_SCORES = 4_000_000


@dataclass(frozen=True)
class Space:
    """Number of vectors, their components (shorter vectors go on with zeros) and the greatest length."""

    rows: int
    size: int
    reach: float

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """One row for each vector of an Arrow list column."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        sizes = np.asarray(pc.list_value_length(column))
        out = np.zeros((len(column), self.size))
        out[np.arange(self.size) < sizes[:, None]] = np.asarray(column.flatten())
        return out

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors with their additional component."""
        rest = np.maximum(self.reach**2 - (vectors**2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def distance_of(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance between each query and vectors of the given inner product with it."""
        return np.sqrt(np.maximum((queries**2).sum(1) + self.reach**2 - 2 * scores, 0))

    @property
    def slack(self) -> float:
        """More than rounding can change a distance by."""
        return 1e-6 * (self.reach + 1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of `a` from each of `b`."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(1)) for row in b], 1) if len(b) else np.zeros((len(a), 0))


def usable(rows: DataFrame, id_col: str, vector_col: str, **others: str) -> DataFrame:
    """id, vector and other columns of the rows whose vector has no null and no infinite component or NaN."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    found = rows.filter(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    return found.select(F.col(id_col).alias("id"), vector.alias("vector"), *(F.col(c).alias(name) for name, c in others.items()))


def measure(rows: DataFrame) -> Space:
    """The space that holds all vectors."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    row = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    return Space(row[0], row[1] or 0, float(np.sqrt(row[2] or 0)))


def sample(rows: DataFrame, size: int = SAMPLE_ROWS) -> pa.Table:
    """At most `size` rows, chosen by the hashes of their ids."""
    return rows.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k greatest scores, in order; of equal ones the first. -inf never counts."""
    least = np.full(len(scores), -np.inf)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, 1)[:, -k]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


#: Finds, for some visitors, what a block holds: (scores, the block's rows, the visitors) to Arrow columns.
Pick = Callable[[np.ndarray, pa.Table, pa.Table], dict[str, pa.Array]]


def visit(points: DataFrame, visits: DataFrame, space: Space, queries: int, pick: Pick, schema: str) -> DataFrame:
    """Compare each visitor with all vectors of the blocks that it visits.

    points: `block`, `id`, `vector` and more; visits: `block`, `query`, `vector` and more. A block with more
    than BLOCK_ROWS rows, as copies make one, is dealt to several tasks. So are visitors beyond that number,
    of which there are `queries`. A vector is never compared with the visitor of the same id.
    """
    spark = points.sparkSession
    sizes = {row.block: row["count"] for row in points.groupBy("block").count().filter(F.col("count") > BLOCK_ROWS).collect()}
    crowded = spark.createDataFrame([(block, -(-rows // BLOCK_ROWS)) for block, rows in sizes.items()], "block int, parts int")
    parts = F.coalesce("parts", F.lit(1))
    waves = -(-queries // BLOCK_ROWS) or 1
    points = points.join(F.broadcast(crowded), "block", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).drop("parts")
    points = points.withColumn("wave", F.explode(F.sequence(F.lit(0), F.lit(waves - 1))))
    visits = visits.join(F.broadcast(crowded), "block", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    visits = visits.withColumn("wave", F.pmod(F.xxhash64("query"), F.lit(waves)).cast("int"))

    def compare(block: pa.Table, visitors: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        vectors, ids = space.matrix(block["vector"]), np.asarray(block["id"])
        step = max(1, _SCORES // max(len(ids), 1))
        found = []
        for start in range(0, max(len(visitors), 1), step):
            some = visitors.slice(start, step)
            own = np.asarray(some["query"])
            scores = space.matrix(some["vector"]) @ vectors.T
            first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
            for row in np.flatnonzero(first < last):
                scores[row, first[row] : last[row]] = -np.inf
            found.append(pa.table(pick(scores, block, some)))
        return pa.concat_tables(found)

    keys = ["block", "part", "wave"]
    return points.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(compare, schema)
