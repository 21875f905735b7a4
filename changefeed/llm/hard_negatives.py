"""Hard negatives: vectors of another label that are nearly as near to an anchor as one of its own label.

They are found through a multiway hyperplane tree. Each node has split points, and each vector goes down to
its nearest one. Each split point keeps the range of distances from it to the vectors of every sibling. An
anchor with a window of wanted distances passes over all subtrees whose ranges can't meet that annulus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.llm import vectors as vx
from changefeed.llm.scratch import Scratch

#: Split points of a node.
FANOUT = 6


@dataclass
class Node:
    """Split points with a child each: another node, or the number of a leaf.

    `low[i, j]` and `high[i, j]` are the least and greatest distance from split point i to vectors of child j.
    """

    number: int
    splits: np.ndarray
    children: list[Node | int] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class Tree:
    """A tree whose shape is learned from sampled rows. Its ranges cover all vectors."""

    def __init__(self, space: vx.Space, rows: pa.Table):
        self.space, self.rows = space, rows
        self.vectors = space.matrix(rows["vector"])
        self.nodes: list[Node] = []
        self.leaves = 0
        # Rows of the sample that stand for a leaf's share of all vectors.
        self._leaf = len(rows) / max(vx.LEAST_BLOCKS, 2 * space.rows / vx.BLOCK_ROWS)
        self._root = self._grow(space.lifted(self.vectors))

    def _grow(self, points: np.ndarray) -> Node:
        """Choose split points far from each other, and go on where a child has more than a leaf's share."""
        chosen, nearest = [0], vx.distances(points, points[:1])[:, 0]
        while len(chosen) < FANOUT and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, vx.distances(points, points[chosen[-1:]])[:, 0])
        node = Node(len(self.nodes), points[chosen])
        self.nodes.append(node)
        own = vx.distances(points, node.splits).argmin(1)
        for child in range(len(chosen)):
            inside = points[own == child]
            if len(chosen) > 1 and len(inside) > self._leaf:
                node.children.append(self._grow(inside))
            else:
                node.children.append(self.leaves)
                self.leaves += 1
        return node

    def _descend(self, points: np.ndarray) -> Iterator[tuple[Node, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node that vectors reach, with their places, their distances from its split points and their child."""
        waiting = [(self._root, np.arange(len(points)))]
        while waiting:
            node, places = waiting.pop()
            apart = vx.distances(points[places], node.splits)
            own = apart.argmin(1)
            yield node, places, apart, own
            waiting += [(child, places[own == k]) for k, child in enumerate(node.children) if isinstance(child, Node) and (own == k).any()]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's leaf as `block`."""
        for batch in batches:
            leaf = np.zeros(len(batch), np.int32)
            for node, places, _, own in self._descend(self.space.lifted(self.space.matrix(batch["vector"]))):
                numbers = np.array([-1 if isinstance(child, Node) else child for child in node.children], np.int32)
                leaf[places] = numbers[own]
            yield batch.append_column("block", pa.array(leaf))

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ranges of distances from split points to children, as far as these batches tell."""
        low = [np.full((len(n.splits),) * 2, np.inf) for n in self.nodes]
        high = [np.full((len(n.splits),) * 2, -np.inf) for n in self.nodes]
        for batch in batches:
            for node, _, apart, own in self._descend(self.space.lifted(self.space.matrix(batch["vector"]))):
                for child in np.unique(own):
                    inside = apart[own == child]
                    low[node.number][:, child] = np.minimum(low[node.number][:, child], inside.min(0))
                    high[node.number][:, child] = np.maximum(high[node.number][:, child], inside.max(0))
        for node in self.nodes:
            split, child = np.nonzero(low[node.number] < np.inf)
            ends = [pa.array(ends[node.number][split, child]) for ends in (low, high)]
            numbers = [np.full(len(split), node.number), split, child]
            yield pa.RecordBatch.from_arrays([*(pa.array(n.astype(np.int32)) for n in numbers), *ends], ["node", "split", "child", "low", "high"])

    def learn_ranges(self, rows: DataFrame) -> None:
        """Measure all rows. What comes back has FANOUT numbers for each child of a node."""
        measured = rows.mapInArrow(self.measure, "node int, split int, child int, low double, high double")
        for node in self.nodes:
            node.low = np.full((len(node.splits),) * 2, np.inf)
            node.high = np.full((len(node.splits),) * 2, -np.inf)
        for row in measured.groupBy("node", "split", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            self.nodes[row.node].low[row.split, row.child] = row.low
            self.nodes[row.node].high[row.split, row.child] = row.high

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries and leaves that may hold a vector with a score from `low` to `high`."""
        far = self.space.distance_of(queries, low) + self.space.slack
        near = self.space.distance_of(queries, high) - self.space.slack
        points = np.column_stack([queries, np.zeros(len(queries))])
        waiting, found = [(self._root, np.flatnonzero(low <= high))], []
        while waiting:
            node, places = waiting.pop()
            apart = vx.distances(points[places], node.splits)
            for k, child in enumerate(node.children):
                least = np.maximum(node.low[:, k] - apart, apart - node.high[:, k])
                most = apart + node.high[:, k]
                inside = places[((least <= far[places, None]) & (most >= near[places, None])).all(1)]
                if isinstance(child, Node):
                    waiting.append((child, inside))
                else:
                    found.append((inside, np.full(len(inside), child, np.int32)))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


_Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _to_own_label(tree: Tree, k: int) -> _Mapper:
    """Send anchors to the leaves that may hold one of their k nearest vectors of the same label.

    The k-th best of the sampled rows tells how far these are at most.
    """
    labels, ids = np.asarray(tree.rows["label"]), np.asarray(tree.rows["id"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = tree.space.matrix(batch["vector"])
            scores = anchors @ tree.vectors.T
            other = (np.asarray(batch["label"])[:, None] != labels) | (np.asarray(batch["id"])[:, None] == ids)
            scores[other] = -np.inf
            floor = np.partition(scores, -k, 1)[:, -k] if len(ids) >= k else np.full(len(anchors), -np.inf)
            row, leaf = tree.reached(anchors, floor, np.full(len(anchors), np.inf))
            taken = pa.array(row)
            columns = [pa.array(leaf), *(batch[name].take(taken) for name in ("id", "vector", "label")), pa.array(floor[row])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "query", "vector", "label", "floor"])

    return send


def _windows(positives: pa.ListArray, slot: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that suits each anchor's positive number `slot`; an empty window if it has none."""
    sizes, values = np.diff(np.asarray(positives.offsets)), np.append(np.asarray(positives.flatten()), 0)
    starts = np.cumsum(sizes) - sizes
    score = values[np.where(slot < sizes, starts + slot, len(values) - 1)]
    known = slot < sizes
    return np.where(known, low * score / 100, np.inf), np.where(known, high * score / 100, -np.inf)


def _to_windows(tree: Tree, k: int, low: int, high: int) -> _Mapper:
    """Send anchors to the leaves that may hold a vector in the window of one of their `k` positives."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = tree.space.matrix(batch["vector"])
            wanted = set()
            for slot in range(k):
                row, leaf = tree.reached(anchors, *_windows(batch["positives"], slot, low, high))
                wanted.update(zip(row.tolist(), leaf.tolist(), strict=True))
            row, leaf = np.array(sorted(wanted), np.int32).reshape(-1, 2).T
            taken = pa.array(row)
            columns = [pa.array(leaf), *(batch[name].take(taken) for name in ("id", "vector", "label", "positives"))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "query", "vector", "label", "positives"])

    return send


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest `positives` the first `negatives` of another label.

    Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`. A score is
    the inner product with the anchor, exact for whole numbers below 2^53. Positives are the anchor's best
    rows of its own label. A negative scores from `low` to `high` percent of the positive, so that it is hard
    but no hidden positive. Where the positive's score is negative there is no such score. Equal scores are
    ordered by id.

    Anchors are rows like the others. Rows take no part where the id, label or vector is null or a component
    is null, infinite or NaN; a vector shorter than others goes on with zeros. Rows that repeat an id are
    candidates of their own, but never for the anchor of that id. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    kind, vector, label = (vectors.schema[name].dataType.simpleString() for name in (id_col, vector_col, label_col))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    with Scratch(spark) as scratch:
        rows, asked = (vx.usable(t, id_col, vector_col, label=label_col).filter("label is not null") for t in (vectors, anchors))
        asked = asked.dropDuplicates(["id"])
        space, of_anchors = vx.measure(rows), vx.measure(asked)
        if not (space.rows and of_anchors.rows):
            return spark.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score double, negative_score double")
        space = vx.Space(space.rows, max(space.size, of_anchors.size), space.reach)
        tree = Tree(space, vx.sample(rows))
        points = scratch.save(rows.mapInArrow(tree.place, f"id {kind}, vector {vector}, label {label}, block int"))
        tree.learn_ranges(points)

        def same(scores: np.ndarray, block: pa.Table, visitors: pa.Table) -> dict[str, pa.Array]:
            wanted = np.asarray(block["label"]) == np.asarray(visitors["label"])[:, None]
            scores[~wanted | (scores < np.asarray(visitors["floor"])[:, None])] = -np.inf
            row, column = vx.best(scores, positives)
            return {"query": visitors["query"].take(pa.array(row)), "id": block["id"].take(pa.array(column)), "score": pa.array(scores[row, column])}

        def other(scores: np.ndarray, block: pa.Table, visitors: pa.Table) -> dict[str, pa.Array]:
            scores[np.asarray(block["label"]) == np.asarray(visitors["label"])[:, None]] = -np.inf
            found = []
            for slot in range(positives):
                least, most = _windows(visitors["positives"].combine_chunks(), slot, low, high)
                row, column = vx.best(np.where((scores >= least[:, None]) & (scores <= most[:, None]), scores, -np.inf), negatives)
                found.append((row, column, np.full(len(row), slot + 1, np.int32)))
            row, column, slots = (np.concatenate(part) for part in zip(*found, strict=True))
            return {
                "query": visitors["query"].take(pa.array(row)),
                "slot": pa.array(slots),
                "id": block["id"].take(pa.array(column)),
                "score": pa.array(scores[row, column]),
            }

        visits = asked.mapInArrow(_to_own_label(tree, positives), f"block int, query {kind}, vector {vector}, label {label}, floor double")
        near = vx.visit(points, visits, space, of_anchors.rows, same, f"query {kind}, id {kind}, score double")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        near = scratch.save(near.withColumn("slot", F.row_number().over(order)).filter(F.col("slot") <= positives))
        scored = near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("slot", "score"))).alias("found"))
        asked = asked.join(scored.select(F.col("query").alias("id"), F.col("found.score").alias("positives")), "id")
        fields = f"block int, query {kind}, vector {vector}, label {label}, positives array<double>"
        visits = asked.mapInArrow(_to_windows(tree, positives, low, high), fields)
        far = vx.visit(points, visits, space, of_anchors.rows, other, f"query {kind}, slot int, id {kind}, score double")
        order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id")
        far = far.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
        far = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        pairs = near.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}).join(far, ["query", "slot"])
        return scratch.keep(pairs.withColumnRenamed("query", "anchor_id").select(*columns))
