"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are the leaves of a tree for each group. The groups' subroots, in turn, are the leaves of one more tree.
Every two neighbours have their digest as parent; a last one without a neighbour is hashed alone.

Proofs come from pointer jumping. At first, each node knows its parent and the step to it: its sibling and
the side that it is on. By joining the nodes with themselves, each takes over the steps and the pointer of
the ancestor that it points to. So the distance doubles with each join, until all leaves reach the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.llm.scratch import Scratch

#: Levels of a tree that are hashed in one go, from blocks of 2^SPAN nodes at most.
SPAN = 10
#: A step is one letter and the sibling's digest: L if that is on the left, R on the right, - if there is none.
_STEP = 33
_ALONE = b"-" + bytes(_STEP - 1)
#: The tree over the groups' subroots.
_TOP = -1


def row_digest(*columns: str) -> Column:
    """Digest of a row's columns. Each counts with its length in UTF-8, so that no two rows are taken for one."""
    texts = [F.col(name).cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(scratch: Scratch, rows: DataFrame, *order: str) -> DataFrame:
    """Add the place in the whole order, counted from 0, by sums over range partitions."""
    ranged = scratch.save(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    begins = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return scratch.save(ranged.withColumn("inside", inside).join(F.broadcast(begins), "part").withColumn("place", F.expr("begin + inside")).drop("part", "begin", "inside"))


def _hash_blocks(level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash blocks of neighbouring nodes up to SPAN levels. Each node gets its step; the last ones their digest."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, size, nodes in zip(*(batch[name].to_pylist() for name in ("tree", "size", "nodes")), strict=True):
                nodes.sort(key=lambda node: node["place"])
                place, digests, at = nodes[0]["place"], [node["digest"] for node in nodes], level
                while size > 1 and at < level + SPAN:
                    above = []
                    for k in range(0, len(digests), 2):
                        pair = digests[k : k + 2]
                        steps = [b"R" + pair[1], b"L" + pair[0]] if len(pair) > 1 else [_ALONE]
                        rows += [(tree, size, at, place + k + side, step, None) for side, step in enumerate(steps)]
                        above.append(hashlib.sha256("".join(digest.hex() for digest in pair).encode()).digest())
                    digests, place, size, at = above, place // 2, (size + 1) // 2, at + 1
                rows += [(tree, size, at, place + k, None, digest) for k, digest in enumerate(digests)]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "size", "level", "place", "step", "digest"])

    return hash_blocks


def _grow(scratch: Scratch, leaves: DataFrame, longest: int) -> tuple[DataFrame, DataFrame]:
    """Nodes below the roots of all trees, with their steps, and the roots.

    leaves: tree, `size` (its leaves, `longest` at most), place, digest. Leaves are on level 1.
    """
    level, nodes, roots = 1, None, None
    while roots is None or longest > 1:
        block = F.expr(f"shiftright(place, {SPAN})").alias("block")
        blocks = leaves.groupBy("tree", "size", block).agg(F.collect_list(F.struct("place", "digest")).alias("nodes")).drop("block")
        hashed = scratch.save(blocks.mapInArrow(_hash_blocks(level), "tree bigint, size bigint, level int, place bigint, step binary, digest binary"))
        below, done = hashed.filter("step is not null"), hashed.filter("step is null and size = 1")
        nodes, roots = (below, done) if roots is None else (nodes.unionByName(below), roots.unionByName(done))
        leaves = hashed.filter("step is null and size > 1")
        level, longest = level + SPAN, -(-longest >> SPAN) if longest > 1 else 0
    return nodes, roots


def _key(tree: Column | str, level: Column | str, place: Column | str) -> Column:
    tree, level, place = (F.col(c) if isinstance(c, str) else c for c in (tree, level, place))
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _jump(scratch: Scratch, nodes: DataFrame, depth: int) -> DataFrame:
    """Join nodes with the ancestors that they point to until all leaves' pointers have passed the root.

    nodes: node, up, path, row. With each doubling, only nodes on levels that a pointer can still meet stay.
    Towards the root a few ancestors serve all leaves. Spark then broadcasts them or splits their groups.
    """
    distance = 1
    while distance < depth:
        above = nodes.filter("row is null").select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        path = F.concat("path", F.coalesce("more", F.lit(b"")))
        distance *= 2
        reached = nodes.join(above, "up", "left").select("node", F.col("next").alias("up"), path.alias("path"), "row")
        nodes = scratch.save(reached.filter(f"row is not null or node.tree = {_TOP} or node.level % {distance} = 0"))
    return nodes


def merkle_proofs(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", order_col: str = "doc_id") -> DataFrame:
    """All rows and columns, with `subroot` (of the row's group), `root` and `proof`.

    `leaf_col` holds each row's digest in hexadecimal, as from `row_digest`. Leaves of a group are in the
    order of `order_col`, then of their digests; groups are in the order of their values, null first. `proof`
    has the steps from leaf to root for `folded` and `siblings`. Repeated rows each are a leaf. An empty table
    has no root, and gives no row.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row")
    with Scratch(rows.sparkSession) as scratch:
        leaves = rows.select(row, F.col(group_col).alias("group"), F.col(order_col).alias("rank"), F.unhex(leaf_col).alias("digest"))
        leaves = scratch.save(leaves.withColumn("copy", F.monotonically_increasing_id()))
        leaves = _numbered(scratch, leaves, "group", "rank", "digest", "copy")
        groups = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
        groups = _numbered(scratch, groups, "first").withColumnRenamed("place", "tree")
        count, longest = groups.agg(F.count("*"), F.max("size")).first()
        if not count:
            return rows.withColumns({"subroot": F.lit(""), "root": F.lit(""), "proof": F.lit(b"")})
        trees = groups.withColumnRenamed("group", "of_group")
        leaves = leaves.join(trees, F.col("group").eqNullSafe(F.col("of_group"))).withColumn("place", F.expr("place - first"))
        leaves = scratch.save(leaves.select("tree", "size", "place", "digest", "row"))

        nodes, subroots = _grow(scratch, leaves.drop("row"), longest)
        top = subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("place"), "digest")
        top_nodes, roots = _grow(scratch, top, count)
        root = roots.first()["digest"].hex()

        def pointers(source: DataFrame, up: Column, path: Column | str, row: Column | None = None) -> DataFrame:
            row = F.lit(None).cast(leaves.schema["row"].dataType) if row is None else row
            path = F.col(path) if isinstance(path, str) else path
            return source.select(_key("tree", "level", "place").alias("node"), up.alias("up"), path.alias("path"), row.alias("row"))

        none, parent = F.lit(b""), _key("tree", F.col("level") + 1, F.expr("shiftright(place, 1)"))
        entries = pointers(leaves.withColumn("level", F.lit(0)), _key("tree", F.lit(1), "place"), none, F.col("row"))
        links = pointers(subroots, _key(F.lit(_TOP), F.lit(1), "tree"), none)
        start = scratch.save(entries.unionByName(pointers(nodes.unionByName(top_nodes), parent, "step")).unionByName(links))
        depth = 3 + (longest - 1).bit_length() + (count - 1).bit_length()
        proven = _jump(scratch, start, depth).filter("row is not null")
        subroots = subroots.select(F.col("tree").alias("of_tree"), F.lower(F.hex("digest")).alias("subroot"))
        proven = proven.join(subroots, F.col("node.tree") == F.col("of_tree"))
        return scratch.keep(proven.select("row.*", "subroot", F.lit(root).alias("root"), F.col("path").alias("proof")))


def _steps(proof: Column) -> Column:
    """Places in a proof at which its steps begin."""
    return F.when(F.length(proof) > 0, F.sequence(F.lit(1), F.length(proof), F.lit(_STEP))).otherwise(F.array().cast("array<int>"))


def _sibling(proof: Column, at: Column) -> tuple[Column, Column]:
    side = F.substring(proof, at, F.lit(1)).cast("string")
    return side, F.lower(F.hex(F.substring(proof, at + 1, F.lit(_STEP - 1))))


def siblings(proof: Column) -> Column:
    """The siblings' digests in hexadecimal, from leaf to root."""
    return F.transform(F.filter(_steps(proof), lambda at: _sibling(proof, at)[0] != "-"), lambda at: _sibling(proof, at)[1])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof give. It is the manifest's only if the row is as it was."""

    def up(digest: Column, at: Column) -> Column:
        side, sibling = _sibling(proof, at)
        pair = F.when(side == "L", F.concat(sibling, digest)).when(side == "R", F.concat(digest, sibling)).otherwise(digest)
        return F.sha2(pair, 256)

    return F.aggregate(_steps(proof), leaf, up)
