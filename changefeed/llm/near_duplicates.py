"""Near-duplicate documents by MinHash with tensored banding.

A table key joins one tuple of minima from each of two small collections, so `tuples` squared
tables need only twice `tuples` tuples of minima: the hashing grows with the square root of the
number of tables. Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.llm import text as tx
from changefeed.llm.graph import connected_components
from changefeed.llm.scratch import Scratch

#: Tuples in each of the two collections, and minima in a tuple. Two texts of similarity 0.8 share
#: a table key with probability 0.99, at 0.85 with 0.998.
TUPLES = 10
TUPLE_SIZE = 4
#: Bits of each minimum that a text's sketch holds.
SKETCH_BITS = 4
#: Bits that hold whether an odd number of a text's shingles fell on them; a power of two.
PARITY_BITS = 512


def _nodes(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each text's whole shingle set; 0 for an empty one."""
    sizes = np.diff(ends)
    node = np.zeros(len(sizes), np.uint64)
    if len(hashes):
        node[sizes > 0] = tx.mix(np.add.reduceat(tx.mix(hashes), ends[:-1][sizes > 0]) + sizes[sizes > 0].astype(np.uint64))
    return node


def _parity(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each text's parity bits. Two sets differ in at least as many shingles as these differ in bits."""
    place = np.repeat(np.arange(len(sizes)), sizes) * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64).reshape(len(sizes), -1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = tx.multipliers(2 * TUPLES * TUPLE_SIZE, seed=3)
    for batch in batches:
        for row, data, bounds in tx.slices(batch.column("text")):
            hashes, ends = tx.distinct(*tx.shingles(*tx.hash_words(data, bounds)))
            sizes = np.diff(ends)
            first = ends[:-1][sizes > 0]
            tuples = np.zeros((len(sizes), 2 * TUPLES), np.uint64)
            sketch = np.zeros((len(sizes), len(factors) * SKETCH_BITS // 64), np.uint64)
            if len(first):
                for k, factor in enumerate(factors):
                    least = tx.mix(np.minimum.reduceat(hashes * factor, first))
                    tuples[sizes > 0, k // TUPLE_SIZE] += least * np.uint64(2 * k + 1)
                    word, bit = divmod(k * SKETCH_BITS, 64)
                    sketch[sizes > 0, word] |= least >> np.uint64(64 - SKETCH_BITS) << np.uint64(bit)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(row, len(sizes)),
                    batch.column("key").slice(row, len(sizes)),
                    pa.array(sizes),
                    pa.array(tx.signed(_nodes(hashes, ends)), mask=sizes == 0),
                    *(tx.lists(tx.signed(x.ravel()), np.arange(len(sizes) + 1) * x.shape[1]) for x in (tuples, np.hstack([sketch, _parity(hashes, sizes)]))),
                ],
                ["id", "key", "n_shingles", "node", "tuples", "sketch"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in tx.slices(batch.column("text")):
            hashes, ends = tx.distinct(*tx.shingles(*tx.hash_words(data, bounds)))
            yield pa.RecordBatch.from_arrays([pa.array(tx.signed(_nodes(hashes, ends))), tx.lists(tx.signed(hashes), ends)], ["node", "shingles"])


def _table_keys(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """Columns key, node, n_shingles, weight for each table key that may have two nodes.

    Only tuples that some other node shares can form such a key. The weight counts the nodes behind a
    node's tuples: of a text and its altered copies, the text itself weighs most.
    """
    parts = nodes.select("node", "n_shingles", F.posexplode("tuples").alias("place", "value"))
    shared = parts.groupBy("place", "value").agg(F.count("*").alias("n")).filter("n > 1")
    weight = F.sum("n").over(Window.partitionBy("node")).alias("weight")
    parts = scratch.save(parts.join(shared, ["place", "value"]).select("node", "n_shingles", "place", "value", weight))
    first, second = parts.filter(F.col("place") < TUPLES), parts.filter(F.col("place") >= TUPLES)
    return first.join(second.select("node", F.struct("place", "value").alias("other")), "node").select(
        F.xxhash64("place", "value", "other.place", "other.value").alias("key"), "node", "n_shingles", "weight"
    )


def _may_link(percent: int) -> Column:
    """Whether two sketches differ in few enough bits for texts of that similarity.

    Minima that differ do so in half of their bits. The limit lies 4.5 standard deviations above the mean
    at the threshold, so that it costs fewer than one link in 100,000. The parity bits cost none: they bound
    the number of shingles that only one text has. They tell short texts apart, the minima long ones.
    """
    minima, other = 2 * TUPLES * TUPLE_SIZE, 1 - percent / 100
    mean = minima * other * SKETCH_BITS / 2
    spread = math.sqrt(minima * other * SKETCH_BITS / 4 + minima * other * (1 - other) * SKETCH_BITS**2 / 4)
    words, parities = minima * SKETCH_BITS // 64, PARITY_BITS // 64
    differ = [f"bit_count(sketch[{k}] ^ sketch_b[{k}])" for k in range(words + parities)]
    few_minima = f"{' + '.join(differ[:words])} <= {mean + 4.5 * spread}"
    few_shingles = f"{100 + percent}L * ({' + '.join(differ[words:])}) <= {100 - percent}L * (n_shingles + n_shingles_b)"
    return F.expr(f"{few_minima} and {few_shingles}")


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: Column) -> DataFrame:
    """The roots of those pairs whose full sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("low_root", "high_root", F.size("left").alias("n_a"), F.size("right").alias("n_b"), F.size(F.array_intersect("left", "right")).alias("common"))
        .filter(similar)
        .select("low_root", "high_root")
    )


def _grouped(scratch: Scratch, docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Columns id, key, n_shingles and root for each input row; linked rows have one root.

    `key` stands for both id and text, so that rows are told apart where ids repeat or are null.
    """
    similar = F.expr(f"100L * common >= {percent}L * (n_a + n_b - common)")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    id_type = source.schema["id"].dataType.simpleString()
    signed = scratch.save(source.mapInArrow(_signatures, f"id {id_type}, key bigint, n_shingles bigint, node bigint, tuples array<bigint>, sketch array<bigint>"))
    nodes = signed.filter("node is not null").groupBy("node", "n_shingles").agg(F.first("tuples").alias("tuples"))
    members = scratch.save(_table_keys(scratch, nodes).withColumn("turn", F.abs(F.xxhash64("node") % 1_000_003) / 1_000_003))
    components = _components(scratch, source, signed, members, similar, percent)
    rows = signed.select("id", "key", "n_shingles", "node").join(components, "node", "left")
    return rows.withColumn("root", F.coalesce("root", "node")).drop("node")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents linked by a share of common five-word shingles of at least `percent`.

    Returns one row for each input row: the id, `n_shingles`, `component_id` (the smallest id that
    links reach, itself included) and `kept` (the row has that id). Texts with the same shingles
    count as one node, so copies cost no comparisons. Within a table key, the most typical text is
    compared with all members; those not yet connected to the rest go on with more and more pivots,
    until a key's members are connected or each pair has been compared. No group is capped.

    Null and wordless texts have no shingles and link with nothing. Rows that repeat an id share its
    component where their texts link. A row without an id takes the id of its component, or null if no
    row there has one. An empty table gives an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = _grouped(scratch, docs, id_col, text_col, percent)
        smallest = rows.filter("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
        component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("smallest"))
        return scratch.keep(
            rows.join(smallest, "root", "left").select(
                F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
            )
        )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One document of each group, with all columns: that with the smallest id, where there is one.

    Rows that repeat both id and text count as one document. Texts without words all stay.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _grouped(scratch, docs, id_col, text_col, percent).groupBy(F.col("root").isNull(), F.coalesce("root", "key"))
        best = groups.agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key")).alias("best"))
        kept = scratch.keep(best.select(F.col("best.key").alias("__key")).distinct())
    return docs.withColumn("__key", F.xxhash64(id_col, text_col)).join(kept, "__key").dropDuplicates(["__key"]).drop("__key")


def _components(scratch: Scratch, source: DataFrame, signed: DataFrame, members: DataFrame, similar: Column, percent: int) -> DataFrame:
    """Columns node, root for the nodes that share a table key; confirmed links give nodes one root."""
    crowded = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("key")
    sketches = signed.filter("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch"))
    members = scratch.save(members.join(crowded, "key").join(sketches, "node").withColumn("root", F.col("node")))
    roots = scratch.save(members.select("node", "root").distinct())
    owners = signed.join(roots.select("node"), "node").groupBy("node").agg(F.min("key").alias("key"))
    sets = source.join(owners, "key").select("text").mapInArrow(_shingle_sets, "node bigint, shingles array<bigint>")
    sets = scratch.save(sets.groupBy("node").agg(F.first("shingles").alias("shingles")))
    pivots, nearest = 0, True
    while not members.isEmpty():
        # Pivots are the hub and some of the nodes outside its component: once all of those have been
        # compared, the rest of the key has one root.
        state = members.groupBy("key").agg(
            F.count("*").alias("size"),
            F.max_by(F.struct("node", "root"), F.struct("weight", "node")).alias("hub"),
            F.min("root").alias("low"),
            F.max("root").alias("high"),
        )
        open_keys = state.filter("low < high").select("key", "hub", (pivots / F.col("size")).alias("until"))
        pivot = F.expr("node = hub.node or (root <> hub.root and turn < until)").alias("pivot")
        active = scratch.save(members.join(open_keys, "key").select(*members.columns, pivot))
        chosen = active.filter("pivot").select("key", *(F.col(c).alias(f"{c}_b") for c in ("node", "n_shingles", "root", "sketch", "weight")))
        pairs = (
            active.join(chosen, "key")
            .filter("root <> root_b")
            .filter(f"100 * least(n_shingles, n_shingles_b) >= {percent} * greatest(n_shingles, n_shingles_b)")
            .filter(_may_link(percent))
            .select("node", "root", "node_b", "root_b", "weight_b")
        )
        if nearest:
            # A group's keys have many hubs. Its most typical text alone links most of the others, which then need no more comparisons.
            best = F.max_by(F.struct("root", "node_b", "root_b"), F.struct("weight_b", "node_b"))
            pairs = pairs.groupBy("node").agg(best.alias("best")).select("node", "best.*")
        pairs = pairs.selectExpr(
            "least(node, node_b) a", "greatest(node, node_b) b", "least(root, root_b) low_root", "greatest(root, root_b) high_root"
        ).distinct()
        links = _confirmed(pairs, sets, similar).selectExpr("low_root a", "high_root b")
        merged = connected_components(scratch, links).select(F.col("node").alias("root"), F.col("root").alias("new_root"))

        def moved(table: DataFrame, merged: DataFrame = merged) -> DataFrame:
            joined = table.join(merged, "root", "left").withColumn("root", F.coalesce("new_root", "root"))
            return scratch.save(joined.select(*table.columns))

        roots = moved(roots)
        members = moved((active if nearest else active.filter("not pivot")).drop("pivot"))
        pivots, nearest = 0 if nearest else max(64, 64 * pivots), False
    return roots
