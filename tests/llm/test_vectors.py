"""Vector searches against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from changefeed.llm import vectors as vx
from changefeed.llm.hard_negatives import Tree, hard_negatives
from changefeed.llm.pivot_search import PivotIndex, nearest_vectors, route

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, block int"
NAN, INF = float("nan"), float("inf")
#: Vectors that take no part, a zero vector, a short one and one of great length.
ODD = [(None, [1.0] * 6, 1), (900, None, 1), (901, [1.0, None, 0.0], 2), (902, [NAN] * 6, 1), (903, [INF, 0.0], 1), (904, [0.0] * 6, 3), (905, [9.0, -4.0], 2), (910, [300.0] * 6, 2), (906, [2.0] * 6, None)]


def some_vectors(seed, count, copies=0):
    """Groups of similar vectors of whole numbers, and copies of one of them."""
    draw = random.Random(seed)
    centres = [[draw.randint(-40, 40) for _ in range(6)] for _ in range(8)]
    rows = [(k, [float(c + draw.randint(-6, 6)) for c in draw.choice(centres)], draw.randrange(3)) for k in range(count)]
    return rows + [(1000 + k, rows[0][1], k % 3) for k in range(copies)]


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA)


def plain(rows):
    """Rows that take part, as id, vector and label."""
    return [(i, v, label) for i, v, label in rows if i is not None and v is not None and all(x is not None and abs(x) < INF for x in v)]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so small that copies and queries are dealt to several tasks."""
    monkeypatch.setattr(vx, "BLOCK_ROWS", 40)


def test_nearest_vectors_match_brute_force(spark, small_blocks):
    rows = some_vectors(1, 500, copies=150) + ODD + [(7, [1.0] * 6, 1)]
    asked = [row for row in rows if row[0] is None or row[0] % 5 == 0]
    want = set()
    for query, vector in {i: v for i, v, _ in plain(asked)}.items():
        scored = sorted((-product(vector, v), i) for i, v, _ in plain(rows) if i != query)[:4]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    found = nearest_vectors(table(spark, rows), table(spark, asked), 4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == want


def test_far_annuli_are_not_visited(spark):
    """Where vectors lie in groups far apart, a query goes on to few annuli."""
    rows = vx.usable(table(spark, some_vectors(2, 2000)), "vec_id", "embedding")
    index = PivotIndex.fit(vx.measure(rows), vx.sample(rows))
    keyed = pa.Table.from_batches(index.keys(iter(rows.toArrow().to_batches())))
    annuli = keyed.group_by("block").aggregate([("distance", "min"), ("distance", "max"), ("distance", "count")]).rename_columns(["block", "near", "far", "count"])
    queries = keyed.slice(0, 50)
    scores = index.space.matrix(queries["vector"]) @ index.space.matrix(keyed["vector"]).T
    asked = queries.append_column("floor", pa.array(np.sort(scores, 1)[:, -6])).combine_chunks().to_batches()
    visited = pa.Table.from_batches(route(index, annuli, 5, further=True)(iter(asked)))
    assert len(annuli) >= vx.LEAST_BLOCKS and len(visited) < 50 * len(annuli) / 2


@pytest.mark.parametrize("rows, asked", [([], []), ([], [(1, [1.0], 1)]), ([(1, [1.0], 1)], []), ([(1, [1.0], 1)], [(1, [1.0], 1)])])
def test_empty_tables_have_no_nearest_vectors(spark, rows, asked):
    assert nearest_vectors(table(spark, rows), table(spark, asked)).count() == 0


def test_hard_negatives_match_brute_force(spark, small_blocks):
    rows = some_vectors(3, 500, copies=150) + ODD + [(7, [1.0] * 6, 1)]
    asked = [row for row in rows if row[0] is None or row[0] % 5 == 0]
    known = [row for row in plain(rows) if row[2] is not None]
    want = set()
    for anchor, vector, label in plain(asked):
        if label is None:
            continue
        scored = sorted((-product(vector, v), i, own == label) for i, v, own in known if i != anchor)
        for positive_score, positive, _ in [s for s in scored if s[2]][:4]:
            fitting = [s for s in scored if not s[2] and -50 * positive_score <= -100 * s[0] <= -95 * positive_score]
            want |= {(anchor, positive, rank, i, -positive_score, -score) for rank, (score, i, _) in enumerate(fitting[:3], 1)}
    found = hard_negatives(table(spark, rows), table(spark, asked), 4)
    assert len(want) > 300 and {tuple(r) for r in found.collect()} == want


def test_distance_ranges_exclude_subtrees(spark):
    """Where vectors lie in groups far apart, an anchor with a narrow window reaches few leaves."""
    rows = vx.usable(table(spark, some_vectors(2, 2000)), "vec_id", "embedding")
    tree = Tree(vx.measure(rows), vx.sample(rows))
    tree.learn_ranges(rows)
    anchors = tree.vectors[:50]
    best = (anchors @ tree.vectors.T).max(1)
    row, _ = tree.reached(anchors, best * 0.95, best)
    assert tree.leaves >= vx.LEAST_BLOCKS / 2 and len(row) < 50 * tree.leaves / 2


def test_empty_tables_have_no_hard_negatives(spark):
    assert hard_negatives(table(spark, []), table(spark, [])).count() == 0
    assert hard_negatives(table(spark, [(1, [1.0], 1)]), table(spark, [(1, [1.0], 1)])).count() == 0
