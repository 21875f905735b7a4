"""Merkle proofs against a plain tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from changefeed.llm import manifest
from changefeed.llm.manifest import folded, merkle_proofs, row_digest, siblings

SCHEMA = "doc_id bigint, lang string, text string, row int, tree string, subroots double"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(digests):
    """Root of a list of digests, and the siblings of each."""
    found, groups = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        above, merged = [], []
        for k in range(0, len(digests), 2):
            pair = digests[k : k + 2]
            for side, sibling in enumerate(reversed(pair)) if len(pair) > 1 else ():
                for member in groups[k + side]:
                    found[member].append(sibling)
            above.append(digest(*pair))
            merged.append([member for group in groups[k : k + 2] for member in group])
        digests, groups = above, merged
    return digests[0], found


def expected(rows):
    """Sorted (doc_id, leaf, subroot, root, siblings) of all rows."""
    langs = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted(((row[0] is not None, row[0] or 0), leaf(*row[:3]), row[0]) for row in rows if row[1] == lang) for lang in langs]
    trees = [proofs([found for _, found, _ in group]) for group in groups]
    root, above = proofs([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, below), rest in zip(groups, trees, above, strict=True):
        out += [(doc_id, own, subroot, root, path + rest) for (_, own, doc_id), path in zip(group, below, strict=True)]
    return sorted(out, key=repr)


def proven(spark, rows):
    table = spark.createDataFrame([(*row, 1, "x", 2.0) for row in rows], SCHEMA)
    return merkle_proofs(table.withColumn("leaf", row_digest("doc_id", "lang", "text")))


@pytest.mark.parametrize("span", [2, 10])
def test_proofs_match_a_plain_tree(spark, monkeypatch, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    draw = random.Random(4)
    rows = [(k, draw.choice(["en", "en", "en", "fr", None, "é", "zz"]), f"text {draw.random()}") for k in range(300)]
    rows += [(None, "en", "no id"), (5, "en", None), (5, "en", None), (900, "one", ""), (901, "", "ß€😀"), *([(7, "en", "same")] * 9)]
    found = proven(spark, rows)
    assert found.columns == ["doc_id", "lang", "text", "row", "tree", "subroots", "leaf", "subroot", "root", "proof"]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in found.withColumn("path", siblings(F.col("proof"))).collect()]
    assert sorted(got, key=repr) == expected(rows)
    assert found.filter(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.filter(folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, "only one")], [(1, "en", "a"), (2, "fr", "b")]])
def test_small_tables(spark, rows):
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in proven(spark, rows).withColumn("path", siblings(F.col("proof"))).collect()]
    assert sorted(got, key=repr) == (expected(rows) if rows else [])
