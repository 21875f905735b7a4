"""Connected components of a link table, found with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.scratch import Scratch


def _to_roots(scratch: Scratch, parents: DataFrame) -> DataFrame:
    """Follow each node's parent to the end, doubling the steps each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        further = scratch.save(
            parents.join(above, "parent", "left").select(
                "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            )
        )
        parents = further.drop("moved")
        if further.filter("moved").isEmpty():
            return parents


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Columns node, root for every node of `links` (a, b); the root is a node of the component.

    Every node hooks onto its smallest smaller neighbour, trees shrink to their roots, and links
    between different roots go through the same again. No step gathers a component in one task.
    """
    links = scratch.save(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = None
    while not links.isEmpty():
        parents = _to_roots(scratch, scratch.save(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))))
        if labels is None:
            tops = links.select(F.col("b").alias("node")).distinct().join(parents, "node", "left_anti")
            labels = parents.unionByName(tops.withColumn("parent", F.col("node")))
        else:
            step = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            labels = labels.join(step, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))
        labels = scratch.save(labels)
        ends = links
        for side in ("a", "b"):
            step = parents.select(F.col("node").alias(side), F.col("parent").alias(f"{side}_root"))
            ends = ends.join(step, side, "left").withColumn(side, F.coalesce(f"{side}_root", side)).drop(f"{side}_root")
        links = scratch.save(
            ends.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        )
    if labels is None:
        labels = links.select(F.col("a").alias("node"), F.col("b").alias("parent"))
    return labels.withColumnRenamed("parent", "root")
