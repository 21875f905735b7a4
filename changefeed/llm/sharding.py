"""Contiguous shards of equal size in bytes, by global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.llm.scratch import Scratch

SHARDS = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents, in order of their ids, to shards of nearly equal bytes.

    Returns one row for each input row: the id, `size` (UTF-8 bytes of the text, and one for its
    separator), `text_crc32`, `shard` and `slot`, the gapless place in the shard. Each range partition is
    summed by itself; the partitions' totals, one row each, give where it begins in the whole. A document
    goes to the shard that holds its middle byte, so shards differ by about a document at most.

    A null text counts as empty. Null ids come first; rows that repeat an id follow each other by the
    text's checksum and size, so that even one id with a third of all rows spreads over many partitions.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = ["id", "text_crc32", "size", "row"]
    sizes = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    with Scratch(docs.sparkSession) as scratch:
        ranged = scratch.save(sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
        totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        begins = totals.select(
            "part",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("total"),
        )
        so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = (
            ranged.withColumns({"end": F.sum("size").over(so_far), "place": F.row_number().over(so_far)})
            .join(F.broadcast(begins), "part")
            .withColumn("shard", F.expr(f"cast((2 * (bytes_before + end) - size) * {shards} div (2 * total) as int)"))
            .select("id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("place") - 1).alias("place"))
        )
        placed = scratch.save(placed)
        firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
        return scratch.keep(
            placed.join(F.broadcast(firsts), "shard").select(
                F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
            )
        )
