"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from changefeed.session import checkpoint_root


class Scratch:
    """Parquet tables that cut lineage and outlive executors; the block's end deletes them.

    They lie in the folder named by `spark.checkpoint.dir`, which a cluster has to set. In local mode a new
    temporary folder serves where the session names none.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        context = spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_root(spark))
        self._root = f"{context.getCheckpointDir()}/tables-{uuid.uuid4().hex}"
        self._tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self._tables += 1
        path = f"{self._root}/{self._tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    @staticmethod
    def keep(result: DataFrame) -> DataFrame:
        """Checkpoint a narrow result, so that it stays readable after the block's end."""
        return result.checkpoint()
