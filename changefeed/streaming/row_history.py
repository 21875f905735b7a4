"""The live history of the source tables: every version of every source row, with the time that it was valid for.

A row's versions stand in the order of its changes in the source database.  A
change that arrives late takes its place among the stored versions: those after
it are numbered anew, and the one before it ends earlier.  Deletes stay in the
stored table, as they end a version too.  Redelivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from changefeed.operators.rows import ROW_SCHEMA, row_changes
from changefeed.session import run_folder
from changefeed.sinks.keyed import PARTS, KeyedTable
from changefeed.sources.tables import table_path
from changefeed.streaming.sources import kept_while, replay_stream

_KEYS = ("database", "table_name", "id")
#: A batch rewrites the parts of the history that it touches, so batches are larger than those of other jobs.
BATCH_SECONDS = 600


def stored_history(spark: SparkSession, out_dir: str, parts: int = PARTS) -> KeyedTable:
    """The history's table; all versions of a source row lie in the same part."""
    return KeyedTable(spark, f"{out_dir}/history", f"{ROW_SCHEMA}, version bigint, valid_to bigint, is_current boolean", _KEYS, parts)


def numbered_versions(changes: DataFrame) -> DataFrame:
    """Number each source row's changes from 1 and end every version where the next change begins."""
    in_order = Window.partitionBy(*_KEYS).orderBy("at")
    following = F.lead("at").over(in_order)
    return changes.dropDuplicates([*_KEYS, "at"]).select(
        *_KEYS, "at", "deleted", "image",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        following["es"].alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def row_versions(history: DataFrame) -> DataFrame:
    """The versions as readers want them: ``valid_from`` and ``valid_to`` in epoch milliseconds, without deletes."""
    return history.where("not deleted").select(*_KEYS, "version", "image", F.col("at.es").alias("valid_from"), "valid_to", "is_current")


def rows_at(versions: DataFrame, millis: int) -> DataFrame:
    """The source rows as they were at a time, in epoch milliseconds: ``database, table_name, id, image``.

    Versions without a usable time are the oldest of their row, so they hold until the next one begins.
    """
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= millis)
    return versions.where(begun & (F.col("is_current") | (F.col("valid_to") > millis))).select(*_KEYS, "image")


def start_row_history(records: DataFrame, out_dir: str, checkpoint_dir: str, *, parts: int = PARTS, trigger: dict | None = None) -> StreamingQuery:
    """Start the job over a stream of broker records, also with redelivered copies."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored_history(batch.sparkSession, out_dir, parts).merge(batch, batch_id, numbered_versions)

    # The batch is kept in memory, so it holds changes without the records' text, dealt evenly however large the files are.
    return (
        row_changes(records)
        .repartition(*_KEYS)
        .writeStream.foreachBatch(kept_while(handle))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"}))
        .start()
    )


def replay_row_history(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the job over the stored change log; return every version of every source row."""
    folder = run_folder(spark, "row-history")
    log = replay_stream(spark, table_path(tables_dir, "binlog_messages"), max_files_per_trigger)
    start_row_history(log, folder, f"{folder}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return row_versions(stored_history(spark, folder).rows())
