"""Live copies of the source tables, kept up to date from their change stream.

A row's last change wins, by its time in the source database.  Deleted rows stay
in the stored table as markers, so that an older change that arrives later can't
bring them back.  Nothing depends on the order of arrival, and nothing is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.rows import ROW_SCHEMA, row_changes
from changefeed.session import run_folder
from changefeed.settings import COUNT_WINDOW_SECONDS
from changefeed.sinks.keyed import PARTS, KeyedTable
from changefeed.sources.tables import table_path
from changefeed.streaming.sources import replay_stream

_KEYS = ("database", "table_name", "id")
_LAST = ("at", "deleted", "image")


def copy_name(database: str = "database", table_name: str = "table_name") -> str:
    """SQL text for the folder name of a source table's copy: its name in safe characters and a checksum."""
    return f"concat(regexp_replace(concat({database}, '.', {table_name}), '[^A-Za-z0-9_.]', '_'), '-', hex(crc32(to_json(array({database}, {table_name})))))"


def stored_copies(spark: SparkSession, out_dir: str, parts: int = PARTS) -> KeyedTable:
    """The copies' table; each source table has parts of its own, named by :func:`copy_name`."""
    return KeyedTable(spark, f"{out_dir}/copies", f"{ROW_SCHEMA}, copy string", _KEYS, parts, label="copy")


def last_changes(rows: DataFrame) -> DataFrame:
    """The last change of each source row.  Changes are compared before their images move."""
    last = rows.groupBy(*_KEYS, "copy").agg(F.max_by(F.struct(*_LAST), "at").alias("last"))
    return last.select(*_KEYS, "last.*", "copy")


def current_rows(copies: DataFrame) -> DataFrame:
    """Source rows as they are now: ``database, table_name, id, image``."""
    return copies.where("not deleted").select(*_KEYS, "image")


def start_row_copies(records: DataFrame, out_dir: str, checkpoint_dir: str, *, parts: int = PARTS, trigger: dict | None = None) -> StreamingQuery:
    """Start the job over a stream of broker records; redelivered copies change nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = last_changes(row_changes(batch).withColumn("copy", F.expr(copy_name())))
        stored_copies(batch.sparkSession, out_dir, parts).merge(changes, batch_id, last_changes)

    return (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{COUNT_WINDOW_SECONDS} seconds"}))
        .start()
    )


def replay_row_copies(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the job over the stored change log; return the source rows as they are at its end."""
    folder = run_folder(spark, "row-copies")
    log = replay_stream(spark, table_path(tables_dir, "binlog_messages"), max_files_per_trigger)
    start_row_copies(log, folder, f"{folder}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return current_rows(stored_copies(spark, folder).rows())
