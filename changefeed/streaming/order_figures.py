"""The live order dashboard: each day's orders, amount, and shares of sales channels and products.

An order counts once, on the day and with the values that it was first seen with.
If an earlier copy arrives late, the order is taken back and counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.figures import FIRST_SEEN, day_figures, figure_changes, figure_messages, new_orders
from changefeed.session import run_folder
from changefeed.settings import COUNT_WINDOW_SECONDS, ORDER_TOPIC
from changefeed.sinks.feeds import ClientFactory, send_messages
from changefeed.sinks.keyed import PARTS, LedgerTable
from changefeed.sinks.tables import read_batches, write_batch
from changefeed.sources.tables import table_path
from changefeed.streaming.sources import replay_stream

_CHANGES = "date date, panel string, item string, orders bigint, amount decimal(38,2), batch_id int"


def published_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures of all days, summed over the changes that batches made."""
    changes = read_batches(spark, f"{out_dir}/figure_changes", _CHANGES)
    return day_figures(spark.createDataFrame([], _CHANGES) if changes is None else changes)


def start_order_figures(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    topic: str = ORDER_TOPIC,
    feed: ClientFactory | None = None,
    parts: int = PARTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job over a stream of broker records; redelivered copies change nothing.

    Each batch writes the figures of the days that it changes to
    ``<out_dir>/figure_messages``; ``feed`` also sends them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        orders = LedgerTable(spark, f"{out_dir}/orders", "id string", FIRST_SEEN, F.min, parts)
        changes = figure_changes(orders.enter(new_orders(batch), batch_id))
        write_batch(changes, f"{out_dir}/figure_changes", batch_id)
        days = read_batches(spark, f"{out_dir}/figure_changes/batch_id={batch_id}", _CHANGES).select("date").distinct()
        messages = figure_messages(published_figures(spark, out_dir).join(days, "date", "left_semi"))
        write_batch(messages, f"{out_dir}/figure_messages", batch_id)
        if feed is not None:
            send_messages(spark.read.schema("message string").parquet(f"{out_dir}/figure_messages/batch_id={batch_id}"), feed)

    return (
        records.where(F.col("topic") == topic)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{COUNT_WINDOW_SECONDS} seconds"}))
        .start()
    )


def replay_order_figures(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None, feed: ClientFactory | None = None) -> DataFrame:
    """Run the job over the stored change log; return the figures of all days."""
    folder = run_folder(spark, "order-figures")
    log = replay_stream(spark, table_path(tables_dir, "binlog_messages"), max_files_per_trigger)
    start_order_figures(log, folder, f"{folder}/checkpoint", feed=feed, trigger={"availableNow": True}).awaitTermination()
    return published_figures(spark, folder)
