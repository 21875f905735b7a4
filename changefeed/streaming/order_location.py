"""The live order-location job.

Order changes stream in; every micro-batch is decoded once, its rejected
records go to a quarantine table with their reason, and the located orders
are appended to ``t_order_location``, sent to the order feed as messages and,
on request, printed.  A trigger every ``window_seconds`` releases orders in
the same bursts as their ``create_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.envelope import classify_order_records
from changefeed.operators.messages import order_messages
from changefeed.operators.orders import locate, located_rows, order_columns
from changefeed.session import run_folder
from changefeed.settings import COUNT_WINDOW_SECONDS, ORDER_GROUP, ORDER_PROJECT, ORDER_TOPIC, SOURCE_TAG
from changefeed.sinks.feeds import ClientFactory, print_rows, send_messages
from changefeed.sinks.tables import commit_positions, committed_rows, write_batch
from changefeed.sources.commits import split_at_commits
from changefeed.sources.dimension import read_phone_regions
from changefeed.sources.tables import read_table, table_path
from changefeed.streaming.sources import distinct_arrivals, replay_stream

LOCATION_SCHEMA = "order_id string, policy_id string, province string, city string, create_time string"
QUARANTINE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, reason string, value string"
)


def start_order_location(
    records: DataFrame,
    regions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    run: int = 0,
    group_id: str = ORDER_GROUP,
    topic: str = ORDER_TOPIC,
    feed: ClientFactory | None = None,
    console: bool = False,
    project: str = ORDER_PROJECT,
    source: str = SOURCE_TAG,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the job over records without redelivered copies; returns the running query.

    Under ``out_dir``, each batch writes ``t_order_location``, ``quarantine``, the
    dashboard's ``order_messages`` and, at its end, the positions that it has
    reached (``consumer_commits``).  ``feed`` also sends the messages.  A job that
    starts anew from these positions, with an empty checkpoint, takes the next
    number as ``run``; :func:`located_orders` reads the rows of all runs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_order_records(batch).persist()
        try:
            rejected = classified.where(~F.col("kept")).select(
                "topic", "kafka_partition", "kafka_offset", "broker_ts", "reason", "value"
            )
            write_batch(rejected, f"{out_dir}/quarantine/run={run}", batch_id)
            write_batch(located_rows(locate(order_columns(classified), regions)), f"{out_dir}/t_order_location/run={run}", batch_id)
            located = batch.sparkSession.read.schema(LOCATION_SCHEMA).parquet(f"{out_dir}/t_order_location/run={run}/batch_id={batch_id}")
            messages = order_messages(located, project, source)
            write_batch(messages, f"{out_dir}/order_messages/run={run}", batch_id)
            if feed is not None:
                send_messages(messages, feed)
            if console:
                located.foreachPartition(print_rows)
            commit_positions(classified, out_dir, run, batch_id, group_id)
        finally:
            classified.unpersist()

    return (
        records.where(F.col("topic") == topic)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{COUNT_WINDOW_SECONDS} seconds"}))
        .start()
    )


def located_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The job's ``t_order_location``, without what a batch wrote before it failed."""
    return committed_rows(spark, out_dir, "t_order_location", LOCATION_SCHEMA).drop("run", "batch_id")


def _replay(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None, feed: ClientFactory | None) -> str:
    """Run the job over the stored change log until it is consumed; return the folder of its tables."""
    folder = run_folder(spark, "order-location")
    log = replay_stream(spark, table_path(tables_dir, "binlog_messages"), max_files_per_trigger)
    query = start_order_location(
        distinct_arrivals(log),
        read_phone_regions(spark, tables_dir),
        folder,
        f"{folder}/checkpoint",
        feed=feed,
        console=True,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return folder


def replay_order_location(
    spark: SparkSession,
    tables_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    feed: ClientFactory | None = None,
) -> DataFrame:
    """Stream the stored change log through the job; return the ``t_order_location`` that it wrote.

    The located rows are also printed, each by the task that found it.
    """
    return located_orders(spark, _replay(spark, tables_dir, max_files_per_trigger, feed))


def replay_order_location_restart(spark: SparkSession, tables_dir: str, *, group_id: str = ORDER_GROUP) -> DataFrame:
    """Run the job up to the group's committed positions, and a new one from there on.

    Returns the rows that the second one appended to the ``t_order_location`` of both.
    """
    folder = run_folder(spark, "order-location-restart")
    regions = read_phone_regions(spark, tables_dir)
    log = replay_stream(spark, table_path(tables_dir, "binlog_messages"))
    for run, records in enumerate(split_at_commits(log, read_table(spark, tables_dir, "consumer_commits"), group_id, [ORDER_TOPIC])):
        checkpoint = f"{folder}/checkpoint-{run}"
        start_order_location(distinct_arrivals(records), regions, folder, checkpoint, run=run, trigger={"availableNow": True}).awaitTermination()
    return committed_rows(spark, folder, "t_order_location", LOCATION_SCHEMA).where("run = 1").drop("run", "batch_id")


def replay_quarantine(
    spark: SparkSession,
    tables_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the stored change log through the job; return the rejected order records that it set aside.

    Each has its first failing reason and its original text, so that it can be mended and sent again.
    """
    folder = _replay(spark, tables_dir, max_files_per_trigger, None)
    return committed_rows(spark, folder, "quarantine", QUARANTINE_SCHEMA).drop("run", "batch_id", "broker_ts")
