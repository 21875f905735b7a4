"""The live watch for source databases that fall silent, which may mean that their capture has stalled.

A silence is a time of more than ``limit_seconds`` without a countable message of
a database.  Time is cut into slots of that length.  No silence fits inside a
slot, so the job stores only the first and last message time of each slot, and a
late record still splits, shortens or removes the silence that it falls into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from changefeed.functions.clock import window_start
from changefeed.operators.counts import keyed_messages
from changefeed.session import run_folder
from changefeed.settings import COUNT_TOPICS, COUNT_WINDOW_SECONDS
from changefeed.sinks.feeds import ClientFactory, send_messages
from changefeed.sinks.keyed import KeyedTable
from changefeed.sinks.tables import read_batches, write_batch
from changefeed.sources.tables import table_path
from changefeed.streaming.sources import CLOCK_TOPIC, kept_while, replay_stream

LIMIT_SECONDS = 3600
ALERT_SCHEMA = "database string, silent_from timestamp, silent_to timestamp"
_SPANS = "database string, slot timestamp, first timestamp, last timestamp"


def stored_spans(spark: SparkSession, out_dir: str) -> KeyedTable:
    """First and last message time of each database and slot: a small table, so in few parts."""
    return KeyedTable(spark, f"{out_dir}/spans", _SPANS, ["database"], parts=4)


def _merged(spans: DataFrame) -> DataFrame:
    return spans.groupBy("database", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(spans: DataFrame, limit_seconds: int = LIMIT_SECONDS, now_micros: int | None = None) -> DataFrame:
    """All silences; ``silent_to`` is null for one that lasts until now.

    Now is the latest message of any database, or ``now_micros`` if that is later.
    """
    latest = spans.agg(F.max(F.unix_micros("last"))).first()[0]
    now = F.lit(max((t for t in (latest, now_micros) if t is not None), default=None)).cast("bigint")
    silent_to = F.lead("first").over(Window.partitionBy("database").orderBy("slot"))
    found = spans.select("database", F.col("last").alias("silent_from"), silent_to.alias("silent_to"))
    lasted = F.coalesce(F.unix_micros("silent_to"), now) - F.unix_micros("silent_from")
    return found.where(lasted > limit_seconds * 1_000_000)


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert so far, as it was raised, with its ``batch_id``."""
    schema = f"{ALERT_SCHEMA}, batch_id bigint"
    alerts = read_batches(spark, f"{out_dir}/alerts", schema)
    return spark.createDataFrame([], schema) if alerts is None else alerts


def start_silence_watch(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    limit_seconds: int = LIMIT_SECONDS,
    topics: Sequence[str] = COUNT_TOPICS,
    feed: ClientFactory | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the watch over a stream of broker records; redelivered copies change nothing.

    Each silence is written once to ``<out_dir>/alerts``, in the first batch that
    shows it; ``feed`` also sends it.  With the records of ``with_clock`` added,
    an alert is raised even if all databases are silent.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slot = window_start(F.col("broker_ts"), limit_seconds).alias("slot")
        counted = batch.where(F.col("topic") != CLOCK_TOPIC).select("database", slot, F.col("broker_ts").alias("first"), F.col("broker_ts").alias("last"))
        table = stored_spans(spark, out_dir)
        table.merge(_merged(counted), batch_id, _merged)
        clock = batch.where(F.col("topic") == CLOCK_TOPIC).agg(F.max(F.unix_micros("broker_ts"))).first()[0]
        earlier = raised_alerts(spark, out_dir).where(F.col("batch_id") < batch_id)
        write_batch(silences(table.rows(), limit_seconds, clock).join(earlier, ["database", "silent_from"], "left_anti"), f"{out_dir}/alerts", batch_id)
        if feed is not None:
            alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts/batch_id={batch_id}")
            send_messages(alerts.select(F.to_json(F.struct("*")).alias("message")), feed)

    # Only times and names reach the batch, which is kept in memory. Clock records get a name so that they count as messages.
    value = F.when(F.col("topic") == CLOCK_TOPIC, '{"database":""}').otherwise(F.col("value"))
    wanted = records.where(F.col("topic").isin([*topics, CLOCK_TOPIC])).withColumn("value", value)
    return (
        keyed_messages(wanted)
        .select("topic", "database", "broker_ts")
        .writeStream.foreachBatch(kept_while(handle))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{COUNT_WINDOW_SECONDS} seconds"}))
        .start()
    )


def replay_silence_watch(
    spark: SparkSession, tables_dir: str, *, limit_seconds: int = LIMIT_SECONDS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the watch over the stored change log; return the silences that it holds at the end."""
    folder = run_folder(spark, "silences")
    log = replay_stream(spark, table_path(tables_dir, "binlog_messages"), max_files_per_trigger)
    start_silence_watch(log, folder, f"{folder}/checkpoint", limit_seconds=limit_seconds, trigger={"availableNow": True}).awaitTermination()
    return silences(stored_spans(spark, folder).rows(), limit_seconds)
