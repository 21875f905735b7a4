"""The live change counter and its midnight rollover.

Two queries read the same records, each with its own checkpoint:

* the live counter stores the counts of every 30-second window and, for each
  window, saves the counter hash and publishes the counter message;
* the rollover archives each business day once a message, or the clock, shows
  that a later one has begun, saves a zeroed hash for the next day and
  publishes the reset message.

Records are never too late.  What a late one changes is written again: the
versions of the hash from its window on, or the archived count of its day.  All
saves bear the time they stand for, so a zeroed hash never hides newer counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.functions.clock import business_date, day_start_millis, window_start
from changefeed.operators.counts import counter_column, hourly_peaks, keyed_messages
from changefeed.operators.messages import counter_messages, reset_messages
from changefeed.operators.recovery import hash_versions
from changefeed.session import run_folder
from changefeed.settings import (
    BUSINESS_UTC_OFFSET,
    COUNT_GROUP,
    COUNT_TOPICS,
    COUNT_WINDOW_SECONDS,
    DIVISION,
    KEY_PREFIX,
    LIVE_HASH_KEY,
    SHOWN_KEYS,
)
from changefeed.sinks.feeds import ClientFactory, send_messages
from changefeed.sinks.tables import commit_positions, committed_rows, read_batches, write_batch
from changefeed.sources.commits import split_at_commits
from changefeed.sources.snapshots import latest_saves, snapshot_rows
from changefeed.sources.tables import read_table, table_path
from changefeed.streaming.sources import CLOCK_TOPIC, distinct_arrivals, kept_while, replay_stream

SEED_SCHEMA = "date date, databasename string, count bigint"
COUNTS_SCHEMA = "date date, window_start timestamp, databasename string, count bigint"
HASH_SCHEMA = "saved_at timestamp, hash_key string, field string, value string"
HISTORY_SCHEMA = "division int, databasename string, count bigint, date date"


def freeze_seed(spark: SparkSession, seed: DataFrame | None, seed_dir: str) -> DataFrame:
    """The seed ``date, databasename, count`` stored beside the checkpoint, written on first start only."""
    stored = read_batches(spark, seed_dir, f"{SEED_SCHEMA}, batch_id int")
    if stored is None:
        rows = seed if seed is not None else spark.createDataFrame([], SEED_SCHEMA)
        write_batch(rows.select("date", "databasename", "count"), seed_dir, 0)
        stored = read_batches(spark, seed_dir, f"{SEED_SCHEMA}, batch_id int")
    return stored.drop("batch_id")


def saved_seed(spark: SparkSession, tables_dir: str, hash_key: str = LIVE_HASH_KEY) -> DataFrame:
    """Counters of the latest save of a hash, with its date."""
    rows = snapshot_rows(latest_saves(read_table(spark, tables_dir, "counter_snapshots"), hash_key))
    return rows.select("date", "databasename", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def published_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``date, databasename, count`` of all messages that the live counter has counted."""
    return committed_rows(spark, out_dir, "window_counts", COUNTS_SCHEMA).groupBy("date", "databasename").agg(F.sum("count").alias("count"))


def saved_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every version of the counter hash; where late records changed one, as it was saved last."""
    saves = committed_rows(spark, out_dir, "snapshots", HASH_SCHEMA)
    return saves.groupBy("saved_at", "hash_key", "field").agg(F.max_by("value", F.struct("run", "batch_id")).alias("value"))


def _wide(versions: DataFrame, shown_keys: Sequence[str], window_seconds: int) -> DataFrame:
    shown = [F.max(F.when(F.col("field") == key, F.col("value"))).cast("bigint").alias(counter_column(key)) for key in shown_keys]
    day = F.max(F.when(F.col("field") == "date", F.col("value"))).cast("date").alias("date")
    start = (F.col("saved_at") - F.make_dt_interval(secs=F.lit(window_seconds))).alias("window_start")
    return versions.groupBy("saved_at").agg(day, *shown).select("*", start)


def start_change_count(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    seed: DataFrame,
    run: int = 0,
    group_id: str = COUNT_GROUP,
    topics: Sequence[str] = COUNT_TOPICS,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    hash_key: str = LIVE_HASH_KEY,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    feed: ClientFactory | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the live counter over records without redelivered copies.

    Under ``out_dir``, each batch writes ``window_counts``, the hash's versions
    (``snapshots``), the dashboard's ``counter_messages`` and, at its end, the
    positions that it has reached (``consumer_commits``).  A job that starts anew
    from these positions, with an empty checkpoint, takes the next number as
    ``run``.  ``seed`` continues the counts of its own date; see :func:`freeze_seed`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = window_start(F.col("broker_ts"), window_seconds).alias("window_start")
        counts = keyed_messages(batch).groupBy("date", start, "databasename").agg(F.count(F.lit(1)).alias("count"))
        write_batch(counts, f"{out_dir}/window_counts/run={run}", batch_id)
        here = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/window_counts/run={run}/batch_id={batch_id}")
        since = here.agg(F.min("window_start")).first()[0]
        if since is not None:
            earlier = committed_rows(spark, out_dir, "window_counts", COUNTS_SCHEMA).where((F.col("run") < run) | (F.col("batch_id") < batch_id))
            counts = earlier.select(here.columns).unionByName(here)
            versions = hash_versions(counts, seed, since, hash_key, shown_keys, window_seconds)
            write_batch(versions, f"{out_dir}/snapshots/run={run}", batch_id)
            saved = spark.read.schema(HASH_SCHEMA).parquet(f"{out_dir}/snapshots/run={run}/batch_id={batch_id}")
            messages = counter_messages(_wide(saved, shown_keys, window_seconds), shown_keys, window_seconds).orderBy("window_start")
            write_batch(messages, f"{out_dir}/counter_messages/run={run}", batch_id)
            if feed is not None:
                send_messages(messages, feed)
        commit_positions(batch, out_dir, run, batch_id, group_id)

    return (
        records.where(F.col("topic").isin(list(topics)))
        .writeStream.foreachBatch(kept_while(handle))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{window_seconds} seconds"}))
        .start()
    )


def archived_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``division, databasename, count, date`` that the rollover has added to the daily history."""
    changes = committed_rows(spark, out_dir, "daily_count_history", HISTORY_SCHEMA)
    sums = changes.groupBy("division", "databasename", "date").agg(F.sum("count").cast("bigint").alias("count"))
    return sums.select("division", "databasename", "count", "date")


def _closed_totals(counts: DataFrame, shown_keys: Sequence[str]) -> DataFrame:
    zeros = counts.select("date").distinct().select("date", F.explode(F.lit(list(shown_keys))).alias("databasename"), F.lit(0).cast("bigint").alias("count"))
    return counts.select("date", "databasename", "count").unionByName(zeros).groupBy("date", "databasename").agg(F.sum("count").alias("total"))


def start_day_close(
    records: DataFrame,
    history: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    topics: Sequence[str] = COUNT_TOPICS,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    division: int = DIVISION,
    hash_key: str = LIVE_HASH_KEY,
    utc_offset: str = BUSINESS_UTC_OFFSET,
    feed: ClientFactory | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the midnight rollover over records without redelivered copies.

    ``history`` is the daily history as it was before; its rows win.  What the job
    adds goes to ``<out_dir>/daily_count_history`` as changes that
    :func:`archived_rows` sums, so late records still reach the count of their day.
    Records of :func:`~changefeed.streaming.sources.with_clock` close a day in time
    when the feed is quiet.
    """
    group_id = "day-close"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = keyed_messages(batch.where(F.col("topic") != CLOCK_TOPIC), utc_offset=utc_offset)
        write_batch(days.groupBy("date", "databasename").agg(F.count(F.lit(1)).alias("count")), f"{out_dir}/day_counts/run=0", batch_id)
        here = spark.read.schema(SEED_SCHEMA).parquet(f"{out_dir}/day_counts/run=0/batch_id={batch_id}")
        clock = batch.where(F.col("topic") == CLOCK_TOPIC).select(business_date(F.col("broker_ts"), utc_offset).alias("date"))
        write_batch(clock.unionByName(here.select("date")).agg(F.max("date").alias("date")), f"{out_dir}/days_reached/run=0", batch_id)

        def so_far(name: str, schema: str) -> DataFrame:
            return committed_rows(spark, out_dir, name, schema).where(F.col("batch_id") < batch_id)

        before = so_far("days_reached", "date date").agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
        reached = spark.read.schema("date date").parquet(f"{out_dir}/days_reached/run=0/batch_id={batch_id}").first()
        reached = max(before, reached.date if reached and reached.date else before)
        counts = so_far("day_counts", SEED_SCHEMA).select("date", "databasename", "count").unionByName(here)
        new = F.col("date") >= F.lit(before)
        late = here.where(~new).select("date").distinct()
        closed = counts.where(F.col("date") < F.lit(reached))
        closed = closed.where(new).unionByName(closed.join(late, "date", "left_semi"))

        own = so_far("daily_count_history", HISTORY_SCHEMA).groupBy("date", "databasename").agg(F.sum("count").alias("archived"))
        existing = history.where(F.col("division") == division).select("date", "databasename")
        changes = _closed_totals(closed, shown_keys).join(existing, ["date", "databasename"], "left_anti").join(own, ["date", "databasename"], "left")
        changes = changes.where("archived is null or archived != total").select(
            F.lit(division).alias("division"), "databasename", (F.col("total") - F.coalesce("archived", F.lit(0))).alias("count"), "date"
        )
        write_batch(changes, f"{out_dir}/daily_count_history/run=0", batch_id)

        ended = closed.where(new)
        midnight = F.timestamp_millis(day_start_millis(F.date_add("date", 1), utc_offset)).alias("saved_at")
        zeros = _closed_totals(ended, shown_keys).select(midnight, F.col("databasename").alias("field"), F.lit("0").alias("value"))
        next_day = F.date_format(F.date_add("date", 1), "yyyy-MM-dd").alias("value")
        dates = ended.select("date").distinct().select(midnight, F.lit("date").alias("field"), next_day)
        write_batch(zeros.unionByName(dates).withColumn("hash_key", F.lit(hash_key)), f"{out_dir}/snapshots/run=0", batch_id)
        resets = reset_messages(ended.select(F.col("date").alias("closed_date")).distinct(), shown_keys, utc_offset)
        write_batch(resets, f"{out_dir}/reset_messages/run=0", batch_id)
        if feed is not None:
            send_messages(resets, feed)
        commit_positions(batch, out_dir, 0, batch_id, group_id)

    return (
        records.where(F.col("topic").isin([*topics, CLOCK_TOPIC]))
        .writeStream.foreachBatch(kept_while(handle))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{COUNT_WINDOW_SECONDS} seconds"}))
        .start()
    )


def _replay(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return replay_stream(spark, table_path(tables_dir, "binlog_messages"), max_files_per_trigger)


def _count(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None, feed: ClientFactory | None) -> str:
    """Run the live counter over the stored change log until it is consumed; return the folder of its tables."""
    folder = run_folder(spark, "change-count")
    seed = freeze_seed(spark, saved_seed(spark, tables_dir), f"{folder}/seed")
    records = distinct_arrivals(_replay(spark, tables_dir, max_files_per_trigger))
    start_change_count(records, folder, f"{folder}/checkpoint", seed=seed, feed=feed, trigger={"availableNow": True}).awaitTermination()
    return folder


def replay_change_count(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None, feed: ClientFactory | None = None) -> DataFrame:
    """Run the live counter over the stored change log; return the final ``date, databasename, count``."""
    return published_totals(spark, _count(spark, tables_dir, max_files_per_trigger, feed))


def replay_hash_versions(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live counter over the stored change log; return every version of the counter hash that it saved."""
    return saved_versions(spark, _count(spark, tables_dir, max_files_per_trigger, None))


def replay_change_peaks(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live counter over the stored change log; return each hour's changes and busiest 30 seconds per database."""
    folder = _count(spark, tables_dir, max_files_per_trigger, None)
    counts = committed_rows(spark, folder, "window_counts", COUNTS_SCHEMA)
    database = F.substr("databasename", F.lit(len(KEY_PREFIX) + 1)).alias("database")
    return hourly_peaks(counts.groupBy("window_start", database).agg(F.sum("count").alias("count")))


def replay_change_count_restart(spark: SparkSession, tables_dir: str, *, group_id: str = COUNT_GROUP) -> DataFrame:
    """Run the live counter up to the group's committed positions, and a new one from there on.

    Returns ``date, databasename, count`` of the messages that only the second one
    counted.  Both publish to the same tables, where each message counts once.
    """
    folder = run_folder(spark, "change-count-restart")
    seed = freeze_seed(spark, saved_seed(spark, tables_dir), f"{folder}/seed")
    commits = read_table(spark, tables_dir, "consumer_commits")
    for run, records in enumerate(split_at_commits(_replay(spark, tables_dir, None), commits, group_id, COUNT_TOPICS)):
        checkpoint = f"{folder}/checkpoint-{run}"
        start_change_count(distinct_arrivals(records), folder, checkpoint, seed=seed, run=run, trigger={"availableNow": True}).awaitTermination()
    counts = committed_rows(spark, folder, "window_counts", COUNTS_SCHEMA).where("run = 1")
    return counts.groupBy("date", "databasename").agg(F.sum("count").alias("count"))


def replay_day_close(spark: SparkSession, tables_dir: str, *, max_files_per_trigger: int | None = None, feed: ClientFactory | None = None) -> DataFrame:
    """Run the rollover over the stored change log; return the rows it added to the daily history."""
    folder = run_folder(spark, "day-close")
    records = distinct_arrivals(_replay(spark, tables_dir, max_files_per_trigger))
    history = read_table(spark, tables_dir, "daily_count_history")
    start_day_close(records, history, folder, f"{folder}/checkpoint", feed=feed, trigger={"availableNow": True}).awaitTermination()
    return archived_rows(spark, folder)
