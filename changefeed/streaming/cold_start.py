"""The counter's cold start: where counting resumes, and what the last run left to be archived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.clock import day_start_millis
from changefeed.operators.recovery import snapshot_day, starting_counters, unarchived_counts
from changefeed.session import run_folder
from changefeed.settings import BUSINESS_UTC_OFFSET, DIVISION, FIRST_DAY, LIVE_HASH_KEY, SHOWN_KEYS
from changefeed.sinks.tables import read_batches, write_batch
from changefeed.sources.snapshots import latest_saves, snapshot_rows
from changefeed.sources.tables import read_table

COUNTERS_SCHEMA = "databasename string, count bigint"


def cold_start(
    snapshots: DataFrame,
    history: DataFrame,
    out_dir: str,
    today: str = FIRST_DAY,
    *,
    hash_key: str = LIVE_HASH_KEY,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    division: int = DIVISION,
    utc_offset: str = BUSINESS_UTC_OFFSET,
) -> DataFrame:
    """The counters ``databasename, count`` that business day ``today`` starts from.

    If the saved hash is of another day, its counts that the daily history lacks
    go to ``<out_dir>/daily_count_history``, and a hash of zeros dated today to
    ``<out_dir>/snapshots``.  The counters are written last, to
    ``<out_dir>/starting_counters``: once they are there, the start is done and a
    repeated one only reads them.  After a failure before that, it writes all again.
    """
    spark, start = snapshots.sparkSession, int(today.replace("-", ""))
    done = read_batches(spark, f"{out_dir}/starting_counters", f"{COUNTERS_SCHEMA}, batch_id int")
    if done is None or done.where(F.col("batch_id") == start).isEmpty():
        saves = latest_saves(snapshots, hash_key)
        rows, day = snapshot_rows(saves), snapshot_day(saves)
        saved = day.first().date
        if saved != dt.date.fromisoformat(today):
            write_batch(unarchived_counts(rows, history, division), f"{out_dir}/daily_count_history", start)
            midnight = F.timestamp_millis(day_start_millis(F.lit(today).cast("date"), utc_offset)).alias("saved_at")
            fields = spark.createDataFrame([("date", today), *((key, "0") for key in shown_keys)], "field string, value string")
            write_batch(fields.select(midnight, F.lit(hash_key).alias("hash_key"), "field", "value"), f"{out_dir}/snapshots", start)
        write_batch(starting_counters(rows, day, today, shown_keys), f"{out_dir}/starting_counters", start)
    return spark.read.schema(COUNTERS_SCHEMA).parquet(f"{out_dir}/starting_counters/batch_id={start}")


def replay_cold_start(spark: SparkSession, tables_dir: str, today: str = FIRST_DAY) -> DataFrame:
    """Start the counter of ``today`` from the stored hash and daily history."""
    tables = (read_table(spark, tables_dir, name) for name in ("counter_snapshots", "daily_count_history"))
    return cold_start(*tables, run_folder(spark, "cold-start"), today)
