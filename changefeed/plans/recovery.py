"""Counter recovery jobs over the saved snapshots and the daily history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import recovery as ops
from changefeed.operators.counts import running_day_counts
from changefeed.plans.counts import countable
from changefeed.session import run_folder
from changefeed.settings import (
    COUNT_TOPICS,
    COUNT_WINDOW_SECONDS,
    DIVISION,
    FIRST_DAY,
    LIVE_HASH_KEY,
    SHOWN_KEYS,
    VERSIONED_HASH_KEY,
)
from changefeed.sources.snapshots import latest_saves, snapshot_rows
from changefeed.sources.tables import read_table


def _snapshot(spark: SparkSession, tables_dir: str, hash_key: str):
    saves = latest_saves(read_table(spark, tables_dir, "counter_snapshots"), hash_key)
    return saves, snapshot_rows(saves), ops.snapshot_day(saves)


def latest_counter_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest save of every hash key as counter rows with the save's date."""
    saves = latest_saves(read_table(spark, tables_dir, "counter_snapshots"))
    return snapshot_rows(saves)


def unarchived_counts(
    spark: SparkSession, tables_dir: str, hash_key: str = LIVE_HASH_KEY, division: int = DIVISION
) -> DataFrame:
    """Counters of the saved snapshot that the daily history lacks for the snapshot's date."""
    _, rows, _ = _snapshot(spark, tables_dir, hash_key)
    history = read_table(spark, tables_dir, "daily_count_history")
    return ops.unarchived_counts(rows, history, division)


def counter_cold_start(
    spark: SparkSession,
    tables_dir: str,
    hash_key: str = LIVE_HASH_KEY,
    today: str = FIRST_DAY,
    shown_keys: Sequence[str] = SHOWN_KEYS,
) -> DataFrame:
    """Counters a cold start on business day ``today`` resumes from."""
    _, rows, day = _snapshot(spark, tables_dir, hash_key)
    return ops.starting_counters(rows, day, today, shown_keys)


def merged_counts(
    spark: SparkSession,
    tables_dir: str,
    hash_key: str = VERSIONED_HASH_KEY,
    topics: Sequence[str] = COUNT_TOPICS,
) -> DataFrame:
    """Saved counter totals plus the messages counted on the save's date, over every key."""
    _, rows, day = _snapshot(spark, tables_dir, hash_key)
    return ops.merged_with_new(rows, day, countable(spark, tables_dir, topics))


def snapshot_upsert(
    spark: SparkSession,
    tables_dir: str,
    hash_key: str = VERSIONED_HASH_KEY,
    topics: Sequence[str] = COUNT_TOPICS,
) -> DataFrame:
    """The saved hash after writing its date's running totals: ``field, value`` rows.

    It is saved as a new version in a new folder under the session's checkpoint
    folder.  The totals always start from the stored save, so a repeated write gives the same hash.
    """
    _, rows, day = _snapshot(spark, tables_dir, hash_key)
    version = ops.upserted_hash(rows, day, countable(spark, tables_dir, topics))
    version = version.select(F.current_timestamp().alias("saved_at"), F.lit(hash_key).alias("hash_key"), "field", "value")
    folder = run_folder(spark, "counter-hash")
    version.write.parquet(folder)
    return spark.read.schema(version.schema).parquet(folder).select("field", "value")


def seeded_running_counts(
    spark: SparkSession,
    tables_dir: str,
    hash_key: str = VERSIONED_HASH_KEY,
    topics: Sequence[str] = COUNT_TOPICS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
) -> DataFrame:
    """Running day counts per window, continued from a same-day saved snapshot."""
    _, rows, _ = _snapshot(spark, tables_dir, hash_key)
    running = running_day_counts(countable(spark, tables_dir, topics), window_seconds)
    return ops.seeded_running_counts(running, rows)
