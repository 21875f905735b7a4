"""Change-count jobs: messages per source database by window and by business day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import counts as ops
from changefeed.operators.messages import counter_messages as render_counters
from changefeed.operators.messages import reset_messages as render_resets
from changefeed.settings import (
    BUSINESS_UTC_OFFSET,
    COUNT_GROUP,
    COUNT_PROJECT,
    COUNT_TOPICS,
    COUNT_WINDOW_SECONDS,
    DIVISION,
    KEY_PREFIX,
    SHOWN_KEYS,
    SOURCE_TAG,
)
from changefeed.sources.commits import split_at_commits
from changefeed.sources.tables import read_binlog, read_table


def countable(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] | None = COUNT_TOPICS,
    key_prefix: str = KEY_PREFIX,
    utc_offset: str = BUSINESS_UTC_OFFSET,
) -> DataFrame:
    """Countable messages of the given topics (all topics for ``None``), keyed and dated."""
    return ops.countable_messages(
        read_binlog(spark, tables_dir, topics), key_prefix=key_prefix, utc_offset=utc_offset
    )


def keyed_change_messages(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    key_prefix: str = KEY_PREFIX,
    utc_offset: str = BUSINESS_UTC_OFFSET,
) -> DataFrame:
    """Each countable message with its counter key and business date: the feed every counter reads."""
    return countable(spark, tables_dir, topics, key_prefix, utc_offset).select(
        "topic", "kafka_partition", "kafka_offset", "broker_ts", "databasename", "date"
    )


def window_change_counts(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
) -> DataFrame:
    """Messages per plain database name in each tumbling window of broker time."""
    return ops.window_counts(countable(spark, tables_dir, topics), window_seconds)


def running_day_counts(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    utc_offset: str = BUSINESS_UTC_OFFSET,
) -> DataFrame:
    """Each key's running count for the business day at the end of every non-empty window."""
    return ops.running_day_counts(
        countable(spark, tables_dir, topics, utc_offset=utc_offset), window_seconds
    )


def daily_change_totals(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] | None = None,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    division: int = DIVISION,
) -> DataFrame:
    """Messages per key and business day, with zero rows for shown keys on every active day.

    All topics by default: every database is archived, shown or not.
    """
    return ops.daily_totals(countable(spark, tables_dir, topics), shown_keys, division)


def wide_counter_view(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
) -> DataFrame:
    """The shown keys' running day totals side by side after each non-empty window."""
    return ops.wide_counter_view(countable(spark, tables_dir, topics), shown_keys, window_seconds)


def counter_messages(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    project: str = COUNT_PROJECT,
    source: str = SOURCE_TAG,
) -> DataFrame:
    """The dashboard's counter message after each non-empty window."""
    wide = wide_counter_view(spark, tables_dir, topics, shown_keys, window_seconds)
    return render_counters(wide, shown_keys, window_seconds, project, source)


def reset_messages(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    utc_offset: str = BUSINESS_UTC_OFFSET,
    project: str = COUNT_PROJECT,
    source: str = SOURCE_TAG,
) -> DataFrame:
    """One all-zero counter message per closed business day, dated the next day."""
    closed = ops.closed_dates(countable(spark, tables_dir, topics, utc_offset=utc_offset))
    return render_resets(closed, shown_keys, utc_offset, project, source)


def day_totals(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] = COUNT_TOPICS
) -> DataFrame:
    """Final totals of a counter over the whole log: ``date, databasename, count``."""
    return ops.day_counts(countable(spark, tables_dir, topics)).select("date", "databasename", "count")


def closed_day_archive(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    division: int = DIVISION,
) -> DataFrame:
    """Rows the midnight rollover inserts into the daily history: closed days it lacks.

    Existing history rows of the same division, key and date win whatever
    their count.
    """
    keyed = countable(spark, tables_dir, topics)
    totals = ops.before_last_day(ops.daily_totals(keyed, shown_keys, division))
    history = read_table(spark, tables_dir, "daily_count_history")
    archived = history.where(F.col("division") == division).select("databasename", "date")
    return totals.join(archived, ["databasename", "date"], "left_anti").select(
        "division", "databasename", "count", "date"
    )


def day_totals_after_restart(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = COUNT_TOPICS,
    group_id: str = COUNT_GROUP,
) -> DataFrame:
    """Totals per (date, key) of the messages the counter had not consumed when it stopped."""
    commits = read_table(spark, tables_dir, "consumer_commits")
    _, resumed = split_at_commits(read_binlog(spark, tables_dir, topics), commits, group_id, topics)
    keyed = ops.countable_messages(resumed)
    return ops.day_counts(keyed).select("date", "databasename", "count")
