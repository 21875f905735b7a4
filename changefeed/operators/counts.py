"""Change counters: messages per source database, by window and by business day.

A message counts when it is one JSON object whose top-level ``database`` is
present and not JSON null, whatever its type or row images, so deletes and
DDL count too.  Its counter key is a prefix plus the database name as text,
and its business day is the date of its broker time at a fixed UTC offset.
Every count aggregates partially before the shuffle, so hot databases cost
no more than quiet ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.functions.clock import business_date, window_start
from changefeed.functions.json import json_fields
from changefeed.operators.envelope import COUNT_FIELDS
from changefeed.settings import (
    BUSINESS_UTC_OFFSET,
    COUNT_WINDOW_SECONDS,
    DIVISION,
    KEY_PREFIX,
    SHOWN_KEYS,
)
from changefeed.sources.tables import distinct_records


def keyed_messages(
    records: DataFrame, *, key_prefix: str = KEY_PREFIX, utc_offset: str = BUSINESS_UTC_OFFSET
) -> DataFrame:
    """Countable broker records with ``database, databasename, date``; copies are kept.

    Streams use this form behind their own watermarked de-duplication.
    """
    decoded = json_fields(records, COUNT_FIELDS)
    return decoded.where(F.col("env.database").isNotNull()).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.col("env.database").alias("database"),
        F.concat(F.lit(key_prefix), F.col("env.database")).alias("databasename"),
        business_date(F.col("broker_ts"), utc_offset).alias("date"),
    )


def countable_messages(
    records: DataFrame, *, key_prefix: str = KEY_PREFIX, utc_offset: str = BUSINESS_UTC_OFFSET
) -> DataFrame:
    """One row per countable broker record.

    Columns ``topic, kafka_partition, kafka_offset, broker_ts, database,
    databasename, date``; redelivered copies are dropped after the rows are
    narrowed to these columns.
    """
    return distinct_records(keyed_messages(records, key_prefix=key_prefix, utc_offset=utc_offset))


def window_counts(countable: DataFrame, window_seconds: int = COUNT_WINDOW_SECONDS) -> DataFrame:
    """Messages per plain database name in each epoch-aligned tumbling window."""
    start = window_start(F.col("broker_ts"), window_seconds)
    return (
        countable.groupBy(start.alias("window_start"), "database")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))).alias("window_end"),
            "database",
            "count",
        )
    )


def _per_window(countable: DataFrame, window_seconds: int) -> DataFrame:
    start = window_start(F.col("broker_ts"), window_seconds)
    return countable.groupBy("date", start.alias("window_start"), "databasename").agg(
        F.count(F.lit(1)).alias("n")
    )


def running_day_counts(countable: DataFrame, window_seconds: int = COUNT_WINDOW_SECONDS) -> DataFrame:
    """The day's running count per counter key as it stood at the end of each window.

    Windows align to the epoch and divide the day evenly, so none spans a
    business-day boundary.  The running sum runs per (date, key) over at most
    one day of windows, which bounds every window partition.
    """
    day = Window.partitionBy("date", "databasename").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _per_window(countable, window_seconds).select(
        "date", "window_start", "databasename", F.sum("n").over(day).cast("bigint").alias("count")
    )


def counter_column(key: str) -> str:
    """Column name of a shown counter key in wide views (``dx-ins_user`` -> ``dx_ins_user``)."""
    return key.replace("-", "_")


def wide_counter_view(
    countable: DataFrame,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
) -> DataFrame:
    """After each non-empty window, the day's running totals of the shown keys side by side.

    A window counts as non-empty when any key, shown or not, has a message in it.
    """
    start = window_start(F.col("broker_ts"), window_seconds)
    per_window = countable.groupBy("date", start.alias("window_start")).agg(
        *[F.count_if(F.col("databasename") == k).alias(counter_column(k)) for k in shown_keys]
    )
    day = Window.partitionBy("date").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_window.select(
        "date",
        "window_start",
        *[F.sum(counter_column(k)).over(day).cast("bigint").alias(counter_column(k)) for k in shown_keys],
    )


def day_counts(countable: DataFrame) -> DataFrame:
    """Messages per (date, databasename)."""
    return countable.groupBy("date", "databasename").agg(F.count(F.lit(1)).alias("count"))


def daily_totals(
    countable: DataFrame, shown_keys: Sequence[str] = SHOWN_KEYS, division: int = DIVISION
) -> DataFrame:
    """Archive rows ``division, databasename, count, date`` of every active business day.

    Every counted key gets its total; each shown key absent on an active day
    gets a zero row, so the dashboard's keys always have a day's row.
    """
    own = F.struct("databasename", "count")
    zeros = [F.struct(F.lit(k).alias("databasename"), F.lit(0).cast("bigint").alias("count")) for k in shown_keys]
    return (
        day_counts(countable)
        .select("date", F.inline(F.array(own, *zeros)))
        .groupBy("date", "databasename")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .select(F.lit(division).cast("int").alias("division"), "databasename", "count", "date")
    )


def before_last_day(totals: DataFrame) -> DataFrame:
    """Rows of daily totals whose ``date`` some later counted day has closed.

    Idle days have no message and are never closed.  The window holds one row per day and key.
    """
    last = F.max("date").over(Window.partitionBy())
    return totals.withColumn("last_date", last).where(F.col("date") < F.col("last_date")).drop("last_date")


def closed_dates(countable: DataFrame) -> DataFrame:
    """Business days with a counted message that some later counted message has closed."""
    return before_last_day(countable.select("date").distinct()).select(F.col("date").alias("closed_date"))


def merge_counts(*parts: DataFrame) -> DataFrame:
    """Sum ``databasename, count`` rows over every key present in any part.

    A key missing from a part adds 0; the merge is associative and commutative.
    """
    union = parts[0].select("databasename", "count")
    for part in parts[1:]:
        union = union.unionByName(part.select("databasename", "count"))
    return union.groupBy("databasename").agg(F.sum("count").cast("bigint").alias("count"))


def counts_on_date(countable: DataFrame, day: DataFrame) -> DataFrame:
    """``databasename, count`` of the messages dated by the single-row ``day`` (column ``date``).

    ``day`` comes from a global aggregate, so it holds at most one row and is
    broadcast; a null date matches nothing.
    """
    return day_counts(countable.join(F.broadcast(day.select("date")), "date", "inner")).select(
        "databasename", "count"
    )


def hourly_peaks(per_window: DataFrame) -> DataFrame:
    """Changes of each hour and key, and its busiest window: the second stage behind the counts of short windows.

    ``per_window`` holds ``window_start, database, count``, one row for each window and database.
    """
    busiest = F.max(F.struct("count", (-F.unix_micros("window_start")).alias("early"), "window_start"))
    return (
        per_window.groupBy(window_start(F.col("window_start"), 3600).alias("hour_start"), "database")
        .agg(F.sum("count").cast("bigint").alias("changes"), busiest.alias("busiest"))
        .select("hour_start", "database", "changes", F.col("busiest.count").alias("peak"), F.col("busiest.window_start").alias("peak_start"))
    )
