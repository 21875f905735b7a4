"""Dashboard messages: located orders, order batches, counters and midnight resets.

Messages are JSON objects built with ``to_json``; a null field is omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.functions.clock import MICROS_PER_SECOND, day_start_millis, window_start
from changefeed.operators.counts import counter_column
from changefeed.settings import (
    BATCH_WINDOW_SECONDS,
    BUSINESS_UTC_OFFSET,
    COUNT_PROJECT,
    COUNT_WINDOW_SECONDS,
    ORDER_PROJECT,
    SHOWN_KEYS,
    SOURCE_TAG,
)

def _order_body():
    return [
        F.col("order_id").alias("orderID"),
        F.col("policy_id").alias("policyID"),
        F.col("province"),
        F.col("city"),
        F.col("create_time"),
    ]


def order_messages(
    located: DataFrame, project: str = ORDER_PROJECT, source: str = SOURCE_TAG
) -> DataFrame:
    """One flat JSON message per located order row, tagged with project and source."""
    body = _order_body()
    return located.select(
        F.to_json(F.struct(*body, F.lit(project).alias("project"), F.lit(source).alias("source"))).alias(
            "message"
        )
    )


def batched_order_messages(
    located: DataFrame,
    window_seconds: int = BATCH_WINDOW_SECONDS,
    project: str = ORDER_PROJECT,
    source: str = SOURCE_TAG,
    most_orders: int | None = None,
) -> DataFrame:
    """One message per window of broker time holding every located row of the window once.

    With ``most_orders``, a window with more is split into several messages.

    ``located`` carries ``broker_ts`` and ``kafka_offset`` besides the order
    columns.  Rows are collected with a partial aggregation and sorted by
    broker time, then offset.  A message holds one window's orders by design,
    so its size follows the traffic of ``window_seconds``, not the table.
    """
    entry = F.struct(
        F.col("broker_ts").alias("ts"),
        F.col("kafka_offset").alias("offset"),
        F.struct(*_order_body()).alias("order"),
    )
    located = located.withColumn("window_start", window_start(F.col("broker_ts"), window_seconds)).withColumn("split", F.lit(0))
    if most_orders:
        place = F.row_number().over(Window.partitionBy("window_start").orderBy("broker_ts", "kafka_offset"))
        located = located.withColumn("split", F.floor((place - 1) / most_orders))
    grouped = located.groupBy("window_start", "split").agg(
        F.count(F.lit(1)).alias("orders"), F.sort_array(F.collect_list(entry)).alias("entries")
    )
    body = F.transform("entries", lambda e: e["order"])
    return grouped.select(
        "window_start",
        "orders",
        F.to_json(
            F.struct(body.alias("body"), F.lit(project).alias("project"), F.lit(source).alias("source"))
        ).alias("message"),
    )


def counter_messages(
    wide: DataFrame,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    project: str = COUNT_PROJECT,
    source: str = SOURCE_TAG,
) -> DataFrame:
    """Render each wide counter row as the dashboard's counter message.

    ``timestamp`` is the epoch milliseconds of the window's end; the counts
    are decimal strings under their counter keys.
    """
    end_ms = F.unix_micros("window_start") / 1000 + window_seconds * (MICROS_PER_SECOND // 1000)
    fields = [
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        end_ms.cast("bigint").alias("timestamp"),
        F.lit(project).alias("project"),
        F.lit(source).alias("source"),
        *[F.col(counter_column(k)).cast("string").alias(k) for k in shown_keys],
    ]
    return wide.select("window_start", F.to_json(F.struct(*fields)).alias("message"))


def reset_messages(
    closed: DataFrame,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    utc_offset: str = BUSINESS_UTC_OFFSET,
    project: str = COUNT_PROJECT,
    source: str = SOURCE_TAG,
) -> DataFrame:
    """One all-zero counter message per closed day, dated and stamped at the next day's midnight."""
    next_day = F.date_add("closed_date", 1)
    fields = [
        F.date_format(next_day, "yyyy-MM-dd").alias("date"),
        day_start_millis(next_day, utc_offset).alias("timestamp"),
        F.lit(project).alias("project"),
        F.lit(source).alias("source"),
        *[F.lit("0").alias(k) for k in shown_keys],
    ]
    return closed.select("closed_date", F.to_json(F.struct(*fields)).alias("message"))
