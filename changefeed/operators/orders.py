"""The order path: keep complete, non-deleted orders and locate them by phone prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.clock import window_end_text
from changefeed.functions.json import json_fields
from changefeed.operators.envelope import (
    ORDER_FIELDS,
    classify_order_records,
    images_or_null,
    is_complete_image,
    is_delete,
)
from changefeed.settings import BUSINESS_UTC_OFFSET, COUNT_WINDOW_SECONDS, PHONE_LENGTH, PREFIX_LENGTH
from changefeed.sources.tables import distinct_records


def order_columns(
    classified: DataFrame,
    *,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    utc_offset: str = BUSINESS_UTC_OFFSET,
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Kept records of :func:`classify_order_records` projected to the order columns.

    Columns ``topic, kafka_partition, kafka_offset, broker_ts, orderID, userID,
    policyID, tmobile, create_time``, one row for each record.  Only the
    first row image is read; ``tmobile`` holds the phone's first
    ``prefix_length`` characters and ``create_time`` the end of the record's
    ``window_seconds`` window of broker time at ``utc_offset``: the moment the
    order is released to the dashboard.
    """
    image = F.get(F.col("env.data"), 0)
    return classified.where(F.col("kept")).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        image.order_id.alias("orderID"),
        image.user_id.alias("userID"),
        image.policy_id.alias("policyID"),
        F.substring(image.tmobile, 1, prefix_length).alias("tmobile"),
        window_end_text(F.col("broker_ts"), window_seconds, utc_offset).alias("create_time"),
    )


def complete_orders(
    records: DataFrame,
    *,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    utc_offset: str = BUSINESS_UTC_OFFSET,
    phone_length: int = PHONE_LENGTH,
    prefix_length: int = PREFIX_LENGTH,
    keep_record_key: bool = False,
) -> DataFrame:
    """Kept order changes as ``orderID, userID, policyID, tmobile, create_time``.

    ``records`` are broker records of the order topic (topic, kafka_partition,
    kafka_offset, broker_ts, value), redelivered copies allowed.  With
    ``keep_record_key`` the record key and broker_ts are kept for callers
    that order or batch the rows.  See :func:`order_columns`.
    """
    classified = classify_order_records(records, phone_length)
    kept = distinct_records(
        order_columns(classified, window_seconds=window_seconds, utc_offset=utc_offset, prefix_length=prefix_length)
    )
    if keep_record_key:
        return kept
    return kept.select("orderID", "userID", "policyID", "tmobile", "create_time")


def complete_order_images(
    records: DataFrame,
    *,
    window_seconds: int = COUNT_WINDOW_SECONDS,
    utc_offset: str = BUSINESS_UTC_OFFSET,
    phone_length: int = PHONE_LENGTH,
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Like :func:`complete_orders`, but every row image of a change, numbered ``image_index``.

    A record qualifies when it is one object with a type other than DELETE and
    ``data`` is a non-empty array of objects; each complete image then gives a row.
    """
    decoded = json_fields(records, ORDER_FIELDS)
    images = images_or_null(F.col("env.data"))
    qualified = decoded.where(
        F.col("env").isNotNull()
        & F.col("env.type").isNotNull()
        & ~is_delete(F.col("env.type"))
        & (F.size(images) > 0)
    )
    narrowed = distinct_records(
        qualified.select(
            "topic",
            "kafka_partition",
            "kafka_offset",
            window_end_text(F.col("broker_ts"), window_seconds, utc_offset).alias("create_time"),
            F.col("env.data").alias("images"),
        )
    )
    exploded = narrowed.select("create_time", F.posexplode("images").alias("image_index", "image"))
    return exploded.where(is_complete_image(F.col("image"), phone_length)).select(
        F.col("image.order_id").alias("orderID"),
        F.col("image.user_id").alias("userID"),
        F.col("image.policy_id").alias("policyID"),
        F.substring("image.tmobile", 1, prefix_length).alias("tmobile"),
        "create_time",
        F.col("image_index").cast("int").alias("image_index"),
    )


def locate(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join of orders with the prefix dimension on ``tmobile = phone``.

    A prefix without a region row drops the order; a prefix on several rows
    gives one row each.  Spark broadcasts the dimension below its size threshold
    and otherwise shuffles both sides, splitting hot prefixes.
    """
    return orders.join(regions, orders["tmobile"] == regions["phone"], "inner").drop("phone")


def located_rows(located: DataFrame) -> DataFrame:
    """The published columns of located orders."""
    return located.select(
        F.col("orderID").alias("order_id"),
        F.col("policyID").alias("policy_id"),
        "province",
        "city",
        "create_time",
    )
