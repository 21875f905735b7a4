"""Order-location jobs: where is each incoming order from?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.envelope import classify_order_records, decoded_envelopes as decode_all
from changefeed.operators.messages import batched_order_messages, order_messages as render_orders
from changefeed.operators.orders import complete_order_images, complete_orders, locate, located_rows
from changefeed.session import run_folder
from changefeed.settings import (
    BATCH_WINDOW_SECONDS,
    ORDER_GROUP,
    ORDER_PROJECT,
    ORDER_TOPIC,
    SOURCE_TAG,
)
from changefeed.sources.commits import split_at_commits
from changefeed.sources.dimension import read_phone_regions
from changefeed.sources.tables import distinct_records, read_binlog, read_table


def complete_order_changes(spark: SparkSession, tables_dir: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """Kept order changes: ids, phone prefix and release time, before the region lookup."""
    return complete_orders(read_binlog(spark, tables_dir, [topic]))


def order_locations(
    spark: SparkSession,
    tables_dir: str,
    topic: str = ORDER_TOPIC,
    records: DataFrame | None = None,
) -> DataFrame:
    """Located orders ``order_id, policy_id, province, city, create_time``.

    Complete, non-deleted orders of the order topic joined with the phone
    prefix dimension.  ``records`` replaces the topic's records when given.
    """
    if records is None:
        records = read_binlog(spark, tables_dir, [topic])
    regions = read_phone_regions(spark, tables_dir)
    return located_rows(locate(complete_orders(records), regions))


def order_locations_all_images(
    spark: SparkSession,
    tables_dir: str,
    topic: str = ORDER_TOPIC,
) -> DataFrame:
    """Located orders from every row image of a multi-row change, with ``image_index``."""
    regions = read_phone_regions(spark, tables_dir)
    located = locate(complete_order_images(read_binlog(spark, tables_dir, [topic])), regions)
    return located.select(
        F.col("orderID").alias("order_id"),
        F.col("policyID").alias("policy_id"),
        "province",
        "city",
        "create_time",
        "image_index",
    )


def order_messages(
    spark: SparkSession,
    tables_dir: str,
    topic: str = ORDER_TOPIC,
    project: str = ORDER_PROJECT,
    source: str = SOURCE_TAG,
) -> DataFrame:
    """The dashboard's flat JSON message for each located order."""
    return render_orders(order_locations(spark, tables_dir, topic), project, source)


def batched_order_feed(
    spark: SparkSession,
    tables_dir: str,
    topic: str = ORDER_TOPIC,
    window_seconds: int = BATCH_WINDOW_SECONDS,
    project: str = ORDER_PROJECT,
    source: str = SOURCE_TAG,
) -> DataFrame:
    """Located orders grouped into windows of broker time, one message per window."""
    regions = read_phone_regions(spark, tables_dir)
    orders = complete_orders(read_binlog(spark, tables_dir, [topic]), keep_record_key=True)
    located = locate(orders, regions).select(
        "broker_ts",
        "kafka_offset",
        F.col("orderID").alias("order_id"),
        F.col("policyID").alias("policy_id"),
        "province",
        "city",
        "create_time",
    )
    return batched_order_messages(located, window_seconds, project, source)


def order_locations_after_restart(
    spark: SparkSession,
    tables_dir: str,
    topic: str = ORDER_TOPIC,
    group_id: str = ORDER_GROUP,
) -> DataFrame:
    """Located orders of the records a restart processes: those at or after the group's commits.

    A partition the group never committed contributes nothing, as a first
    start reads from the newest offset.
    """
    commits = read_table(spark, tables_dir, "consumer_commits")
    _, resumed = split_at_commits(read_binlog(spark, tables_dir, [topic]), commits, group_id, [topic])
    return order_locations(spark, tables_dir, topic, records=resumed)


def change_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every topic, kept for the order path or rejected with its first failing reason.

    The result is stored in a new folder under the session's checkpoint folder.
    Its part ``kept=false`` is the quarantine, which has the rejected texts as well.
    """
    folder = run_folder(spark, "record-validation")
    classified = classify_order_records(distinct_records(read_binlog(spark, tables_dir)))
    value = F.when(~F.col("kept"), F.col("value")).alias("value")
    rows = classified.select("topic", "kafka_partition", "kafka_offset", "kept", "reason", value)
    rows.write.partitionBy("kept").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    return written.select("topic", "kafka_partition", "kafka_offset", "kept", "reason")


def decoded_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source database, table, change type and row images of each JSON-object record."""
    return decode_all(distinct_records(read_binlog(spark, tables_dir)))
