"""Jobs that deliver dashboard messages to their endpoints.

Each job writes its messages to a new folder under the session's shared
checkpoint folder, which keeps what was sent, and sends them from there through
a client factory, one client per partition.  Without a factory it only writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.plans import orders
from changefeed.plans.counts import counter_messages, reset_messages
from changefeed.session import run_folder
from changefeed.sinks.feeds import ClientFactory, http_poster, send_messages


def _deliver(spark: SparkSession, messages: DataFrame, client_factory: ClientFactory | None, name: str) -> DataFrame:
    folder = run_folder(spark, name)
    messages.write.parquet(folder)
    written = spark.read.schema(messages.schema).parquet(folder)
    if client_factory is not None:
        send_messages(written, client_factory)
    return written


def batched_order_feed(
    spark: SparkSession, tables_dir: str, client_factory: ClientFactory | None = None
) -> DataFrame:
    """Push one message for each five seconds with located orders, which holds all of them."""
    return _deliver(spark, orders.batched_order_feed(spark, tables_dir), client_factory, "batched-order-feed")


def websocket_order_feed(
    spark: SparkSession, tables_dir: str, client_factory: ClientFactory | None = None
) -> DataFrame:
    """Push every order message to the order dashboard, one text frame per message."""
    return _deliver(spark, orders.order_messages(spark, tables_dir), client_factory, "order-feed")


def websocket_counter_feed(
    spark: SparkSession, tables_dir: str, client_factory: ClientFactory | None = None
) -> DataFrame:
    """Push every counter message and every midnight reset message to the counter dashboard."""
    messages = counter_messages(spark, tables_dir).select("message").unionByName(
        reset_messages(spark, tables_dir).select("message")
    )
    return _deliver(spark, messages, client_factory, "counter-feed")


def http_order_feed(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """POST every order message to ``url`` as one UTF-8 JSON request; without a url, only keep them."""
    factory = http_poster(url) if url else None
    return _deliver(spark, orders.order_messages(spark, tables_dir), factory, "http-order-feed")
