"""A live query in SQL over the order stream and the region dimension, and the live order batches built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.envelope import classify_order_records
from changefeed.operators.messages import batched_order_messages
from changefeed.operators.orders import order_columns
from changefeed.settings import BATCH_WINDOW_SECONDS, ORDER_GROUP, ORDER_TOPIC
from changefeed.sinks.feeds import ClientFactory, send_messages
from changefeed.sinks.tables import commit_positions, write_batch
from changefeed.streaming.sources import kept_while

#: Located orders, with what tells where each stands in the log.
LOCATE_ORDERS = """
    SELECT topic, kafka_partition, kafka_offset, broker_ts,
           orderID AS order_id, policyID AS policy_id, province, city, create_time
    FROM complete_orders JOIN phone_regions ON tmobile = phone
"""


def order_query(records: DataFrame, regions: DataFrame, query: str = LOCATE_ORDERS) -> DataFrame:
    """The streaming result of ``query`` over the views ``complete_orders`` and ``phone_regions``.

    ``complete_orders`` holds the columns of
    :func:`~changefeed.operators.orders.order_columns` for each kept record of
    the stream; both views stay in the session under these names.
    """
    order_columns(classify_order_records(records)).createOrReplaceTempView("complete_orders")
    regions.createOrReplaceTempView("phone_regions")
    return records.sparkSession.sql(query)


def start_order_batches(
    records: DataFrame,
    regions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    topic: str = ORDER_TOPIC,
    query: str = LOCATE_ORDERS,
    most_orders: int = 1000,
    window_seconds: int = BATCH_WINDOW_SECONDS,
    feed: ClientFactory | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Send located orders in messages of ``most_orders`` at most, each for a few seconds of broker time.

    Each order is in one message.  Late ones come in a further message for their
    time.  The messages are kept in ``<out_dir>/order_batches``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batched_order_messages(batch, window_seconds, most_orders=most_orders)
        write_batch(messages, f"{out_dir}/order_batches/run=0", batch_id)
        if feed is not None:
            send_messages(batch.sparkSession.read.schema(messages.schema).parquet(f"{out_dir}/order_batches/run=0/batch_id={batch_id}"), feed)
        commit_positions(batch, out_dir, 0, batch_id, ORDER_GROUP)

    return (
        order_query(records.where(F.col("topic") == topic), regions, query)
        .writeStream.foreachBatch(kept_while(handle))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": f"{window_seconds} seconds"}))
        .start()
    )
