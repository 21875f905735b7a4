"""Decoding change messages and the tests that route them.

A change message is one JSON object with ``database``, ``table``, ``type``
and ``data`` (the row images).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.functions.json import elements_sql, json_fields, last_values, object_sql, once
from changefeed.settings import PHONE_LENGTH

# Envelope fields the order path reads; row images keep only the order columns.
IMAGE_FIELDS = "order_id:string,user_id:string,policy_id:string,tmobile:string"
ORDER_FIELDS = f"type:string,data:array<struct<{IMAGE_FIELDS}>>"
# Envelope fields the change counter reads.
COUNT_FIELDS = "database:string"
# The whole envelope, row images as maps from column name to text.
FULL_FIELDS = "database:string,table:string,type:string,data:array<map<string,string>>"

# Reasons a record is kept off the order path, in the order they are tested.
REJECT_REASONS = ("not_object", "no_type", "delete", "no_image", "incomplete")


def images_or_null(images: Column) -> Column:
    """Row images when every element is an object; null for any null element."""
    return F.when(~F.exists(images, lambda x: x.isNull()), images)


def is_complete_image(image: Column, phone_length: int = PHONE_LENGTH) -> Column:
    """Order ids present and non-empty (blank ids pass) and a phone of ``phone_length`` characters."""
    return (
        image.order_id.isNotNull()
        & (image.order_id != "")
        & image.policy_id.isNotNull()
        & (image.policy_id != "")
        & image.tmobile.isNotNull()
        & (F.length(image.tmobile) == phone_length)
    )


def is_delete(change_type: Column) -> Column:
    return F.upper(change_type) == "DELETE"


def order_reject_reason(env: Column, phone_length: int = PHONE_LENGTH) -> Column:
    """First failing test of the order path for a decoded ``ORDER_FIELDS`` envelope, else null."""
    first = F.get(env.data, 0)
    return (
        F.when(env.isNull(), F.lit("not_object"))
        .when(env.type.isNull(), F.lit("no_type"))
        .when(is_delete(env.type), F.lit("delete"))
        .when(first.isNull(), F.lit("no_image"))
        .when(~is_complete_image(first, phone_length), F.lit("incomplete"))
    )


def _first_image() -> str:
    """The first row image, read by itself where the reader gave up ``data``, as a later element is no object."""
    found = f"get(transform(array(get({elements_sql('value', 'data')}, 0)), text -> {object_sql('text', IMAGE_FIELDS)}), 0)"
    return f"if(_env is not null and _env.data is null, array({found}), _env.data)"


def classify_order_records(records: DataFrame, phone_length: int = PHONE_LENGTH) -> DataFrame:
    """Add ``env`` (decoded with ``ORDER_FIELDS``), ``reason`` and ``kept`` to broker records."""
    decoded = json_fields(records, ORDER_FIELDS, name="_env")
    data = F.expr(_first_image())
    decoded = once(decoded, env=F.when(F.col("_env").isNotNull(), F.struct("_env.type", data.alias("data")))).drop("_env")
    reason = order_reject_reason(F.col("env"), phone_length)
    return decoded.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def decoded_envelopes(records: DataFrame) -> DataFrame:
    """Source database, table, change type and row images of every JSON-object record.

    ``images`` is null unless ``data`` is an array whose elements are all
    objects.  Records that are not one JSON object give no row.
    """
    decoded = json_fields(records, FULL_FIELDS)
    return decoded.where(F.col("env").isNotNull()).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.col("env.database").alias("database"),
        F.col("env.table").alias("table_name"),
        F.col("env.type").alias("change_type"),
        F.transform(images_or_null(F.col("env.data")), last_values).alias("images"),
    )
