"""Selections of change records by JSON shape, key or value, over every topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.operators import selection as ops
from changefeed.sources.tables import read_binlog


def json_array_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose text is one JSON array."""
    return ops.json_array_messages(read_binlog(spark, tables_dir))


def messages_with_key(spark: SparkSession, tables_dir: str, key: str = "database") -> DataFrame:
    """JSON-object records with ``key`` at the top level, whatever its value."""
    return ops.messages_with_key(read_binlog(spark, tables_dir), key)


def messages_with_string_value(spark: SparkSession, tables_dir: str, text: str = "INSERT") -> DataFrame:
    """JSON-object records with a top-level field holding exactly the string ``text``."""
    return ops.messages_with_string_value(read_binlog(spark, tables_dir), text)
