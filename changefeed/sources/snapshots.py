"""Saved versions of the live counter hash.

A save writes every field of one hash key at one ``saved_at``; the field
``date`` holds the business day as ``yyyy-MM-dd`` and every other field a
counter ``dx-<database>`` as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.functions.counters import parse_count


def latest_saves(snapshots: DataFrame, hash_key: str | None = None) -> DataFrame:
    """Fields of the latest save of each hash key (or of ``hash_key`` only).

    The latest save is the one with the greatest ``saved_at``; repeated
    identical rows count once.  The maximum is found by a partial aggregation
    and joined back on (hash_key, saved_at), so a key with a long history
    never lands whole in one task.
    """
    rows = snapshots.select("hash_key", "saved_at", "field", "value")
    if hash_key is not None:
        rows = rows.where(F.col("hash_key") == hash_key)
    newest = rows.groupBy("hash_key").agg(F.max("saved_at").alias("saved_at"))
    return rows.join(newest, ["hash_key", "saved_at"], "left_semi").dropDuplicates(
        ["hash_key", "saved_at", "field"]
    )


def snapshot_rows(saves: DataFrame) -> DataFrame:
    """One row per counter field of each save, with the save's date.

    Columns ``hash_key, date, databasename, count, raw_value``: ``date`` is the
    save's ``date`` field read as ``yyyy-MM-dd`` (null when absent or
    unreadable), ``count`` the integer in the value (null when it is none).
    A save holds only a handful of fields, so the per-key window is small.
    """
    per_save = Window.partitionBy("hash_key", "saved_at")
    date_text = F.max(F.when(F.col("field") == "date", F.col("value"))).over(per_save)
    return (
        saves.select(
            "hash_key",
            F.try_to_date(date_text, "yyyy-MM-dd").alias("date"),
            F.col("field").alias("databasename"),
            parse_count(F.col("value")).alias("count"),
            F.col("value").alias("raw_value"),
        )
        .where(F.col("databasename") != "date")
    )


def save_dates(saves: DataFrame) -> DataFrame:
    """One row per hash key with its latest save's date (null when the save has none)."""
    return saves.groupBy("hash_key").agg(
        F.try_to_date(F.max(F.when(F.col("field") == "date", F.col("value"))), "yyyy-MM-dd").alias(
            "date"
        )
    )
