"""The phone-prefix dimension: region of each 7-digit mobile prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.sources.tables import read_table


def read_phone_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix rows ``phone, province, city`` as stored; rows without a phone never match."""
    return (
        read_table(spark, tables_dir, "phone_regions")
        .select("phone", "province", "city")
        .where("phone IS NOT NULL")
    )
