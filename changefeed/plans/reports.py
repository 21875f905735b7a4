"""Reports on the change log: where orders come from, what the dimension lacks, how late records are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.functions.clock import business_date, epoch_millis, window_start
from changefeed.functions.json import json_fields
from changefeed.operators.counts import before_last_day, daily_totals
from changefeed.operators.orders import complete_orders, locate
from changefeed.plans.counts import countable
from changefeed.settings import BUSINESS_UTC_OFFSET, DIVISION, ORDER_TOPIC, SHOWN_KEYS
from changefeed.sources.dimension import read_phone_regions
from changefeed.sources.tables import distinct_records, read_binlog, read_table

#: Offsets of a topic partition that one task puts in order.
OFFSET_BLOCK = 1_000_000


def orders_per_region_day(
    spark: SparkSession, tables_dir: str, topic: str = ORDER_TOPIC, utc_offset: str = BUSINESS_UTC_OFFSET
) -> DataFrame:
    """Located orders per business day and province: all located rows, and the distinct orders among them."""
    orders = complete_orders(read_binlog(spark, tables_dir, [topic]), keep_record_key=True)
    located = locate(orders, read_phone_regions(spark, tables_dir))
    return located.groupBy(business_date(F.col("broker_ts"), utc_offset).alias("date"), "province").agg(
        F.count(F.lit(1)).alias("located_rows"), F.count_distinct("orderID").alias("orders")
    )


def missing_phone_regions(spark: SparkSession, tables_dir: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """Phone prefixes of complete orders without a region row, with the changes and orders lost to each.

    Prefixes are counted first, so that the dimension meets one row for each.
    """
    prefixes = (
        complete_orders(read_binlog(spark, tables_dir, [topic]))
        .groupBy("tmobile")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("orderID").alias("orders"))
    )
    regions = read_phone_regions(spark, tables_dir)
    return prefixes.join(regions, prefixes["tmobile"] == regions["phone"], "left_anti")


def late_record_report(spark: SparkSession, tables_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose broker time lies behind that of a record at a lower offset of their partition.

    ``latest_before`` is the greatest such time and ``lag_ms`` the distance to it: the watermark delay
    that would have kept the record.  A topic partition can hold a large share of the log, so its offsets
    are put in order in blocks; each block starts from the greatest time of those before it.
    """
    records = distinct_records(
        read_binlog(spark, tables_dir, columns=("topic", "kafka_partition", "kafka_offset", "broker_ts"))
    ).withColumn("block", F.expr(f"kafka_offset div {block}"))
    partition = ["topic", "kafka_partition"]
    blocks_before = Window.partitionBy(*partition).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        records.groupBy(*partition, "block")
        .agg(F.max("broker_ts").alias("latest"))
        .select(*partition, "block", F.max("latest").over(blocks_before).alias("latest_block"))
    )
    before = Window.partitionBy(*partition, "block").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
    return (
        records.withColumn("latest_in_block", F.max("broker_ts").over(before))
        .join(earlier, [*partition, "block"])
        .withColumn("latest_before", F.greatest("latest_in_block", "latest_block"))
        .where(F.col("broker_ts") < F.col("latest_before"))
        .select(
            *partition,
            "kafka_offset",
            "broker_ts",
            "latest_before",
            F.expr("(unix_micros(latest_before) - unix_micros(broker_ts)) div 1000").alias("lag_ms"),
        )
    )


def count_history_audit(
    spark: SparkSession, tables_dir: str, shown_keys: Sequence[str] = SHOWN_KEYS, division: int = DIVISION
) -> DataFrame:
    """Counts of closed business days that the daily history lacks, repeats or misstates.

    ``recount`` comes from the change log, ``archived`` holds the counts of the
    history's rows.  Days without a counted message are left out.
    """
    totals = before_last_day(daily_totals(countable(spark, tables_dir), shown_keys, division))
    history = read_table(spark, tables_dir, "daily_count_history").where(F.col("division") == division)
    archived = history.join(totals.select("date").distinct(), "date", "left_semi").select("date", "databasename", F.col("count").alias("archived"))
    both = totals.select("date", "databasename", F.col("count").alias("recount")).unionByName(archived, allowMissingColumns=True)
    compared = both.groupBy("date", "databasename").agg(
        F.coalesce(F.max("recount"), F.lit(0)).alias("recount"), F.sort_array(F.collect_list("archived")).alias("archived")
    )
    return compared.where(F.col("archived") != F.array("recount"))


def change_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many milliseconds changes take from the source database to the broker, by source table and UTC hour.

    A percentile is the smallest delay that at least so many percent of the
    hour's changes don't exceed.  Changes with the same delay are counted first,
    so a busy table's hour puts only its distinct delays in order.  Messages whose
    ``es`` is no JSON number of at most 15 digits are left out.
    """
    records = json_fields(distinct_records(read_binlog(spark, tables_dir)), "database:string,table:string,es:string")
    digits = F.col("env.es").rlike("^-?[0-9]{1,15}$")
    is_number = F.when(digits, F.expr("schema_of_variant(from_json(value, 'es variant').es) = 'BIGINT'"))
    hour = ["database", "table_name", "hour_start"]
    delays = (
        records.where(F.col("env.database").isNotNull() & F.col("env.table").isNotNull() & is_number)
        .select(
            "env.database",
            F.col("env.table").alias("table_name"),
            window_start(F.col("broker_ts"), 3600).alias("hour_start"),
            (epoch_millis(F.col("broker_ts")) - F.col("env.es").try_cast("bigint")).alias("delay"),
        )
        .groupBy(*hour, "delay")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    whole_hour = Window.partitionBy(*hour)
    up_to_here = whole_hour.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = delays.withColumn("reached", F.sum("changes").over(up_to_here)).withColumn("total", F.sum("changes").over(whole_hour))
    shares = [F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("delay"))).alias(f"p{p}_ms") for p in (50, 95, 99)]
    return ranked.groupBy(*hour).agg(F.sum("changes").alias("changes"), *shares, F.max("delay").alias("max_ms"))
