"""Small tables written by the tests."""

BINLOG_COLUMNS = "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key string, value string"
REGION_COLUMNS = "id bigint, phone string, province string, city string, carrier string, area_code string, updated_at timestamp"
SNAPSHOT_COLUMNS = "saved_at timestamp, hash_key string, field string, value string"
HISTORY_COLUMNS = "division int, databasename string, count bigint, date date"
COMMIT_COLUMNS = "group_id string, topic string, kafka_partition int, committed_offset bigint, commit_ts timestamp, client_id string"


def write_tables(spark, folder, **tables):
    """Write small hand-made tables into ``folder`` as ``<name>.parquet``; missing tables are empty."""
    schemas = {
        "binlog_messages": BINLOG_COLUMNS,
        "phone_regions": REGION_COLUMNS,
        "counter_snapshots": SNAPSHOT_COLUMNS,
        "daily_count_history": HISTORY_COLUMNS,
        "consumer_commits": COMMIT_COLUMNS,
    }
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
