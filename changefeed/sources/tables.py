"""Batch readers of the change log and its companion tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Readers select only the columns a job needs and apply row filters
as plain predicates, so Spark prunes columns and pushes the filters into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Schema of the raw broker records, for stream readers that cannot infer one.
BINLOG_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, "
    "msg_key string, value string"
)
# Columns that identify one broker record; rows sharing them are redeliveries.
RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_binlog(
    spark: SparkSession,
    tables_dir: str,
    topics: Iterable[str] | None = None,
    columns: Iterable[str] = ("topic", "kafka_partition", "kafka_offset", "broker_ts", "value"),
) -> DataFrame:
    """Broker records, optionally of some topics only, with the given columns.

    Redelivered copies are kept here; operators drop them once the rows are
    narrowed to the columns they carry (see :func:`distinct_records`).
    """
    df = read_table(spark, tables_dir, "binlog_messages")
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select(*columns)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record: redelivered copies share topic, partition and offset.

    Copies are identical in every column, so keeping any one of them is exact.
    Call it after narrowing rows to the few columns a job needs, which keeps
    the shuffle on the record key small.  Narrowed rows of copies are still
    identical, so a hash-based ``distinct`` does the work; rows holding maps,
    which Spark cannot group by, keep one row per record key instead.
    """
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates(list(RECORD_KEY))
    return df.distinct()


def _has_map(t: DataType) -> bool:
    if isinstance(t, MapType):
        return True
    if isinstance(t, ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False
