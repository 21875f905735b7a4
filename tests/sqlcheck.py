"""Comparison of a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "changefeed" / "plans" / "sql"
TABLES = ("binlog_messages", "phone_regions", "counter_snapshots", "daily_count_history", "consumer_commits")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def duckdb_rows(tables_dir: str, sql_name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    sql = (SQL_DIR / f"{sql_name}.sql").read_text()
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, tables_dir: str, sql_name: str):
    """Return a list of differences between the Spark result and the SQL result (empty when equal)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql_name)
    problems = []
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        problems.append(f"columns differ: {s_names} vs {d_names}")
    a, b = collections.Counter(s_rows), collections.Counter(d_rows)
    only_spark, only_sql = a - b, b - a
    if only_spark or only_sql:
        problems.append(
            f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
            f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}"
        )
    return problems
