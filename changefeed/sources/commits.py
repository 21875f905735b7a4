"""Offsets committed by the consumer groups of the live jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resume_positions(commits: DataFrame, group_id: str, topics=None) -> DataFrame:
    """Next offset to read per (topic, kafka_partition) for a consumer group.

    The position is the offset of the group's latest commit by ``commit_ts``;
    among commits sharing that time the greatest offset wins, and a later
    commit wins even when it is lower.  Partitions the group never committed
    have no row.  Ordering by the struct (commit_ts, committed_offset) finds
    both in one partial aggregation.
    """
    rows = commits.where(F.col("group_id") == group_id)
    if topics is not None:
        rows = rows.where(F.col("topic").isin(list(topics)))
    return rows.groupBy("topic", "kafka_partition").agg(
        F.max(F.struct("commit_ts", "committed_offset")).committed_offset.alias("position")
    )


def split_at_commits(records: DataFrame, commits: DataFrame, group_id: str, topics=None) -> tuple[DataFrame, DataFrame]:
    """Records that a group had processed when it stopped, and those that it resumes with.

    ``records`` may be a stream.  A partition the group never committed is in
    neither, as a first start reads from the newest offset.
    """
    # One row for each topic partition, so broadcasting it keeps the log's text where it is.
    placed = records.join(F.broadcast(resume_positions(commits, group_id, topics)), ["topic", "kafka_partition"], "inner")
    ahead = F.col("kafka_offset") >= F.col("position")
    return placed.where(~ahead).drop("position"), placed.where(ahead).drop("position")
