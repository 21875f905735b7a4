"""Messages parse back to their rows, totals agree across views, and plans stay lean."""

import collections
import json

import pytest

from changefeed.plans import counts, orders

ORDER_KEYS = ("orderID", "policyID", "province", "city", "create_time")


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def _order_tuple(d):
    return tuple(d.get(k) for k in ORDER_KEYS)


def test_order_messages_parse_back_to_located_rows(spark, tables):
    located = collections.Counter(tuple(r) for r in orders.order_locations(spark, tables).collect())
    messages = [json.loads(r.message) for r in orders.order_messages(spark, tables).collect()]
    assert all(m["project"] == "order-location" and m["source"] == "dx" for m in messages)
    assert collections.Counter(_order_tuple(m) for m in messages) == located


def test_batched_feed_holds_every_order_once(spark, tables):
    located = collections.Counter(tuple(r) for r in orders.order_locations(spark, tables).collect())
    batches = orders.batched_order_feed(spark, tables).collect()
    seen = collections.Counter()
    for b in batches:
        body = json.loads(b.message)["body"]
        assert len(body) == b.orders
        seen.update(_order_tuple(o) for o in body)
    assert seen == located
    assert len({b.window_start for b in batches}) == len(batches)


def test_window_counts_sum_to_day_totals(spark, tables):
    windows = counts.window_change_counts(spark, tables).collect()
    totals = {(r.date, r.databasename): r["count"] for r in counts.day_totals(spark, tables).collect()}
    assert sum(r["count"] for r in windows) == sum(totals.values())
    running = counts.running_day_counts(spark, tables).collect()
    last = {}
    for r in sorted(running, key=lambda r: r.window_start):
        last[(r.date, r.databasename)] = r["count"]
    assert last == totals


def test_kept_plus_rejected_is_every_record(spark, tables):
    rows = orders.change_record_validation(spark, tables)
    records = spark.read.parquet(f"{tables}/binlog_messages.parquet").select(
        "topic", "kafka_partition", "kafka_offset"
    ).distinct().count()
    assert rows.count() == records
    assert rows.where("kept").count() + rows.where("NOT kept").count() == records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_location_parses_once_and_broadcasts(spark, tables):
    df = orders.order_locations(spark, tables)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # One for every message; the others are for texts with rewritten numbers or a mixed array.
    assert optimized.count("from_json(") == 8
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(counts.day_totals(spark, tables))
    assert "msg_key" not in plan
    assert "PushedFilters: [In(topic" in plan or "In(topic" in plan


def test_dimension_over_the_threshold_is_shuffled(spark, tables):
    small = orders.order_locations(spark, tables).count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = orders.order_locations(spark, tables)
        plan = _plan(df)
        assert df.count() == small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_restart_and_archive_read_the_log_once(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(orders.order_locations_after_restart(spark, tables))
        archive = counts.closed_day_archive(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(topic" not in plan.split("BroadcastHashJoin")[0]
    assert archive.count("Relation [topic") == 1
