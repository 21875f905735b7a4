"""Jobs without reference SQL checked against plain-Python versions over the shared tables."""

import collections
import json

import pyarrow.parquet as pq
import pytest

from changefeed.plans import feeds, orders


def _reject_constant(name):
    raise ValueError(name)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def python_envelopes(path):
    """Decode every record with Python's strict JSON reader."""
    table = pq.read_table(path, columns=["topic", "kafka_partition", "kafka_offset", "value"]).to_pylist()
    out = {}
    for r in table:
        value = r["value"]
        if value is None:
            continue
        try:
            obj = json.loads(value.strip(" \t\n\r"), parse_constant=_reject_constant)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        data = obj.get("data")
        images = None
        if isinstance(data, list) and all(isinstance(x, dict) for x in data):
            images = tuple(tuple(sorted((k, _text(v)) for k, v in x.items())) for x in data)
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        out[key] = (_text(obj.get("database")), _text(obj.get("table")), _text(obj.get("type")), images)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decoded_envelopes_match_python(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    expected = python_envelopes(f"{tables}/binlog_messages.parquet")
    got = {}
    for r in orders.decoded_envelopes(spark, tables).collect():
        images = None
        if r.images is not None:
            images = tuple(tuple(sorted(m.items())) for m in r.images)
        got[(r.topic, r.kafka_partition, r.kafka_offset)] = (r.database, r.table_name, r.change_type, images)
    assert got == expected


def test_order_feed_delivers_every_message(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    sent = collections.Counter(r.message for r in feeds.websocket_order_feed(spark, tables).collect())
    rendered = collections.Counter(r.message for r in orders.order_messages(spark, tables).collect())
    assert sent == rendered
