"""Hand-written change messages covering the validation, decoding and counting rules."""

import datetime as dt

import pytest
from tables import write_tables

from changefeed.plans import counts, orders, selection

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 3, 0, 0, tzinfo=UTC)

# (value, located rows expected, counted by the change counter)
MESSAGES = [
    ('{"database":"ins_order","type":"INSERT","data":[{"order_id":"1","user_id":"u","policy_id":"p","tmobile":"13000001234"}]}', 1, True),
    ('{"database":"ins_order","type":"UPDATE","data":[{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]}', 1, True),
    ('{"database":"ins_order","type":"Delete","data":[{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]}', 0, True),
    ('{"type":"INSERT","data":[{"order_id":4,"policy_id":4,"tmobile":13000011234}]}', 2, False),
    ('{"type":"INSERT","data":[{"order_id":"5","policy_id":"p","tmobile":"19999991234"}]}', 0, False),
    ('{"type":"INSERT","data":[{"order_id":" ","policy_id":"p","tmobile":"1300000****"}]}', 1, False),
    ('{"type":"INSERT","data":[{"order_id":"","policy_id":"p","tmobile":"13000001234"},{"order_id":"7","policy_id":"p","tmobile":"13000001234"}]}', 0, False),
    ('{"type":"INSERT","data":[{"order_id":"8","policy_id":"p","tmobile":"1300000123"}]}', 0, False),
    ('{"type":"INSERT","data":[{"order_id":"a&b","policy_id":"p","tmobile":"13000001234"}]}', 1, False),
    ('{"type":"INSERT","data":[{"order_id":"10","policy_id":"p","tmobile":null}]}', 0, False),
    ('{"database":"ins_cms","type":"ALTER","data":null}', 0, True),
    ('{"database":"","type":"INSERT","data":[]}', 0, True),
    ('{"data":[{"order_id":"13","policy_id":"p","tmobile":"13000001234"}]}', 0, False),
    ('{"database":"ins_user","type":"INSERT","data":5}', 0, True),
    ('{"database":"ins_user"', 0, False),
    ('{"database":"ins_user"} x', 0, False),
    ('[{"database":"ins_user"}]', 0, False),
    ("null", 0, False),
    (None, 0, False),
    ("", 0, False),
    ("   ", 0, False),
    ('﻿{"database":"ins_user","type":"INSERT","data":[{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]}', 0, False),
    ('{"database":"ins_order","type":"INSERT","data":[{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]} #eol', 0, False),
    ("{'database':'ins_user'}", 0, False),
    ('  {"database":"ins_order","type":"insert","data":[{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]}\n', 1, True),
    ('{"database":null,"type":"INSERT","data":[null,{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]}', 0, False),
    ('{"database":5,"type":null,"data":[{"order_id":"1","policy_id":"p","tmobile":"13000001234"}]}', 0, True),
]

REGIONS = [
    (1, "1300000", "P1", "C1", "m", "010", None),
    (2, "1300001", "P2", "C2", "m", "010", None),
    (3, "1300001", "P2", "C3", "m", "010", None),
    (4, "1300002 ", "P9", "C9", "m", "010", None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        ("cdc.ins_order", 0, i, T0 + dt.timedelta(seconds=i), None, value)
        for i, (value, _, _) in enumerate(MESSAGES)
    ]
    # A redelivered copy of the first record: same record, must count once.
    rows.append(rows[0])
    return write_tables(spark, tmp_path_factory.mktemp("edge"), binlog_messages=rows, phone_regions=REGIONS)


def test_located_rows_per_message(spark, tables):
    located = orders.order_locations(spark, tables).collect()
    assert len(located) == sum(n for _, n, _ in MESSAGES)
    ids = sorted(r.order_id for r in located)
    assert ids == sorted(["1", "1", "1", "4", "4", " ", "a&b"])
    assert {(r.province, r.city) for r in located if r.order_id == "4"} == {("P2", "C2"), ("P2", "C3")}


def test_counted_messages(spark, tables):
    keyed = counts.keyed_change_messages(spark, tables).collect()
    expected = sorted(i for i, (_, _, counted) in enumerate(MESSAGES) if counted)
    assert sorted(r.kafka_offset for r in keyed) == expected
    names = {r.kafka_offset: r.databasename for r in keyed}
    assert names[11] == "dx-"
    assert names[26] == "dx-5"


def test_validation_reasons(spark, tables):
    rows = {r.kafka_offset: r for r in orders.change_record_validation(spark, tables).collect()}
    assert len(rows) == len(MESSAGES)
    assert rows[0].kept and rows[0].reason is None
    assert rows[2].reason == "delete"
    assert rows[6].reason == "incomplete"
    assert rows[9].reason == "incomplete"
    assert rows[10].reason == "no_image"
    assert rows[11].reason == "no_image"
    assert rows[12].reason == "no_type"
    assert rows[13].reason == "no_image"
    for i in (14, 15, 16, 17, 18, 19, 20, 21, 22, 23):
        assert rows[i].reason == "not_object", i
    assert rows[25].reason == "no_image"
    assert rows[26].reason == "no_type"
    kept = sum(1 for r in rows.values() if r.kept)
    assert kept == sum(1 for r in rows.values() if r.reason is None)


def test_decoded_envelopes(spark, tables):
    rows = {r.kafka_offset: r for r in orders.decoded_envelopes(spark, tables).collect()}
    assert rows[3].images == [{"order_id": "4", "policy_id": "4", "tmobile": "13000011234"}]
    assert rows[10].images is None and rows[10].change_type == "ALTER"
    assert rows[11].images == [] and rows[11].database == ""
    assert rows[13].images is None
    assert rows[25].images is None and rows[25].database is None
    assert rows[26].database == "5"
    assert 14 not in rows and 16 not in rows and 21 not in rows


def test_json_shape_selections(spark, tables):
    arrays = {r.kafka_offset for r in selection.json_array_messages(spark, tables).collect()}
    assert arrays == {16}
    with_db = {r.kafka_offset for r in selection.messages_with_key(spark, tables, "database").collect()}
    assert with_db == {0, 1, 2, 10, 11, 13, 24, 25, 26}
    inserts = {r.kafka_offset for r in selection.messages_with_string_value(spark, tables, "INSERT").collect()}
    assert inserts == {0, 3, 4, 5, 6, 7, 8, 9, 11, 13, 25}


def test_string_value_is_typed(spark, tmp_path):
    values = ['{"a":"1"}', '{"a":1}', '{"a":["1"]}', '{"b":{"a":"1"}}', '{"a":"1 "}']
    rows = [("t", 0, i, T0, None, v) for i, v in enumerate(values)]
    tables = write_tables(spark, tmp_path, binlog_messages=rows)
    found = {r.kafka_offset for r in selection.messages_with_string_value(spark, tables, "1").collect()}
    assert found == {0}
    keyed = {r.kafka_offset for r in selection.messages_with_key(spark, tables, "a").collect()}
    assert keyed == {0, 1, 2, 4}
