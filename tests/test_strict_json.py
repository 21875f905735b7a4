"""Texts that are nearly JSON, made up for these tests, and numbers kept as written."""

import pytest
from pyspark.sql import functions as F

from changefeed.functions.json import json_arrays, json_objects, object_sql
from changefeed.operators.envelope import classify_order_records, decoded_envelopes
from changefeed.operators.selection import messages_with_string_value

ORDER = '{"order_id":"1","user_id":"2","policy_id":"3","tmobile":"13800138000"}'


def _texts(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "value string")


def _first(spark, text, column):
    return _texts(spark, text).select(column(F.col("value")).alias("x")).first()["x"]


@pytest.mark.parametrize("text", ['{"a":"1"}]', '{"a":"1"}] junk', '{"a":"1"} junk', '{"a":NaN}', '{"a":"1"},{"_end":"1"}]', '[{"a":"1"}]', "{1:2.5}", '{"a":01.5}', "", None])
def test_only_one_whole_object_passes(spark, text):
    assert _first(spark, text, lambda v: F.expr(object_sql("value", "a:string"))) is None
    assert json_objects(_texts(spark, text)).isEmpty()


@pytest.mark.parametrize("text", ["[1]]", "[1]] junk", "[1] junk", "[NaN]", "{}", "1", None])
def test_only_one_whole_array_passes(spark, text):
    assert json_arrays(_texts(spark, text)).isEmpty()


def test_arrays_pass(spark):
    assert json_arrays(_texts(spark, "[]", " [1.5, 2] ", '[{"a":1}]', '[[1],"x"]')).count() == 4


@pytest.mark.parametrize("number", ["1.50", "1e3", "-0.10", "123456789012345678901234567890.5", "7", "-0", "0"])
def test_numbers_stay_as_written(spark, number):
    row = _first(spark, f'{{"b":"say \\"9.5\\" 1.0","a":{number}}}', lambda v: F.expr(object_sql("value", "a:string,b:string")))
    assert row.a == number and row.b == 'say "9.5" 1.0'


def _records(spark, *texts):
    rows = [("t", 0, k, None, text) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, value string")


def test_numbers_in_nested_values_stay_as_written(spark):
    text = '{"database":"d","data":[{"a":{"y":1.50,"z":2,"s":"1.50"},"b":"1.50","c":-0,"d":[1e3,0]},{"a":7}]}'
    (row,) = decoded_envelopes(_records(spark, text)).collect()
    assert row.images == [{"a": '{"y":1.50,"z":2,"s":"1.50"}', "b": "1.50", "c": "-0", "d": "[1e3,0]"}, {"a": "7"}]


def test_long_strings_beside_rewritten_numbers(spark):
    text = 'say \\"9.5\\" 1.0 - 漢字 ' * 20_000
    row = _first(spark, f'{{"b":"{text}","a":1.50}}', lambda v: F.expr(object_sql("value", "a:string,b:string")))
    assert row.a == "1.50" and row.b == text.replace("\\", "")


def test_first_image_is_read_from_the_top_level_data(spark):
    number = ORDER.replace('"1"', "1.50")
    texts = {
        f'{{"type":"INSERT","data":[{ORDER},5]}}': (None, "1"),
        f'{{"type":"INSERT","data":[{number},5]}}': (None, "1.50"),
        f'{{"type":"INSERT","data":[5,{ORDER}]}}': ("no_image", None),
        '{"type":"INSERT","data":null,"old":{"data":[{"x":"1"}]}}': ("no_image", None),
        f'{{"type":"INSERT","old":{{"data":[{ORDER}]}}}}': ("no_image", None),
    }
    found = classify_order_records(_texts(spark, *texts)).select("value", "reason", F.expr("get(env.data, 0).order_id").alias("order_id"))
    assert {r.value: (r.reason, r.order_id) for r in found.collect()} == texts


@pytest.mark.parametrize("wanted, texts", [
    ("INSERT", {'{"type":"x","type":"INSERT"}': True, '{"type":"INSERT","type":"x"}': False, '{"type":"INSERT","data":[{"k":"1","k":"2"}]}': True, '["INSERT"]': False}),
    ("1", {'{"a":1,"b":2.5}': False, '{"a":"1","b":2.5}': True, '{"b":["1"],"c":{"d":"1"}}': False, '{"a":"1","a":1}': False, '{"1":"x \\"1\\" : "}': False}),
    ("null", {'{"a":null}': False, '{"a" : "null"}': True}),
    ('{"a":1}', {'{"b":{"a":1}}': False, '{"b":"{\\"a\\":1}"}': True}),
])
def test_only_strings_equal_a_string(spark, wanted, texts):
    found = {r.value for r in messages_with_string_value(_records(spark, *texts), wanted).collect()}
    assert found == {text for text, selected in texts.items() if selected}
