"""Reports on the change log."""

import datetime as dt
import json

from changefeed.plans.reports import change_delay_report, late_record_report
from sqlcheck import compare
from tables import write_tables


def test_late_records_across_offset_blocks(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert compare(late_record_report(spark, tables, block=7), tables, "late_records") == []


def test_delays_count_whole_numbers_only(spark, tmp_path):
    """Change messages made up for the test, sent to the broker at the epoch's second hour."""
    start = dt.datetime(1970, 1, 1, 1, tzinfo=dt.timezone.utc)
    times = [3_600_000 - delay for delay in range(-1, 19)]
    texts = [json.dumps({"database": "a", "table": "t", "es": es}) for es in times]
    odd = ['"5"', "5.0", "5e0", "1234567890123456", "null", "[5]", '5,"es":"5"']
    texts += [f'{{"database":"a","table":"t","es":{es}}}' for es in odd] + ['{"database":"a","es":5}', "[]", None]
    texts += ['{"database":"a","table":"u","es":"5","es":-0,"x":1.5}']
    records = [("t", 0, k, start, None, text) for k, text in enumerate(texts)]
    tables = write_tables(spark, tmp_path, binlog_messages=records + records[:3])
    got = sorted(tuple(row)[:2] + tuple(row)[3:] for row in change_delay_report(spark, tables).collect())
    assert got == [("a", "t", 20, 8, 17, 18, 18), ("a", "u", 1, 3_600_000, 3_600_000, 3_600_000, 3_600_000)]
