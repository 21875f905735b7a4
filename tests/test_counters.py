"""Business-day boundaries, running totals, archives, recovery and counter messages."""

import datetime as dt
import json

import pytest
from tables import write_tables

from changefeed.plans import counts, recovery

UTC = dt.timezone.utc


def msg(db):
    return json.dumps({"database": db, "type": "UPDATE", "data": [{"id": "1"}]})


# (arrival UTC, database, business date, running count after its window)
BOUNDARY = [
    (dt.datetime(2024, 1, 1, 15, 59, 0, tzinfo=UTC), "ins_order", dt.date(2024, 1, 1), 2),
    (dt.datetime(2024, 1, 1, 15, 59, 29, tzinfo=UTC), "ins_order", dt.date(2024, 1, 1), 2),
    (dt.datetime(2024, 1, 1, 15, 59, 30, tzinfo=UTC), "ins_misc", dt.date(2024, 1, 1), 1),
    (dt.datetime(2024, 1, 1, 15, 59, 59, tzinfo=UTC), "ins_order", dt.date(2024, 1, 1), 3),
    (dt.datetime(2024, 1, 1, 16, 0, 0, tzinfo=UTC), "ins_order", dt.date(2024, 1, 2), 1),
    (dt.datetime(2024, 1, 3, 16, 0, 0, tzinfo=UTC), "ins_misc", dt.date(2024, 1, 4), 1),
]


@pytest.fixture(scope="module")
def boundary(spark, tmp_path_factory):
    rows = [("cdc.ins_order", 0, i, ts, None, msg(db)) for i, (ts, db, _, _) in enumerate(BOUNDARY)]
    return write_tables(spark, tmp_path_factory.mktemp("boundary"), binlog_messages=rows)


def test_business_dates(spark, boundary):
    keyed = {r.kafka_offset: r.date for r in counts.keyed_change_messages(spark, boundary).collect()}
    assert [keyed[i] for i in range(len(BOUNDARY))] == [d for _, _, d, _ in BOUNDARY]


def test_running_counts_restart_each_day(spark, boundary):
    running = {
        (r.window_start, r.databasename): r["count"] for r in counts.running_day_counts(spark, boundary).collect()
    }
    for ts, db, _, expected in BOUNDARY:
        start = ts.replace(second=ts.second - ts.second % 30).replace(tzinfo=None)
        assert running[(start, "dx-" + db)] == expected


def test_daily_totals_add_zero_rows_for_shown_keys(spark, boundary):
    rows = {(r.date, r.databasename): r["count"] for r in counts.daily_change_totals(spark, boundary).collect()}
    assert rows[(dt.date(2024, 1, 4), "dx-ins_misc")] == 1
    for key in ("dx-ins_user", "dx-ins_order", "dx-ins_ware", "dx-ins_cms"):
        assert (dt.date(2024, 1, 4), key) in rows
    assert rows[(dt.date(2024, 1, 4), "dx-ins_order")] == 0
    assert rows[(dt.date(2024, 1, 1), "dx-ins_order")] == 3
    assert (dt.date(2024, 1, 3), "dx-ins_order") not in rows


def test_reset_messages_for_closed_days_only(spark, boundary):
    rows = {r.closed_date: json.loads(r.message) for r in counts.reset_messages(spark, boundary).collect()}
    assert set(rows) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    first = rows[dt.date(2024, 1, 1)]
    assert first["date"] == "2024-01-02"
    assert first["timestamp"] == int(dt.datetime(2024, 1, 1, 16, 0, tzinfo=UTC).timestamp() * 1000)
    assert {first[k] for k in ("dx-ins_user", "dx-ins_order", "dx-ins_ware", "dx-ins_cms")} == {"0"}


def test_counter_messages_follow_wide_view(spark, boundary):
    wide = {r.window_start: r for r in counts.wide_counter_view(spark, boundary).collect()}
    for row in counts.counter_messages(spark, boundary).collect():
        m = json.loads(row.message)
        w = wide[row.window_start]
        assert m["dx-ins_order"] == str(w.dx_ins_order)
        assert m["date"] == w.date.isoformat()
        end = row.window_start.replace(tzinfo=UTC) + dt.timedelta(seconds=30)
        assert m["timestamp"] == int(end.timestamp() * 1000)
        assert set(m) == {"date", "timestamp", "project", "source", "dx-ins_user", "dx-ins_order", "dx-ins_ware", "dx-ins_cms"}
    # The window holding only ins_misc still shows the day's order total.
    misc_window = dt.datetime(2024, 1, 1, 15, 59, 30)
    assert wide[misc_window].dx_ins_order == 3


def snapshot(day, **counters):
    saved = dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC)
    rows = [(saved, "dash:change-count", f"dx-ins_{k}", str(v)) for k, v in counters.items()]
    if day:
        rows.append((saved, "dash:change-count", "date", day))
    return rows


@pytest.mark.parametrize(
    "saves, history, archived, starting",
    [
        ([], [], set(), {"dx-ins_user": 0, "dx-ins_order": 0, "dx-ins_ware": 0, "dx-ins_cms": 0}),
        # A same-day snapshot is continued, not archived, by a cold start.
        (snapshot("2024-01-02", order=7, user=3), [], None, {"dx-ins_order": 7, "dx-ins_user": 3}),
        (
            snapshot("2024-01-01", order=7, user=3),
            [],
            {("dx-ins_order", 7), ("dx-ins_user", 3)},
            {"dx-ins_user": 0, "dx-ins_order": 0, "dx-ins_ware": 0, "dx-ins_cms": 0},
        ),
        (
            snapshot("2024-01-01", order=7, user=3),
            [(1, "dx-ins_order", 5, dt.date(2024, 1, 1))],
            {("dx-ins_user", 3)},
            {"dx-ins_user": 0, "dx-ins_order": 0, "dx-ins_ware": 0, "dx-ins_cms": 0},
        ),
        (
            snapshot("2024-01-01", order=7, user=3),
            [(2, "dx-ins_order", 5, dt.date(2024, 1, 1))],
            {("dx-ins_order", 7), ("dx-ins_user", 3)},
            {"dx-ins_user": 0, "dx-ins_order": 0, "dx-ins_ware": 0, "dx-ins_cms": 0},
        ),
    ],
)
def test_recovery(spark, tmp_path, saves, history, archived, starting):
    tables = write_tables(spark, tmp_path, counter_snapshots=saves, daily_count_history=history)
    if archived is not None:
        got = {(r.databasename, r["count"]) for r in recovery.unarchived_counts(spark, tables).collect()}
        assert got == archived
    start = {r.databasename: r["count"] for r in recovery.counter_cold_start(spark, tables, today="2024-01-02").collect()}
    assert start == starting


def test_merge_keeps_keys_of_both_sides(spark, tmp_path):
    saved = dt.datetime(2024, 1, 1, 5, 0, tzinfo=UTC)
    saves = [
        (saved, "k", "date", "2024-01-01"),
        (saved, "k", "dx-x", "1"),
        (saved, "k", "dx-y", " 2"),
        (saved, "k", "dx-w", "NaN"),
        (saved, "k", "dx-x", "1"),
    ]
    at = dt.datetime(2024, 1, 1, 6, 0, tzinfo=UTC)
    rows = [("cdc.ins_user", 0, i, at, None, msg(db)) for i, db in enumerate(["y", "y", "y", "z", "z", "z", "z"])]
    rows.append(("cdc.ins_user", 0, 99, at + dt.timedelta(days=1), None, msg("x")))
    tables = write_tables(spark, tmp_path, counter_snapshots=saves, binlog_messages=rows)
    merged = {r.databasename: r["count"] for r in recovery.merged_counts(spark, tables, hash_key="k").collect()}
    assert merged == {"dx-x": 1, "dx-y": 5, "dx-z": 4, "dx-w": 0}
    hashed = {r.field: r.value for r in recovery.snapshot_upsert(spark, tables, hash_key="k").collect()}
    assert hashed == {"date": "2024-01-01", "dx-x": "1", "dx-y": "5", "dx-z": "4", "dx-w": "NaN"}
    seeded = recovery.seeded_running_counts(spark, tables, hash_key="k").collect()
    assert {(r.databasename, r["count"]) for r in seeded} == {("dx-y", 5), ("dx-z", 4), ("dx-x", 1)}


def test_latest_save_wins_even_when_repeated(spark, tmp_path):
    early = dt.datetime(2024, 1, 1, 5, 0, tzinfo=UTC)
    late = early + dt.timedelta(minutes=1)
    saves = [
        (early, "k", "date", "2024-01-01"),
        (early, "k", "dx-a", "9"),
        (late, "k", "dx-a", "3"),
        (late, "k", "dx-a", "3"),
        (late, "k", "dx-b", ""),
    ]
    tables = write_tables(spark, tmp_path, counter_snapshots=saves)
    rows = {(r.databasename, r["count"], r.raw_value, r.date) for r in recovery.latest_counter_snapshot(spark, tables).collect()}
    assert rows == {("dx-a", 3, "3", None), ("dx-b", None, "", None)}
