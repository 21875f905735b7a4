"""Counter recovery: saved snapshots, the daily archive and cold starts.

The live counter keeps its totals in a saved hash (``date`` plus one field per
counter key) and archives each closed day in the daily history.  These
operators read a snapshot's rows as produced by
:func:`changefeed.sources.snapshots.snapshot_rows` and decide what a restart
must archive, where counting resumes and what the hash holds after a write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changefeed.operators.counts import counts_on_date, merge_counts
from changefeed.settings import COUNT_WINDOW_SECONDS, DIVISION, LIVE_HASH_KEY, SHOWN_KEYS


def snapshot_day(saves: DataFrame) -> DataFrame:
    """Single-row frame: ``date`` of the save (null when it has none) and ``saves`` (number of fields)."""
    date_text = F.max(F.when(F.col("field") == "date", F.col("value")))
    return saves.agg(
        F.try_to_date(date_text, "yyyy-MM-dd").alias("date"),
        F.count(F.lit(1)).alias("fields"),
    )


def saved_counters(rows: DataFrame) -> DataFrame:
    """``databasename, count`` of a snapshot, values that are no integer read as 0."""
    return rows.select("databasename", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def unarchived_counts(rows: DataFrame, history: DataFrame, division: int = DIVISION) -> DataFrame:
    """Snapshot counters the daily history lacks for the snapshot's date.

    A history row of the same division, key and date blocks a counter whatever
    its count: archived rows win.  A snapshot without a date gives nothing.
    """
    candidates = rows.where(F.col("date").isNotNull()).select(
        F.lit(division).cast("int").alias("division"),
        "databasename",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "date",
    )
    archived = history.where(F.col("division") == division).select("databasename", "date")
    return candidates.join(archived, ["databasename", "date"], "left_anti").select(
        "division", "databasename", "count", "date"
    )


def starting_counters(
    rows: DataFrame, day: DataFrame, today: str, shown_keys: Sequence[str] = SHOWN_KEYS
) -> DataFrame:
    """Counters a cold start begins from on business day ``today``.

    A snapshot dated today continues from its counters; a snapshot of another
    day, one without a date, or no snapshot at all starts the shown keys at 0.
    ``day`` is the single-row frame of :func:`snapshot_day`.
    """
    is_today = F.coalesce(F.col("date") == F.lit(today).cast("date"), F.lit(False))
    continued = saved_counters(rows.where(F.col("date") == F.lit(today).cast("date")))
    fresh = day.where(~is_today).select(
        F.explode(F.array(*[F.lit(k) for k in shown_keys])).alias("databasename"),
        F.lit(0).cast("bigint").alias("count"),
    )
    return continued.unionByName(fresh)


def merged_with_new(rows: DataFrame, day: DataFrame, countable: DataFrame) -> DataFrame:
    """Saved counters plus the messages counted on the snapshot's date, over every key."""
    return merge_counts(saved_counters(rows), counts_on_date(countable, day))


def upserted_hash(rows: DataFrame, day: DataFrame, countable: DataFrame) -> DataFrame:
    """The hash after writing the snapshot day's totals: ``field, value`` rows.

    Keys counted on the snapshot's date hold saved value plus new count; other
    saved fields keep their text; ``date`` holds the date.  A snapshot without
    a date is left as it is, without a date row.
    """
    new = counts_on_date(countable, day).select("databasename", F.col("count").alias("new"))
    saved = rows.select(
        "databasename",
        F.col("raw_value"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("saved"),
    )
    both = (
        saved.unionByName(new, allowMissingColumns=True)
        .groupBy("databasename")
        .agg(F.max("raw_value").alias("raw_value"), F.sum("saved").alias("saved"), F.sum("new").alias("new"))
    )
    counters = both.select(
        F.col("databasename").alias("field"),
        F.when(
            F.col("new").isNotNull(), (F.coalesce("saved", F.lit(0)) + F.col("new")).cast("string")
        ).otherwise(F.col("raw_value")).alias("value"),
    )
    date_row = day.where(F.col("date").isNotNull()).select(
        F.lit("date").alias("field"), F.date_format("date", "yyyy-MM-dd").alias("value")
    )
    return counters.unionByName(date_row)


def seeded_running_counts(running: DataFrame, rows: DataFrame) -> DataFrame:
    """Running counts continued from a saved snapshot on the snapshot's own date.

    ``rows`` is one snapshot; windows of other dates are not seeded.
    """
    seed = rows.where(F.col("date").isNotNull()).select(
        "date", "databasename", F.coalesce("count", F.lit(0)).cast("bigint").alias("seed")
    )
    return running.join(seed, ["date", "databasename"], "left").select(
        "date",
        "window_start",
        "databasename",
        (F.col("count") + F.coalesce("seed", F.lit(0))).cast("bigint").alias("count"),
    )


def hash_versions(
    counts: DataFrame,
    seed: DataFrame,
    since: dt.datetime | None = None,
    hash_key: str = LIVE_HASH_KEY,
    shown_keys: Sequence[str] = SHOWN_KEYS,
    window_seconds: int = COUNT_WINDOW_SECONDS,
) -> DataFrame:
    """The counter hash as it stands at the end of every non-empty window: ``saved_at, hash_key, field, value``.

    ``counts`` holds ``date, window_start, databasename, count``, in any number of
    rows for a window and key; ``seed`` holds ``date, databasename, count`` of the
    saved hash that counting began from.  A version has the fields of the shown
    keys, of the seed and of every key counted so far, each with its running
    count of the window's date.  With ``since``, only windows from there on.
    """
    # One entry for each database.
    first = {row.databasename: row.first for row in counts.groupBy("databasename").agg(F.min("window_start").alias("first")).collect()}
    seeds = {(row.date, row.databasename): row["count"] for row in seed.collect()}
    first |= dict.fromkeys([*shown_keys, *(key for _, key in seeds)], dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    known = F.array(*(F.struct(F.lit(key).alias("databasename"), F.lit(at).alias("first")) for key, at in first.items()))

    days = counts if since is None else counts.join(counts.where(F.col("window_start") >= since).select("date").distinct(), "date", "left_semi")
    here = days.groupBy("date", "window_start", "databasename").agg(F.sum("count").alias("n"))
    grid = here.select("date", "window_start").distinct().select("date", "window_start", F.inline(known)).where("first <= window_start")
    day = Window.partitionBy("date", "databasename").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = counts.sparkSession.createDataFrame([(*key, n) for key, n in seeds.items()], "date date, databasename string, saved bigint")
    running = (
        grid.join(here, ["date", "window_start", "databasename"], "left")
        .withColumn("n", F.coalesce(F.sum("n").over(day), F.lit(0)))
        .join(saved, ["date", "databasename"], "left")
        .select("date", "window_start", F.col("databasename").alias("field"), (F.col("n") + F.coalesce("saved", F.lit(0))).cast("string").alias("value"))
    )
    dates = here.select("date", "window_start", F.lit("date").alias("field"), F.date_format("date", "yyyy-MM-dd").alias("value")).distinct()
    versions = running.unionByName(dates)
    if since is not None:
        versions = versions.where(F.col("window_start") >= since)
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))
    return versions.select(end.alias("saved_at"), F.lit(hash_key).alias("hash_key"), "field", "value")
