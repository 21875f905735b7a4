"""Business-day clock.

Business days are calendar days at a fixed UTC offset (UTC+8 by default).  All
arithmetic runs on epoch microseconds and on TIMESTAMP_NTZ wall clocks, so the
results do not depend on the session time zone.  Fixed offsets only: a zone
with daylight saving has no single offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def offset_seconds(utc_offset: str) -> int:
    """Seconds east of UTC for an offset written ``+08:00``, ``-05:30`` or ``+8``."""
    m = re.fullmatch(r"([+-])(\d{1,2})(?::?(\d{2}))?", utc_offset.strip())
    if not m:
        raise ValueError(f"not a fixed UTC offset: {utc_offset!r}")
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60)


def wall_clock(epoch_micros: Column, utc_offset: str) -> Column:
    """TIMESTAMP_NTZ showing the wall clock at ``utc_offset`` of an instant in epoch microseconds."""
    shifted = epoch_micros + F.lit(offset_seconds(utc_offset) * MICROS_PER_SECOND)
    return F.timestamp_add("MICROSECOND", shifted, F.expr(_EPOCH_NTZ))


def business_date(ts: Column, utc_offset: str) -> Column:
    """Calendar date of timestamp ``ts`` at ``utc_offset``."""
    return wall_clock(F.unix_micros(ts), utc_offset).cast("date")


def window_start_micros(ts: Column, seconds: int) -> Column:
    """Start, in epoch microseconds, of the epoch-aligned tumbling window holding ``ts``."""
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(seconds * MICROS_PER_SECOND))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``, as a timestamp."""
    return F.timestamp_micros(window_start_micros(ts, seconds))


def window_end_text(ts: Column, seconds: int, utc_offset: str) -> Column:
    """End of ``ts``'s tumbling window shown at ``utc_offset`` as ``yyyy-MM-dd HH:mm:ss``."""
    end = window_start_micros(ts, seconds) + F.lit(seconds * MICROS_PER_SECOND)
    return F.date_format(wall_clock(end, utc_offset), "yyyy-MM-dd HH:mm:ss")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def day_start_millis(day: Column, utc_offset: str) -> Column:
    """Epoch milliseconds of 00:00 of calendar date ``day`` at ``utc_offset``."""
    seconds = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY - offset_seconds(utc_offset)
    return seconds * 1000
