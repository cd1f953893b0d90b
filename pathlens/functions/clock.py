"""Clock and calendar expressions on epoch-microsecond columns.

All expressions here are independent of ``spark.sql.session.timeZone``: wall
clocks are built by adding a fixed offset to the epoch and never go through a
zoned ``TIMESTAMP``.  Seoul keeps UTC+9 all year, so a fixed offset is exact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
SEOUL_OFFSET_HOURS = 9

_EPOCH = _dt.datetime(1970, 1, 1)
# Sorts before every real bucket; used for rows whose time is NULL.
NULL_BUCKET = -(2**62)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall(us) -> Column:
    """UTC wall clock (``TIMESTAMP_NTZ``) of epoch microseconds; NULL stays NULL."""
    return F.timestamp_add("MICROSECOND", _col(us), _epoch_ntz())


def local_wall(us, offset_hours: int = SEOUL_OFFSET_HOURS) -> Column:
    """Wall clock at a fixed UTC offset, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", _col(us) + F.lit(offset_hours * MICROS_PER_HOUR), _epoch_ntz())


def local_date(us, offset_hours: int = SEOUL_OFFSET_HOURS) -> Column:
    """Calendar date at a fixed UTC offset."""
    return local_wall(us, offset_hours).cast("date")


def monday_of(d) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def week_start(us, offset_hours: int = SEOUL_OFFSET_HOURS) -> Column:
    """Monday of the local calendar week of epoch microseconds, as a date."""
    return monday_of(local_date(us, offset_hours))


def wall_micros(ts_ntz) -> Column:
    """Microseconds of a wall clock since 1970-01-01 00:00 on the same clock."""
    return F.timestampdiff("MICROSECOND", _epoch_ntz(), _col(ts_ntz))


def hours_crossed(later, earlier) -> Column:
    """Hour boundaries crossed from ``earlier`` to ``later`` (two wall clocks).

    Both clocks are truncated to the hour before subtracting, so 10:59 to 11:00
    is one hour and 10:00 to 10:59 is none.
    """
    later, earlier = _col(later), _col(earlier)
    return (F.datediff(later.cast("date"), earlier.cast("date")).cast("long") * 24
            + F.hour(later) - F.hour(earlier)).cast("long")


def time_bucket(us, width_us: int = MICROS_PER_HOUR) -> Column:
    """A non-NULL bucket number that never decreases as time increases.

    NULL times get a bucket below every real one, matching an ascending
    NULLS FIRST sort on the time.
    """
    return F.coalesce(F.floor(_col(us) / F.lit(width_us)).cast("long"), F.lit(NULL_BUCKET))


def last_full_week(shard: str) -> _dt.date:
    """The Monday of the last week whose Sunday is not after a shard label's day."""
    day = _dt.datetime.strptime(shard, "%Y%m%d").date() + _dt.timedelta(days=1)
    return day - _dt.timedelta(days=day.weekday() + 7)


def parse_date(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def parse_datetime(value) -> _dt.datetime:
    """Accept a ``date``, ``datetime`` or ISO text; a date means its 00:00."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value)
    if len(text) <= 10:
        d = _dt.date.fromisoformat(text)
        return _dt.datetime(d.year, d.month, d.day)
    return _dt.datetime.fromisoformat(text).replace(tzinfo=None)


def shard_label(value) -> str:
    """``yyyyMMdd`` label of a date, the form of the ``shard`` column."""
    return parse_date(value).strftime("%Y%m%d")


def naive_micros(value) -> int:
    """Microseconds from 1970-01-01 00:00 to a naive wall-clock datetime."""
    delta = parse_datetime(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that does not depend on the session time zone."""
    return F.lit(parse_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(parse_date(value).isoformat()).cast("date")
