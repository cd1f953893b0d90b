"""Flattening of nested bundles: events, parameters and labelled session events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import time_bucket, utc_wall
from pathlens.functions.lists import SESSION_KEY
from pathlens.sources.scan import deal_out, shard_range


def _event_filter(names: Sequence[str] | None):
    if names is None:
        return None
    names = list(dict.fromkeys(names))
    return lambda e: e["name"].isin(names)


def unnest_events(app_events: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per event of every bundle; empty or NULL bundles give none.

    Columns: ``user_id``, ``platform``, ``name``, ``timestamp_micros``,
    ``params`` (unchanged) and ``shard``.  With ``names``, events of other names
    are dropped inside the array before exploding.
    """
    keep = _event_filter(names)
    events = F.col("event_dim") if keep is None else F.filter("event_dim", keep)
    return (app_events
            .select(F.col("user_dim.user_id").alias("user_id"),
                    F.col("user_dim.platform").alias("platform"),
                    "shard", F.explode(events).alias("e"))
            .select("user_id", "platform", F.col("e.name").alias("name"),
                    F.col("e.timestamp_micros").alias("timestamp_micros"),
                    F.col("e.params").alias("params"), "shard"))


def unnest_params(app_events: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per parameter of every event; events without parameters vanish."""
    return (unnest_events(app_events, names)
            .select("user_id", "platform", "name", "timestamp_micros", "shard",
                    F.explode("params").alias("p"))
            .select("user_id", "platform", "name", "timestamp_micros", "shard",
                    F.col("p.key").alias("key"),
                    F.col("p.value.string_value").alias("string_value"),
                    F.col("p.value.int_value").alias("int_value"),
                    F.col("p.value.double_value").alias("double_value")))


def session_event_rows(app_events: DataFrame, names: Sequence[str] | None = None,
                       key: str = SESSION_KEY) -> DataFrame:
    """One row per event and per parameter keyed exactly ``key``, not deduplicated.

    Columns: ``user_id``, ``session`` (the parameter's ``int_value``),
    ``event_name``, ``us`` (epoch microseconds) and ``shard``.
    """
    keep = _event_filter(names)
    events = F.col("event_dim") if keep is None else F.filter("event_dim", keep)
    return (app_events
            .select(F.col("user_dim.user_id").alias("user_id"), "shard", F.explode(events).alias("e"))
            .select("user_id", "shard", F.col("e.name").alias("event_name"),
                    F.col("e.timestamp_micros").alias("us"),
                    F.explode(F.filter("e.params", lambda p: p["key"] == F.lit(key))).alias("p"))
            .select("user_id", F.col("p.value.int_value").alias("session"), "event_name", "us", "shard"))


def session_events_us(app_events: DataFrame, names: Sequence[str] | None = None,
                      lo=None, hi=None, key: str = SESSION_KEY) -> DataFrame:
    """Distinct ``(user_id, session, event_name, us)`` of labelled sessions.

    NULL users, sessions and times are kept as values; re-delivered bundles and
    repeated events collapse into one row.  ``hour`` numbers the event's hour.
    """
    return distinct_session_events(session_event_rows(shard_range(app_events, lo, hi), names, key))


def distinct_session_events(rows: DataFrame) -> DataFrame:
    """Session events without copies, dealt out by session and ``hour``.

    The windows that order a session's events use the same keys, so that the
    events are shuffled once for both.
    """
    rows = rows.select("user_id", "session", "event_name", "us", time_bucket("us").alias("hour"))
    return deal_out(rows, "user_id", "session", "hour").distinct()


def with_event_time(df: DataFrame, us: str = "us") -> DataFrame:
    """Replace the ``us`` column by ``event_time``, its UTC wall clock, and drop ``hour``."""
    cols = [utc_wall(us).alias("event_time") if c == us else F.col(c) for c in df.columns if c != "hour"]
    return df.select(*cols)


def session_events(app_events: DataFrame, names: Sequence[str] | None = None,
                   lo=None, hi=None, key: str = SESSION_KEY) -> DataFrame:
    """Distinct events of each labelled session, with ``event_time`` in UTC."""
    return with_event_time(session_events_us(app_events, names, lo, hi, key))
