"""Follow-up rates: how often one listed event is directly followed by another.

A user's listed events form one timeline ordered by time, then name, with NULL
times first.  The next event is found with :func:`attach_next`, which splits
each user's timeline into hourly buckets so a very busy account is spread over
many tasks.  Anonymous rows are dropped before the shuffle: they count on
neither side of a rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import SEOUL_OFFSET_HOURS, time_bucket, week_start
from pathlens.functions.lists import split_names
from pathlens.operators.events import unnest_events
from pathlens.operators.sequence import attach_next
from pathlens.sources.scan import shard_lookback, shard_range


def next_event_pairs(user_events: DataFrame, names: Sequence[str], lo=None, hi=None,
                     offset_hours: int = SEOUL_OFFSET_HOURS) -> DataFrame:
    """Each listed flat event with the user's next listed event and its local time."""
    from pathlens.functions.clock import local_wall
    rows = (shard_range(user_events, lo, hi).where(F.col("event_name").isin(list(names)))
            .select("user_id", "event_name", "timestamp_micros"))
    nxt = attach_next(rows, ["user_id"], ["timestamp_micros", "event_name"], ["event_name", "timestamp_micros"],
                      time_bucket("timestamp_micros"), names=["next_event_name", "__next_us"])
    return nxt.select("user_id", "event_name",
                      local_wall("timestamp_micros", offset_hours).alias("event_time"),
                      "next_event_name",
                      local_wall("__next_us", offset_hours).alias("next_event_time"))


def ios_listed_events(app_events: DataFrame, names: Sequence[str], end, day: int, platform: str = "ios",
                      param_fanout: bool = True) -> DataFrame:
    """Listed events of one platform in shards ``end - day .. end``.

    With ``param_fanout`` an event gives one row per parameter (so an event
    with two parameters follows itself and one without vanishes); otherwise one
    row per event that has at least one parameter.  Columns ``user_id``,
    ``name``, ``us``; anonymous rows are dropped.
    """
    bundles = shard_lookback(app_events, end, day).where(F.col("user_dim.platform") == F.lit(platform))
    events = unnest_events(bundles, names).where(F.col("user_id").isNotNull())
    if param_fanout:
        events = events.select("user_id", "name", "timestamp_micros", F.explode("params").alias("__p"))
    else:
        events = events.where(F.coalesce(F.size("params"), F.lit(0)) > 0)
    return events.select("user_id", "name", F.col("timestamp_micros").alias("us"))


def after_action_rate(app_events: DataFrame, names, end, day: int, platform: str = "ios",
                      param_fanout: bool = True, require_anchor: bool = False) -> DataFrame:
    """Per local week, the share of users whose listed event was followed by entry 1, and by entry 2.

    ``names`` is comma-separated text (split without trimming) or a list of at
    least three names.  ``require_anchor`` limits both sides of each rate to
    rows of entry 0.  Columns: ``event_week`` (Monday 00:00), ``action1_after_link``,
    ``action2_after_link``.
    """
    names = split_names(names)
    if len(names) < 3:
        raise ValueError("after_action_rate needs at least three event names")
    rows = ios_listed_events(app_events, names, end, day, platform, param_fanout)
    nxt = attach_next(rows, ["user_id"], ["us", "name"], ["name"], time_bucket("us"), names=["next_name"])
    if require_anchor:
        nxt = nxt.where(F.col("name") == F.lit(names[0]))
    timed = F.col("us").isNotNull()
    flags = nxt.select(
        "user_id", week_start("us").cast("timestamp_ntz").alias("event_week"),
        (timed & F.col("next_name").eqNullSafe(names[1])).alias("m1"),
        (timed & F.col("next_name").eqNullSafe(names[2])).alias("m2"))
    per_user = flags.groupBy("event_week", "user_id").agg(
        F.max(F.col("m1").cast("int")).alias("m1"), F.max(F.col("m2").cast("int")).alias("m2"))
    per_week = per_user.groupBy("event_week").agg(
        F.count(F.lit(1)).alias("users"), F.sum("m1").alias("m1"), F.sum("m2").alias("m2"))
    return (per_week.select("event_week",
                            (F.col("m1") / F.col("users")).cast("double").alias("action1_after_link"),
                            (F.col("m2") / F.col("users")).cast("double").alias("action2_after_link"))
            .orderBy(F.asc_nulls_first("event_week")))


def follow_up_rates(user_events: DataFrame, names: Sequence[str], lo=None, hi=None) -> DataFrame:
    """Per local week and action, users whose listed event was directly followed by the action.

    Rows are identified, timed flat events of ``names``; each row's next is the
    user's following row.  Columns: ``event_week``, ``action``, ``users``,
    ``followers``, ``rate``.
    """
    names = list(dict.fromkeys(split_names(names)))
    if len(names) < 2:
        raise ValueError("follow_up_rates needs at least two event names")
    rows = (shard_range(user_events, lo, hi)
            .where(F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull()
                   & F.col("event_name").isin(names))
            .select("user_id", "event_name", "timestamp_micros"))
    nxt = attach_next(rows, ["user_id"], ["timestamp_micros", "event_name"], ["event_name"],
                      time_bucket("timestamp_micros"), names=["next_name"])
    weekly = nxt.select(week_start("timestamp_micros").alias("event_week"), "user_id", "next_name")
    users = (weekly.select("event_week", "user_id").distinct()
             .groupBy("event_week").agg(F.count(F.lit(1)).alias("users")))
    followers = (weekly.where(F.col("next_name").isNotNull())
                 .select("event_week", F.col("next_name").alias("action"), "user_id").distinct()
                 .groupBy("event_week", "action").agg(F.count(F.lit(1)).alias("followers")))
    grid = users.select("event_week", "users", F.explode(F.array(*[F.lit(n) for n in names])).alias("action"))
    out = grid.join(followers, ["event_week", "action"], "left")
    return out.select("event_week", "action", F.col("users").cast("long").alias("users"),
                      F.coalesce(F.col("followers"), F.lit(0)).cast("long").alias("followers"),
                      (F.coalesce(F.col("followers"), F.lit(0)) / F.col("users")).cast("double").alias("rate"))


LATENCY_ACCURACY = 10_000


def follow_up_latency(user_events: DataFrame, names: Sequence[str], lo=None, hi=None,
                      accuracy: int = LATENCY_ACCURACY) -> DataFrame:
    """How long users take to move from one listed event to the next, per pair and Seoul week.

    Each user's distinct timed listed events form one timeline (repeated
    deliveries count once, so a copy never follows itself after zero
    seconds).  For every event with a successor, the gap in seconds is
    grouped by the week of the event and the pair of names.  ``pairs`` is an
    exact count; ``p50_seconds`` and ``p90_seconds`` come from
    ``percentile_approx``, whose per-group state is bounded by ``accuracy``
    however many pairs a group holds.
    """
    rows = (shard_range(user_events, lo, hi)
            .where(F.col("event_name").isin(list(names)) & F.col("user_id").isNotNull()
                   & F.col("timestamp_micros").isNotNull())
            .select("user_id", "event_name", "timestamp_micros").distinct())
    nxt = attach_next(rows, ["user_id"], ["timestamp_micros", "event_name"], ["event_name", "timestamp_micros"],
                      time_bucket("timestamp_micros"), names=["next_event_name", "__next_us"])
    gaps = nxt.where(F.col("next_event_name").isNotNull()).select(
        week_start("timestamp_micros").alias("week"), "event_name", "next_event_name",
        ((F.col("__next_us") - F.col("timestamp_micros")) / F.lit(1_000_000.0)).alias("seconds"))
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    per = gaps.groupBy("week", "event_name", "next_event_name").agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("q"))
    return per.select("week", "event_name", "next_event_name", "pairs",
                      F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"))
