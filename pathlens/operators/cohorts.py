"""Signup cohorts, hour bands after signup and cohort exclusion."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import (
    MICROS_PER_HOUR,
    SEOUL_OFFSET_HOURS,
    hours_crossed,
    local_wall,
    naive_micros,
    parse_datetime,
)
from pathlens.functions.lists import RETURN_EVENT
from pathlens.sources.scan import shard_range

WEEK_HOURS = 7 * 24


def local_hour(us, offset_hours: int = SEOUL_OFFSET_HOURS):
    """Local wall clock of epoch microseconds, truncated to the hour."""
    local_us = F.col(us) + F.lit(offset_hours * MICROS_PER_HOUR)
    return local_wall(F.col(us) - F.pmod(local_us, F.lit(MICROS_PER_HOUR)), offset_hours)


def signup_local_micros(offset_hours: int = SEOUL_OFFSET_HOURS):
    """Local wall-clock microseconds of ``created_at`` (an instant)."""
    return F.unix_micros("created_at") + F.lit(offset_hours * MICROS_PER_HOUR)


def signup_cohort(new_users: DataFrame, lo, hi, offset_hours: int = SEOUL_OFFSET_HOURS) -> DataFrame:
    """Signups whose local ``created_at`` lies in ``[lo, hi]``; repeats kept.

    Only shards from ``lo``'s date to ``hi``'s date are read, so a record
    delivered after ``hi``'s day is not seen.  Columns: ``id`` (text) and
    ``reference_date`` (local wall clock).
    """
    lo_dt, hi_dt = parse_datetime(lo), parse_datetime(hi)
    local_us = F.unix_micros("created_at") + F.lit(offset_hours * MICROS_PER_HOUR)
    rows = shard_range(new_users, lo_dt.date(), hi_dt.date())
    rows = rows.where(local_us.between(naive_micros(lo_dt), naive_micros(hi_dt)))
    return rows.select(F.col("id").cast("string").alias("id"),
                       local_wall(F.unix_micros("created_at"), offset_hours).alias("reference_date"))


def retained_users(cohort: DataFrame, user_events: DataFrame, lo, hi, ret: str = RETURN_EVENT,
                   lo_hours: int = WEEK_HOURS, hi_hours: int = 2 * WEEK_HOURS,
                   offset_hours: int = SEOUL_OFFSET_HOURS) -> DataFrame:
    """Distinct ``(user_id, reference_date)`` of the cohort with a return event in the band.

    The band is ``lo_hours <= H < hi_hours`` with H the hour boundaries crossed
    from the signup clock to the event's local clock.  Events are first cut to
    one row per user and local hour, which bounds even the busiest user by the
    number of hours in the range.
    """
    events = (shard_range(user_events, lo, hi)
              .where((F.col("event_name") == F.lit(ret)) & F.col("timestamp_micros").isNotNull()
                     & F.col("user_id").isNotNull())
              .select("user_id", local_hour("timestamp_micros", offset_hours).alias("hour"))
              .distinct())
    signups = cohort.select(F.col("id").alias("user_id"), "reference_date").distinct()
    h = hours_crossed(events["hour"], signups["reference_date"])
    cond = (signups["user_id"] == events["user_id"]) & (h >= lo_hours) & (h < hi_hours)
    return signups.join(events, cond, "left_semi")


def events_since_signup(events: DataFrame, cohort: DataFrame, lo_hours: int = 0, hi_hours: int = WEEK_HOURS,
                        clock: str = "event_time", how: str = "inner") -> DataFrame:
    """Events of cohort users with ``lo_hours <= H(clock, reference_date) <= hi_hours``.

    ``how='inner'`` gives one row per event and cohort row (a cohort row
    delivered twice doubles its events) with ``reference_date``;
    ``how='left_semi'`` keeps each event once if any cohort row matches.
    """
    signups = cohort.select(F.col("id").alias("__id"), F.col("reference_date"))
    h = hours_crossed(F.col(clock), F.col("reference_date"))
    cond = (F.col("user_id") == F.col("__id")) & h.between(lo_hours, hi_hours)
    joined = events.join(signups, cond, how)
    return joined.drop("__id") if how != "left_semi" else joined


def exclude_cohort(events: DataFrame, cohort_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """``user_id NOT IN (cohort ids)`` with SQL three-valued logic.

    An empty cohort keeps every event, anonymous ones included; otherwise
    anonymous events go, and a NULL id in the cohort removes everything.  The
    cohort is matched with a shuffled anti join, so it may be of any size; the
    two guard counts are one-row scalar subqueries.
    """
    ids = cohort_ids.select(F.col(id_col).alias("__id"))
    n_ids = ids.agg(F.count(F.lit(1))).scalar()
    n_null = ids.agg(F.count_if(F.col("__id").isNull())).scalar()
    distinct_ids = ids.where(F.col("__id").isNotNull()).distinct()
    kept = events.join(distinct_ids, events["user_id"] == distinct_ids["__id"], "left_anti")
    return kept.where((n_ids == 0) | ((n_null == 0) & F.col("user_id").isNotNull()))


def days_before(value, days: int) -> _dt.datetime:
    return parse_datetime(value) - _dt.timedelta(days=days)


