"""The five standard reports and their variants.

* :func:`after_action_rate`: weekly follow-up rates of iOS users.
* :func:`existing_user_paths`: 28-day engagement paths of users who did not sign up in those days.
* :func:`retained_new_user_paths`: week-0 paths of signups who came back in week 1.
* :func:`feed_paths_by_age`: feed-navigation paths labelled by age group.
* :func:`wau_by_age`: weekly growth accounting per age group.

By default each report computes exactly its standard definition,
including behaviour that may look unintended (for example, week 0 of new
users compares a UTC event clock with a Seoul signup clock).  Keyword options
select the likely intent; the variants below are those options pre-set.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import (
    MICROS_PER_HOUR,
    SEOUL_OFFSET_HOURS,
    local_wall,
    monday_of,
    date_literal,
    naive_micros,
    parse_date,
    parse_datetime,
    utc_wall,
)
from pathlens.functions.lists import ACTIVITY_EVENTS, ENGAGEMENT_EVENTS, NAVIGATION_EVENTS, RETURN_EVENT
from pathlens.operators import follow_up as _fu
from pathlens.operators.cohorts import (
    WEEK_HOURS,
    events_since_signup,
    exclude_cohort,
    retained_users,
    signup_cohort,
)
from pathlens.operators.events import distinct_session_events, session_event_rows, session_events_us, with_event_time
from pathlens.operators.growth import (
    GROWTH_COLUMNS,
    activity_rows,
    active_weeks,
    classify_weeks,
    growth_counts,
)
from pathlens.operators.paths import (
    PAD,
    PATH_DEPTH,
    format_paths,
    next_action_cols,
    path_array,
    session_paths_us,
)
from pathlens.operators.segments import age_groups_feed, age_groups_wau, latest_age_groups, user_group_summary
from pathlens.sources.scan import shard_range


# --- follow-up rates -------------------------------------------------------------------------

def after_action_rate(app_events: DataFrame, names, end, day: int, platform: str = "ios") -> DataFrame:
    """Per Seoul week, share of iOS users whose listed event was followed by entry 1, and by entry 2.

    Events and their parameters are both unnested, so each listed event gives
    one row per parameter and an event with two parameters follows itself.
    """
    return _fu.after_action_rate(app_events, names, end, day, platform)


def follow_up_rates_per_event(app_events: DataFrame, names, end, day: int, platform: str = "ios") -> DataFrame:
    """:func:`after_action_rate` with one row per event, so events never follow themselves."""
    return _fu.after_action_rate(app_events, names, end, day, platform, param_fanout=False)


def follow_up_rates_anchored(app_events: DataFrame, names, end, day: int, platform: str = "ios") -> DataFrame:
    """Follow-up rates where only rows of entry 0 may lead, one row per event."""
    return _fu.after_action_rate(app_events, names, end, day, platform, param_fanout=False, require_anchor=True)


# --- session paths ---------------------------------------------------------------------------

def existing_user_paths(app_events: DataFrame, new_users: DataFrame, end, days: int = 28,
                        names=ENGAGEMENT_EVENTS, pad: str = PAD) -> DataFrame:
    """First seven collapsed engagement steps of each session over ``days`` days,
    for users who did not sign up in those days.

    The window is the Seoul wall clock from ``end - days`` 00:00 to ``end``
    00:00, both included; shards of the same days are read from both tables.
    """
    events = _existing_user_events_us(app_events, new_users, end, days, names)
    return format_paths(session_paths_us(events), pad=pad, steps=False, rn=True)


def _existing_user_events_us(app_events: DataFrame, new_users: DataFrame, end, days: int, names) -> DataFrame:
    hi = parse_datetime(parse_date(end))
    lo = hi - _dt.timedelta(days=days)
    cohort = signup_cohort(new_users, lo, hi)
    rows = session_event_rows(shard_range(app_events, lo.date(), hi.date()), list(names))
    local_us = F.col("us") + F.lit(SEOUL_OFFSET_HOURS * MICROS_PER_HOUR)
    rows = rows.where(local_us.between(naive_micros(lo), naive_micros(hi)))
    return exclude_cohort(distinct_session_events(rows), cohort)


def existing_user_session_events(app_events: DataFrame, new_users: DataFrame, end, days: int = 28,
                                 names=ENGAGEMENT_EVENTS) -> DataFrame:
    """Engagement session events of the last ``days`` days by users outside that period's signups."""
    return with_event_time(_existing_user_events_us(app_events, new_users, end, days, names))


def retained_new_user_paths(app_events: DataFrame, user_events: DataFrame, new_users: DataFrame, start, end,
                            names=ENGAGEMENT_EVENTS, ret: str = RETURN_EVENT,
                            align_timezones: bool = False) -> DataFrame:
    """Week-0 engagement paths of users who signed up in ``start..end`` and returned in week 1.

    Week 1 is 168 to 335 hour boundaries after the Seoul signup clock, on the
    Seoul clock of a ``ret`` flat event.  Week 0 is 0 to 168 hours; by default
    it is measured on the UTC event clock against the Seoul signup clock, as
    the standard report defines it; ``align_timezones`` uses the Seoul clock on both
    sides and reports Seoul event times.
    """
    start_d, end_d = parse_date(start), parse_date(end)
    cohort = signup_cohort(new_users, parse_datetime(start_d), parse_datetime(end_d))
    returners = retained_users(cohort, user_events, start_d, end_d + _dt.timedelta(days=14), ret)
    events = session_events_us(app_events, list(names), start_d, end_d + _dt.timedelta(days=7))
    offset = SEOUL_OFFSET_HOURS if align_timezones else 0
    events = events.withColumn("__clock", local_wall("us", offset))
    kept = events_since_signup(events, returners.select(F.col("user_id").alias("id"), "reference_date"),
                               0, WEEK_HOURS, clock="__clock", how="left_semi").drop("__clock")
    return format_paths(session_paths_us(kept), pad=None, steps=False, rn=True, offset_hours=offset)


def retained_new_user_paths_aligned(app_events: DataFrame, user_events: DataFrame, new_users: DataFrame,
                                    start, end) -> DataFrame:
    """:func:`retained_new_user_paths` with week 0 on Seoul time on both sides."""
    return retained_new_user_paths(app_events, user_events, new_users, start, end, align_timezones=True)


def _labelled_paths(app_events: DataFrame, groups: DataFrame, start, end, names) -> DataFrame:
    """Collapsed navigation paths joined to per-user group rows.

    Joining collapsed events to ``m`` group rows repeats every step ``m`` times
    (ordered by time, name, then group), so the first seven rows are the first
    steps each repeated ``m`` times.  That is computed on one row per session
    after the join instead of on every event.
    """
    events = session_events_us(app_events, list(names), start, end).where(F.col("user_id").isNotNull())
    paths = session_paths_us(events)
    summary = user_group_summary(groups)
    joined = paths.join(summary, "user_id")
    repeated = F.slice(F.flatten(F.transform(path_array(joined), lambda x: F.array_repeat(x, F.col("group_rows").cast("int")))),
                       1, PATH_DEPTH + 1)
    joined = joined.withColumn("__steps", repeated)
    nxt = [F.try_element_at("__steps", F.lit(i + 1)).alias(c) for i, c in enumerate(next_action_cols(), start=1)]
    return joined.select("age_group", "user_id", "session", utc_wall("us").alias("event_time"), "event_name",
                         *nxt, F.lit(1).cast("long").alias("rn"))


def feed_paths_by_age(app_events: DataFrame, profiles: DataFrame, start, end, as_of,
                      names=NAVIGATION_EVENTS) -> DataFrame:
    """First seven collapsed feed-navigation steps of each session, with the user's age group.

    A user recorded with two birth years has every step repeated, and the
    session takes the smaller group label, as the standard report's join on user does.
    """
    return _labelled_paths(app_events, age_groups_feed(profiles, as_of), start, end, names)


def feed_paths_latest_age(app_events: DataFrame, profiles: DataFrame, start, end, as_of,
                          names=NAVIGATION_EVENTS) -> DataFrame:
    """:func:`feed_paths_by_age` with one age group per user, from the newest birth-year snapshot."""
    return _labelled_paths(app_events, latest_age_groups(profiles, as_of), start, end, names)


def entry_event_counts_by_age(app_events: DataFrame, profiles: DataFrame, start, end, as_of) -> DataFrame:
    """Per age group, feed sessions starting with each navigation event."""
    paths = feed_paths_by_age(app_events, profiles, start, end, as_of)
    return paths.groupBy("age_group", "event_name").agg(F.count("event_time").alias("cnt"))


# --- weekly growth accounting ----------------------------------------------------------------

def age_growth_rows(user_events: DataFrame, profiles: DataFrame, start, end, as_of,
                    names=ACTIVITY_EVENTS) -> DataFrame:
    """One row per user and report key ``(age_group, week)`` with the five lifecycle flags.

    Each active user-week yields one row per age group of the user; the week
    after a user's activity stops yields one ``(NULL, week)`` row with the
    ``dormant`` flag, once per user however many groups they have.  Activity
    with a NULL time gives ``(group, NULL)`` active rows and one ``(NULL,
    NULL)`` dormant row.  Users without an age group give no rows.

    User-weeks are classified once, joined once to each user's (small) set of
    groups and expanded in place, so the tables are scanned once and every
    report count is a plain aggregate of these rows.
    """
    rows = activity_rows(user_events, start, end, names).where(F.col("user_id").isNotNull())
    user_weeks = rows.select("user_id", "week").distinct()
    # One window pass over all user-weeks: the NULL week sorts first, so it is
    # nobody's successor, and its own flags come out NULL and are cleared here.
    c = classify_weeks(user_weeks, ["user_id"])
    flags = [F.coalesce(F.col(n), F.lit(False)).alias(n) for n in ("retained", "new_user", "resurrected")]
    weeks = c.select("user_id", "week", *flags, "dormant_week", F.col("week").isNull().alias("undated"))
    # Structs keep a NULL label as a member of the set.
    groups = (age_groups_wau(profiles, as_of).groupBy("user_id")
              .agg(F.collect_set(F.struct("age_group")).alias("groups")))
    joined = weeks.join(groups, "user_id")
    no = F.lit(False)
    active = F.transform("groups", lambda g: F.struct(
        g["age_group"].alias("age_group"), F.col("week").alias("week"), F.lit(True).alias("wau"),
        F.col("retained").alias("retained"), F.col("new_user").alias("new_user"),
        F.col("resurrected").alias("resurrected"), no.alias("dormant")))
    gone = F.struct(F.lit(None).cast("string").alias("age_group"), F.col("dormant_week").alias("week"),
                    no.alias("wau"), no.alias("retained"), no.alias("new_user"), no.alias("resurrected"),
                    F.lit(True).alias("dormant"))
    dormant = F.filter(F.array(gone), lambda _: F.col("dormant_week").isNotNull() | F.col("undated"))
    return joined.select("user_id", F.explode(F.concat(active, dormant)).alias("e")).select("user_id", "e.*")


def wau_by_age(user_events: DataFrame, profiles: DataFrame, start, end, as_of,
               names=ACTIVITY_EVENTS) -> DataFrame:
    """Weekly active, retained, new, resurrected and dormant users per age group.

    As the standard report defines them, dormant users are counted in rows whose
    ``age_group`` is NULL (the week after their activity, including the week
    after the last), users with several birth years count in each group, and
    ``new_user`` means first seen in the scanned shards.  Activity with a NULL
    time gives ``(group, NULL)`` active rows and a ``(NULL, NULL)`` dormant row.
    """
    rows = age_growth_rows(user_events, profiles, start, end, as_of, names)
    return (rows.groupBy("age_group", "week").agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in GROWTH_COLUMNS])
            .orderBy(F.asc_nulls_first("age_group"), F.asc_nulls_first("week")))


def wau_by_age_segmented_dormant(user_events: DataFrame, profiles: DataFrame, start, end, as_of,
                                 names=ACTIVITY_EVENTS) -> DataFrame:
    """Growth accounting by age group with dormant users in their own groups, up to ``end``'s week."""
    rows = activity_rows(user_events, start, end, names).where(F.col("user_id").isNotNull())
    groups = age_groups_wau(profiles, as_of).select("user_id", "age_group").distinct()
    classified = classify_weeks(active_weeks(rows, ["user_id"]), ["user_id"])
    counts = growth_counts(classified.join(groups, "user_id"), ["age_group"])
    last_week = monday_of(date_literal(end))
    return (counts.where(F.col("week") <= last_week)
            .where(sum((F.col(c) > 0).cast("int") for c in GROWTH_COLUMNS) > 0)
            .select("age_group", "week", *GROWTH_COLUMNS)
            .orderBy(F.asc_nulls_first("age_group"), F.asc_nulls_first("week")))
