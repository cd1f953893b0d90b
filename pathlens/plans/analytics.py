"""Product analyses built from the operators: sessions, funnels, transitions,
retention, stickiness and growth per platform."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.clock import (
    hours_crossed,
    local_date,
    local_wall,
    monday_of,
    parse_date,
    utc_wall,
    week_start,
)
from pathlens.functions.lists import ACTIVITY_EVENTS, RETURN_EVENT
from pathlens.operators.cohorts import retained_users, signup_cohort
from pathlens.operators.events import session_events_us, unnest_events
from pathlens.operators.growth import activity_rows, growth_accounting
from pathlens.operators.paths import (
    SESSION_KEYS,
    collapse_repeats,
    format_paths,
    path_array,
    session_paths_us,
    steps_in_hours,
)
from pathlens.operators.segments import age_groups_feed, age_groups_wau
from pathlens.operators.sequence import attach_next
from pathlens.sources.scan import deal_out, shard_range

WEEK_HOURS = 7 * 24

CART_EVENT = "click_goods_detail_add_cart"
CONFIRM_EVENT = "click_buy_confirm_button"
ORDER_EVENT = "visit_order_complete"


# --- sessions ---------------------------------------------------------------------------------

def session_summary(app_events: DataFrame, names=None, lo=None, hi=None) -> DataFrame:
    """Size, span, variety and collapsed length of every labelled session."""
    rows = steps_in_hours(session_events_us(app_events, names, lo, hi))
    edge = lambda flag: F.max(F.when(F.col(flag), F.col("name")))
    hours = deal_out(rows.groupBy(*SESSION_KEYS, "hour").agg(
        F.count(F.lit(1)).alias("events"), F.collect_set("event_name").alias("names"), F.min("us").alias("start"), F.max("us").alias("end"),
        F.count_if("step").alias("steps"), edge("opens").alias("first"), edge("closes").alias("last")), *SESSION_KEYS)
    # An hour loses its last step if the next one goes on with the same name.
    goes_on = F.lead("first").over(Window.partitionBy(*SESSION_KEYS).orderBy("hour")).eqNullSafe(F.col("last"))
    per = hours.withColumn("steps", F.col("steps") - goes_on.cast("int")).groupBy(*SESSION_KEYS).agg(
        F.sum("events").alias("events"), F.size(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        F.min("start").alias("__start"), F.max("end").alias("__end"), F.sum("steps").alias("collapsed_steps"))
    return per.select(*SESSION_KEYS, "events", F.col("names").cast("long").alias("names"),
                      utc_wall("__start").alias("start_time"), utc_wall("__end").alias("end_time"),
                      ((F.col("__end") - F.col("__start")) / F.lit(1_000_000)).cast("double").alias("duration_seconds"),
                      F.col("collapsed_steps").cast("long").alias("collapsed_steps"))


def daily_active_users(app_events: DataFrame) -> DataFrame:
    """Distinct identified users and events per Seoul day and platform."""
    ev = (unnest_events(app_events)
          .where(F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull())
          .select(local_date("timestamp_micros").alias("day"), "platform", "user_id", "name", "timestamp_micros"))
    per_event = ev.groupBy("day", "platform", "user_id", "name", "timestamp_micros").agg(
        F.count(F.lit(1)).alias("n"))
    per_user = per_event.groupBy("day", "platform", "user_id").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("events_distinct"))
    return per_user.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("users"), F.sum("events").cast("long").alias("events"),
        F.sum("events_distinct").cast("long").alias("events_distinct"))


def cart_to_order_funnel(app_events: DataFrame) -> DataFrame:
    """Weekly sessions that add to cart, then confirm a purchase, then complete an order.

    Each step must come strictly later in time than the step before.  Sessions
    are first reduced to one summary row, so every join is between per-session
    tables, never of raw events.
    """
    ev = (session_events_us(app_events)
          .where(F.col("user_id").isNotNull() & F.col("us").isNotNull()))
    name = F.col("event_name")
    sessions = ev.groupBy(*SESSION_KEYS).agg(
        F.min("us").alias("start_us"),
        F.min(F.when(name == CART_EVENT, F.col("us"))).alias("cart_us"),
        F.max(F.when(name == ORDER_EVENT, F.col("us"))).alias("last_order_us"))
    carted = sessions.where(F.col("cart_us").isNotNull())
    confirms = ev.where(name == CONFIRM_EVENT).select(*SESSION_KEYS, F.col("us").alias("confirm_us"))
    cond = [carted[k].eqNullSafe(confirms[k]) for k in SESSION_KEYS] + [confirms["confirm_us"] > carted["cart_us"]]
    first_confirm = (carted.join(confirms, cond, "inner")
                     .groupBy(*[carted[k] for k in SESSION_KEYS])
                     .agg(F.min("confirm_us").alias("confirm_us")))
    full = sessions.join(first_confirm, [sessions[k].eqNullSafe(first_confirm[k]) for k in SESSION_KEYS], "left")
    full = full.select(week_start(sessions["start_us"]).alias("week"),
                       sessions["cart_us"].isNotNull().alias("carted"),
                       F.col("confirm_us").isNotNull().alias("confirmed"),
                       F.coalesce(F.col("last_order_us") > F.col("confirm_us"), F.lit(False)).alias("ordered"))
    return full.groupBy("week").agg(*[F.sum(F.col(c).cast("long")).alias(c)
                                      for c in ("carted", "confirmed", "ordered")])


# --- transitions and paths ------------------------------------------------------------------

def collapsed_transitions(app_events: DataFrame, names, lo=None, hi=None) -> DataFrame:
    """Consecutive pairs of collapsed events of identified users' sessions."""
    ev = session_events_us(app_events, names, lo, hi).where(F.col("user_id").isNotNull())
    collapsed = collapse_repeats(ev)
    nxt = attach_next(collapsed, SESSION_KEYS, ["us", "event_name"], ["event_name"], F.col("hour"),
                      names=["to_event"], has_next="__has_next")
    return nxt.where(F.col("__has_next")).select(*SESSION_KEYS, F.col("event_name").alias("from_event"),
                                                 "to_event")


def feed_transition_counts(app_events: DataFrame, profiles: DataFrame, names, lo, hi, as_of) -> DataFrame:
    """Feed-to-feed moves per age group: transitions, sessions and users."""
    pairs = collapsed_transitions(app_events, names, lo, hi)
    per_session = pairs.groupBy("user_id", "session", "from_event", "to_event").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_session.groupBy("user_id", "from_event", "to_event").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))
    groups = age_groups_feed(profiles, as_of).select("user_id", "age_group").distinct()
    return (per_user.join(groups, "user_id")
            .groupBy("age_group", "from_event", "to_event")
            .agg(F.sum("transitions").cast("long").alias("transitions"),
                 F.sum("sessions").cast("long").alias("sessions"),
                 F.count(F.lit(1)).alias("users")))


def path_prefix_counts(paths: DataFrame) -> DataFrame:
    """Sessions sharing each prefix (one to seven steps) of their collapsed path."""
    steps = paths.select(path_array(paths).alias("path"))
    prefixes = steps.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("path")),
                                                  lambda i: F.slice("path", 1, i))).alias("prefix"))
    return prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("sessions")).select(
        F.size("prefix").cast("int").alias("depth"), "prefix", "sessions")


def top_session_paths(paths: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent session paths, ties by the names joined with '>'."""
    counts = (paths.select(path_array(paths).alias("path"))
              .groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
              .withColumn("__label", F.array_join("path", ">")))
    top = counts.orderBy(F.desc("sessions"), F.asc("__label")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("__label")))
    return top.select(rank.cast("int").alias("rank"), "path", "sessions")


def new_user_first_paths(app_events: DataFrame, new_users: DataFrame, start, end) -> DataFrame:
    """Collapsed path of each new user's first session after signup."""
    signups = (new_users.groupBy("id").agg(F.min("created_at").alias("created_at"))
               .where(local_date(F.unix_micros("created_at")).between(parse_date(start), parse_date(end)))
               .select(F.col("id").cast("string").alias("user_id"),
                       F.unix_micros("created_at").alias("signup_us")))
    ev = (session_events_us(app_events)
          .where(F.col("session").isNotNull() & F.col("us").isNotNull())
          .join(signups.select("user_id"), "user_id", "left_semi"))
    starts = ev.groupBy("user_id", "session").agg(F.min("us").alias("start_us"))
    first = (starts.groupBy("user_id").agg(F.min(F.struct("start_us", "session")).alias("f"))
             .select("user_id", F.col("f.session").alias("session"), F.col("f.start_us").alias("start_us")))
    first_ev = ev.join(first.select("user_id", "session"), ["user_id", "session"], "left_semi")
    paths = format_paths(session_paths_us(first_ev), steps=False)
    out = paths.join(first, ["user_id", "session"]).join(signups, "user_id")
    minutes = F.floor((F.col("start_us") - F.col("signup_us")) / F.lit(60_000_000)).cast("long")
    cols = [c for c in paths.columns] + [minutes.alias("minutes_from_signup")]
    return out.select(*cols)


# --- retention, stickiness and platform growth ------------------------------------------------

def hours_since_signup(user_events: DataFrame, new_users: DataFrame) -> DataFrame:
    """Hours (Seoul clocks) from each signed-up user's signup to each of their timed flat events."""
    signups = new_users.groupBy("id").agg(F.min("created_at").alias("created_at")).select(
        F.col("id").cast("string").alias("user_id"),
        local_wall(F.unix_micros("created_at")).alias("signup_local"))
    ev = user_events.where(F.col("timestamp_micros").isNotNull() & F.col("user_id").isNotNull())
    joined = ev.join(signups, "user_id")
    event_local = local_wall("timestamp_micros")
    hours = hours_crossed(event_local, F.col("signup_local"))
    return joined.select("user_id", "event_name", "timestamp_micros", "signup_local",
                         event_local.alias("event_local"), hours.alias("hours"),
                         F.when(hours >= 0, F.floor(hours / F.lit(WEEK_HOURS))).cast("long")
                         .alias("signup_week_number"))


def signup_week_retention(user_events: DataFrame, new_users: DataFrame, start, end,
                          names: Sequence[str] = ACTIVITY_EVENTS, weeks: int = 8) -> DataFrame:
    """Share of each weekly signup cohort active in each of the following ``weeks`` weeks."""
    signups = (new_users.groupBy("id").agg(F.min("created_at").alias("created_at"))
               .select(F.col("id").cast("string").alias("user_id"),
                       local_wall(F.unix_micros("created_at")).alias("signup_local"))
               .where(F.col("signup_local").cast("date").between(parse_date(start), parse_date(end)))
               .withColumn("signup_week", monday_of(F.col("signup_local").cast("date"))))
    ev = (user_events.where(F.col("timestamp_micros").isNotNull() & F.col("event_name").isin(list(names)))
          .select("user_id", local_wall("timestamp_micros").alias("event_local")))
    joined = ev.join(signups, "user_id")
    h = hours_crossed(F.col("event_local"), F.col("signup_local"))
    active = (joined.where(h >= 0).select("user_id", "signup_week",
                                          F.floor(h / F.lit(WEEK_HOURS)).cast("int").alias("week_number"))
              .where(F.col("week_number") < weeks).distinct()
              .groupBy("signup_week", "week_number").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = signups.groupBy("signup_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("signup_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week_number"))
    out = grid.join(active, ["signup_week", "week_number"], "left")
    users = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    return out.select("signup_week", F.col("week_number").cast("int").alias("week_number"), "cohort_size",
                      users.alias("active_users"), (users / F.col("cohort_size")).cast("double").alias("rate"))


def stickiness_by_age(user_events: DataFrame, profiles: DataFrame, lo, hi, as_of,
                      names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Average daily over weekly active users per age group and Seoul week."""
    rows = (activity_rows(user_events, lo, hi, names)
            .where(F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull())
            .select("user_id", "week", local_date("timestamp_micros").alias("day")))
    days = rows.distinct().groupBy("user_id", "week").agg(F.count(F.lit(1)).alias("days"))
    groups = age_groups_wau(profiles, as_of).select("user_id", "age_group").distinct()
    per = days.join(groups, "user_id").groupBy("age_group", "week").agg(
        F.count(F.lit(1)).alias("wau"), F.sum("days").alias("active_days"))
    avg_dau = (F.col("active_days") / F.lit(7)).cast("double")
    return per.select("age_group", "week", "wau", avg_dau.alias("avg_dau"),
                      (avg_dau / F.col("wau")).cast("double").alias("stickiness"))


def growth_by_platform(app_events: DataFrame, lo, hi, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Weekly growth accounting per platform, each (user, platform) pair a unit."""
    ev = (unnest_events(shard_range(app_events, lo, hi), names)
          .where(F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull())
          .select("user_id", "platform", week_start("timestamp_micros").alias("week")))
    out = growth_accounting(ev, units=["user_id", "platform"], segments=["platform"])
    return out.select("platform", "week", "wau", "retained", "new_user", "resurrected", "dormant")




# Session depth bands: collapsed steps of 1, 2, 3-4, 5-7 and 8 or more.
DEPTH_BANDS = ((1, 1, "1"), (2, 2, "2"), (3, 4, "3-4"), (5, 7, "5-7"))
DEEPEST_BAND = "8+"


def session_depth_by_age(app_events: DataFrame, profiles: DataFrame, names, lo, hi, as_of) -> DataFrame:
    """Sessions per age group, Seoul week of the first step and band of collapsed step count.

    Shows whether some age groups browse in shorter sessions.  Sessions of
    identified users only; a user with several age groups counts in each, as
    in the weekly growth report; a session whose first step has no time has a
    NULL week.  ``users`` is the exact number of distinct users in the cell.
    """
    ev = session_events_us(app_events, names, lo, hi).where(F.col("user_id").isNotNull())
    paths = session_paths_us(ev)
    steps = F.col("steps")
    band = F.lit(DEEPEST_BAND)
    for low, high, label in reversed(DEPTH_BANDS):
        band = F.when(steps.between(low, high), F.lit(label)).otherwise(band)
    groups = age_groups_wau(profiles, as_of).select("user_id", "age_group").distinct()
    per = paths.select("user_id", week_start("us").alias("week"), band.alias("depth")).join(groups, "user_id")
    return per.groupBy("age_group", "week", "depth").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"))


def entry_event_retention(app_events: DataFrame, user_events: DataFrame, new_users: DataFrame, start, end,
                          ret: str = RETURN_EVENT) -> DataFrame:
    """Week-1 return rate of new users by the event that opened their first session.

    New users are the signups of ``start..end`` (Seoul) that have a first
    session; the entry event is that session's first collapsed step.  A user
    returned when a ``ret`` event falls 168 to 335 hour boundaries after the
    Seoul signup clock, as in the retained-user cohort.  One row per entry
    event: ``new_users``, ``retained`` and ``retention_rate``.
    """
    first = new_user_first_paths(app_events, new_users, start, end).select(
        "user_id", F.col("event_name").alias("entry_event"))
    # A date as upper bound is its first instant; the last day's signups belong to the cohort too.
    cohort = signup_cohort(new_users, start, parse_date(end) + _dt.timedelta(days=1))
    lo, hi = parse_date(start), parse_date(end) + _dt.timedelta(days=15)
    back = retained_users(cohort, user_events, lo, hi, ret).select("user_id", F.lit(True).alias("back")).distinct()
    members = cohort.select(F.col("id").alias("user_id")).distinct()
    rows = first.join(members, "user_id", "left_semi").join(back, "user_id", "left")
    per = rows.groupBy("entry_event").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count("back").alias("retained"))
    return per.select("entry_event", "new_users", "retained",
                      (F.col("retained") / F.col("new_users")).alias("retention_rate"))
