"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls.  Every job reads the tables it
needs from ``folder`` (one ``<table>.parquet`` file or ``<table>/`` folder per
table, optionally partitioned by ``shard``), applies the report's default
arguments unless others are given, and returns a DataFrame without collecting
it.

The default reporting period is the eight weeks from Monday 2025-09-01 to
Sunday 2025-10-26 with ages as of 2025-10-27; pass ``start``, ``end`` and
``as_of`` to run another period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.functions.clock import last_full_week, parse_date, shard_label, utc_wall
from pathlens.functions.lists import ACTIVITY_EVENTS, ENGAGEMENT_EVENTS, NAVIGATION_EVENTS
from pathlens.operators import cohorts as _cohorts
from pathlens.operators import events as _events
from pathlens.operators import follow_up as _follow
from pathlens.operators import growth as _growth
from pathlens.operators import paths as _paths
from pathlens.operators import segments as _segments
from pathlens.plans import analytics as _analytics
from pathlens.plans import approx as _approx
from pathlens.plans import models as _models
from pathlens.plans import maintenance as _maintenance
from pathlens.plans import profiles as _profiles
from pathlens.plans import quality as _quality
from pathlens.plans import reports
from pathlens.plans import returning as _returning
from pathlens.plans import schedule as _schedule
from pathlens.plans import sessions as _sessions
from pathlens.plans import shopping as _shopping
from pathlens.plans import users as _users
from pathlens.session import job_dir
from pathlens.sources import load as _load
from pathlens.sources.scan import Tables, table_path
from pathlens.sources.schemas import (
    APP_EVENTS_SCHEMA,
    ARTICLE_EVENTS_SCHEMA,
    NEW_USERS_SCHEMA,
    SEARCH_EVENTS_SCHEMA,
    USER_EVENTS_SCHEMA,
    USER_PROFILES_SCHEMA,
)

DEFAULT_START = _dt.date(2025, 9, 1)
DEFAULT_END = _dt.date(2025, 10, 26)
DEFAULT_AS_OF = _dt.date(2025, 10, 27)
# Three-name list for the follow-up report: entry 0 leads, entries 1 and 2 follow.
DEFAULT_FOLLOW_UP_NAMES = "click_style_feed,click_like,click_follow"
DEFAULT_LOOKBACK_DAYS = 28
# Signup range of the new-user path report: week 1 of the last signups still
# lies inside the default period.
DEFAULT_COHORT_END = _dt.date(2025, 10, 12)


def after_action_rate(spark: SparkSession, folder: str, names: str = DEFAULT_FOLLOW_UP_NAMES,
                      end=DEFAULT_END, day: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return reports.after_action_rate(Tables(folder).app_events(spark), names, end, day)


def follow_up_rates_per_event(spark: SparkSession, folder: str, names: str = DEFAULT_FOLLOW_UP_NAMES,
                              end=DEFAULT_END, day: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return reports.follow_up_rates_per_event(Tables(folder).app_events(spark), names, end, day)


def follow_up_rates_anchored(spark: SparkSession, folder: str, names: str = DEFAULT_FOLLOW_UP_NAMES,
                             end=DEFAULT_END, day: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return reports.follow_up_rates_anchored(Tables(folder).app_events(spark), names, end, day)


def existing_user_paths(spark: SparkSession, folder: str, end=DEFAULT_END) -> DataFrame:
    t = Tables(folder)
    return reports.existing_user_paths(t.app_events(spark), t.new_users(spark), end)


def retained_new_user_paths(spark: SparkSession, folder: str, start=DEFAULT_START,
                            end=DEFAULT_COHORT_END) -> DataFrame:
    t = Tables(folder)
    return reports.retained_new_user_paths(t.app_events(spark), t.user_events(spark), t.new_users(spark),
                                           start, end)


def retained_new_user_paths_aligned(spark: SparkSession, folder: str, start=DEFAULT_START,
                                    end=DEFAULT_COHORT_END) -> DataFrame:
    t = Tables(folder)
    return reports.retained_new_user_paths_aligned(t.app_events(spark), t.user_events(spark),
                                                   t.new_users(spark), start, end)


def feed_paths_by_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return reports.feed_paths_by_age(t.app_events(spark), t.user_profiles(spark), start, end, as_of)


def feed_paths_latest_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return reports.feed_paths_latest_age(t.app_events(spark), t.user_profiles(spark), start, end, as_of)


def entry_event_counts_by_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return reports.entry_event_counts_by_age(t.app_events(spark), t.user_profiles(spark), start, end, as_of)


def wau_by_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return reports.wau_by_age(t.user_events(spark), t.user_profiles(spark), start, end, as_of)


def wau_by_age_segmented_dormant(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return reports.wau_by_age_segmented_dormant(t.user_events(spark), t.user_profiles(spark), start, end, as_of)


# --- building blocks, runnable on their own --------------------------------------------------

# Entry step and prefix used by the path drill-down jobs when none is given.
DEFAULT_ENTRY = "visit_hot_feed"
DEFAULT_PREFIX = ("visit_hot_feed", "visit_new_feed")


def unnest_events(spark: SparkSession, folder: str) -> DataFrame:
    return _events.unnest_events(Tables(folder).app_events(spark, APP_EVENTS_SCHEMA))


def unnest_params(spark: SparkSession, folder: str) -> DataFrame:
    return _events.unnest_params(Tables(folder).app_events(spark, APP_EVENTS_SCHEMA))


def session_events(spark: SparkSession, folder: str, names=None, lo=None, hi=None) -> DataFrame:
    return _events.session_events(Tables(folder).app_events(spark), names, lo, hi)


def signup_cohort(spark: SparkSession, folder: str, lo=DEFAULT_START, hi=DEFAULT_END) -> DataFrame:
    return _cohorts.signup_cohort(Tables(folder).new_users(spark), lo, hi)


def birthyear_values(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _segments.birthyear_values(Tables(folder).user_profiles(spark), as_of)


def age_groups_feed(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _segments.age_groups_feed(Tables(folder).user_profiles(spark), as_of)


def age_groups_wau(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _segments.age_groups_wau(Tables(folder).user_profiles(spark), as_of)


def weekly_activity(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                    names=ACTIVITY_EVENTS) -> DataFrame:
    return _growth.weekly_activity(Tables(folder).user_events(spark), start, end, names)


def first_active_week(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                      names=ACTIVITY_EVENTS) -> DataFrame:
    return _growth.first_active_week(Tables(folder).user_events(spark), start, end, names)


def growth_accounting(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                      names=ACTIVITY_EVENTS) -> DataFrame:
    rows = _growth.activity_rows(Tables(folder).user_events(spark), start, end, names)
    return _growth.growth_accounting(rows).orderBy("week")


def adjacent_week_pairs(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                        names=ACTIVITY_EVENTS) -> DataFrame:
    rows = _growth.activity_rows(Tables(folder).user_events(spark), start, end, names)
    return _growth.adjacent_week_pairs(rows)


def next_event_pairs(spark: SparkSession, folder: str, names=NAVIGATION_EVENTS, lo=DEFAULT_START,
                     hi=DEFAULT_END) -> DataFrame:
    return _follow.next_event_pairs(Tables(folder).user_events(spark), names, lo, hi)


def follow_up_rates(spark: SparkSession, folder: str, names=NAVIGATION_EVENTS, lo=DEFAULT_START,
                    hi=DEFAULT_END) -> DataFrame:
    return _follow.follow_up_rates(Tables(folder).user_events(spark), names, lo, hi)


def follow_up_latency(spark: SparkSession, folder: str, names=NAVIGATION_EVENTS, lo=DEFAULT_START,
                      hi=DEFAULT_END) -> DataFrame:
    return _follow.follow_up_latency(Tables(folder).user_events(spark), names, lo, hi)


def _session_events_us(spark, folder, names, lo, hi):
    return _events.session_events_us(Tables(folder).app_events(spark), names, lo, hi)


def collapse_repeats(spark: SparkSession, folder: str, names=None, lo=None, hi=None) -> DataFrame:
    return _events.with_event_time(_paths.collapse_repeats(_session_events_us(spark, folder, names, lo, hi)))


def session_paths(spark: SparkSession, folder: str, names=None, lo=None, hi=None) -> DataFrame:
    return _paths.format_paths(_paths.session_paths_us(_session_events_us(spark, folder, names, lo, hi)))


def session_paths_padded(spark: SparkSession, folder: str, names=None, lo=None, hi=None) -> DataFrame:
    paths = _paths.session_paths_us(_session_events_us(spark, folder, names, lo, hi))
    return _paths.format_paths(paths, pad=_paths.PAD, steps=False, rn=True)


def entry_event_counts(spark: SparkSession, folder: str, names=None, lo=None, hi=None) -> DataFrame:
    return _paths.entry_event_counts(session_paths(spark, folder, names, lo, hi))


def next_step_counts(spark: SparkSession, folder: str, entry: str = DEFAULT_ENTRY, names=None,
                     lo=None, hi=None) -> DataFrame:
    return _paths.next_step_counts(session_paths(spark, folder, names, lo, hi), entry)


def path_drilldown(spark: SparkSession, folder: str, prefix=DEFAULT_PREFIX, names=None,
                   lo=None, hi=None) -> DataFrame:
    return _paths.path_drilldown(session_paths(spark, folder, names, lo, hi), prefix)


def retained_users(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_COHORT_END,
                   ret: str = reports.RETURN_EVENT) -> DataFrame:
    t = Tables(folder)
    cohort = _cohorts.signup_cohort(t.new_users(spark), start, end)
    return _cohorts.retained_users(cohort, t.user_events(spark), parse_date(start),
                                   parse_date(end) + _dt.timedelta(days=14), ret)


def week0_events(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_COHORT_END,
                 names=ENGAGEMENT_EVENTS) -> DataFrame:
    t = Tables(folder)
    cohort = _cohorts.signup_cohort(t.new_users(spark), start, end)
    events = _events.session_events_us(t.app_events(spark), names, parse_date(start),
                                       parse_date(end) + _dt.timedelta(days=7))
    events = events.withColumn("event_time", utc_wall("us")).drop("us", "hour")
    return _cohorts.events_since_signup(events, cohort, 0, _cohorts.WEEK_HOURS, clock="event_time")


def exclude_cohort(spark: SparkSession, folder: str, end=DEFAULT_END, days: int = 28,
                   names=ENGAGEMENT_EVENTS) -> DataFrame:
    t = Tables(folder)
    return reports.existing_user_session_events(t.app_events(spark), t.new_users(spark), end, days, names)


# --- audits and analyses ----------------------------------------------------------------------

DEFAULT_TOP_K = 20


def session_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.session_key_audit(Tables(folder).app_events(spark))


def multi_platform_users(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.multi_platform_users(Tables(folder).app_events(spark))


def event_name_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.event_name_catalog(Tables(folder).user_events(spark))


def profile_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.profile_key_summary(Tables(folder).user_profiles(spark))


def anonymous_event_share(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.anonymous_event_share(Tables(folder).app_events(spark))


def shard_lateness(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(folder)
    return _quality.shard_lateness(t.app_events(spark), t.user_events(spark))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(folder)
    return _quality.duplicate_deliveries(t.app_events(spark, APP_EVENTS_SCHEMA), t.user_events(spark), t.new_users(spark))


def birthyear_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.birthyear_conflicts(Tables(folder).user_profiles(spark))


def dedupe_user_events(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.dedupe_user_events(Tables(folder).user_events(spark))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics.session_summary(Tables(folder).app_events(spark))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics.daily_active_users(Tables(folder).app_events(spark))


def cart_to_order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics.cart_to_order_funnel(Tables(folder).app_events(spark))


def feed_transition_counts(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return _analytics.feed_transition_counts(t.app_events(spark), t.user_profiles(spark), NAVIGATION_EVENTS,
                                             start, end, as_of)


def path_prefix_counts(spark: SparkSession, folder: str, names=NAVIGATION_EVENTS, lo=None, hi=None) -> DataFrame:
    return _analytics.path_prefix_counts(session_paths(spark, folder, names, lo, hi))


def top_session_paths(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K, names=ENGAGEMENT_EVENTS,
                      lo=None, hi=None) -> DataFrame:
    return _analytics.top_session_paths(session_paths(spark, folder, names, lo, hi), k)


def new_user_first_paths(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(folder)
    return _analytics.new_user_first_paths(t.app_events(spark), t.new_users(spark), start, end)


def entry_event_retention(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_COHORT_END) -> DataFrame:
    t = Tables(folder)
    return _analytics.entry_event_retention(t.app_events(spark), t.user_events(spark), t.new_users(spark), start, end)


def hours_since_signup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(folder)
    return _analytics.hours_since_signup(t.user_events(spark), t.new_users(spark))


def signup_week_retention(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = Tables(folder)
    return _analytics.signup_week_retention(t.user_events(spark), t.new_users(spark), start, end)


def stickiness_by_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return _analytics.stickiness_by_age(t.user_events(spark), t.user_profiles(spark), start, end, as_of)


def session_depth_by_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                         as_of=DEFAULT_AS_OF, names=ENGAGEMENT_EVENTS) -> DataFrame:
    t = Tables(folder)
    return _analytics.session_depth_by_age(t.app_events(spark), t.user_profiles(spark), names, start, end, as_of)


def growth_by_platform(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _analytics.growth_by_platform(Tables(folder).app_events(spark), start, end)


def reconcile_event_exports(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(folder)
    return _quality.reconcile_event_exports(t.app_events(spark), t.user_events(spark))


def events_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(folder)
    return _profiles.events_profile_as_of(t.user_events(spark), t.profile_changes(spark))


def frequent_action_sequences(spark: SparkSession, folder: str, min_share: float = 0.005) -> DataFrame:
    return _sessions.frequent_action_sequences(Tables(folder).app_events(spark), min_share)


def stitch_anonymous_events(spark: SparkSession, folder: str) -> DataFrame:
    return _sessions.stitch_anonymous_events(Tables(folder).app_events(spark))


def order_attribution(spark: SparkSession, folder: str, hours: int = 168) -> DataFrame:
    return _shopping.order_attribution(Tables(folder).app_events(spark, ARTICLE_EVENTS_SCHEMA), hours)


def goods_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _shopping.goods_performance(Tables(folder).app_events(spark, ARTICLE_EVENTS_SCHEMA))


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _shopping.search_outcomes(Tables(folder).app_events(spark, SEARCH_EVENTS_SCHEMA))


def _delivered_days(table: DataFrame) -> tuple[_dt.date, _dt.date]:
    """The first and last day of which a table holds deliveries; the default period's for an empty table."""
    first, last = table.agg(F.min("shard"), F.max("shard")).first()
    day = lambda shard: _dt.datetime.strptime(shard, "%Y%m%d").date()
    return (day(first), day(last)) if first else (DEFAULT_START, DEFAULT_END)


def time_to_first_order(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Covers the signups of all days of which events were delivered."""
    t = Tables(folder)
    events = t.user_events(spark)
    return _returning.time_to_first_order(t.new_users(spark), events, t.user_profiles(spark), *_delivered_days(events), as_of)


def push_return_effect(spark: SparkSession, folder: str) -> DataFrame:
    events = Tables(folder).user_events(spark)
    return _returning.push_return_effect(events, _delivered_days(events)[1])


def winback_push_list(spark: SparkSession, folder: str, week=None) -> DataFrame:
    """For ``week``, by default the one after the last full week delivered."""
    t = Tables(folder)
    events = t.user_events(spark)
    if week is None:
        week = last_full_week(shard_label(_delivered_days(events)[1])) + _dt.timedelta(days=7)
    return _returning.winback_push_list(events, t.profile_changes(spark), t.style_views(spark), week)


def goods_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return _shopping.goods_affinity(Tables(folder).app_events(spark))


def style_recommendations(spark: SparkSession, folder: str, week=None) -> DataFrame:
    """Learns from the views before ``week``, by default the last full week delivered."""
    views = Tables(folder).style_views(spark)
    if week is None:
        last = views.agg(F.max("shard")).first()[0]
        week = last_full_week(last) if last else DEFAULT_START
    return _shopping.style_recommendations(views, week)


def taste_segments(spark: SparkSession, folder: str, week=None, k: int = 8) -> DataFrame:
    """Learns from the views before ``week``, by default the last full week delivered."""
    views = Tables(folder).style_views(spark)
    return _users.taste_segments(views, week or last_full_week(shard_label(_delivered_days(views)[1])), k)


def user_week_features(spark: SparkSession, folder: str, last_week=None) -> DataFrame:
    """For all weeks up to ``last_week``, by default the last full week delivered."""
    t = Tables(folder)
    events = t.user_events(spark)
    last_week = last_week or last_full_week(shard_label(_delivered_days(events)[1]))
    return _users.user_week_features(events, t.style_views(spark), t.new_users(spark), t.profile_changes(spark), last_week)


# --- stored tables ----------------------------------------------------------------------------

def _stored(spark: SparkSession, folder: str, name: str) -> str:
    return job_dir(spark, folder, "tables", name)


def load_app_events(spark: SparkSession, folder: str, shards=None, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "app_events")
    return _load.load_table(spark, table_path(folder, "app_events"), target, APP_EVENTS_SCHEMA, shards)


def load_user_events(spark: SparkSession, folder: str, shards=None, target: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    quarantine = quarantine or (f"{target}_quarantine" if target else _stored(spark, folder, "user_events_quarantine"))
    target = target or _stored(spark, folder, "user_events")
    return _load.load_user_events(spark, table_path(folder, "user_events"), target, quarantine,
                                  USER_EVENTS_SCHEMA, shards)


def load_new_users(spark: SparkSession, folder: str, shards=None, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "new_users")
    return _load.load_table(spark, table_path(folder, "new_users"), target, NEW_USERS_SCHEMA, shards)


def load_user_profiles(spark: SparkSession, folder: str, shards=None, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "user_profiles")
    return _load.load_table(spark, table_path(folder, "user_profiles"), target, USER_PROFILES_SCHEMA, shards)


def flatten_app_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "flat_app_events")
    return _load.store_flat_app_events(spark, Tables(folder).app_events(spark), target)


def signup_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _load.signup_dimension(Tables(folder).new_users(spark))


def event_clock(spark: SparkSession, folder: str) -> DataFrame:
    return _load.event_clock(Tables(folder).user_events(spark))


def merge_session_events(spark: SparkSession, folder: str, shards=None, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "session_events")
    return _maintenance.merge_session_events(spark, Tables(folder).app_events(spark), target, shards)


def latest_profile_values(spark: SparkSession, folder: str, shards=None, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "latest_profile_values")
    return _maintenance.latest_profile_values(spark, Tables(folder).user_profiles(spark), target, shards)


def profile_history(spark: SparkSession, folder: str, shards=None, target: str | None = None) -> DataFrame:
    target = target or _stored(spark, folder, "profile_history")
    return _profiles.profile_history(spark, Tables(folder).profile_changes(spark), target, shards)


def scheduled_report_run(spark: SparkSession, folder: str, run_date=DEFAULT_END, output_root: str | None = None,
                         start=None, as_of=None) -> DataFrame:
    output_root = output_root or _stored(spark, folder, "reports")
    return _schedule.scheduled_report_run(spark, Tables(folder), output_root, run_date, start, as_of)


def daily_refresh(spark: SparkSession, folder: str, run_date=DEFAULT_END, root: str | None = None,
                  start=None, as_of=None) -> DataFrame:
    root = root or job_dir(spark, folder, "refresh")
    return _schedule.daily_refresh(spark, folder, root, run_date, start=start, as_of=as_of)


# --- approximate variants and models ----------------------------------------------------------

# Last complete week whose following week still holds activity: the churn model scores it.
DEFAULT_CHURN_WEEK = _dt.date(2025, 10, 13)


def approx_wau_by_age(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return _approx.approx_wau_by_age(t.user_events(spark), t.user_profiles(spark), start, end, as_of)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return _approx.approx_daily_active_users(Tables(folder).app_events(spark))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _approx.approx_session_length_quantiles(Tables(folder).app_events(spark))


def approx_top_paths(spark: SparkSession, folder: str, names=ENGAGEMENT_EVENTS) -> DataFrame:
    return _approx.approx_top_paths(session_paths(spark, folder, names))


def feed_markov_stationary(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _models.feed_markov_stationary(Tables(folder).app_events(spark), NAVIGATION_EVENTS, start, end)


def order_reach_probability(spark: SparkSession, folder: str) -> DataFrame:
    return _models.order_reach_probability(Tables(folder).app_events(spark))


def churn_next_week_model(spark: SparkSession, folder: str, last_week=DEFAULT_CHURN_WEEK) -> DataFrame:
    return _models.churn_next_week_model(Tables(folder).user_events(spark), last_week)


def next_action_model(spark: SparkSession, folder: str) -> DataFrame:
    return _models.next_action_model(Tables(folder).app_events(spark))


def age_group_imputation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(folder)
    return _models.age_group_imputation(t.user_events(spark), t.user_profiles(spark), as_of, t.style_views(spark))
