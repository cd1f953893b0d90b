"""DuckDB statements that restate a job's result in plain SQL, used to test the jobs.

Where SQL can state it briefly, a ``<job>.sql`` file beside this module computes what the job of the same
name computes, over tables registered as views under their own names.  They
hold ``$name`` placeholders for the job's arguments; :func:`job_sql` fills
them in.
"""

from __future__ import annotations

import datetime as _dt
import os
from string import Template

from pathlens.functions.clock import naive_micros, parse_date, shard_label
from pathlens.functions.lists import ACTIVITY_EVENTS, ENGAGEMENT_EVENTS, NAVIGATION_EVENTS

_HERE = os.path.dirname(__file__)


def sql_list(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


def period_params(start=None, end=None, as_of=None, **extra) -> dict:
    """Placeholder values derived from the usual report arguments."""
    p: dict = {
        "engagement": sql_list(ENGAGEMENT_EVENTS),
        "navigation": sql_list(NAVIGATION_EVENTS),
        "activity": sql_list(ACTIVITY_EVENTS),
    }
    if start is not None:
        s = parse_date(start)
        p.update(start=shard_label(s), start_us=naive_micros(s), start_date=s.isoformat())
    if end is not None:
        e = parse_date(end)
        p.update(end=shard_label(e), end_us=naive_micros(e), end_date=e.isoformat(),
                 end_plus7=shard_label(e + _dt.timedelta(days=7)),
                 end_plus14=shard_label(e + _dt.timedelta(days=14)))
    if as_of is not None:
        p.update(year=parse_date(as_of).year)
    p.update(extra)
    return p


def job_sql(name: str, raw: dict | None = None, **params) -> str:
    """The SQL of job ``name`` with its placeholders filled in.

    ``raw`` gives placeholder values used as they are, after the derived ones.
    """
    values = period_params(**params)
    values.update(raw or {})
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return Template(f.read()).substitute(values)


def _defaults() -> dict:
    from pathlens.plans import jobs as j

    period = dict(start=j.DEFAULT_START, end=j.DEFAULT_END, as_of=j.DEFAULT_AS_OF)
    follow = dict(end=j.DEFAULT_END, names=j.DEFAULT_FOLLOW_UP_NAMES,
                  lo=shard_label(j.DEFAULT_END - _dt.timedelta(days=j.DEFAULT_LOOKBACK_DAYS)))
    last28 = dict(end=j.DEFAULT_END, lo=shard_label(j.DEFAULT_END - _dt.timedelta(days=28)),
                  lo_us=naive_micros(j.DEFAULT_END - _dt.timedelta(days=28)))
    cohort = dict(start=j.DEFAULT_START, end=j.DEFAULT_COHORT_END)
    return {
        "wau_by_age": period,
        "wau_by_age_segmented_dormant": period,
        "after_action_rate": follow,
        "follow_up_rates_per_event": follow,
        "follow_up_rates_anchored": follow,
        "unnest_events": {},
        "unnest_params": {},
        "session_events": {},
        "signup_cohort": dict(start=j.DEFAULT_START, end=j.DEFAULT_END),
        "birthyear_values": dict(as_of=j.DEFAULT_AS_OF),
        "age_groups_feed": dict(as_of=j.DEFAULT_AS_OF),
        "age_groups_wau": dict(as_of=j.DEFAULT_AS_OF),
        "weekly_activity": period,
        "first_active_week": period,
        "growth_accounting": period,
        "adjacent_week_pairs": period,
        "next_event_pairs": period,
        "follow_up_rates": period,
        "retained_users": cohort,
        "week0_events": cohort,
        "exclude_cohort": last28,
        "session_key_audit": {},
        "multi_platform_users": {},
        "event_name_catalog": {},
        "profile_key_summary": {},
        "anonymous_event_share": {},
        "shard_lateness": {},
        "duplicate_deliveries": {},
        "birthyear_conflicts": {},
        "dedupe_user_events": {},
        "daily_active_users": {},
        "cart_to_order_funnel": {},
        "hours_since_signup": {},
        "signup_week_retention": dict(start=j.DEFAULT_START, end=j.DEFAULT_END),
        "stickiness_by_age": period,
        "growth_by_platform": dict(start=j.DEFAULT_START, end=j.DEFAULT_END),
        "load_app_events": {},
        "load_new_users": {},
        "load_user_profiles": {},
        "load_user_events": {},
        "flatten_app_events": {},
        "signup_dimension": {},
        "event_clock": {},
        "merge_session_events": {},
        "latest_profile_values": {},
    }


def default_job_sql() -> dict[str, str]:
    """SQL of every job that has a statement, with the jobs' default arguments."""
    out = {}
    for name, params in _defaults().items():
        out[name] = job_sql(name, **params)
    return out
