"""Analyses built from other jobs, checked against the same composition done by hand."""

import datetime as dt

from pyspark.sql import functions as F

from pathlens.functions.lists import ENGAGEMENT_EVENTS
from pathlens.plans import jobs


def _band(steps):
    if steps <= 2:
        return str(steps)
    if steps <= 4:
        return "3-4"
    if steps <= 7:
        return "5-7"
    return "8+"


def test_session_depth_by_age_counts_sessions_and_users_per_cell(spark, sf001):
    got = {(r.age_group, r.week, r.depth): (r.sessions, r.users)
           for r in jobs.session_depth_by_age(spark, sf001).collect()}
    paths = jobs.session_paths(spark, sf001, ENGAGEMENT_EVENTS, jobs.DEFAULT_START, jobs.DEFAULT_END).toPandas()
    groups = jobs.age_groups_wau(spark, sf001).select("user_id", "age_group").distinct().toPandas()
    paths = paths[paths.user_id.notna()].merge(groups, on="user_id")
    cells = {}
    for r in paths.itertuples():
        week = None
        if r.event_time is not None and str(r.event_time) != "NaT":
            seoul = r.event_time.to_pydatetime() + dt.timedelta(hours=9)
            week = (seoul - dt.timedelta(days=seoul.weekday())).date()
        key = (r.age_group, week, _band(int(r.steps)))
        sessions, users = cells.get(key, (0, set()))
        users.add(r.user_id)
        cells[key] = (sessions + 1, users)
    want = {k: (s, len(u)) for k, (s, u) in cells.items()}
    assert want and got == want


def test_entry_event_retention_counts_signups_of_all_days(spark, sf001):
    start, end = jobs.DEFAULT_START, jobs.DEFAULT_COHORT_END
    hour = lambda us: (us + 9 * 3_600_000_000) // 3_600_000_000
    signups, looks = {}, {}
    for r in spark.read.parquet(f"{sf001}/new_users.parquet").select("id", F.unix_micros("created_at").alias("us")).collect():
        signups[str(r.id)] = min(r.us, signups.get(str(r.id), r.us))
    for r in spark.read.parquet(f"{sf001}/user_events.parquet").where("event_name = 'see_style_feed' and timestamp_micros is not null").collect():
        looks.setdefault(r.user_id, set()).add(hour(r.timestamp_micros))
    want = {}
    for r in jobs.new_user_first_paths(spark, sf001, start, end).select("user_id", "event_name").collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=hour(signups[r.user_id]) // 24)
        assert start <= day <= end
        returned = any(168 <= h - hour(signups[r.user_id]) < 336 for h in looks.get(r.user_id, ()))
        n, k = want.get(r.event_name, (0, 0))
        want[r.event_name] = (n + 1, k + int(returned))
    got = {r.entry_event: (r.new_users, r.retained, r.retention_rate) for r in jobs.entry_event_retention(spark, sf001).collect()}
    assert want and {name: x[:2] for name, x in got.items()} == want
    assert all(abs(got[name][2] - k / n) < 1e-12 for name, (n, k) in want.items())
