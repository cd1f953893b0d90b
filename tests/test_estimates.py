"""Approximate variants against their exact counterparts, within their stated error bounds."""

import os

from pyspark.sql import functions as F

from pathlens.functions.clock import monday_of
from pathlens.plans import analytics, approx, jobs

GROWTH = ("wau", "retained", "new_user", "resurrected", "dormant")


def _close(estimate, exact, rel=0.05):
    if exact == 0:
        return estimate == 0
    return estimate != 0 and abs(estimate - exact) <= rel * exact


def _check_wau(spark, folder):
    exact = {(r.age_group, r.week): r for r in jobs.wau_by_age(spark, folder).collect()}
    got = {(r.age_group, r.week): r for r in jobs.approx_wau_by_age(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, row in exact.items():
        for c in GROWTH:
            assert _close(got[k][c], row[c]), (k, c, got[k][c], row[c])
            assert float(got[k][c]).is_integer()


def test_approx_wau_by_age_is_within_five_percent(spark, sf001):
    _check_wau(spark, sf001)


def test_approx_wau_by_age_on_odd_rows(spark, data_dir):
    _check_wau(spark, os.path.join(data_dir, "odd"))


def test_approx_daily_active_users_is_within_five_percent(spark, sf001):
    exact = {(r.day, r.platform): r for r in jobs.daily_active_users(spark, sf001).collect()}
    got = {(r.day, r.platform): r for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, row in exact.items():
        assert got[k].events == row.events
        assert _close(got[k].users, row.users), (k, got[k].users, row.users)


def test_approx_session_length_quantiles_fall_near_their_ranks(spark, sf001):
    apps = jobs.Tables(sf001).app_events(spark)
    s = analytics.session_summary(apps).where(F.col("start_time").isNotNull())
    week = monday_of((F.col("start_time") + F.expr("INTERVAL 9 HOURS")).cast("date"))
    per = (s.select(week.alias("week"), "duration_seconds")
           .groupBy("week").agg(F.sort_array(F.collect_list("duration_seconds")).alias("d")))
    exact = {r.week: r.d for r in per.collect()}
    got = {r.week: r for r in jobs.approx_session_length_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for wk, durations in exact.items():
        row = got[wk]
        n = len(durations)
        assert row.sessions == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert durations[0] <= v <= durations[-1]
            below = sum(1 for x in durations if x < v)
            at_most = sum(1 for x in durations if x <= v)
            # Some rank r with below <= r <= at_most lies within 1% of n of q * n.
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1, (wk, q, v, below, at_most, n)


def test_approx_top_paths_finds_every_frequent_path(spark, sf001):
    paths = jobs.session_paths(spark, sf001, jobs.ENGAGEMENT_EVENTS)
    keyed = paths.select(F.array_join(approx.path_array(paths), "\u001f").alias("k"))
    n = keyed.count()
    exact = {r.k: r.c for r in keyed.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {"\u001f".join(r.path): r.est_sessions for r in jobs.approx_top_paths(spark, sf001).collect()}
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got, k
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_follow_up_latency_matches_a_direct_computation(spark, sf001):
    import datetime as dt

    from pathlens.functions.lists import NAVIGATION_EVENTS
    from pathlens.sources.scan import shard_range

    got = {(r.week, r.event_name, r.next_event_name): r for r in jobs.follow_up_latency(spark, sf001).collect()}
    rows = (shard_range(jobs.Tables(sf001).user_events(spark), jobs.DEFAULT_START, jobs.DEFAULT_END)
            .where(F.col("event_name").isin(list(NAVIGATION_EVENTS)) & F.col("user_id").isNotNull()
                   & F.col("timestamp_micros").isNotNull())
            .select("user_id", "event_name", "timestamp_micros").distinct().toPandas())
    rows = rows.sort_values(["user_id", "timestamp_micros", "event_name"], kind="mergesort")
    gaps = {}
    for _, g in rows.groupby("user_id", sort=False):
        names, times = g["event_name"].tolist(), g["timestamp_micros"].tolist()
        for a, b, ta, tb in zip(names, names[1:], times, times[1:]):
            seoul = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ta + 9 * 3_600_000_000)
            week = (seoul - dt.timedelta(days=seoul.weekday())).date()
            gaps.setdefault((week, a, b), []).append((tb - ta) / 1e6)
    assert gaps and set(got) == set(gaps)
    for k, values in gaps.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row.pairs == n
        assert row.p50_seconds <= row.p90_seconds
        for q, v in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1, (k, q, v, below, at_most, n)
