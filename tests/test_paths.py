"""Path jobs against plain-Python paths of the same session events, and cases worked out by hand."""

import datetime as dt
import os
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pathlens.functions.lists import ENGAGEMENT_EVENTS, NAVIGATION_EVENTS
from pathlens.operators.follow_up import after_action_rate
from pathlens.plans import jobs, reports

HOUR = dt.timedelta(hours=1)
SEOUL = 9 * HOUR


@pytest.fixture(params=["odd", "sf0.001"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def counted(rows):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows)


def nulls_first(*values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def steps_by_session(events):
    """The collapsed steps (name, time) of each session, from rows with user_id, session, event_name and event_time."""
    found = {}
    for e in events:
        found.setdefault((e.user_id, e.session), []).append((e.event_name, e.event_time))
    return {k: [list(run)[-1] for _, run in groupby(sorted(v, key=lambda x: nulls_first(x[1], x[0])), key=lambda x: x[0])]
            for k, v in found.items()}


def padded_names(steps, pad=None):
    return tuple([name for name, _ in steps[:7]] + [pad] * (7 - len(steps)))


def path_rows(sessions, *last, pad=None, shift=dt.timedelta()):
    """Rows as the path jobs return them: keys, first step and its time, then the six next ones."""
    out = []
    for key, steps in sessions.items():
        first, *rest = padded_names(steps, pad)
        time = steps[0][1]
        out.append((*key, first, None if time is None else time + shift, *rest, *(last or (len(steps),))))
    return counted(out)


def test_session_paths_and_collapsed_events(spark, folder):
    sessions = steps_by_session(jobs.session_events(spark, folder).collect())
    assert counted(jobs.session_paths(spark, folder).collect()) == path_rows(sessions)
    assert counted(jobs.session_paths_padded(spark, folder).collect()) == path_rows(sessions, 1, pad="--")
    assert counted(jobs.collapse_repeats(spark, folder).collect()) == counted((*k, *s) for k, v in sessions.items() for s in v)
    summary = {(r.user_id, r.session): r.collapsed_steps for r in jobs.session_summary(spark, folder).collect()}
    assert summary == {k: len(v) for k, v in sessions.items()}


def test_counts_of_steps_and_prefixes(spark, folder):
    sessions = steps_by_session(jobs.session_events(spark, folder).collect())
    entries = {}
    for steps in sessions.values():
        entries[steps[0][0]] = entries.get(steps[0][0], 0) + (steps[0][1] is not None)
    assert {r.event_name: r.cnt for r in jobs.entry_event_counts(spark, folder).collect()} == entries
    for prefix, got in (((jobs.DEFAULT_ENTRY,), jobs.next_step_counts(spark, folder)), (jobs.DEFAULT_PREFIX, jobs.path_drilldown(spark, folder))):
        following = {}
        for (_, session), steps in sessions.items():
            names = padded_names(steps)
            if names[:len(prefix)] == prefix:
                following[names[len(prefix)]] = following.get(names[len(prefix)], 0) + (session is not None)
        assert {r[0]: r.cnt for r in got.collect()} == following

    named = lambda names: [tuple(n for n, _ in v[:7] if n is not None)
                           for v in steps_by_session(jobs.session_events(spark, folder, names).collect()).values()]
    prefixes = Counter(p[:n] for p in named(NAVIGATION_EVENTS) for n in range(1, len(p) + 1))
    assert {tuple(r.prefix): r.sessions for r in jobs.path_prefix_counts(spark, folder).collect()} == prefixes
    ranked = sorted(Counter(named(ENGAGEMENT_EVENTS)).items(), key=lambda x: (-x[1], ">".join(x[0])))[:jobs.DEFAULT_TOP_K]
    top = sorted(jobs.top_session_paths(spark, folder).collect())
    assert [(tuple(r.path), r.sessions) for r in top] == ranked


def test_feed_paths_and_moves_by_age_group(spark, folder):
    events = jobs.session_events(spark, folder, NAVIGATION_EVENTS, jobs.DEFAULT_START, jobs.DEFAULT_END)
    sessions = steps_by_session(events.where("user_id is not null").collect())
    groups = {}
    for r in jobs.age_groups_feed(spark, folder).collect():
        groups.setdefault(r.user_id, []).append(r.age_group)
    want, entries, moves = [], {}, {}
    for (user, session), steps in sessions.items():
        labels = groups.get(user)
        if not labels:
            continue
        first, *rest = padded_names([s for s in steps for _ in labels])
        want.append((min(labels), user, session, steps[0][1], first, *rest, 1))
        entries[min(labels), first] = entries.get((min(labels), first), 0) + (steps[0][1] is not None)
        for label in set(labels):
            for (a, _), (b, _) in zip(steps, steps[1:]):
                moves.setdefault((label, a, b), []).append((user, session))
    assert counted(jobs.feed_paths_by_age(spark, folder).collect()) == counted(want)
    assert {(r.age_group, r.event_name): r.cnt for r in jobs.entry_event_counts_by_age(spark, folder).collect()} == entries
    assert counted(jobs.feed_transition_counts(spark, folder).collect()) == counted(
        (*k, len(v), len(set(v)), len({user for user, _ in v})) for k, v in moves.items())


def test_paths_of_existing_and_returning_users(spark, folder):
    existing = steps_by_session(jobs.exclude_cohort(spark, folder).collect())
    assert counted(jobs.existing_user_paths(spark, folder).collect()) == path_rows(existing, 1, pad="--")

    whole = lambda t: t.replace(minute=0, second=0, microsecond=0)
    signups = {}
    for r in jobs.retained_users(spark, folder).collect():
        signups.setdefault(r.user_id, []).append(whole(r.reference_date))
    events = jobs.session_events(spark, folder, ENGAGEMENT_EVENTS, jobs.DEFAULT_START, jobs.DEFAULT_COHORT_END + dt.timedelta(days=7)).collect()
    for job, shift in ((jobs.retained_new_user_paths, dt.timedelta()), (jobs.retained_new_user_paths_aligned, SEOUL)):
        kept = [e for e in events if e.event_time is not None
                and any(0 <= (whole(e.event_time + shift) - s) / HOUR <= 168 for s in signups.get(e.user_id, ()))]
        assert counted(job(spark, folder).collect()) == path_rows(steps_by_session(kept), 1, shift=shift)


def test_first_session_of_new_users(spark, folder):
    found = {}
    for e in jobs.session_events(spark, folder).where("session is not null and event_time is not null").collect():
        found.setdefault(e.user_id, {}).setdefault(e.session, []).append(e)
    want = []
    for r in jobs.signup_dimension(spark, folder).collect():
        if jobs.DEFAULT_START <= r.signup_date <= jobs.DEFAULT_END and r.user_id in found:
            start, session = min((min(e.event_time for e in v), s) for s, v in found[r.user_id].items())
            minutes = (start - (r.signup_local - SEOUL)) // dt.timedelta(minutes=1)
            want += path_rows(steps_by_session(found[r.user_id][session]), minutes)
    assert counted(jobs.new_user_first_paths(spark, folder).collect()) == counted(want)


# --- cases with made-up events ----------------------------------------------------------------

BUNDLE = ("user_dim struct<user_id: string, platform: string>, event_dim array<struct<name: string, timestamp_micros: bigint, "
          "params: array<struct<key: string, value: struct<int_value: bigint>>>>>, shard string")


def bundle(user, *events, session=1):
    """Events as (name, Seoul time, number of parameters); the first parameter is the session."""
    micros = lambda t: round((t - SEOUL - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    keys = ("ga_session_id", "other")
    return ((user, "ios"), [(name, micros(time), [(k, (session,)) for k in keys[:n]]) for name, time, n in events], "20240103")


def at(hour, minute=0, day=3):
    return dt.datetime(2024, 1, day, hour, minute)


def first_path(spark, events):
    app_events = spark.createDataFrame([bundle("u", *events)], BUNDLE)
    nobody = spark.createDataFrame([], "id bigint, created_at timestamp, shard string")
    (row,) = reports.existing_user_paths(app_events, nobody, "2024-01-30", names=["a", "b"]).collect()
    return row


def test_repeats_collapse_to_their_last_event_also_across_hours(spark):
    row = first_path(spark, [("a", at(10), 1), ("c", at(10), 1), ("a", at(11, 1), 1), ("b", at(11, 2), 1), ("b", at(13, 3), 1), ("a", at(13, 4), 1)])
    assert tuple(row)[2:] == ("a", at(11, 1) - SEOUL, "b", "a", "--", "--", "--", "--", 1)


def test_paths_hold_seven_steps_and_ties_go_by_name(spark):
    row = first_path(spark, [("ab"[k % 2], at(10 + k), 1) for k in range(9)])
    assert (row.event_name, *[row[f"next_action{k}"] for k in range(1, 7)]) == tuple("abababa")
    row = first_path(spark, [("b", at(10), 1), ("a", at(10), 1)])
    assert (row.event_name, row.next_action1) == ("a", "b")


def test_follow_up_rates_count_users_and_parameters(spark):
    users = {"u1": [("link", 1), ("like", 1)], "u2": [("like", 2)], "u3": [("buy", 1), ("like", 1)],
             "u4": [("link", 1), ("buy", 0)], "u5": [("link", 1), ("buy", 1)]}
    app_events = spark.createDataFrame([bundle(u, *((name, at(10, k), n) for k, (name, n) in enumerate(events)))
                                        for u, events in users.items()], BUNDLE)
    (row,) = after_action_rate(app_events, "link,like,buy", "2024-01-30", 28).collect()
    assert tuple(row) == (dt.datetime(2024, 1, 1), pytest.approx(0.6), pytest.approx(0.2))


def test_a_user_with_two_birth_years_repeats_every_step(spark):
    app_events = spark.createDataFrame([bundle("u", ("a", at(10), 1), ("b", at(11), 1))], BUNDLE)
    years = spark.createDataFrame([("u", "birthyear", y, "20240101") for y in ("2000", "1990")], "user_id string, key string, string_value string, shard string")
    (row,) = reports.feed_paths_by_age(app_events, years, "2024-01-01", "2024-01-30", "2024-01-31", names=["a", "b"]).collect()
    assert (row.age_group, row.event_name, *[row[f"next_action{k}"] for k in range(1, 7)]) == ("24~26", "a", "a", "b", "b", None, None, None)


def test_growth_by_age_group(spark):
    weeks = {"u1": (1, 8), "u2": (1, 15), "u3": (8,), "u4": (1,), "u5": (1, 8)}
    micros = lambda day: F.lit(int(dt.datetime(2024, 1, day, 3, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
    user_events = spark.createDataFrame([(u, "visit", day, f"202401{day:02d}") for u, days in weeks.items() for day in days],
                                        "user_id string, event_name string, day int, shard string")
    user_events = user_events.withColumn("timestamp_micros", micros(1) + (F.col("day") - 1) * F.lit(86_400_000_000))
    years = spark.createDataFrame([(u, "birthyear", y, "20240101") for u, y in (("u1", "2000"), ("u2", "2000"), ("u3", "1960"), ("u5", "2020"))],
                                  "user_id string, key string, string_value string, shard string")
    got = reports.wau_by_age(user_events, years, "2024-01-01", "2024-01-30", "2024-01-31", names=["visit"])
    week = lambda day: dt.date(2024, 1, day)
    assert [tuple(r) for r in got.collect()] == [
        (None, week(8), 0, 0, 0, 0, 1), (None, week(15), 0, 0, 0, 0, 2), (None, week(22), 0, 0, 0, 0, 1),
        ("24~26", week(1), 2, 0, 2, 0, 0), ("24~26", week(8), 1, 1, 0, 0, 0), ("24~26", week(15), 1, 0, 0, 1, 0),
        ("기타", week(8), 1, 0, 1, 0, 0)]
