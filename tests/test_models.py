"""Markov analyses against brute-force solutions, and the learned models by held-out accuracy."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from pathlens.functions.clock import utc_wall
from pathlens.functions.lists import ENGAGEMENT_EVENTS, NAVIGATION_EVENTS
from pathlens.operators.events import session_events_us
from pathlens.plans import jobs, models
from pathlens.sources.schemas import APP_EVENTS_SCHEMA

BASE = int(dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
SECOND = 1_000_000


def _bundles(spark, sessions):
    """Made-up nested bundles for the test: one bundle per (user, session, [(name, second offset)])."""
    rows = []
    for user, session, events in sessions:
        evs = []
        for name, sec in events:
            params = [] if session is None else [("ga_session_id", (None, session, None))]
            evs.append((name, None if sec is None else BASE + sec * SECOND, params))
        rows.append(((user, "ios"), evs, "20250901"))
    return spark.createDataFrame(rows, APP_EVENTS_SCHEMA)


def _collapsed(events):
    seq = []
    for name, sec in sorted(set(events), key=lambda e: (e[1] is not None, e[1] or 0, e[0])):
        if not seq or seq[-1] != name:
            seq.append(name)
    return seq


def _sessions_by_key(sessions, names):
    merged = {}
    for user, session, events in sessions:
        if user is None:
            continue
        merged.setdefault((user, session), []).extend(e for e in events if e[0] in names)
    return [_collapsed(evs) for evs in merged.values() if evs]


def test_feed_markov_stationary_matches_a_direct_solve(spark):
    a, b, c, d = NAVIGATION_EVENTS[:4]
    sessions = [
        ("u1", 1, [(a, 0), (a, 5), (b, 10), (c, 20), (a, 30)]),
        ("u1", 2, [(b, 100), (a, 110), (b, 120)]),
        ("u2", 7, [(c, 0), (d, 3), (d, 4), ("see_style_feed", 5), (c, 6)]),
        ("u2", 7, [(c, 0), (d, 3)]),                      # the same events delivered again
        ("u3", 9, [(d, 0)]),                              # d's only run has no successor elsewhere
        (None, 4, [(a, 0), (c, 1)]),                      # anonymous: ignored
    ]
    got = {r.event_name: r.probability
           for r in models.feed_markov_stationary(_bundles(spark, sessions), NAVIGATION_EVENTS).collect()}
    seqs = _sessions_by_key(sessions, NAVIGATION_EVENTS)
    states = sorted({s for seq in seqs for s in seq})
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    m = np.zeros((n, n))
    for seq in seqs:
        for x, y in zip(seq, seq[1:]):
            m[idx[x], idx[y]] += 1
    p = np.array([row / row.sum() if row.sum() else np.full(n, 1.0 / n) for row in m])
    pi = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert sorted(got) == states
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in states:
        assert abs(got[s] - pi[idx[s]]) < 1e-9, (s, got[s], pi[idx[s]])


def test_order_reach_probability_matches_a_direct_solve(spark):
    order = models.ORDER_EVENT
    x, y = [e for e in ENGAGEMENT_EVENTS if e != order][:2]
    sessions = [
        ("u1", 1, [(x, 0), (order, 10)]),
        ("u1", 2, [(x, 0), (y, 10)]),
        ("u2", 3, [(y, 0), (order, 5), (x, 9)]),
        ("u2", 4, [(y, 0), (y, 2), (x, 4)]),
        ("u3", 5, [(y, 0), (x, 1), (order, 2)]),
    ]
    got = {r.event_name: r.reach_probability
           for r in models.order_reach_probability(_bundles(spark, sessions)).collect()}
    seqs = _sessions_by_key(sessions, ENGAGEMENT_EVENTS)
    counts = {}
    for seq in seqs:
        for s, t in zip(seq, seq[1:] + ["END"]):
            counts.setdefault(s, {}).setdefault(t, 0)
            counts[s][t] += 1
    free = sorted(s for s in counts if s != order)
    fi = {s: i for i, s in enumerate(free)}
    a = np.eye(len(free))
    b = np.zeros(len(free))
    for s in free:
        total = sum(counts[s].values())
        for t, c in counts[s].items():
            if t == order:
                b[fi[s]] += c / total
            elif t != "END":
                a[fi[s], fi[t]] -= c / total
    r = np.linalg.solve(a, b)
    assert sorted(got) == sorted(counts)
    assert got[order] == 1.0
    for s in free:
        assert abs(got[s] - r[fi[s]]) < 1e-9


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    labels = np.asarray(labels)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_model_ranks_and_calibrates_held_out_week(spark, sf001):
    last = jobs.DEFAULT_CHURN_WEEK
    scored = jobs.churn_next_week_model(spark, sf001).collect()
    weekly = jobs.weekly_activity(spark, sf001).where(F.col("user_id").isNotNull())
    active = {r.user_id for r in weekly.where(F.col("week") == F.lit(last)).collect()}
    following = {r.user_id for r in weekly.where(F.col("week") == F.lit(last + dt.timedelta(days=7))).collect()}
    assert {r.user_id for r in scored} == active
    assert all(r.week == last and 0 <= r.churn_probability <= 1 for r in scored)
    labels = [int(r.user_id not in following) for r in scored]
    probs = [r.churn_probability for r in scored]
    assert _auc(probs, labels) >= 0.6
    assert abs(np.mean(probs) - np.mean(labels)) <= 0.1


def test_next_action_model_beats_the_most_frequent_name(spark, sf001):
    pred = jobs.next_action_model(spark, sf001)
    ev = session_events_us(jobs.Tables(sf001).app_events(spark)).where(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id", "session").orderBy(F.asc_nulls_first("us"), "event_name")
    actual = ev.select("user_id", "session", utc_wall("us").alias("event_time"), "event_name",
                       F.lead("event_name").over(w).alias("actual"))
    keys = ["user_id", "session", "event_time", "event_name"]
    joined = pred.join(actual, [pred[k].eqNullSafe(actual[k]) for k in keys]).select("predicted_next", "actual")
    n_pred = pred.count()
    test_sessions = pred.select("user_id", "session").distinct()
    train = actual.join(test_sessions, [actual[k].eqNullSafe(test_sessions[k]) for k in ("user_id", "session")],
                        "left_anti")
    top = train.groupBy("event_name").count().orderBy(F.desc("count"), "event_name").first()[0]
    stats = joined.agg(F.count(F.lit(1)).alias("n"), F.count("actual").alias("with_next"),
                       F.avg((F.col("predicted_next") == F.col("actual")).cast("double")).alias("acc"),
                       F.avg((F.col("actual") == F.lit(top)).cast("double")).alias("base")).first()
    assert stats.n == n_pred == stats.with_next
    assert stats.acc >= stats.base + 0.1, (stats.acc, stats.base)


def test_age_group_imputation_labels_only_users_without_a_birth_year(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = jobs.age_group_imputation(spark, folder)
    t = jobs.Tables(folder)
    with_year = t.user_profiles(spark).where((F.col("key") == "birthyear") & F.col("string_value").isNotNull())
    assert out.join(with_year, "user_id", "left_semi").count() == 0
    known = {r.age_group for r in jobs.age_groups_wau(spark, folder).select("age_group").distinct().collect()}
    rows = out.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert all(r.age_group in known and 0 <= r.confidence <= 1 for r in rows)


def test_age_group_imputation_holds_up_on_hidden_birth_years(spark, sf001):
    """Hide the birth years of a fifth of the labelled users and predict them back."""
    from pathlens.operators.segments import age_groups_wau

    t = jobs.Tables(sf001)
    profiles = t.user_profiles(spark)
    labelled = (age_groups_wau(profiles, jobs.DEFAULT_AS_OF).groupBy("user_id")
                .agg(F.min("age_group").alias("truth"), F.count_distinct("age_group").alias("n"))
                .where(F.col("n") == 1))
    hidden = labelled.where(F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0).select("user_id", "truth")
    masked = profiles.join(hidden, "user_id", "left_anti")
    out = models.age_group_imputation(t.user_events(spark), masked, jobs.DEFAULT_AS_OF, t.style_views(spark))
    majority = (labelled.join(hidden, "user_id", "left_anti").groupBy("truth").count()
                .orderBy(F.desc("count"), "truth").first()[0])
    stats = out.join(hidden, "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("age_group") == F.col("truth")).cast("double")).alias("acc"),
        F.avg((F.col("truth") == F.lit(majority)).cast("double")).alias("base")).first()
    assert stats.n > 0
    assert stats.acc > stats.base, (stats.acc, stats.base)
