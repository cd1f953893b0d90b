"""Weekly user features and taste segments against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from pathlens.functions.clock import last_full_week
from pathlens.plans import jobs, users
from pathlens.sources.scan import Tables
from pathlens.sources.schemas import STYLE_VIEWS_SCHEMA
from tests.test_returning import day_of, made_up_tables, micros

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def tables(request, spark, data_dir):
    """Events, views, signups and changes."""
    if request.param == "made up":
        events, new_users, _, changes, views = made_up_tables(spark)
        return events, views, new_users, changes
    t = Tables(os.path.join(data_dir, request.param))
    return t.user_events(spark), t.style_views(spark), t.new_users(spark), t.profile_changes(spark)


def expected_features(events, views, signups, changes, last_week):
    """Every week computed alone from the rows known by its Sunday."""
    known_on = lambda us, shard: max(day_of(us), dt.datetime.strptime(shard, "%Y%m%d").date())
    per_user = lambda: defaultdict(list)
    seen, looked, joined, held = per_user(), per_user(), per_user(), per_user()
    for user, name, us, shard in events:
        if None not in (user, us):
            seen[user].append((known_on(us, shard), day_of(us), name, us))
    for user, style, _, _, us, shard in views:
        if None not in (user, us):
            looked[user].append((known_on(us, shard), day_of(us), style))
    for user, us, shard in signups:
        joined[str(user)].append((known_on(us, shard), day_of(us)))
    for user, key, value, us, shard in changes:
        held[user, key].append((known_on(us, shard), us, value))
    want = {}
    for user, rows in seen.items():
        week = min(r[0] for r in rows)
        week -= dt.timedelta(days=week.weekday())
        while week <= last_week:
            sunday = week + dt.timedelta(days=6)
            known = [r for r in rows if r[0] <= sunday]
            recent = lambda day: sunday - dt.timedelta(days=28) < day <= sunday
            signup = min((d for k, d in joined[user] if k <= sunday), default=None)
            latest = [max(((us, value is not None, value or "") for k, us, value in held[user, key] if k <= sunday), default=(0, False, ""))
                      for key in ("membership_level", "push_opt_in")]
            want[week, user] = ((sunday - max(r[1] for r in known)).days, len({r[1] for r in known if recent(r[1])}),
                                len({r[3] for r in known if recent(r[1]) and r[2] == "visit_order_complete"}),
                                len({style for k, day, style in looked[user] if k <= sunday and recent(day)}),
                                signup and (sunday - signup).days, *(value if there else None for _, there, value in latest))
            week += WEEK
    return want


def test_features_hold_what_was_known_by_each_sunday(tables):
    events, views, new_users, changes = tables
    last_week = last_full_week("20251026")
    want = expected_features([tuple(r) for r in events.collect()], [tuple(r) for r in views.collect()],
                             micros(new_users, "created_at"), micros(changes, "valid_from"), last_week)
    found = users.user_week_features(events, views, new_users, changes, last_week).collect()
    assert want and len(found) == len(want)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def test_no_events_give_no_features(tables):
    events, *others = tables
    assert users.user_week_features(events.limit(0), *others, dt.date(2025, 10, 20)).count() == 0


def share_on_topics(before, after, segment):
    """Mean share of users' later views on the three topics most viewed by their segment before."""
    viewers = defaultdict(Counter)
    for user, topic in {(user, topic) for user, _, topic, _ in before}:
        viewers[segment[user]][topic] += 1
    best = {s: {t for _, t in sorted((-n, t) for t, n in c.items())[:3]} for s, c in viewers.items()}
    later = defaultdict(list)
    for user, _, topic, _ in after:
        if user in segment:
            later[user].append(topic in best[segment[user]])
    return sum(sum(x) / len(x) for x in later.values()) / len(later)


def test_segments_foretell_the_topics_of_the_next_week(spark, sf001):
    views = Tables(sf001).style_views(spark)
    week = last_full_week(views.agg({"shard": "max"}).first()[0])
    rows = {tuple(r) for r in views.select("user_id", "style_id", "topic", "timestamp_micros").collect()}
    rows = {r for r in rows if None not in (r[0], r[2], r[3])}
    before = {r for r in rows if day_of(r[3]) < week}
    found = jobs.taste_segments(spark, sf001).collect()
    segment = dict(map(tuple, found))
    assert len(found) == len(segment) and set(segment) == {r[0] for r in before}
    sizes = Counter(segment.values())
    assert set(sizes) <= set(range(1, 9)) and min(sizes.values()) >= 0.01 * len(segment)
    after = {r for r in rows if week <= day_of(r[3]) < week + WEEK}
    ours, one = (share_on_topics(before, after, s) for s in (segment, dict.fromkeys(segment, 1)))
    print(f"share on the segment's topics {ours:.3f}, on everybody's {one:.3f}")
    assert ours > one + 0.15


def test_segments_of_few_or_no_users(spark):
    views = spark.createDataFrame([("u1", 1, "a", 5, 0, "s"), ("u2", 1, "a", 5, 0, "s"), ("u3", 2, None, 5, 0, "s"), (None, 1, "a", 5, 0, "s"), ("u4", 1, "a", 5, None, "s")],
                                  STYLE_VIEWS_SCHEMA)
    assert {r["user_id"] for r in users.taste_segments(views, "2025-09-15").collect()} == {"u1", "u2"}
    assert users.taste_segments(views.limit(0), "2025-09-15").count() == 0
    with pytest.raises(ValueError):
        users.taste_segments(views, "2025-09-15", k=200)
