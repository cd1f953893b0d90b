"""First orders, returns after pushes and win-back lists against plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from pathlens.functions.lists import ACTIVITY_EVENTS
from pathlens.operators.segments import age_groups_wau
from pathlens.plans import returning
from pathlens.sources.scan import Tables
from pathlens.sources.schemas import NEW_USERS_SCHEMA, PROFILE_CHANGES_SCHEMA, STYLE_VIEWS_SCHEMA, USER_EVENTS_SCHEMA, USER_PROFILES_SCHEMA

DAY, SEOUL, UTC = 86_400_000_000, dt.datetime(1970, 1, 1, 9), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
FIRST, LAST, AS_OF, WEEK = dt.date(2025, 9, 1), dt.date(2025, 10, 26), dt.date(2025, 10, 27), dt.date(2025, 10, 27)
START = 1_756_652_400_000_000  # 2025-09-01 00:00 in Seoul


def made_up_tables(spark):
    """A few users with many ties, repeated rows and missing values."""
    rng = random.Random(5)
    users = [str(n) for n in range(40)]
    moment = lambda: START + rng.choice([rng.randrange(56 * DAY), rng.randrange(56) * DAY, rng.randrange(56) * DAY - 1])
    names = [*ACTIVITY_EVENTS, "visit_order_complete", "See_style_feed"]
    events = [(rng.choice([*users, None]), rng.choice(names), rng.choice([moment(), moment(), moment(), None]), "20250901") for _ in range(900)]
    signups = [(rng.randrange(50), UTC + dt.timedelta(microseconds=moment()), "20250901") for _ in range(60)]
    profiles = [(rng.choice(users), "birthyear", str(rng.choice([1950, 1990, 1991, 2004, 2020])), "20250901") for _ in range(50)]
    few = [UTC + dt.timedelta(microseconds=moment()) for _ in range(4)]
    changes = [(rng.choice(users), rng.choice(["push_opt_in", "push_opt_in", "membership_level"]), rng.choice(["true", "true", "true", "false", None]),
                rng.choice(few), "20250901") for _ in range(120)]
    views = [(rng.choice([*users, None]), rng.randrange(5), rng.choice(["a", "b", "B", None]), 1, rng.choice([moment(), None]), "20250901") for _ in range(300)]
    rows = [(events, USER_EVENTS_SCHEMA), (signups, NEW_USERS_SCHEMA), (profiles, USER_PROFILES_SCHEMA), (changes, PROFILE_CHANGES_SCHEMA), (views, STYLE_VIEWS_SCHEMA)]
    return [spark.createDataFrame(x + x[:20], schema) for x, schema in rows]


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def tables(request, spark, data_dir):
    """Events, signups, profiles, changes and views."""
    if request.param == "made up":
        return made_up_tables(spark)
    t = Tables(os.path.join(data_dir, request.param))
    return [t.user_events(spark), t.new_users(spark), t.user_profiles(spark), t.profile_changes(spark), t.style_views(spark)]


def micros(table, column):
    """The table's rows as tuples, with a time column as epoch microseconds."""
    return [tuple(r) for r in table.selectExpr(*(f"unix_micros({c}) {c}" if c == column else c for c in table.columns)).collect()]


def day_of(us):
    return (SEOUL + dt.timedelta(microseconds=us)).date()


def test_first_orders_by_day_since_signup(tables):
    events, new_users, profiles, *_ = tables
    signups, orders = {}, defaultdict(list)
    for user, us, _ in micros(new_users, "created_at"):
        signups[str(user)] = min(us, signups.get(str(user), us))
    for user, name, us, _ in events.collect():
        if name == "visit_order_complete" and None not in (user, us) and day_of(us) <= LAST:
            orders[user].append(us)
    end = START + 56 * DAY
    spans = defaultdict(list)
    for user, group in {(r["user_id"], r["age_group"]) for r in age_groups_wau(profiles, AS_OF).collect()}:
        if user in signups and FIRST <= day_of(signups[user]) <= LAST:
            bought = min((us for us in orders[user] if us >= signups[user]), default=None)
            spans[group].append((((bought or end) - signups[user]) // DAY, bought is not None))
    want = {}
    for group, seen in spans.items():
        left = 1.0
        for day in range(max(seen)[0] + 1):
            at_risk, ordered = sum(s >= day for s, _ in seen), seen.count((day, True))
            left *= 1 - ordered / at_risk
            want[group, day] = at_risk, ordered, left
    found = returning.time_to_first_order(new_users, events, profiles, FIRST, LAST, AS_OF).collect()
    assert want and len(found) == len(want)
    assert all(tuple(r)[2:] == pytest.approx(want[r["age_group"], r["day"]]) for r in found)


def test_openers_return_compared_with_visitors_alike(tables):
    days, openers = defaultdict(set), set()
    for user, name, us, _ in tables[0].collect():
        if name in ACTIVITY_EVENTS and None not in (user, us):
            day = day_of(us)
            week = day - dt.timedelta(days=day.weekday())
            days[week, user].add(day)
            openers |= {(week, user)} if name == "open_marketing_push" else set()
    step = dt.timedelta(days=7)
    want = {}
    for week in {w for w, _ in days if w + dt.timedelta(days=13) <= LAST}:
        here = [u for w, u in days if w == week]
        form = lambda u: (len(days[week, u]), len(days.get((week - step, u), ())))
        back = lambda u: (week + step, u) in days
        rest = defaultdict(list)
        for u in here:
            if (week, u) not in openers:
                rest[form(u)].append(back(u))
        opened = [u for u in here if (week, u) in openers]
        matched = [u for u in opened if rest.get(form(u))]
        mean = lambda x: sum(x) / len(x) if x else None
        want[week] = len(opened), len(matched), mean([back(u) for u in matched]), mean([mean(rest[form(u)]) for u in matched])
    found = returning.push_return_effect(tables[0], LAST).collect()
    assert {r["week"] for r in found} == set(want) and len(found) == len(want) and want
    assert all(tuple(r)[1:] == pytest.approx(want[r["week"]]) for r in found)


@pytest.mark.parametrize("week", [WEEK, WEEK - dt.timedelta(days=14)])
def test_winback_list_holds_willing_users_who_just_left(tables, week):
    events, _, _, changes, views = tables
    start = START + (week - FIRST).days * DAY
    visits, choices, looks = defaultdict(set), defaultdict(list), defaultdict(set)
    for user, name, us, _ in events.collect():
        if name in ACTIVITY_EVENTS and None not in (user, us) and us < start:
            visits[user].add((name, us))
    for user, key, value, us, _ in micros(changes, "valid_from"):
        if key == "push_opt_in" and us < start:
            choices[user].append((us, value))
    for user, style, topic, _, us, _ in views.collect():
        if None not in (user, style, topic, us) and us < start:
            looks[user].add((style, topic, us))
    most = lambda values: min(((-n, v) for v, n in Counter(values).items()), default=(0, None))[1]
    want = {}
    for user, seen in visits.items():
        latest = max(us for us, _ in choices[user]) if choices[user] else None
        agreed = latest is not None and all(value == "true" for us, value in choices[user] if us == latest)
        if agreed and start - 14 * DAY <= max(us for _, us in seen) < start - 7 * DAY:
            want[user] = most((SEOUL + dt.timedelta(microseconds=us)).hour for _, us in seen), most(topic for _, topic, _ in looks[user])
    found = returning.winback_push_list(events, changes, views, week).collect()
    assert {r["user_id"]: (r["hour"], r["topic"]) for r in found} == want and len(found) == len(want)


def test_empty_tables_give_empty_results(tables):
    events, new_users, profiles, changes, views = (t.limit(0) for t in tables)
    assert returning.time_to_first_order(new_users, events, profiles, FIRST, LAST, AS_OF).count() == 0
    assert returning.push_return_effect(events, LAST).count() == 0
    assert returning.winback_push_list(events, changes, views, WEEK).count() == 0
