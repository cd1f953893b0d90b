"""Orders, baskets, sequences and recommendations against plain Python over the delivered tables."""

import datetime as dt
import itertools
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from pathlens.functions.clock import last_full_week
from pathlens.functions.lists import ENGAGEMENT_EVENTS
from pathlens.plans import jobs, sessions, shopping
from pathlens.sources.schemas import APP_EVENTS_SCHEMA, STYLE_VIEWS_SCHEMA

HOUR, SEOUL = 3_600_000_000, dt.datetime(1970, 1, 1, 9)
TOUCHES = ("open_marketing_push", "open_deep_link", "open_with_app_link")
SHOPPING = ("see_goods_detail", "click_add_wishlist", "click_goods_detail_add_cart", "search_keyword", "search_keyword")
# Made-up search terms: one word composed and decomposed, in two cases, with odd blanks, empty and missing.
TERMS = ("caf\u00e9", "CAFE\u0301", "  red \t\u3000 dress ", "Red Dress", " ", "", None, "\ud55c\ubcf5", "\u1112\u1161\u11ab\u1107\u1169\u11a8")
FIRST = 1_757_000_000_000_000


def bundle(user, *events):
    """A made-up bundle; an event is (name, time, parameters), a parameter (key, text, int or double)."""
    value = lambda v: (v if isinstance(v, str) else None, v if isinstance(v, int) else None, v if isinstance(v, float) else None)
    return (user, "ios"), [(name, us, [(k, value(v)) for k, v in params]) for name, us, params in events], "20250905"


def made_up_bundles():
    rng, out = random.Random(8), []
    for _ in range(300):
        user, session = rng.choice(["u1", "u2", "u3", None]), rng.choice([1, 2, 3, None])
        events = []
        for _ in range(rng.randrange(4)):
            params = [("ga_session_id", session)] if rng.random() < 0.9 else []
            params += [("goods_no", rng.choice([1, 2, 3, None])) for _ in range(rng.randrange(3))]
            params += [("price", rng.choice([1.5, 20.0, None]))] if rng.random() < 0.7 else []
            params += [("search_term", rng.choice(TERMS))] if rng.random() < 0.9 else []
            name = rng.choice([*TOUCHES, "visit_order_complete", "visit_order_complete", "click_like", *SHOPPING])
            events.append((name, rng.choice([None, FIRST + rng.randrange(500) * HOUR, FIRST + rng.randrange(5) * HOUR]), params))
        out.append(bundle(user, *events))
    return out + out[:20]


def events_of(bundles):
    """(user, name, time, [(key, int, double, text)]) for every delivered event."""
    for who, events, _ in bundles:
        for name, us, params in events or ():
            yield who[0], name, us, [(k, v and v[1], v and v[2], v and v[0]) for k, v in params or ()]


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def app(request, spark, data_dir):
    """Bundles as a table and as rows."""
    if request.param == "made up":
        return (rows := made_up_bundles()), spark.createDataFrame(rows, APP_EVENTS_SCHEMA)
    table = spark.read.schema(APP_EVENTS_SCHEMA).parquet(os.path.join(data_dir, request.param, "app_events.parquet"))
    return [tuple(r) for r in table.collect()], table


def first(params, key, field):
    return next((p[field] for p in params if p[0] == key), None)


@pytest.mark.parametrize("hours", [168, 2])
def test_orders_belong_to_the_last_touch(app, hours):
    bundles, table = app
    lines, touches = set(), defaultdict(set)
    for user, name, us, params in events_of(bundles):
        if user is not None and us is not None:
            if name == "visit_order_complete":
                lines.add((user, us, first(params, "goods_no", 1), first(params, "price", 2)))
            elif name in TOUCHES:
                touches[user].add((-us, name))
    want = {}
    for user, us in {x[:2] for x in lines}:
        at, channel = min((t for t in touches[user] if -t[0] <= us), default=(0, ""))
        channel = channel if channel and us + at < hours * HOUR else "direct"
        day = (SEOUL + dt.timedelta(microseconds=us)).date()
        orders, buyers, revenue = want.get(key := (day - dt.timedelta(days=day.weekday()), channel), (0, set(), 0.0))
        want[key] = orders + 1, buyers | {user}, revenue + sum(p or 0.0 for u, t, _, p in lines if (u, t) == (user, us))
    found = {(r["week"], r["channel"]): tuple(r)[2:] for r in shopping.order_attribution(table, hours).collect()}
    assert {k: v[:2] for k, v in found.items()} == {k: (n, len(buyers)) for k, (n, buyers, _) in want.items()} and want
    assert all(abs(found[k][2] - want[k][2]) < 1e-6 for k in want)


def monday(us):
    day = (SEOUL + dt.timedelta(microseconds=us)).date()
    return day - dt.timedelta(days=day.weekday())


def test_weekly_figures_of_articles(app):
    bundles, table = app
    steps = {"see_goods_detail": 0, "click_add_wishlist": 1, "click_goods_detail_add_cart": 2, "visit_order_complete": 3}
    users, lines = defaultdict(lambda: [set(), set(), set(), set()]), defaultdict(set)
    for user, name, us, params in events_of(bundles):
        goods = first(params, "goods_no", 1)
        if name in steps and None not in (user, us, goods):
            users[monday(us), goods][steps[name]].add(user)
            if name == "visit_order_complete":
                lines[monday(us), goods].add((user, us, first(params, "price", 2)))
    want = {k: (*map(len, did), sum(p or 0.0 for _, _, p in lines[k]), len(did[0] & did[3]) / len(did[0]) if did[0] else None) for k, did in users.items()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in shopping.goods_performance(table).collect()}
    assert want and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def outcomes_of_searches(bundles):
    sessions = defaultdict(set)
    for user, name, us, params in events_of(bundles):
        for key, session, _, _ in params:
            if key == "ga_session_id" and None not in (user, session, us):
                sessions[user, session].add((us, name, first(params, "search_term", 3) if name == "search_keyword" else None))
    want = defaultdict(lambda: [0, set(), 0, 0, 0])
    for (user, _), events in sessions.items():
        terms = {(us, " ".join(unicodedata.normalize("NFC", t).lower().split())) for us, _, t in events if t is not None}
        searches = {(us, t) for us, t in terms if t}
        for us, term in searches:
            until = min((t for t, _ in searches if t > us), default=float("inf"))
            then = {name for t, name, _ in events if us < t <= until}
            row = want[term]
            row[0], row[1] = row[0] + 1, row[1] | {user}
            for i, name in enumerate(["see_goods_detail", "click_goods_detail_add_cart", "visit_order_complete"], 2):
                row[i] += name in then
    return {term: (n, len(users), *led) for term, (n, users, *led) in want.items()}


def test_searches_lead_to_what_follows_them(app):
    bundles, table = app
    want = outcomes_of_searches(bundles)
    assert {r["term"]: tuple(r)[1:] for r in shopping.search_outcomes(table).collect()} == want and want


@pytest.mark.parametrize("part", [256, 1])
def test_pairs_of_articles_by_shared_baskets(app, part):
    bundles, table = app
    baskets = defaultdict(set)
    for user, _, _, params in events_of(bundles):
        for key, session, _, _ in params:
            if user is not None and key == "ga_session_id" and session is not None:
                baskets[user, session] |= {v for k, v, _, _ in params if k == "goods_no" and v is not None}
    baskets = [b for b in baskets.values() if b]
    n, both = Counter(x for b in baskets for x in b), Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    want = {(a, b): (k, k / n[a], k / n[b], k * len(baskets) / (n[a] * n[b])) for (a, b), k in both.items()}
    found = shopping.goods_affinity(table, part).collect()
    assert want and len(found) == len(want)
    assert all(tuple(r)[2:] == pytest.approx(want[r["goods_a"], r["goods_b"]]) for r in found)


def test_frequent_sequences_are_contained_often_enough(app):
    bundles, table = app
    steps = defaultdict(set)
    for user, name, us, params in events_of(bundles):
        for key, session, _, _ in params:
            if key == "ga_session_id" and None not in (user, session, us) and name in ENGAGEMENT_EVENTS:
                steps[user, session].add((us, name))
    paths = [[name for name, _ in itertools.groupby(name for _, name in sorted(x))] for x in steps.values()]
    share = 0.02
    inside = lambda pattern, path: all(name in rest for rest in [iter(path)] for name in pattern)
    want, longest = {}, [()]
    while longest:
        counts = {p: sum(inside(p, path) for path in paths) for q in longest for name in ENGAGEMENT_EVENTS for p in [(*q, name)]}
        longest = [p for p, k in counts.items() if k and k >= share * len(paths)]
        want |= {p: counts[p] for p in longest}
    found = {tuple(r["pattern"]): (r["sessions"], r["share"]) for r in sessions.frequent_action_sequences(table, share).collect()}
    assert found == {p: (k, k / len(paths)) for p, k in want.items()} and want
    assert sessions.frequent_action_sequences(table.limit(0)).count() == 0


def test_anonymous_events_go_to_the_only_user_of_a_session(app):
    bundles, table = app
    rows = {(user, session, name, us) for user, name, us, params in events_of(bundles) for key, session, _, _ in params if key == "ga_session_id"}
    users = defaultdict(set)
    for user, session, _, _ in rows:
        if user is not None and session is not None:
            users[session].add(user)
    given = {r: (next(iter(users[r[1]])), *r[1:]) if r[0] is None and len(users.get(r[1], ())) == 1 else r for r in rows}
    want = {}
    for before, after in given.items():
        want[after] = want.get(after, True) and before != after
    stamp = lambda us: None if us is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    found = sessions.stitch_anonymous_events(table).collect()
    assert {tuple(r)[:4]: r["stitched"] for r in found} == {(*k[:3], stamp(k[3])): v for k, v in want.items()} and len(found) == len(want)


def hits(views, chosen, week):
    """Of the users who view a style in `week` that is new to them but not to others: the share with one among their chosen."""
    start = (dt.datetime.combine(week, dt.time()) - SEOUL) // dt.timedelta(microseconds=1)
    seen, later = defaultdict(set), defaultdict(set)
    for user, style, us in views:
        (seen if us < start else later)[user].add(style) if us < start + 7 * 24 * HOUR else None
    known = set().union(*seen.values())
    judged = {u: new for u in later if u in seen and (new := (later[u] & known) - seen[u])}
    viewers = Counter(s for x in seen.values() for s in x)
    order = sorted(viewers, key=lambda s: (-viewers[s], s))
    most = {u: list(itertools.islice((s for s in order if s not in seen[u]), 10)) for u in seen}
    share = lambda lists: sum(bool(judged[u] & set(lists[u])) for u in judged) / len(judged)
    return seen, known, share(chosen), share(most)


def test_recommended_styles_are_new_and_beat_the_most_viewed(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/style_views.parquet").where("user_id is not null and timestamp_micros is not null")
    week = last_full_week(max(r[0] for r in rows.select("shard").distinct().collect()))
    assert week == dt.date(2025, 10, 20)
    chosen = defaultdict(list)
    for r in jobs.style_recommendations(spark, sf001).orderBy("user_id", "rank").collect():
        chosen[r["user_id"]].append(r["style_id"])
        assert r["rank"] == len(chosen[r["user_id"]])
    seen, known, ours, most = hits([tuple(r) for r in rows.select("user_id", "style_id", "timestamp_micros").collect()], chosen, week)
    assert set(chosen) == set(seen)
    assert all(len(set(x)) == len(x) == min(10, len(known - seen[u])) and not seen[u] & set(x) and set(x) <= known for u, x in chosen.items())
    assert ours > most + 0.05


def test_recommendations_from_few_styles(spark):
    views = [("u1", 1, "a", 5, FIRST, "s"), ("u1", 2, None, 5, FIRST, "s"), ("u2", 3, None, None, FIRST, "s"), ("u2", 1, "a", 5, FIRST, "s"),
             (None, 4, "a", 5, FIRST, "s"), ("u3", 5, "a", 5, None, "s"), ("u3", 6, "a", 5, FIRST + 900 * HOUR, "s")]
    table = spark.createDataFrame(views, STYLE_VIEWS_SCHEMA)
    found = sorted(map(tuple, shopping.style_recommendations(table, "2025-09-15").collect()))
    assert found == [("u1", 1, 3), ("u2", 1, 2)] and shopping.style_recommendations(table.limit(0), "2025-09-15").count() == 0
