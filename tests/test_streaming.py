"""Stream jobs over files that arrive in several steps, with a restart in between."""

import datetime as dt
import random

from pathlens.functions.lists import ACTIVITY_EVENTS
from pathlens.operators.follow_up import follow_up_rates
from pathlens.operators.growth import activity_rows, growth_accounting, weekly_activity
from pathlens.streaming import incremental
from tests.helpers import rows_of

BASE = int(dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
DAY = 86_400_000_000


def _rows():
    # Made-up flat events for the test: user, name, day offset, shard.
    out = []
    for day in range(0, 28):
        for u in ("u1", "u2", "u3"):
            if (day + len(u) + int(u[1])) % 5 == 0:
                continue
            out.append((u, ACTIVITY_EVENTS[day % 4], BASE + day * DAY + 3_600_000_000, day))
    out.append((None, ACTIVITY_EVENTS[0], BASE + DAY, 1))
    out.append(("u1", ACTIVITY_EVENTS[0], None, 2))
    out.append(("u2", "SEE_STYLE_FEED", BASE + 2 * DAY, 2))
    out.append(("u3", ACTIVITY_EVENTS[1], BASE + 5 * DAY, 12))   # arrives a week late
    out.append(("u3", ACTIVITY_EVENTS[1], BASE + 5 * DAY, 12))   # and is delivered twice
    return out


def _land(spark, folder, rows, days):
    for d in days:
        part = [(u, n, t, f"202509{d + 1:02d}" if d < 30 else "20251001") for (u, n, t, s) in rows if s == d]
        if part:
            (spark.createDataFrame(part, "user_id string, event_name string, timestamp_micros bigint, shard string")
             .coalesce(1).write.mode("overwrite").parquet(f"{folder}/day={d:02d}"))


def _batch(spark, rows):
    return spark.createDataFrame(
        [(u, n, t, "x") for (u, n, t, s) in rows],
        "user_id string, event_name string, timestamp_micros bigint, shard string")


def test_weekly_activity_stream_survives_restart(spark, scratch):
    rows = _rows()
    land, out = f"{scratch}/land", f"{scratch}/out"
    _land(spark, land, rows, range(0, 10))
    incremental.stream_weekly_activity(spark, f"{land}/*", out, max_files=3)
    _land(spark, land, rows, range(10, 28))
    got = incremental.stream_weekly_activity(spark, f"{land}/*", out, max_files=4)
    again = incremental.stream_weekly_activity(spark, f"{land}/*", out, max_files=4)
    want = weekly_activity(_batch(spark, rows))
    assert rows_of(got) == rows_of(want) == rows_of(again)


def test_growth_stream_matches_batch_after_late_rows(spark, scratch):
    rows = _rows()
    land, out = f"{scratch}/land", f"{scratch}/out"
    _land(spark, land, rows, range(0, 7))
    incremental.stream_growth_accounting(spark, f"{land}/*", out, max_files=2)
    _land(spark, land, rows, range(7, 28))
    got = incremental.stream_growth_accounting(spark, f"{land}/*", out, max_files=5)
    want = growth_accounting(activity_rows(_batch(spark, rows)))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_follow_up_stream_takes_late_rows_into_account(spark, scratch):
    rows, names = _rows(), ACTIVITY_EVENTS
    land, out = f"{scratch}/land", f"{scratch}/out"
    _land(spark, land, rows, [d for d in range(28) if d != 12])
    incremental.stream_follow_up_rates(spark, f"{land}/*", out, names, max_files=9)
    _land(spark, land, rows, [12])
    got = incremental.stream_follow_up_rates(spark, f"{land}/*", out, names)
    assert rows_of(got) == rows_of(follow_up_rates(_batch(spark, rows), names))


def test_session_path_stream_revises_sessions(spark, scratch):
    schema = ("user_dim struct<user_id: string, platform: string>, event_dim array<struct<name: string, timestamp_micros: bigint, "
              "params: array<struct<key: string, value: struct<int_value: bigint>>>>>, shard string")
    start = BASE // 1_000_000
    # Made-up bundles for the test: two sessions, each event in a file of its own, the earliest last.
    events = [(u, name, k) for u in ("u1", "u2") for k, name in enumerate("abbca")]
    bundles = [((u, "ios"), [(name, BASE + k * 1_800_000_000, [("ga_session_id", (start,))])], "20250901") for u, name, k in events]
    land, out = f"{scratch}/land", f"{scratch}/out"
    for part in (bundles[1::2], bundles[::2]):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(land)
        got = incremental.stream_session_paths(spark, land, out, names=["a", "b", "c"], max_files=2)
    assert sorted((r.user_id, r.event_name, r.next_action1, r.next_action2, r.next_action3, r.steps) for r in got.collect()) == [
        (u, "a", "b", "c", "a", 4) for u in ("u1", "u2")]


CART_BUNDLES = ("user_dim struct<user_id: string, platform: string>, event_dim array<struct<name: string, timestamp_micros: bigint, "
                "params: array<struct<key: string, value: struct<int_value: bigint>>>>>, shard string")


def _abandoned(bundles, hours):
    """Carts that nothing answered, from all bundles at once in plain Python."""
    moments = {(user[0], (params or [(None, (None,))])[0][1][0], us, name) for user, events, _ in bundles for name, us, params in events}
    moments = {m for m in moments if None not in m[:3]}
    end = dt.datetime.strptime(max(shard for *_, shard in bundles), "%Y%m%d") + dt.timedelta(days=1)
    seoul = lambda us: dt.datetime(1970, 1, 1, 9) + dt.timedelta(microseconds=us)
    span, cart = hours * 3_600_000_000, "click_goods_detail_add_cart"
    return sorted((user, goods, us) for user, goods, us, name in moments if name == cart and seoul(us + span) < end and not any(
        m[:2] == (user, goods) and (us < m[2] <= us + span or (m[2] == us and m[3] != cart)) for m in moments))


def test_late_orders_withdraw_abandoned_carts(spark, scratch):
    # Made-up bundles for the test: few users and articles, many ties, and moments exactly 30 hours apart.
    rng, names = random.Random(3), ["click_goods_detail_add_cart"] * 2 + ["visit_order_complete"]
    moment = lambda: rng.choice([None, *[BASE + 10_800_000_000 * rng.randrange(160)] * 9])
    event = lambda: (rng.choice(names), moment(), rng.choice([None, *[[("goods_no", (rng.choice([1, 2, 3, None]),)), ("goods_no", (9,))]] * 9]))
    bundles = [((rng.choice(["u1", "u2", "u3", "u4", "u5", "u6", None]), "ios"), [event()], f"202509{rng.randrange(1, 20):02d}") for _ in range(260)]
    bundles += bundles[:30]
    land, out = f"{scratch}/land", f"{scratch}/out"
    shown = []
    for last in (130, len(bundles)):
        part = bundles[shown and 130 or 0:last]
        spark.createDataFrame(part, CART_BUNDLES).repartition(3).write.mode("append").parquet(land)
        found = incremental.stream_abandoned_carts(spark, land, out, hours=30, max_files=2)
        shown.append(sorted(map(tuple, found.selectExpr("user_id", "goods_no", "unix_micros(carted_at)").collect())))
        assert shown[-1] == _abandoned(bundles[:last], 30)
    assert set(shown[0]) - set(shown[1]) and set(shown[1]) - set(shown[0])
