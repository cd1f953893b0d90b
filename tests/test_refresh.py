"""Stored tables end to end: erasure, the daily refresh, failing reports, reconciled exports and trending styles."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pathlens.plans import jobs, schedule
from pathlens.sources import load
from pathlens.sources.erase import erase_users
from pathlens.sources.scan import Tables, table_path
from pathlens.sources.schemas import SCHEMAS, STYLE_VIEWS_SCHEMA, USER_EVENTS_SCHEMA
from pathlens.streaming import incremental

SEOUL = dt.datetime(1970, 1, 1, 9)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def stored_rows(spark, root):
    """All rows of the stored tables as text, with owner and shard."""
    out = {}
    for name, schema in SCHEMAS.items():
        tables = [(name, schema)] + [("user_events_quarantine", load.set_aside_schema(schema))] * (name == "user_events")
        owner = {"app_events": "user_dim.user_id", "new_users": "id"}.get(name, "user_id")
        out[name] = [tuple(r) for table, s in tables for r in load.read_stored(spark, f"{root}/{table}", s)
                     .select(F.lit(table), F.expr(f"cast({owner} as string)"), "shard", F.to_json(F.struct("*"))).collect()]
    return out


def test_erased_users_leave_every_table_and_nobody_else_does(spark, folder, scratch):
    for name, schema in SCHEMAS.items():
        if name == "user_events":
            load.load_user_events(spark, table_path(folder, name), f"{scratch}/{name}", f"{scratch}/{name}_quarantine", schema)
        else:
            load.load_table(spark, table_path(folder, name), f"{scratch}/{name}", schema)
    before = stored_rows(spark, scratch)
    gone = {r[1] for rows in before.values() for r in rows if r[1] and r[1].endswith("3")}
    assert gone
    users = spark.createDataFrame([(u,) for u in [*gone, *gone, "nobody", None]], "user_id string")
    found = {r["table_name"]: tuple(r)[1:] for r in erase_users(spark, scratch, users).collect()}
    after = stored_rows(spark, scratch)
    for name, rows in before.items():
        removed = [r for r in rows if r[1] in gone]
        assert found[name] == (len(rows), len(removed), len(rows) - len(removed), len({r[2] for r in removed}))
        assert Counter(after[name]) == Counter(r for r in rows if r[1] not in gone)
    again = erase_users(spark, scratch, users).collect()
    assert all(r["rows_removed"] == r["shards_changed"] == 0 and r["rows_before"] == found[r["table_name"]][2] for r in again)


def test_refresh_ends_like_a_first_run_on_the_present_deliveries(spark, data_dir, scratch):
    folder, names = os.path.join(data_dir, "sf0.001"), ("app_events", "user_events", "new_users", "user_profiles")
    day, last = dt.date(2025, 10, 5), "20251005"
    old = f"{scratch}/old"
    for name in names:
        rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
        # The first delivery had a shard more and lacked half of another one's rows.
        extra = rows.where("shard = '20251003'").withColumn("shard", F.lit("20250831"))
        rows.where("shard != '20251002' or xxhash64(*) % 2 = 0").unionByName(extra).write.parquet(f"{old}/{name}.parquet")
    jobs.daily_refresh(spark, old, dt.date(2025, 10, 20), root=f"{scratch}/twice")
    found = {tuple(r) for r in jobs.daily_refresh(spark, folder, day, root=f"{scratch}/twice").collect()}
    assert found == {tuple(r) for r in jobs.daily_refresh(spark, folder, day, root=f"{scratch}/once").collect()}
    counts = {r[1]: r[2] + r[3] for r in found if r[0] == "load"}
    assert counts == {name: spark.read.parquet(table_path(folder, name)).where(f"shard <= '{last}'").count() for name in names}
    direct = schedule.scheduled_report_run(spark, Tables(f"{scratch}/once"), f"{scratch}/direct", day)
    assert {r[1]: r[2] for r in found if r[0] == "report"} == {r["report"]: r["rows_written"] for r in direct.collect()}
    loads = spark.read.parquet(f"{scratch}/once/app_events_loads")
    assert loads.agg(F.sum("rows")).first()[0] == counts["app_events"]


def test_refresh_counts_each_delivery_once_and_forgets_withdrawn_rows(spark, data_dir, scratch, monkeypatch):
    sources = {name: f"{data_dir}/sf0.001/{name}.parquet" for name in SCHEMAS}
    monkeypatch.setattr(schedule, "table_path", lambda folder, name: f"{folder}/{name}" if name == "user_events" else sources[name])
    monkeypatch.setattr(schedule, "report_frames", lambda *_: {"report": spark.range(3)})
    counted, count = [], load.count_shards
    for module in (schedule, load):
        monkeypatch.setattr(module, "count_shards", lambda rows, *a, **b: counted.append(rows) or count(rows, *a, **b))
    good, bad, later = ("u", "visit", 1, "20250902"), ("u", "VISIT ", 1, "20250901"), ("u", "visit", None, "20251006")
    for delivery, rows in (("first", [good, good, bad, later]), ("second", [good, later])):
        spark.createDataFrame(rows, USER_EVENTS_SCHEMA).write.parquet(f"{scratch}/{delivery}/user_events")
    run = lambda delivery, root: {tuple(r) for r in schedule.daily_refresh(spark, f"{scratch}/{delivery}", f"{scratch}/{root}", "2025-10-05").collect()}
    assert ("load", "user_events", 2, 1) in run("first", "twice")
    assert len(counted) == 4
    found = run("second", "twice")
    assert ("load", "user_events", 1, 0) in found and found == run("second", "once")
    tables = [("user_events", USER_EVENTS_SCHEMA), ("user_events_quarantine", load.set_aside_schema(USER_EVENTS_SCHEMA))]
    assert [load.read_stored(spark, f"{scratch}/twice/{name}", schema).count() for name, schema in tables] == [1, 0]
    for name in ("app_events", "new_users", "user_profiles"):
        rows = load.read_stored(spark, f"{scratch}/twice/{name}", SCHEMAS[name]).count()
        assert ("load", name, rows, 0) in found and rows


def test_a_report_that_fails_last_keeps_its_partition(spark, data_dir, scratch, monkeypatch):
    tables = Tables(os.path.join(data_dir, "sf0.001"))
    frames = lambda fails: lambda *_: {"report": spark.range(100).repartition(3).select("id", F.when(F.lit(fails) & (F.col("id") == 99), F.raise_error(F.lit("made up"))).alias("x"))}
    monkeypatch.setattr(schedule, "report_frames", frames(False))
    schedule.scheduled_report_run(spark, tables, scratch, "2025-10-05")
    monkeypatch.setattr(schedule, "report_frames", frames(True))
    with pytest.raises(Exception, match="made up"):
        schedule.scheduled_report_run(spark, tables, scratch, "2025-10-05")
    assert spark.read.parquet(f"{scratch}/report").where("run_date = '2025-10-05'").count() == 100
    monkeypatch.setattr(schedule, "report_frames", lambda *_: {"report": spark.range(0)})
    schedule.scheduled_report_run(spark, tables, scratch, "2025-10-05")
    assert spark.read.schema("id long, run_date date").parquet(f"{scratch}/report").count() == 0


def test_exports_are_reconciled_by_event(spark, folder):
    name = lambda x: None if x is None else x.strip().lower()
    app = {(b["user_dim"]["user_id"], name(e["name"]), e["timestamp_micros"])
           for b in spark.read.parquet(f"{folder}/app_events.parquet").collect() for e in b["event_dim"] or ()}
    flat = {(r[0], name(r[1]), r[2]) for r in spark.read.schema(USER_EVENTS_SCHEMA).parquet(f"{folder}/user_events.parquet").collect()}
    want = defaultdict(Counter)
    for event in app | flat:
        if event[0] is not None and event[2] is not None:
            want[(SEOUL + dt.timedelta(microseconds=event[2])).date(), event[1]][event in app, event in flat] += 1
    found = jobs.reconcile_event_exports(spark, folder).collect()
    assert {tuple(r)[:5] for r in found} == {(*k, c[True, True], c[True, False], c[False, True]) for k, c in want.items()}
    assert all(r["matched_share"] == r["in_both"] / sum(tuple(r)[2:5]) for r in found)


def test_trending_styles_follow_late_views_and_restarts(spark, folder, scratch):
    views = spark.read.schema(STYLE_VIEWS_SCHEMA).parquet(f"{folder}/style_views.parquet")
    viewers = defaultdict(set)
    for user, style, us in map(tuple, views.select("user_id", "style_id", "timestamp_micros").collect()):
        if user is not None and us is not None:
            viewers[(SEOUL + dt.timedelta(microseconds=us)).date(), style].add(user)
    days = defaultdict(list)
    for (day, style), users in viewers.items():
        days[day].append((-len(users), style))
    want = {(day, rank, style, -n) for day, styles in days.items() for rank, (n, style) in enumerate(sorted(styles)[:4], 1)}
    # Every third view comes last and once more.
    parts = views.withColumn("part", F.pmod(F.xxhash64("user_id", "timestamp_micros"), F.lit(3)))
    for order in ("part > 0", "part = 0", "part < 2"):
        parts.where(order).drop("part").repartition(2).write.mode("append").parquet(f"{scratch}/arrivals")
        found = incremental.stream_trending_styles(spark, f"{scratch}/arrivals", f"{scratch}/state", k=4, max_files=2)
    assert sorted(map(tuple, found.collect())) == sorted(want)
