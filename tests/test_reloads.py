"""Repeated loads and deliveries on small tables made up for the tests."""

import os
from collections import Counter

import pytest

from pathlens.functions.lists import SESSION_KEY
from pathlens.operators.follow_up import after_action_rate
from pathlens.plans.quality import session_key_audit
from pathlens.session import checkpoint_root
from pathlens.sources import load
from pathlens.sources.erase import erase_users
from pathlens.sources.merge import merge_by_shard
from pathlens.sources.scan import Tables
from pathlens.sources.schemas import APP_EVENTS_SCHEMA, USER_EVENTS_SCHEMA

US = 1_757_000_000_000_000


def events(spark, rows):
    return spark.createDataFrame(rows, USER_EVENTS_SCHEMA)


def test_reloading_a_shard_clears_what_it_no_longer_has(spark, scratch):
    good, bad = ("u", "visit", US, "20250901"), ("u", "VISIT ", US, "20250901")
    events(spark, [good, bad, ("u", "visit", US, "20250902")]).write.parquet(f"{scratch}/first")
    events(spark, [good]).write.parquet(f"{scratch}/clean")
    target, aside = f"{scratch}/table", f"{scratch}/aside"
    for source, shards, kept, held in (("first", None, 2, 1), ("clean", ["20250901"], 2, 0), ("clean", ["20250902"], 1, 0)):
        table = load.load_user_events(spark, f"{scratch}/{source}", target, aside, USER_EVENTS_SCHEMA, shards)
        assert (table.count(), spark.read.parquet(aside).count()) == (kept, held)


def test_loads_record_what_they_found_per_shard(spark, scratch):
    rows = [("u", "visit", US, "20250901"), ("u", "visit", US, "20250901"), ("u", "VISIT ", US, "20250902"), (None, "visit", None, None)]
    events(spark, rows).write.parquet(f"{scratch}/first")
    for shards in (None, ["20250902", "20250903", "20250902"]):
        load.load_user_events(spark, f"{scratch}/first", f"{scratch}/t", f"{scratch}/aside", USER_EVENTS_SCHEMA, shards)
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/t_loads").select("shard", "rows").collect()]
    assert sorted(found, key=str) == [("20250901", 2), ("20250902", 1), ("20250902", 1), ("20250903", 0), (None, 0)]
    assert sorted(tuple(r)[3] or "" for r in load.read_stored(spark, f"{scratch}/aside", load.set_aside_schema(USER_EVENTS_SCHEMA)).collect()) == ["", "20250902"]


def test_erasure_writes_the_remaining_rows_only_into_their_table(spark, scratch):
    rows = [("u7", "visit", US, "20250901")] * 2 + [(u, "visit", US + i, "20250902") for i in range(20_000) for u in ("u7", f"u{i}x", None)]
    events(spark, rows).write.parquet(f"{scratch}/user_events.parquet")
    load.load_table(spark, f"{scratch}/user_events.parquet", f"{scratch}/stored/user_events", USER_EVENTS_SCHEMA)
    size = lambda folder: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    shared = checkpoint_root(spark).removeprefix("file:")
    before = size(shared)
    users = spark.createDataFrame([("u7",), ("u7",), (None,)], "user_id string")
    run = lambda: next(tuple(r)[1:] for r in erase_users(spark, f"{scratch}/stored", users).collect() if r["table_name"] == "user_events")
    assert run() == (60_002, 20_002, 40_000, 2)
    assert size(shared) - before < size(f"{scratch}/stored/user_events") / 10
    left = load.read_stored(spark, f"{scratch}/stored/user_events", USER_EVENTS_SCHEMA).collect()
    assert Counter(map(tuple, left)) == Counter(r for r in rows if r[0] != "u7")
    assert run() == (40_000, 0, 40_000, 0)


def test_partitioned_tables_are_read_by_path_and_uri(spark, scratch):
    events(spark, [("u", "visit", US, "20250901")]).write.partitionBy("shard").parquet(f"{scratch}/user_events")
    for folder in (scratch, f"file://{scratch}"):
        assert [tuple(r) for r in Tables(folder).user_events(spark).collect()] == [("u", "visit", US, "20250901")]
    assert load.read_declared(spark, f"{scratch}/user_events", USER_EVENTS_SCHEMA).first()["shard"] == "20250901"


def test_a_second_file_with_other_columns_is_refused(spark, scratch):
    events(spark, [("u", "visit", US, "20250901")]).write.parquet(f"{scratch}/t")
    events(spark, [("u", "visit", US, "20250901")]).withColumnRenamed("event_name", "name").write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        load.read_declared(spark, f"{scratch}/t", USER_EVENTS_SCHEMA)


def test_a_shard_delivered_again_is_merged_again(spark, scratch):
    first = events(spark, [("u", "a", US, "20250901")])
    again = events(spark, [("u", "a", US, "20250901"), ("v", "b", US, "20250901")])
    merge = lambda source: merge_by_shard(spark, source, f"{scratch}/t", f"{scratch}/log", "shard", lambda x: x, lambda x: x.distinct(), USER_EVENTS_SCHEMA)
    assert merge(first) == ["20250901"] and merge(first) == [] and merge(again) == ["20250901"]
    assert load.read_stored(spark, f"{scratch}/t", USER_EVENTS_SCHEMA).count() == 2


def test_a_week_without_followers_has_rate_zero(spark):
    param = [(SESSION_KEY, (None, 1, None))]
    rows = [(("u", "ios"), [("a", US, param)], "20250905")]
    (row,) = after_action_rate(spark.createDataFrame(rows, APP_EVENTS_SCHEMA), "a,b,c", "2025-09-05", 7).collect()
    assert (row["action1_after_link"], row["action2_after_link"]) == (0, 0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_audit_counts_null_parameters_and_empty_shards(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        app = spark.createDataFrame([(("u", "ios"), [("a", US, None)], "20250901"), (("u", "ios"), [], "20250902")], APP_EVENTS_SCHEMA)
        found = {r["shard"]: (r["events"], r["no_params"], r["no_session_key"]) for r in session_key_audit(app).collect()}
        assert found == {"20250901": (1, 1, 1), "20250902": (0, 0, 0)}
        assert load.flatten_app_events(app).first()["n_params"] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
