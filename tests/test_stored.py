"""Stored tables: reruns, partial reloads, merge order, resumed merges and report reruns."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.plans import jobs
from pathlens.plans.maintenance import latest_profile_values, merge_session_events
from pathlens.plans.schedule import scheduled_report_run
from pathlens.sources import load
from pathlens.sources.scan import Tables, table_path
from pathlens.sources.schemas import USER_EVENTS_SCHEMA
from tests.helpers import rows_of


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_user_event_load_splits_every_row_once_and_reruns_cleanly(spark, data_dir, scratch):
    folder = small(data_dir)
    target, quarantine = f"{scratch}/ue", f"{scratch}/ue_bad"
    src = table_path(folder, "user_events")
    load.load_user_events(spark, src, target, quarantine, USER_EVENTS_SCHEMA)
    stored = load.read_stored
    first = rows_of(stored(spark, target, USER_EVENTS_SCHEMA))
    load.load_user_events(spark, src, target, quarantine, USER_EVENTS_SCHEMA)
    again = rows_of(stored(spark, target, USER_EVENTS_SCHEMA))
    assert first == again
    bad_schema = T.StructType([*USER_EVENTS_SCHEMA.fields, T.StructField("reason", T.StringType())])
    bad = spark.read.schema(bad_schema).parquet(quarantine)
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"null timestamp",
                                                                             "non-canonical event name"}
    names = ["user_id", "event_name", "timestamp_micros", "shard"]
    both = rows_of(stored(spark, target, USER_EVENTS_SCHEMA).unionByName(bad.select(*names)))
    assert both == rows_of(spark.read.parquet(src))


def test_reloading_some_shards_keeps_the_others(spark, data_dir, scratch):
    folder = small(data_dir)
    target = f"{scratch}/app"
    full = jobs.load_app_events(spark, folder, target=target)
    before = {r["shard"]: r["count"] for r in full.groupBy("shard").count().collect()}
    some = sorted(before)[:3]
    after = jobs.load_app_events(spark, folder, shards=some, target=target)
    assert {r["shard"]: r["count"] for r in after.groupBy("shard").count().collect()} == before


def test_declared_schema_mismatch_fails(spark, scratch):
    import pytest

    path = f"{scratch}/wrong"
    spark.createDataFrame([(1, "x")], "user_id bigint, shard string").write.parquet(path)
    with pytest.raises(ValueError):
        load.read_declared(spark, path, USER_EVENTS_SCHEMA)


def test_session_merge_is_order_free_idempotent_and_resumable(spark, data_dir, scratch):
    folder = small(data_dir)
    app = Tables(folder).app_events(spark)
    shards = sorted(r[0] for r in app.select("shard").distinct().collect())
    one = rows_of(merge_session_events(spark, app, f"{scratch}/one", batch=len(shards)))
    # Late half first, in small batches, then a "resumed" run that asks for everything.
    merge_session_events(spark, app, f"{scratch}/two", shards=shards[len(shards) // 2:], batch=5)
    two = rows_of(merge_session_events(spark, app, f"{scratch}/two", batch=7))
    assert one == two
    # A shard merged again through a fresh log changes nothing.
    merge_session_events(spark, app, f"{scratch}/one", shards=shards[:4], batch=4)
    log_free = merge_session_events(spark, app.where(F.col("shard").isin(shards[:4])), f"{scratch}/one_again")
    assert rows_of(merge_session_events(spark, app, f"{scratch}/one")) == one
    assert len(rows_of(log_free)) <= len(one)


def test_latest_profile_values_do_not_depend_on_merge_order(spark, data_dir, scratch):
    folder = small(data_dir)
    prof = Tables(folder).user_profiles(spark)
    shards = sorted(r[0] for r in prof.select("shard").distinct().collect())
    forward = rows_of(latest_profile_values(spark, prof, f"{scratch}/f", batch=len(shards)))
    for s in reversed(shards[::3]):
        latest_profile_values(spark, prof, f"{scratch}/r", shards=[s])
    backward = rows_of(latest_profile_values(spark, prof, f"{scratch}/r", batch=9))
    assert forward == backward


def test_report_rerun_replaces_only_its_date(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    t = Tables(folder)
    out = f"{scratch}/reports"
    first = {r["report"]: r["rows_written"] for r in scheduled_report_run(spark, t, out, "2025-10-19").collect()}
    scheduled_report_run(spark, t, out, "2025-10-26")
    again = {r["report"]: r["rows_written"] for r in scheduled_report_run(spark, t, out, "2025-10-26").collect()}
    for name, n in first.items():
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.where(F.col("run_date") == "2025-10-19").count() == n
        assert stored.where(F.col("run_date") == "2025-10-26").count() == again[name]
    assert set(first) == {"after_action_rate", "existing_user_paths", "retained_new_user_paths",
                          "feed_paths_by_age", "wau_by_age"}
