"""Tasks that hold no more rows when the input grows, and intermediate rows that take little disk."""

import os

import pytest
from pyspark.sql import functions as F

from pathlens.functions.lists import NAVIGATION_EVENTS
from pathlens.plans import jobs
from pathlens.session import checkpoint_root
from pathlens.sources import scan
from pathlens.sources.erase import erase_users
from pathlens.sources.load import load_table
from pathlens.sources.schemas import APP_EVENTS_SCHEMA


def _stored(spark, folder):
    """Made-up sessions of three events, some of them across an hour, one without a time and one delivered twice."""
    at = F.lit(1_757_000_000_000_000) + F.col("id") * 100_000_000
    event = lambda i, us: F.struct(
        F.when((F.col("id") + i) % 3 > 0, F.lit(NAVIGATION_EVENTS[0])).otherwise(F.lit(NAVIGATION_EVENTS[1])).alias("name"), us.alias("timestamp_micros"),
        F.array(F.struct(F.lit("ga_session_id").alias("key"), F.struct(
            F.lit(None).cast("string").alias("string_value"), F.col("id").alias("int_value"), F.lit(None).cast("double").alias("double_value")).alias("value"))).alias("params"))
    rows = spark.range(3000).select(
        F.struct(F.concat(F.lit("u"), F.col("id") % 700).alias("user_id"), F.lit("IOS").alias("platform")).alias("user_dim"),
        F.array(event(0, at), event(1, at + 900_000_000), event(2, F.when(F.col("id") % 50 > 0, at + 3_000_000_000))).alias("event_dim"),
        F.lit("20250914").alias("shard"))
    rows = rows.unionByName(rows.where("user_dim.user_id = 'u7'"))
    user, us = F.col("user_dim.user_id").alias("user_id"), F.col("event_dim")[0]["timestamp_micros"].alias("timestamp_micros")
    tables = {
        "app_events": rows,
        "user_events": rows.select(user, F.col("event_dim")[0]["name"].alias("event_name"), us, "shard"),
        "style_views": rows.select(user, F.lit(5).cast("long").alias("style_id"), F.lit("bags").alias("topic"), F.lit(9).cast("long").alias("dwell_msec"), us, "shard"),
        "new_users": spark.range(700).select("id", F.lit("2025-09-01 10:00:00").cast("timestamp").alias("created_at"), F.lit("20250901").alias("shard")),
        "user_profiles": rows.select(user, F.lit("birthyear").alias("key"), F.lit("1999").alias("string_value"), "shard").distinct(),
        "profile_changes": rows.select(user, F.lit("push_opt_in").alias("key"), F.lit("Y").alias("string_value"),
                                       F.lit("2025-09-02 10:00:00").cast("timestamp").alias("valid_from"), "shard").distinct(),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _run(spark, df_of, group):
    """The rows of a job and the number of tasks of its widest stage."""
    spark.sparkContext.setJobGroup(group, group)
    rows = sorted(map(repr, df_of().collect()))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return rows, max(s.numTasks for s in stages if s)


@pytest.mark.parametrize("job", [
    "entry_event_counts",
    "next_step_counts",
    "path_drilldown",
    "session_paths",
    "session_paths_padded",
    "session_summary",
    "merge_session_events",
    "session_events",
    "collapse_repeats",
    "feed_markov_stationary",
    "feed_transition_counts",
    "next_action_model",
    "approx_session_length_quantiles",
    "user_week_features",
    "duplicate_deliveries",
])
def test_larger_input_is_dealt_out_to_more_tasks(spark, scratch, monkeypatch, job):
    _stored(spark, scratch)
    run = getattr(jobs, job)
    named = {"merge_session_events": ({"target": f"{scratch}/few"}, {"target": f"{scratch}/many"}),
             "next_step_counts": ({"entry": NAVIGATION_EVENTS[0]},) * 2, "path_drilldown": ({"prefix": [NAVIGATION_EVENTS[0]]},) * 2}.get(job, ({}, {}))
    whole, few = _run(spark, lambda: run(spark, scratch, **named[0]), f"{job}-few")
    monkeypatch.setattr(scan, "BYTES_AT_ONCE", 1 << 10)
    dealt, many = _run(spark, lambda: run(spark, scratch, **named[1]), f"{job}-many")
    assert whole and dealt == whole
    assert few <= 16 < many


def test_erasure_keeps_rows_compressed_in_between(spark, scratch):
    _stored(spark, scratch)
    size = lambda folder: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    table, shared = f"{scratch}/stored/app_events", checkpoint_root(spark).removeprefix("file:")
    load_table(spark, f"{scratch}/app_events.parquet", table, APP_EVENTS_SCHEMA)
    before, stored = size(shared), size(table)
    found = erase_users(spark, f"{scratch}/stored", spark.createDataFrame([("u7",)], "user_id string")).where("table_name = 'app_events'").first()
    assert found["rows_removed"] == 10 and found["rows_after"] == 2995
    assert size(shared) - before < 3 * stored


def test_next_action_model_leaves_no_shuffle_of_sessions_to_the_number_of_cores(spark, scratch, monkeypatch):
    _stored(spark, scratch)
    monkeypatch.setattr(scan, "BYTES_AT_ONCE", 1 << 10)
    plan = jobs.next_action_model(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning(" in x and "session#" in x]
    assert shuffles and not [x for x in shuffles if "ENSURE_REQUIREMENTS" in x]
