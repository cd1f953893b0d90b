"""The daily run: deliveries taken in, then all five reports for one date, each stored under its run date.

Each report is written to its own folder, partitioned by ``run_date``; a rerun
for a date replaces that date's partition, also by no rows, and nothing else.
All rows of a report are computed before its partition is touched, so a report
that fails at any point leaves its previous partition as it was and fails the run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.functions.clock import date_literal, parse_date, shard_label
from pathlens.plans import reports
from pathlens.sources.load import count_shards, load_table, load_user_events, replace_partition, set_aside_schema, user_event_problem
from pathlens.sources.merge import read_if_present
from pathlens.sources.scan import Tables, TablesUntil, table_path
from pathlens.sources.schemas import SCHEMAS

REPORTS = ("after_action_rate", "existing_user_paths", "retained_new_user_paths", "feed_paths_by_age",
           "wau_by_age")


def report_frames(spark: SparkSession, tables: Tables, run_date, start=None, as_of=None,
                  names: str = "click_style_feed,click_like,click_follow", day: int = 28) -> dict[str, DataFrame]:
    """The five reports for ``run_date`` (their ``end``), as lazy DataFrames."""
    d = parse_date(run_date)
    start = parse_date(start) if start is not None else d - _dt.timedelta(days=27)
    as_of = parse_date(as_of) if as_of is not None else d
    app, flat, signups, profiles = (tables.app_events(spark), tables.user_events(spark),
                                    tables.new_users(spark), tables.user_profiles(spark))
    return {
        "after_action_rate": reports.after_action_rate(app, names, d, day),
        "existing_user_paths": reports.existing_user_paths(app, signups, d),
        "retained_new_user_paths": reports.retained_new_user_paths(app, flat, signups, start, d),
        "feed_paths_by_age": reports.feed_paths_by_age(app, profiles, start, d, as_of),
        "wau_by_age": reports.wau_by_age(flat, profiles, start, d, as_of),
    }


def scheduled_report_run(spark: SparkSession, tables: Tables, output_root: str, run_date, start=None,
                         as_of=None, names: str = "click_style_feed,click_like,click_follow",
                         day: int = 28) -> DataFrame:
    """Write every report for ``run_date``; return ``(report, run_date, rows_written)`` rows."""
    d = parse_date(run_date)
    written = []
    for name, df in report_frames(spark, tables, d, start, as_of, names, day).items():
        n = replace_partition(df, f"{output_root.rstrip('/')}/{name}", "run_date", date_literal(d), d.isoformat())
        written.append((name, d, n))
    return spark.createDataFrame(written, "report string, run_date date, rows_written bigint")


def _shards_until(rows: DataFrame | None, last: str) -> set[str]:
    return set() if rows is None else {r[0] for r in rows.where(F.col("shard") <= last).select("shard").distinct().collect()}


def daily_refresh(spark: SparkSession, delivered: str, root: str, run_date, **report_arguments) -> DataFrame:
    """Store every delivery up to ``run_date`` under ``root``, then build the reports from the stored tables alone.

    A shard that was delivered anew replaces its stored copy, one that is no
    longer delivered is emptied. Rows set aside and later shards reach no
    report. Returns (stage, name, rows, quarantined): the stored and set-aside
    rows of each table up to the date, and each report's rows.
    """
    d = parse_date(run_date)
    last, out = shard_label(d), []
    for name in ("app_events", "user_events", "new_users", "user_profiles"):
        source, target, schema = table_path(delivered, name), f"{root.rstrip('/')}/{name}", SCHEMAS[name]
        rows = spark.read.schema(schema).parquet(source).where(F.col("shard") <= last)
        stored = _shards_until(read_if_present(spark, target, schema), last)
        if name == "user_events":
            quarantine = f"{target}_quarantine"
            stored |= _shards_until(read_if_present(spark, quarantine, set_aside_schema(schema)), last)
            found = dict.fromkeys(stored, (0, 0)) | count_shards(rows, problem=user_event_problem())
            load_user_events(spark, source, target, quarantine, schema, sorted(found), found)
        else:
            found = dict.fromkeys(stored, (0, 0)) | count_shards(rows)
            load_table(spark, source, target, schema, sorted(found), found)
        aside = sum(bad for _, bad in found.values())
        # Every shard up to the date was just replaced by its delivery, so the table holds what was counted there.
        out.append(("load", name, sum(n for n, _ in found.values()) - aside, aside))
    written = scheduled_report_run(spark, TablesUntil(root, last), f"{root.rstrip('/')}/reports", d, **report_arguments)
    out += [("report", r["report"], r["rows_written"], 0) for r in written.collect()]
    return spark.createDataFrame(out, "stage string, name string, rows bigint, quarantined bigint")
