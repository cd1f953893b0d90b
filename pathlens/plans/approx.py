"""Approximate variants for very large user bases.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
across partitions in fixed memory and stay small and near-exact for groups
with few users; quantiles use ``percentile_approx``;
frequent paths are found with the ``freqItems`` heavy-hitter sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import local_date, monday_of
from pathlens.functions.lists import ACTIVITY_EVENTS
from pathlens.operators.events import unnest_events
from pathlens.operators.growth import GROWTH_COLUMNS
from pathlens.operators.paths import path_array
from pathlens.plans.analytics import session_summary
from pathlens.plans.reports import age_growth_rows
from pathlens.session import reliable_checkpoint

# 2^14 registers: relative standard error about 0.8%, so a 5% error is over six deviations away.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _approx(c) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")


def approx_wau_by_age(user_events: DataFrame, profiles: DataFrame, start, end, as_of,
                      names=ACTIVITY_EVENTS) -> DataFrame:
    """``wau_by_age`` with every count estimated by a HyperLogLog sketch of user ids.

    The sketches are merged map-side and across partitions in fixed memory,
    so no per-key set of users is ever materialised.
    """
    rows = age_growth_rows(user_events, profiles, start, end, as_of, names)
    user = F.col("user_id")
    return (rows.groupBy("age_group", "week").agg(*[_approx(F.when(F.col(c), user)).alias(c) for c in GROWTH_COLUMNS])
            .orderBy(F.asc_nulls_first("age_group"), F.asc_nulls_first("week")))


def approx_daily_active_users(app_events: DataFrame) -> DataFrame:
    """Estimated distinct identified users and exact events per Seoul day and platform."""
    ev = (unnest_events(app_events)
          .where(F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull()))
    return ev.groupBy(local_date("timestamp_micros").alias("day"), "platform").agg(
        _approx(F.col("user_id")).alias("users"), F.count(F.lit(1)).alias("events"))


def approx_session_length_quantiles(app_events: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration per Seoul week."""
    s = session_summary(app_events).where(F.col("start_time").isNotNull())
    week = monday_of((F.col("start_time") + F.expr("INTERVAL 9 HOURS")).cast("date"))
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = s.groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return per.select("week", "sessions", *[F.col("q")[i].cast("double").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


_SEP = "\u001f"


def approx_top_paths(paths: DataFrame, report: float = 0.0075, support: float = 0.005) -> DataFrame:
    """Session paths more frequent than ``report`` of all sessions, found in bounded memory.

    ``freqItems`` keeps at most ``1 / support`` counters per partition and
    returns every path above ``support`` (and possibly a few below).  Those
    candidates, a list whose size that bound proves, are then counted exactly
    with a broadcast semi-join, and paths below ``report`` are dropped.

    The three passes (total, sketch, recount) read one key per session from a
    reliable checkpoint, so the session paths are built once.
    """
    keyed = reliable_checkpoint(paths.select(F.array_join(path_array(paths), _SEP).alias("k")))
    total = keyed.count()
    if total == 0:
        return paths.sparkSession.createDataFrame([], "path array<string>, est_sessions bigint")
    found = keyed.stat.freqItems(["k"], support).collect()[0][0]
    cand = paths.sparkSession.createDataFrame([(k,) for k in found], "k string")
    counts = (keyed.join(F.broadcast(cand), "k", "left_semi").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= F.lit(report * total)))
    return counts.select(F.split("k", _SEP).alias("path"), F.col("n").alias("est_sessions"))
