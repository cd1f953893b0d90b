"""Weekly activity and growth accounting (new, retained, resurrected, dormant).

Events are first reduced to one row per unit and week with a map-side partial
aggregate, so a very active user costs no more than any other from then on.
Each unit's weeks are then classified with one small window per unit (a unit
has at most one row per calendar week), which replaces a self-join of
activity against the week before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.clock import week_start
from pathlens.functions.lists import ACTIVITY_EVENTS
from pathlens.sources.scan import shard_range

GROWTH_COLUMNS = ("wau", "retained", "new_user", "resurrected", "dormant")


def activity_rows(user_events: DataFrame, lo=None, hi=None, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Flat events in shards ``lo..hi`` whose name is exactly one of ``names``, with ``week``."""
    rows = shard_range(user_events, lo, hi).where(F.col("event_name").isin(list(names)))
    return rows.withColumn("week", week_start("timestamp_micros"))


def weekly_activity(user_events: DataFrame, lo=None, hi=None, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Visits per ``(week, user_id)``; NULL users and NULL weeks are groups too."""
    return (activity_rows(user_events, lo, hi, names)
            .groupBy("week", "user_id")
            .agg(F.count("timestamp_micros").alias("visited_count")))


def first_active_week(user_events: DataFrame, lo=None, hi=None, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Each user's earliest non-NULL week in the scanned range."""
    return (activity_rows(user_events, lo, hi, names)
            .groupBy("user_id").agg(F.min("week").alias("first_week")))


def active_weeks(rows: DataFrame, units: Sequence[str]) -> DataFrame:
    """Distinct ``(units..., week)`` with a non-NULL week."""
    return rows.where(F.col("week").isNotNull()).select(*units, "week").distinct()


def classify_weeks(weeks: DataFrame, units: Sequence[str]) -> DataFrame:
    """Label every active unit-week.

    Adds ``first_week``, ``retained`` (active the week before), ``new_user``
    (this is the first week), ``resurrected`` (neither) and ``dormant_week``
    (the next week, when the unit is absent from it; else NULL).
    """
    units = list(units)
    w = Window.partitionBy(*units).orderBy("week")
    prev = F.lag("week").over(w)
    nxt = F.lead("week").over(w)
    first = F.min("week").over(Window.partitionBy(*units))
    out = weeks.select(*units, "week", first.alias("first_week"), prev.alias("__prev"), nxt.alias("__next"))
    retained = F.coalesce(F.col("__prev") == F.date_sub("week", 7), F.lit(False))
    new = F.col("week") == F.col("first_week")
    cont = F.coalesce(F.col("__next") == F.date_add("week", 7), F.lit(False))
    return out.select(*units, "week", "first_week",
                      retained.alias("retained"), new.alias("new_user"),
                      (~new & ~retained).alias("resurrected"),
                      F.when(~cont, F.date_add("week", 7)).alias("dormant_week"))


def _flag_sum(c: str):
    return F.sum(F.col(c).cast("long")).alias(c)


def growth_counts(classified: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Five lifecycle counts per segment and week from classified unit-weeks.

    Dormant units count in their own segment, in the week after their last
    active week.  Each unit-week row is one unit, so counts are sums.
    """
    segments = list(segments)
    active = classified.groupBy(*segments, "week").agg(
        F.count(F.lit(1)).alias("wau"), _flag_sum("retained"), _flag_sum("new_user"),
        _flag_sum("resurrected"), F.lit(0).cast("long").alias("dormant"))
    dormant = (classified.where(F.col("dormant_week").isNotNull())
               .groupBy(*segments, F.col("dormant_week").alias("week"))
               .agg(F.lit(0).cast("long").alias("wau"), F.lit(0).cast("long").alias("retained"),
                    F.lit(0).cast("long").alias("new_user"), F.lit(0).cast("long").alias("resurrected"),
                    F.count(F.lit(1)).alias("dormant")))
    both = active.unionByName(dormant)
    return both.groupBy(*segments, "week").agg(*[F.sum(c).cast("long").alias(c) for c in GROWTH_COLUMNS])


def growth_accounting(rows: DataFrame, units: Sequence[str] = ("user_id",), segments: Sequence[str] = ()) -> DataFrame:
    """Growth accounting over activity ``rows`` holding ``units``, ``segments`` and ``week``.

    A unit is what is counted (a user, or a user on one platform); segments
    are columns fixed per unit.  Rows with a NULL unit column or NULL week are
    ignored.
    """
    units = list(units)
    keep = F.col("week").isNotNull()
    for u in units:
        if u not in segments:
            keep = keep & F.col(u).isNotNull()
    weeks = active_weeks(rows.where(keep), list(dict.fromkeys([*units, *segments])))
    classified = classify_weeks(weeks, list(dict.fromkeys([*units, *segments])))
    return growth_counts(classified, segments)


def adjacent_week_pairs(rows: DataFrame) -> DataFrame:
    """Each user-week active now or the week before, with both flags and ``first_week``."""
    weeks = active_weeks(rows.where(F.col("user_id").isNotNull()), ["user_id"])
    c = classify_weeks(weeks, ["user_id"])
    now = c.select("user_id", "week", F.lit(True).alias("active_now"),
                   F.col("retained").alias("active_before"), "first_week")
    gone = c.where(F.col("dormant_week").isNotNull()).select(
        "user_id", F.col("dormant_week").alias("week"), F.lit(False).alias("active_now"),
        F.lit(True).alias("active_before"), "first_week")
    return now.unionByName(gone)
