"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 1 << 62


def shuffled(*key: Column) -> Column:
    """A pseudo-random place from 0 to TOP, the same for the same key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 2)


def running_total(rows: DataFrame, group: str, place: str, value: str, rows_at_once: int = 8192) -> DataFrame:
    """Adds `before`: the sum of `value` over the group's rows with a lower place (ties: by the other columns).

    Places lie evenly between 0 and TOP. They are cut into ranges of about `rows_at_once` rows; totals of
    the ranges are summed up first, so a group that holds most of the table is spread over many tasks.
    """
    ranges = rows.count() // rows_at_once + 1
    rows = rows.withColumn("range", F.floor(F.col(place) / float(TOP) * ranges))
    totals = rows.groupBy(group, "range").agg(F.sum(value).alias("total"))
    up_to = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "range", F.coalesce(F.sum("total").over(up_to), F.lit(0)).alias("earlier"))
    ties = [place, *(c for c in rows.columns if c not in (place, group, "range"))]
    within = Window.partitionBy(group, "range").orderBy(*ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(totals, [group, "range"]).withColumn("before", F.col("earlier") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("range", "earlier"))
