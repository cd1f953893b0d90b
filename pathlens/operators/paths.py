"""Session paths: collapsing repeated steps and reading the first seven steps.

Sessions are ordered by event time, then event name, with NULL times first.
The tie-break on the name makes results independent of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pathlens.functions.clock import local_wall
from pathlens.operators.sequence import attach_next
from pathlens.sources.scan import deal_out

SESSION_KEYS = ("user_id", "session")
PATH_DEPTH = 6
PAD = "--"


def collapse_repeats(events: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Reduce each run of consecutive equal event names to its last event.

    ``events`` holds ``keys``, ``event_name``, ``us`` and ``hour``.  An event is dropped
    when the next event of its session has the same name; the last event of a
    session always stays.
    """
    nxt = attach_next(events, keys, ["us", "event_name"], ["event_name"], F.col("hour"),
                      names=["__next_name"], has_next="__has_next")
    keep = ~F.col("__has_next") | ~F.col("event_name").eqNullSafe(F.col("__next_name"))
    return nxt.where(keep).drop("__next_name", "__has_next")


def order_in_hour(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "hour").orderBy(F.col("us").asc_nulls_first(), F.col("event_name").asc_nulls_first())


def steps_in_hours(events: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Mark the events that open and close an hour of their session, and those that end a run of equal names in it.

    Adds ``name``, a struct that tells an event without a name from no event at
    all, and the flags ``opens``, ``closes`` and ``step``.
    """
    in_hour, following = order_in_hour(keys), F.col("next")
    rows = events.withColumn("name", F.struct("event_name"))
    rows = rows.select("*", F.lead("name").over(in_hour).alias("next"), F.lag("name").over(in_hour).isNull().alias("opens"))
    return rows.select(*events.columns, "name", "opens", following.isNull().alias("closes"),
                       (following.isNull() | ~F.col("name").eqNullSafe(following)).alias("step"))


def session_paths_us(events: DataFrame, keys: Sequence[str] = SESSION_KEYS, depth: int = PATH_DEPTH) -> DataFrame:
    """One row per session with the first ``depth + 1`` steps left after collapsing repeats.

    Columns: ``keys``, ``event_name`` and ``us`` of the first step,
    ``next_action1..depth`` (NULL past the end) and ``steps``, the session's
    number of collapsed steps.

    Events are collapsed within their ``hour``, each of which is reduced to one
    row: its first event, its last one, its number of steps and the first few
    of them.  Only these rows meet by session, where an hour loses its last
    step if the next one goes on with the same name.
    """
    keys, most = list(keys), depth + 1
    in_hour = order_in_hour(keys)
    rows = steps_in_hours(events.select(*keys, "hour", "us", "event_name"), keys)
    rows = rows.withColumn("rank", F.sum(F.col("step").cast("int")).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    hours = rows.groupBy(*keys, "hour").agg(
        F.max(F.when(F.col("opens"), F.col("name"))).alias("first"), F.max(F.when(F.col("closes"), F.col("name"))).alias("last"),
        F.max("rank").alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("step") & (F.col("rank") <= most), F.struct("rank", "us", "event_name")))).alias("shown"))

    hours = deal_out(hours, *keys)
    in_session = Window.partitionBy(*keys).orderBy("hour")
    goes_on = F.lead("first").over(in_session).eqNullSafe(F.col("last"))
    hours = (hours.withColumn("left", F.col("n") - goes_on.cast("int"))
               .withColumn("shown", F.slice("shown", F.lit(1), F.least(F.col("left"), F.lit(most)).cast("int")))
               .withColumn("before", F.coalesce(F.sum("left").over(in_session.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    needed = (F.col("left") > 0) & (F.col("before") < most)
    path = F.flatten(F.transform(F.sort_array(F.collect_list(F.when(needed, F.struct("hour", "shown")))), lambda x: x["shown"]))
    paths = hours.groupBy(*keys).agg(path.alias("path"), F.sum("left").alias("steps"))
    at = lambda i: F.get("path", F.lit(i))
    return paths.select(*keys, at(0)["event_name"].alias("event_name"), at(0)["us"].alias("us"),
                        *(at(i)["event_name"].alias(c) for i, c in enumerate(next_action_cols(depth), start=1)), "steps")


def next_action_cols(depth: int = PATH_DEPTH) -> list[str]:
    return [f"next_action{i}" for i in range(1, depth + 1)]


def format_paths(paths: DataFrame, pad: str | None = None, steps: bool = True, rn: bool = False,
                 depth: int = PATH_DEPTH, offset_hours: int = 0) -> DataFrame:
    """Output form of session paths: wall-clock ``event_time`` (UTC unless
    ``offset_hours``), optional padding, ``steps`` or ``rn``."""
    nxt = [F.coalesce(F.col(c), F.lit(pad)).alias(c) if pad is not None else F.col(c)
           for c in next_action_cols(depth)]
    cols = [F.col("user_id"), F.col("session"), F.col("event_name"), local_wall("us", offset_hours).alias("event_time"), *nxt]
    if steps:
        cols.append(F.col("steps").cast("long").alias("steps"))
    if rn:
        cols.append(F.lit(1).cast("long").alias("rn"))
    return paths.select(*cols)


def path_array(paths: DataFrame, depth: int = PATH_DEPTH) -> Column:
    """The session's steps as an array: first step, then the non-NULL next actions."""
    return F.filter(F.array(F.col("event_name"), *[F.col(c) for c in next_action_cols(depth)]),
                    lambda x: x.isNotNull())


def entry_event_counts(paths: DataFrame) -> DataFrame:
    """Sessions per first step, counting sessions whose first step has a time."""
    return (paths.groupBy("event_name").agg(F.count("event_time").alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_first("event_name")))


def path_drilldown(paths: DataFrame, prefix: Sequence[str]) -> DataFrame:
    """For sessions beginning with ``prefix``, sessions per following step.

    Sessions with a NULL session id are not counted, as in a ``count(session)``.
    """
    prefix = list(prefix)
    if not 1 <= len(prefix) <= PATH_DEPTH:
        raise ValueError("prefix must hold 1 to 6 names")
    cond = F.col("event_name") == F.lit(prefix[0])
    for i, name in enumerate(prefix[1:], start=1):
        cond = cond & (F.col(f"next_action{i}") == F.lit(name))
    nxt = F.col(f"next_action{len(prefix)}")
    return (paths.where(cond).groupBy(nxt.alias("next_step"))
            .agg(F.count("session").alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_first("next_step")))


def next_step_counts(paths: DataFrame, entry: str) -> DataFrame:
    """For sessions starting with ``entry``, sessions per second step."""
    return (path_drilldown(paths, [entry]).withColumnRenamed("next_step", "next_action1")
            .orderBy(F.desc("cnt"), F.asc_nulls_first("next_action1")))
