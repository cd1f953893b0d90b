"""Sessions beyond fixed paths: frequent action sequences, and anonymous events given to their sessions' owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import utc_wall
from pathlens.functions.lists import ENGAGEMENT_EVENTS
from pathlens.operators.events import session_event_rows, session_events_us
from pathlens.operators.paths import collapse_repeats
from pathlens.session import reliable_checkpoint

ANY_LENGTH = 2**31 - 1


def frequent_action_sequences(app_events: DataFrame, min_share: float = 0.005,
                              names: Sequence[str] = ENGAGEMENT_EVENTS) -> DataFrame:
    """Lists of actions that at least ``min_share`` of all sessions contain in this order, whatever comes between.

    Sessions are collapsed first, so a repeated action counts again only after
    another one.  Columns: ``pattern``, ``sessions`` and ``share``.
    """
    events = session_events_us(app_events, names).where("user_id is not null and session is not null and us is not null")
    steps = F.array_sort(F.collect_list(F.struct("us", "event_name")))
    sessions = collapse_repeats(events).groupBy("user_id", "session").agg(F.transform(steps, lambda x: F.array(x["event_name"])).alias("steps"))
    # The search reads the sessions once per pattern length.
    sessions = reliable_checkpoint(sessions.select("steps"))
    n = sessions.count()
    if not n:
        return app_events.sparkSession.createDataFrame([], "pattern array<string>, sessions bigint, share double")
    search = PrefixSpan(minSupport=min_share, maxPatternLength=ANY_LENGTH, sequenceCol="steps")
    return search.findFrequentSequentialPatterns(sessions).select(
        F.flatten("sequence").alias("pattern"), F.col("freq").alias("sessions"), (F.col("freq") / n).alias("share"))


def stitch_anonymous_events(app_events: DataFrame) -> DataFrame:
    """Session events in which those sent while logged out belong to the user who owns their session.

    A session id has an owner if exactly one user occurs with it.  ``stitched``
    marks rows that exist only because of such an event.  Events without a
    session and those of shared or unowned ids stay anonymous.
    """
    rows = session_event_rows(app_events).select("user_id", "session", "event_name", "us")
    owners = (rows.where("user_id is not null and session is not null").groupBy("session")
              .agg(F.min("user_id").alias("owner"), F.max("user_id").alias("last")).where("owner = last").drop("last"))
    anonymous = rows.where("user_id is null").distinct().join(owners, "session", "left").select(
        F.col("owner").alias("user_id"), "session", "event_name", "us", F.col("owner").isNotNull().alias("stitched"))
    every = rows.where("user_id is not null").withColumn("stitched", F.lit(False)).unionByName(anonymous)
    events = every.groupBy("user_id", "session", "event_name", "us").agg(F.min("stitched").alias("stitched"))
    return events.select("user_id", "session", "event_name", utc_wall("us").alias("event_time"), "stitched")
