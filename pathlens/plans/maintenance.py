"""Stored tables kept current by merging deliveries: session events and latest profile values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.functions.clock import utc_wall
from pathlens.operators.events import session_event_rows
from pathlens.sources.merge import merge_by_shard, read_if_present
from pathlens.sources.scan import deal_out

SESSION_EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("session", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("first_shard", T.StringType()),
    T.StructField("event_date", T.DateType()),
])
SESSION_EVENT_KEYS = ("user_id", "session", "event_name", "event_time")

PROFILE_VALUE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("string_value", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
PROFILE_BUCKETS = 64


def _session_updates(app_events: DataFrame) -> DataFrame:
    rows = deal_out(session_event_rows(app_events), "user_id", "session", "event_name", "us")
    per_key = rows.groupBy("user_id", "session", "event_name", "us").agg(F.min("shard").alias("first_shard"))
    t = utc_wall("us")
    return per_key.select("user_id", "session", "event_name", t.alias("event_time"), "first_shard",
                          t.cast("date").alias("event_date"))


def _session_reduce(rows: DataFrame) -> DataFrame:
    return deal_out(rows, *SESSION_EVENT_KEYS).groupBy(*SESSION_EVENT_KEYS, "event_date").agg(F.min("first_shard").alias("first_shard"))


def merge_session_events(spark: SparkSession, app_events: DataFrame, target: str,
                         shards: Iterable[str] | None = None, batch: int = 16) -> DataFrame:
    """Merge the session events of not yet merged shards into ``target``; return the table.

    The table is partitioned by the UTC date of the event, so a delivery day
    rewrites only the few event days it carries (late rows included).
    """
    merge_by_shard(spark, app_events, f"{target}/table", f"{target}/merged_shards", "event_date",
                   _session_updates, _session_reduce, SESSION_EVENT_SCHEMA, shards, batch)
    return stored_session_events(spark, target)


def stored_session_events(spark: SparkSession, target: str) -> DataFrame:
    table = read_if_present(spark, f"{target}/table", SESSION_EVENT_SCHEMA)
    if table is None:
        return spark.createDataFrame([], SESSION_EVENT_SCHEMA).drop("event_date")
    return table.drop("event_date")


def _profile_updates(profiles: DataFrame) -> DataFrame:
    rows = profiles.where(F.col("string_value").isNotNull())
    best = rows.groupBy("user_id", "key").agg(F.max(F.struct("shard", "string_value")).alias("b"))
    return best.select("user_id", "key", F.col("b.string_value").alias("string_value"),
                       F.col("b.shard").alias("shard"),
                       F.pmod(F.xxhash64("user_id"), F.lit(PROFILE_BUCKETS)).cast("int").alias("bucket"))


def _profile_reduce(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("user_id", "key", "bucket").agg(F.max(F.struct("shard", "string_value")).alias("b"))
    return best.select("user_id", "key", F.col("b.string_value").alias("string_value"),
                       F.col("b.shard").alias("shard"), "bucket")


def latest_profile_values(spark: SparkSession, profiles: DataFrame, target: str,
                          shards: Iterable[str] | None = None, batch: int = 64) -> DataFrame:
    """Upsert each user attribute's newest non-NULL value into ``target``; return the table.

    The newest value is the one in the greatest shard, the greatest text when
    that shard holds several, so any merge order gives the same table.
    """
    merge_by_shard(spark, profiles, f"{target}/table", f"{target}/merged_shards", "bucket",
                   _profile_updates, _profile_reduce, PROFILE_VALUE_SCHEMA, shards, batch)
    table = read_if_present(spark, f"{target}/table", PROFILE_VALUE_SCHEMA)
    if table is None:
        return spark.createDataFrame([], PROFILE_VALUE_SCHEMA).drop("bucket")
    return table.drop("bucket")
