"""Scans of the delivered tables and the shard-range filters that prune them.

A path may be a single Parquet file, a folder of files, or a folder partitioned
by ``shard=yyyyMMdd``.  In the partitioned case the shard filters below become
partition filters and whole shards are skipped; otherwise they are pushed to the
Parquet reader as row-group filters.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.functions.clock import parse_date, shard_label
from pathlens.sources.schemas import (
    APP_EVENTS_SCHEMA,
    NEW_USERS_SCHEMA,
    PROFILE_CHANGES_SCHEMA,
    SESSION_EVENTS_SCHEMA,
    STYLE_VIEWS_SCHEMA,
    USER_EVENTS_SCHEMA,
    USER_PROFILES_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``: ``name.parquet`` or ``name/``."""
    folder = folder.rstrip("/")
    jvm, conf = SparkSession.active()._jvm, SparkSession.active()._jsc.hadoopConfiguration()
    whole = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    return f"{folder}/{name}" if whole.getFileSystem(conf).exists(whole) else f"{folder}/{name}.parquet"


BYTES_AT_ONCE = 4 << 20


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 when it reads none."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(f) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` so that a task holds the rows of about ``BYTES_AT_ONCE`` of stored input.

    Spark alone joins partitions until every core has one, so that the memory
    of a task grows with the input.  Where the input gives each core less than
    that, Spark still decides.
    """
    tasks = stored_bytes(df) // BYTES_AT_ONCE
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def _scan(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def scan_app_events(spark: SparkSession, path: str, schema=APP_EVENTS_SCHEMA) -> DataFrame:
    """Nested event bundles: ``user_dim``, ``event_dim[]``, ``shard``."""
    return _scan(spark, path, schema)


def scan_user_events(spark: SparkSession, path: str) -> DataFrame:
    """Flat events: ``user_id``, ``event_name``, ``timestamp_micros``, ``shard``."""
    return _scan(spark, path, USER_EVENTS_SCHEMA)


def scan_new_users(spark: SparkSession, path: str) -> DataFrame:
    """Signup records: ``id``, ``created_at``, ``shard``."""
    return _scan(spark, path, NEW_USERS_SCHEMA)


def scan_user_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile attribute snapshots: ``user_id``, ``key``, ``string_value``, ``shard``."""
    return _scan(spark, path, USER_PROFILES_SCHEMA)


def _label(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str) and len(value) == 8 and value.isdigit():
        return value
    return shard_label(value)


def shard_range(df: DataFrame, lo=None, hi=None) -> DataFrame:
    """Keep shards from ``lo`` to ``hi``, both included (dates or ``yyyyMMdd``)."""
    lo_s, hi_s = _label(lo), _label(hi)
    if lo_s is not None:
        df = df.where(F.col("shard") >= F.lit(lo_s))
    if hi_s is not None:
        df = df.where(F.col("shard") <= F.lit(hi_s))
    return df


def shard_lookback(df: DataFrame, end, days: int) -> DataFrame:
    """Keep the ``days + 1`` shards from ``end - days`` to ``end``."""
    end_d = parse_date(end)
    return shard_range(df, end_d - _dt.timedelta(days=days), end_d)


def shard_lookahead(df: DataFrame, start, end, days: int) -> DataFrame:
    """Keep shards from ``start`` to ``end + days``, to catch late rows."""
    return shard_range(df, start, parse_date(end) + _dt.timedelta(days=days))


@dataclass(frozen=True)
class Tables:
    """Where the tables live; ``folder`` holds one entry per table."""

    folder: str

    def app_events(self, spark: SparkSession, schema=SESSION_EVENTS_SCHEMA) -> DataFrame:
        """The bundles, by default with the number of each parameter only, which holds the session."""
        return scan_app_events(spark, table_path(self.folder, "app_events"), schema)

    def user_events(self, spark: SparkSession) -> DataFrame:
        return scan_user_events(spark, table_path(self.folder, "user_events"))

    def style_views(self, spark: SparkSession) -> DataFrame:
        return _scan(spark, table_path(self.folder, "style_views"), STYLE_VIEWS_SCHEMA)

    def profile_changes(self, spark: SparkSession) -> DataFrame:
        return _scan(spark, table_path(self.folder, "profile_changes"), PROFILE_CHANGES_SCHEMA)

    def new_users(self, spark: SparkSession) -> DataFrame:
        return scan_new_users(spark, table_path(self.folder, "new_users"))

    def user_profiles(self, spark: SparkSession) -> DataFrame:
        return scan_user_profiles(spark, table_path(self.folder, "user_profiles"))


@dataclass(frozen=True)
class TablesUntil(Tables):
    """The tables without shards after ``last``."""

    last: str

    def app_events(self, spark: SparkSession, schema=SESSION_EVENTS_SCHEMA) -> DataFrame:
        return shard_range(super().app_events(spark, schema), None, self.last)

    def user_events(self, spark: SparkSession) -> DataFrame:
        return shard_range(super().user_events(spark), None, self.last)

    def new_users(self, spark: SparkSession) -> DataFrame:
        return shard_range(super().new_users(spark), None, self.last)

    def user_profiles(self, spark: SparkSession) -> DataFrame:
        return shard_range(super().user_profiles(spark), None, self.last)
