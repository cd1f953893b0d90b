"""Loading delivered tables into shard-partitioned stored tables.

Each load reads the delivered files with the declared schema, keeps the
requested shards and writes them partitioned by ``shard`` with dynamic
partition overwrite: the shards written replace their stored copies, and all
other stored shards stay as they are.  Spark stages the output and swaps
partitions only when the write commits, so a failed load leaves the stored
table unchanged and a rerun of the same shards gives the same table.

A requested shard whose delivery is now empty is emptied in the stored table.
Every load appends the rows it found per shard to a table beside the target.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.functions.clock import local_date, local_wall, monday_of, utc_wall
from pathlens.functions.lists import SESSION_KEY
from pathlens.plans.quality import canonical_name
from pathlens.session import reliable_checkpoint


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` with ``schema``, failing when the files' own schema differs.

    The check compares field names, nesting and types (not nullability) with
    the merged schema of all Parquet footers.
    """
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    # A shard folder's label reads as a number; the declared schema keeps it as text.
    found = T.StructType([T.StructField(f.name, T.StringType() if f.name == "shard" and isinstance(f.dataType, T.IntegerType)
                                        else f.dataType) for f in found])
    if _strip_nullability(found) != _strip_nullability(schema):
        raise ValueError(f"files at {path} do not match the declared schema:\n"
                         f"declared {schema.simpleString()}\nfound    {found.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def select_shards(df: DataFrame, shards: Iterable[str] | None) -> DataFrame:
    if shards is None:
        return df
    return df.where(F.col("shard").isin(list(shards)))


def write_shards(df: DataFrame, target: str, partition: str = "shard") -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it holds.

    Rows are dealt out by partition first, large ones to several tasks, so that a partition has few files.
    """
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(target))


def replace_partition(rows: DataFrame, target: str, partition: str, value: F.Column, folder: str) -> int:
    """Replace one partition, ``folder`` by name, by ``rows``, also by none; return their number.

    All rows are computed and stored elsewhere first. If that fails, the
    partition stays as it was.
    """
    rows = reliable_checkpoint(rows)
    n = rows.count()
    if n:
        (rows.withColumn(partition, value).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(target))
    else:
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition}={folder}")
    return n


def clear_shards(spark: SparkSession, target: str, shards: list[str], schema: T.StructType) -> None:
    """Empty the stored partitions of ``shards``.

    A partition write leaves partitions alone for which it has no rows, so
    these are overwritten with an empty file each.
    """
    if not shards:
        return
    stale = select_shards(spark.read.schema(schema).parquet(target), shards).select("shard").distinct()
    empty = spark.createDataFrame([], schema).drop("shard")
    for row in stale.collect():
        empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/shard={row['shard']}")


def count_shards(rows: DataFrame, shards: Iterable[str] | None = None, problem: F.Column | None = None) -> dict[str | None, tuple[int, int]]:
    """How many rows each shard has, and how many of them have a ``problem``; 0 for those of ``shards`` without rows."""
    bad = F.lit(None) if problem is None else problem
    # Rows without a shard belong to none that could be loaded again, so they are not counted.
    found = {shard: (n, aside) for shard, n, aside in rows.groupBy("shard").agg(F.count("shard"), F.count(bad)).collect()}
    return found if shards is None else {shard: found.get(shard, (0, 0)) for shard in shards}


def read_stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """A stored shard-partitioned table, columns in declared order."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def record_load(spark: SparkSession, found: dict[str | None, tuple[int, int]], target: str) -> None:
    """Append what a load found to ``<target>_loads``: shard, rows and the time; 0 for shards without rows."""
    report = spark.createDataFrame([(shard, n) for shard, (n, _) in found.items()], "shard string, rows bigint")
    report.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}_loads")


def load_table(spark: SparkSession, source: str, target: str, schema: T.StructType,
               shards: Iterable[str] | None = None, found: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Load delivered rows of ``shards`` (default all) unchanged; return the stored table.

    A requested shard without delivered rows is emptied in the stored table.
    ``found`` are the shards' counts by :func:`count_shards`, where the caller has them already.
    """
    shards = None if shards is None else list(shards)
    rows = select_shards(read_declared(spark, source, schema), shards)
    found = count_shards(rows, shards) if found is None else found
    write_shards(rows, target)
    clear_shards(spark, target, [shard for shard, (n, _) in found.items() if not n], schema)
    record_load(spark, found, target)
    return read_stored(spark, target, schema)


def user_event_problem() -> F.Column:
    """Why a flat event cannot match any event list, or NULL when it can."""
    name = F.col("event_name")
    return (F.when(F.col("timestamp_micros").isNull(), F.lit("null timestamp"))
            .when(name != canonical_name(name), F.lit("non-canonical event name")))


def set_aside_schema(schema: T.StructType) -> T.StructType:
    """The columns of a quarantine table: those of the delivered rows and why each was set aside."""
    return T.StructType([*schema.fields, T.StructField("reason", T.StringType())])


def load_user_events(spark: SparkSession, source: str, target: str, quarantine: str, schema: T.StructType,
                     shards: Iterable[str] | None = None, found: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Load flat events, setting aside rows with a NULL time or a non-canonical name.

    Bad rows go unchanged to ``quarantine`` with a ``reason`` column; the rest
    go unchanged to ``target``.  Both are partitioned by shard.  ``found`` is
    as in :func:`load_table`, with :func:`user_event_problem` as the problem.
    """
    shards = None if shards is None else list(shards)
    rows = select_shards(read_declared(spark, source, schema), shards).withColumn("reason", user_event_problem())
    found = count_shards(rows, shards, F.col("reason")) if found is None else found
    good, bad = rows.where(F.col("reason").isNull()).drop("reason"), rows.where(F.col("reason").isNotNull())
    set_aside = set_aside_schema(schema)
    write_shards(good, target)
    write_shards(bad.select(*set_aside.fieldNames()), quarantine)
    clear_shards(spark, target, [shard for shard, (n, aside) in found.items() if n == aside], schema)
    clear_shards(spark, quarantine, [shard for shard, (_, aside) in found.items() if not aside], set_aside)
    record_load(spark, found, target)
    return read_stored(spark, target, schema)


FLAT_EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("timestamp_micros", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("n_params", T.IntegerType()),
    T.StructField("bundle_pos", T.IntegerType()),
    T.StructField("shard", T.StringType()),
])


def flatten_app_events(app_events: DataFrame, key: str = SESSION_KEY) -> DataFrame:
    """One row per delivered event with its session id, parameter count and bundle position."""
    ev = app_events.select(F.col("user_dim.user_id").alias("user_id"), F.col("user_dim.platform").alias("platform"),
                           "shard", F.posexplode("event_dim").alias("pos", "e"))
    first_key = F.try_element_at(F.filter("e.params", lambda p: p["key"] == F.lit(key)), F.lit(1))
    return ev.select("user_id", "platform", F.col("e.name").alias("event_name"),
                     F.col("e.timestamp_micros").alias("timestamp_micros"),
                     utc_wall("e.timestamp_micros").alias("event_time"),
                     first_key["value"]["int_value"].alias("session_id"),
                     F.coalesce(F.array_size("e.params"), F.lit(0)).cast("int").alias("n_params"),
                     (F.col("pos") + 1).cast("int").alias("bundle_pos"), "shard")


def store_flat_app_events(spark: SparkSession, app_events: DataFrame, target: str) -> DataFrame:
    """Write :func:`flatten_app_events` by shard (rerun replaces written shards); return the stored table."""
    write_shards(flatten_app_events(app_events), target)
    return read_stored(spark, target, FLAT_EVENT_SCHEMA)


def signup_dimension(new_users: DataFrame) -> DataFrame:
    """One row per signup id from repeated deliveries, with its Seoul signup clock."""
    per_id = new_users.groupBy("id").agg(F.min("created_at").alias("created_at"),
                                        F.count(F.lit(1)).alias("records"))
    us = F.unix_micros("created_at")
    return per_id.select("id", F.col("id").cast("string").alias("user_id"), "created_at",
                         local_wall(us).alias("signup_local"), local_date(us).alias("signup_date"), "records")


def event_clock(user_events: DataFrame) -> DataFrame:
    """UTC and Seoul clocks, Seoul week and delivery lag of every flat event."""
    us = F.col("timestamp_micros")
    seoul_date = local_date(us)
    return user_events.select(
        "user_id", "event_name", "timestamp_micros", "shard",
        utc_wall(us).alias("utc_time"), local_wall(us).alias("seoul_time"), seoul_date.alias("seoul_date"),
        monday_of(seoul_date).alias("week_start"),
        F.date_format(local_wall(us), "yyyyMMdd").alias("day_label"),
        F.datediff(F.to_date(F.col("shard"), "yyyyMMdd"), seoul_date).cast("int").alias("lag_days"))
