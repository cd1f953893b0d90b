"""Incremental jobs over a folder of arriving Parquet files.

Every job reads its input folder with the file stream source and processes
what has arrived with an ``availableNow`` trigger, then stops; call it again
when more files have landed.  Progress lives in a checkpoint folder, so a
restarted job neither loses nor repeats files.

Each micro-batch writes what it contributes into a ``batch_id`` partition of a
delta table with dynamic partition overwrite.  If a batch is replayed after a
failure, it rewrites its own partition with the same rows, so every input row
counts exactly once.  Results are computed from the delta tables: sums and
distinct sets do not depend on arrival order, so late rows and restarts give
the same final answer as one batch run over all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, NULL_BUCKET, local_date, time_bucket, week_start
from pathlens.functions.lists import ACTIVITY_EVENTS, ENGAGEMENT_EVENTS
from pathlens.operators.events import distinct_session_events, session_event_rows, unnest_events
from pathlens.operators.follow_up import follow_up_rates
from pathlens.operators.growth import growth_accounting
from pathlens.operators.paths import format_paths, session_paths_us
from pathlens.operators.sequence import attach_next
from pathlens.plans.shopping import ORDER_EVENT, SHOPPING_STEPS, first_param
from pathlens.session import reliable_checkpoint
from pathlens.sources.load import write_shards
from pathlens.sources.merge import partition_values, read_if_present
from pathlens.sources.schemas import SESSION_EVENTS_SCHEMA, STYLE_VIEWS_SCHEMA, USER_EVENTS_SCHEMA


def _run(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
         handle: Callable[[DataFrame, int], None], max_files: int) -> None:
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source))
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _write_delta(df: DataFrame, path: str, batch_id: int, extra_partition: str | None = None) -> None:
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    parts = ["batch_id"] if extra_partition is None else [extra_partition, "batch_id"]
    (out.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


WEEKLY_DELTA = T.StructType([
    T.StructField("week", T.DateType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("visited_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def stream_weekly_activity(spark: SparkSession, source: str, out: str, names: Sequence[str] = ACTIVITY_EVENTS,
                           max_files: int = 64) -> DataFrame:
    """Visits per Seoul week and user, kept in a table partitioned by week.

    Each batch stores its partial counts, then sums up the weeks it touched.
    """
    deltas, result = f"{out}/deltas", f"{out}/weekly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (batch.where(F.col("event_name").isin(list(names)))
                .groupBy(week_start("timestamp_micros").alias("week"), "user_id")
                .agg(F.count("timestamp_micros").alias("visited_count")))
        _write_delta(part, deltas, batch_id, extra_partition="week")
        counts = read_if_present(spark, deltas, WEEKLY_DELTA)
        touched = partition_values(counts.where(F.col("batch_id") == batch_id), "week") if counts else []
        if touched:
            week = F.col("week")
            counts = counts.where(week.isin([w for w in touched if w]) | (week.isNull() & F.lit(None in touched)))
            write_shards(counts.groupBy("week", "user_id").agg(F.sum("visited_count").alias("visited_count")), result, "week")

    _run(spark, source, USER_EVENTS_SCHEMA, f"{out}/checkpoint", handle, max_files)
    stored = read_if_present(spark, result, T.StructType(WEEKLY_DELTA.fields[:3]))
    return spark.createDataFrame([], "week date, user_id string, visited_count bigint") if stored is None else stored


ACTIVE_WEEK_DELTA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("week", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
GROWTH_SCHEMA = T.StructType([
    T.StructField("wau", T.LongType()), T.StructField("retained", T.LongType()),
    T.StructField("new_user", T.LongType()), T.StructField("resurrected", T.LongType()),
    T.StructField("dormant", T.LongType()), T.StructField("week", T.DateType()),
])


def stream_growth_accounting(spark: SparkSession, source: str, out: str, names: Sequence[str] = ACTIVITY_EVENTS,
                             max_files: int = 64) -> DataFrame:
    """Weekly growth accounting kept in a table partitioned by week.

    A batch stores the user-weeks it saw, then rewrites every stored week from
    the earliest week it touched (a late row can change the classification of
    later weeks of the same user, through the first week or the week before).
    """
    deltas, result = f"{out}/active_weeks", f"{out}/growth"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = (batch.where(F.col("event_name").isin(list(names)) & F.col("user_id").isNotNull()
                            & F.col("timestamp_micros").isNotNull())
                .select("user_id", week_start("timestamp_micros").alias("week")).distinct())
        _write_delta(seen, deltas, batch_id)
        touched = [w for w in partition_values(seen, "week") if w is not None]
        if not touched:
            return
        weeks = read_if_present(spark, deltas, ACTIVE_WEEK_DELTA)
        growth = growth_accounting(weeks.select("user_id", "week"))
        changed = growth.where(F.col("week") >= F.lit(min(touched))).select(*GROWTH_SCHEMA.fieldNames())
        write_shards(reliable_checkpoint(changed), result, "week")

    _run(spark, source, USER_EVENTS_SCHEMA, f"{out}/checkpoint", handle, max_files)
    stored = read_if_present(spark, result, GROWTH_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], "week date, wau bigint, retained bigint, new_user bigint, "
                                         "resurrected bigint, dormant bigint")
    return stored.select("week", "wau", "retained", "new_user", "resurrected", "dormant")


FLAT_DELTA = T.StructType([*USER_EVENTS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def stream_follow_up_rates(spark: SparkSession, source: str, out: str, names: Sequence[str],
                           max_files: int = 64) -> DataFrame:
    """Weekly follow-up rates over every arrived flat event of ``names``.

    Batches store their listed rows exactly once; the rates are then computed
    over all stored rows, so a late row that falls between two earlier rows
    changes which row follows which, as it should.
    """
    names = list(names)
    deltas = f"{out}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_delta(batch.where(F.col("event_name").isin(names) & F.col("user_id").isNotNull()
                                 & F.col("timestamp_micros").isNotNull()), deltas, batch_id)

    _run(spark, source, USER_EVENTS_SCHEMA, f"{out}/checkpoint", handle, max_files)
    stored = read_if_present(spark, deltas, FLAT_DELTA)
    if stored is None:
        stored = spark.createDataFrame([], FLAT_DELTA)
    return follow_up_rates(stored.drop("batch_id"), names)


SESSION_DELTA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("session", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("us", T.LongType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
PATH_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session", T.LongType()),
    T.StructField("event_name", T.StringType()), T.StructField("event_time", T.TimestampNTZType()),
    *[T.StructField(f"next_action{i}", T.StringType()) for i in range(1, 7)],
    T.StructField("steps", T.LongType()), T.StructField("bucket", T.LongType()),
])


def _bucket() -> F.Column:
    """The UTC day the session started: its id is the session start in epoch seconds.

    A day's delivery touches the sessions of that day and a few late ones, so
    a batch rebuilds the paths of a handful of days however long the history.
    NULL sessions share a bucket of their own.
    """
    return F.coalesce(F.floor(F.col("session") / F.lit(86_400)).cast("long"), F.lit(NULL_BUCKET))


def stream_session_paths(spark: SparkSession, source: str, out: str, names: Sequence[str] = ENGAGEMENT_EVENTS,
                         max_files: int = 64) -> DataFrame:
    """Session paths kept in a table partitioned by the session's start day.

    A batch stores its session events, then recomputes the paths of the
    days it touched from all stored events of those days and replaces
    just those day partitions.  Sessions whose events arrive over several
    files, or days late, are revised as their events land.
    """
    names = list(names)
    deltas, result = f"{out}/session_events", f"{out}/paths"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (session_event_rows(batch, names).select("user_id", "session", "event_name", "us")
                .distinct().withColumn("bucket", _bucket()))
        _write_delta(rows, deltas, batch_id, extra_partition="bucket")
        touched = [b for b in partition_values(rows, "bucket") if b is not None]
        if not touched:
            return
        events = read_if_present(spark, deltas, SESSION_DELTA).where(F.col("bucket").isin(touched))
        paths = format_paths(session_paths_us(distinct_session_events(events))).withColumn("bucket", _bucket())
        write_shards(reliable_checkpoint(paths.select(*PATH_SCHEMA.fieldNames())), result, "bucket")

    _run(spark, source, SESSION_EVENTS_SCHEMA, f"{out}/checkpoint", handle, max_files)
    stored = read_if_present(spark, result, PATH_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], PATH_SCHEMA).drop("bucket")
    return stored.drop("bucket")


VIEWER_DELTA = T.StructType([
    T.StructField("style_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
TRENDING_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("style_id", T.LongType()),
    T.StructField("viewers", T.LongType()), T.StructField("day", T.DateType()),
])


def stream_trending_styles(spark: SparkSession, source: str, out: str, k: int = 10, max_files: int = 64) -> DataFrame:
    """Each Seoul day's ``k`` styles with the most viewers, kept in a table partitioned by day.

    A batch stores who viewed what, then ranks the days it touched anew, so
    late views count on their own day and may push a style out of its list.
    Ties go to the smaller style.
    """
    deltas, result = f"{out}/viewers", f"{out}/trending"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.where("user_id is not null and timestamp_micros is not null").select(
            "style_id", "user_id", local_date("timestamp_micros").alias("day")).distinct()
        _write_delta(seen, deltas, batch_id, extra_partition="day")
        viewers = read_if_present(spark, deltas, VIEWER_DELTA)
        touched = partition_values(viewers.where(F.col("batch_id") == batch_id), "day") if viewers else []
        if touched:
            counts = (viewers.where(F.col("day").isin(touched)).select("day", "style_id", "user_id").distinct()
                      .groupBy("day", "style_id").agg(F.count(F.lit(1)).alias("viewers")))
            best = Window.partitionBy("day").orderBy(F.desc("viewers"), "style_id")
            top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            write_shards(reliable_checkpoint(top.select(*TRENDING_SCHEMA.fieldNames())), result, "day")

    _run(spark, source, STYLE_VIEWS_SCHEMA, f"{out}/checkpoint", handle, max_files)
    stored = read_if_present(spark, result, TRENDING_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], TRENDING_SCHEMA)
    return stored.select("day", "rank", "style_id", "viewers")


CART_EVENT_DELTA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("goods_no", T.LongType()),
    T.StructField("us", T.LongType()), T.StructField("ordered", T.BooleanType()), T.StructField("carted", T.BooleanType()),
    T.StructField("day", T.LongType()), T.StructField("batch_id", T.LongType()),
])
CART_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("goods_no", T.LongType()),
    T.StructField("us", T.LongType()), T.StructField("answered", T.BooleanType()), T.StructField("day", T.LongType()),
])
ARRIVED_DELTA = T.StructType([T.StructField("shard", T.StringType()), T.StructField("batch_id", T.LongType())])


def stream_abandoned_carts(spark: SparkSession, source: str, out: str, hours: int = 168, max_files: int = 64) -> DataFrame:
    """Articles that a user put in the cart and within ``hours`` neither ordered nor put there again.

    Every cart is kept, in a table partitioned by day, with whether it was
    answered.  A batch looks again at the carts of the days it touched and of
    the days shortly before, so a late order withdraws its cart.  Carts whose
    hours end after the last day delivered are still open and not returned.
    Keep to one value of ``hours`` for one ``out`` folder.
    """
    deltas, arrived, result = f"{out}/cart_events", f"{out}/arrived", f"{out}/carts"
    cart, span = SHOPPING_STEPS["carters"], -(-hours // 24)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name, us = F.col("name"), F.col("timestamp_micros")
        rows = (unnest_events(batch, [cart, ORDER_EVENT]).select("user_id", first_param("goods_no", "int_value").alias("goods_no"), us.alias("us"), "name")
                .where("user_id is not null and goods_no is not null and us is not null").groupBy("user_id", "goods_no", "us")
                .agg(F.bool_or(name == ORDER_EVENT).alias("ordered"), F.bool_or(name == cart).alias("carted"))
                .withColumn("day", time_bucket("us", MICROS_PER_DAY)))
        _write_delta(rows, deltas, batch_id, extra_partition="day")
        _write_delta(batch.agg(F.max("shard").alias("shard")), arrived, batch_id)
        events = read_if_present(spark, deltas, CART_EVENT_DELTA)
        touched = partition_values(events.where(F.col("batch_id") == batch_id), "day") if events else []
        if touched:
            again = sorted({day - k for day in touched for k in range(span + 1)})
            needed = sorted({day + k for day in again for k in range(span + 1)})
            moments = (events.where(F.col("day").isin(needed)).groupBy("user_id", "goods_no", "us", "day")
                       .agg(F.bool_or("ordered").alias("ordered"), F.bool_or("carted").alias("carted")))
            followed = attach_next(moments, ["user_id", "goods_no"], ["us"], ["us"], F.col("day"))
            soon = F.coalesce(F.col("next_us") - F.col("us") <= hours * MICROS_PER_HOUR, F.lit(False))
            carts = followed.where(F.col("carted") & F.col("day").isin(again)).withColumn("answered", F.col("ordered") | soon)
            write_shards(reliable_checkpoint(carts.select(*CART_SCHEMA.fieldNames())), result, "day")

    _run(spark, source, SESSION_EVENTS_SCHEMA, f"{out}/checkpoint", handle, max_files)
    carts, shards = read_if_present(spark, result, CART_SCHEMA), read_if_present(spark, arrived, ARRIVED_DELTA)
    if carts is None or shards is None:
        return spark.createDataFrame([], "user_id string, goods_no bigint, carted_at timestamp")
    last_day = F.to_date(F.lit(shards.agg(F.max("shard")).first()[0]), "yyyyMMdd")
    closed = local_date(F.col("us") + hours * MICROS_PER_HOUR) <= last_day
    return carts.where(~F.col("answered") & closed).select("user_id", "goods_no", F.timestamp_micros("us").alias("carted_at"))
