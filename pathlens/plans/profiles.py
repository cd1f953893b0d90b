"""User attributes over time: the periods each value held, and what held when an event happened."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.functions.age import parse_birth_year
from pathlens.functions.clock import local_date
from pathlens.operators.as_of import attach_as_of
from pathlens.operators.segments import MIN_AGE, OTHER_AGE_LABEL, WAU_AGE_BANDS, age_band_label
from pathlens.sources.merge import merge_by_shard, read_if_present

HISTORY_BUCKETS = 64
HISTORY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("string_value", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("opens", T.BooleanType()),
    T.StructField("bucket", T.IntegerType()),
])
TRACKED_ATTRIBUTES = ("birthyear", "membership_level", "push_opt_in")


def _history_updates(changes: DataFrame) -> DataFrame:
    return changes.select("user_id", "key", "string_value", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"),
                          F.lit(None).cast("boolean").alias("opens"),
                          F.pmod(F.xxhash64("user_id"), F.lit(HISTORY_BUCKETS)).cast("int").alias("bucket"))


def _history_reduce(rows: DataFrame) -> DataFrame:
    changes = rows.groupBy("bucket", "user_id", "key", "valid_from").agg(F.max("string_value").alias("string_value"))
    attribute = Window.partitionBy("bucket", "user_id", "key")
    in_order, backwards = attribute.orderBy("valid_from"), attribute.orderBy(F.desc("valid_from"))
    before = F.lag(F.struct("string_value")).over(in_order)
    changes = changes.withColumn("opens", before.isNull() | ~before["string_value"].eqNullSafe(F.col("string_value")))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    return changes.withColumn("valid_to", F.last(F.when(F.col("opens"), F.col("valid_from")), ignorenulls=True).over(later))


def profile_history(spark: SparkSession, profile_changes: DataFrame, target: str,
                    shards: Iterable[str] | None = None, batch: int = 64) -> DataFrame:
    """Merge changes of not yet merged shards into the stored history; return its periods.

    A period runs from the change that brought a new value to the next such
    change.  The table also keeps changes that repeat the value held
    (``opens`` is false): when a late change turns up before one, it becomes
    the start of a period of its own.  Of changes at one instant the greatest
    text counts.  Any order, split or repetition of deliveries gives the same
    table.
    """
    merge_by_shard(spark, profile_changes, f"{target}/table", f"{target}/merged_shards", "bucket",
                   _history_updates, _history_reduce, HISTORY_SCHEMA, shards, batch)
    table = read_if_present(spark, f"{target}/table", HISTORY_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], HISTORY_SCHEMA)
    return table.where("opens").drop("opens", "bucket")


def events_profile_as_of(user_events: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Every flat event with its user's tracked attributes and age group at that moment.

    An attribute is NULL where it was cleared or never set before the event.
    Age counts from the year of the event's Seoul date.
    """
    set_to = lambda name: F.when(F.count_if(F.col("key") == name) > 0,
                                 F.struct(F.max(F.when(F.col("key") == name, F.col("string_value"))).alias("value")))
    changes = (profile_changes.where(F.col("key").isin(list(TRACKED_ATTRIBUTES)))
               .groupBy("user_id", F.unix_micros("valid_from").alias("timestamp_micros"))
               .agg(*(set_to(name).alias(name) for name in TRACKED_ATTRIBUTES)))
    labelled = attach_as_of(user_events, changes, "user_id", "timestamp_micros", TRACKED_ATTRIBUTES)
    labelled = labelled.select(*user_events.columns, *(F.col(name)["value"].alias(name) for name in TRACKED_ATTRIBUTES))
    age = F.year(local_date("timestamp_micros")) - parse_birth_year("birthyear", strict=False) + 1
    return labelled.withColumn("age_group", F.when(age >= MIN_AGE, age_band_label(age, WAU_AGE_BANDS, OTHER_AGE_LABEL)))
