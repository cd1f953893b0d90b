"""Data-quality audits of the delivered tables.

They answer whether the reports can be trusted: how many events lack a session
key, how late and how often rows are delivered, which names are not in
canonical form, which users carry conflicting attributes.  All are grouped
aggregates with map-side partial aggregation; none needs a window or a join of
the large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.clock import local_date
from pathlens.functions.lists import SESSION_KEY
from pathlens.operators.events import unnest_events
from pathlens.operators.segments import BIRTHYEAR_KEY
from pathlens.sources.scan import deal_out


def _count(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def session_key_audit(app_events: DataFrame, key: str = SESSION_KEY) -> DataFrame:
    """Per shard, events without a usable session key; a shard without any event has a row of zeros."""
    ev = unnest_events(app_events)
    keyed = F.filter("params", lambda p: p["key"] == F.lit(key))
    n_keyed = F.coalesce(F.array_size(keyed), F.lit(0))
    values = F.array_distinct(F.filter(F.transform(keyed, lambda p: p["value"]["int_value"]), lambda v: v.isNotNull()))
    flags = ev.select(
        "shard",
        (F.coalesce(F.array_size("params"), F.lit(0)) == 0).alias("no_params"),
        (n_keyed == 0).alias("no_session_key"),
        ((n_keyed > 0) & F.forall(keyed, lambda p: p["value"]["int_value"].isNull())).alias("null_session"),
        (F.coalesce(F.array_size(values), F.lit(0)) >= 2).alias("multi_session"))
    counts = flags.groupBy("shard").agg(
        F.count(F.lit(1)).alias("events"), _count(F.col("no_params")).alias("no_params"),
        _count(F.col("no_session_key")).alias("no_session_key"),
        _count(F.col("null_session")).alias("null_session"),
        _count(F.col("multi_session")).alias("multi_session"))
    return app_events.select("shard").distinct().join(counts, "shard", "left").na.fill(0)


def multi_platform_users(app_events: DataFrame) -> DataFrame:
    """Users whose bundles report two or more distinct platform texts."""
    rows = app_events.where(F.col("user_dim.user_id").isNotNull()).select(
        F.col("user_dim.user_id").alias("user_id"), F.col("user_dim.platform").alias("platform"))
    per_user = rows.groupBy("user_id").agg(F.array_sort(F.collect_set("platform")).alias("platforms"),
                                           F.count(F.lit(1)).alias("bundles"))
    return per_user.where(F.size("platforms") >= 2)


def canonical_name(c) -> F.Column:
    """An event name lower-cased, with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def event_name_catalog(user_events: DataFrame) -> DataFrame:
    """Every delivered event name with volume, users and its canonical form."""
    per_user = user_events.groupBy("event_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_user.groupBy("event_name").agg(F.sum("n").cast("long").alias("rows"),
                                                  F.count("user_id").alias("users"))
    canon = canonical_name(F.col("event_name"))
    return per_name.select("event_name", "rows", "users", canon.alias("canonical"),
                           (F.col("event_name") == canon).alias("is_canonical"))


def profile_key_summary(profiles: DataFrame) -> DataFrame:
    """Rows, users, NULLs, distinct values and longest value per attribute key."""
    per_value = profiles.groupBy("key", "string_value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.char_length("string_value")).alias("chars"))
    by_value = per_value.groupBy("key").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("string_value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_values"),
        F.count("string_value").alias("distinct_values"),
        F.max("chars").cast("int").alias("max_chars"))
    users = profiles.select("key", "user_id").distinct().groupBy("key").agg(F.count("user_id").alias("users"))
    out = by_value.join(users, "key", "left")
    return out.select("key", "rows", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                      "null_values", "distinct_values", "max_chars")


def anonymous_event_share(app_events: DataFrame) -> DataFrame:
    """Per shard, bundles and events from users who were not logged in."""
    n_events = F.when(F.col("event_dim").isNull(), F.lit(0)).otherwise(F.size("event_dim")).cast("long")
    anon = F.col("user_dim.user_id").isNull()
    agg = app_events.groupBy("shard").agg(
        F.count(F.lit(1)).alias("bundles"), _count(anon).alias("anonymous_bundles"),
        F.sum(n_events).cast("long").alias("events"),
        F.sum(F.when(anon, n_events).otherwise(0)).cast("long").alias("anonymous_events"))
    share = F.when(F.col("events") > 0, F.col("anonymous_events") / F.col("events"))
    return agg.withColumn("anonymous_share", share.cast("double"))


def _lag_days(us_col: str) -> F.Column:
    return F.datediff(F.to_date(F.col("shard"), "yyyyMMdd"), local_date(us_col)).cast("int")


def shard_lateness(app_events: DataFrame, user_events: DataFrame) -> DataFrame:
    """Events per source, shard and delivery delay in days."""
    nested = (app_events.select("shard", F.explode("event_dim.timestamp_micros").alias("us"))
              .select(F.lit("app_events").alias("source"), "shard", _lag_days("us").alias("lag_days")))
    flat = user_events.select(F.lit("user_events").alias("source"), "shard",
                              _lag_days("timestamp_micros").alias("lag_days"))
    return (nested.unionByName(flat).groupBy("source", "shard", "lag_days")
            .agg(F.count(F.lit(1)).alias("events")))


def duplicate_deliveries(app_events: DataFrame, user_events: DataFrame, new_users: DataFrame) -> DataFrame:
    """Per source and shard, delivered rows, distinct rows and repeats."""
    def per_shard(df: DataFrame, source: str) -> DataFrame:
        # Equal rows meet by their hash, so that no task gathers the distinct rows of a whole file first.
        met = deal_out(df.withColumn("__hash", F.xxhash64(*df.columns)), "__hash")
        copies = met.groupBy(*met.columns).agg(F.count(F.lit(1)).alias("n"))
        return copies.groupBy("shard").agg(F.sum("n").cast("long").alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(source).alias("source"), "shard", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeats"))
    return (per_shard(app_events, "app_events").unionByName(per_shard(user_events, "user_events"))
            .unionByName(per_shard(new_users, "new_users")))


def birthyear_conflicts(profiles: DataFrame) -> DataFrame:
    """Users recorded with two or more distinct birth years."""
    rows = profiles.where((F.col("key") == F.lit(BIRTHYEAR_KEY)) & F.col("string_value").isNotNull())
    per_user = rows.groupBy("user_id").agg(F.array_sort(F.collect_set("string_value")).alias("years"),
                                           F.min("shard").alias("first_shard"),
                                           F.max("shard").alias("last_shard"))
    return per_user.where(F.size("years") >= 2)


def dedupe_user_events(user_events: DataFrame) -> DataFrame:
    """One row per distinct (user, name, time) with its earliest shard and copy count."""
    return user_events.groupBy("user_id", "event_name", "timestamp_micros").agg(
        F.min("shard").alias("shard"), F.count(F.lit(1)).alias("copies"))


def reconcile_event_exports(app_events: DataFrame, user_events: DataFrame) -> DataFrame:
    """Per Seoul day and event name, how many events both exports have and how many only one of them.

    An event is a user, a name in canonical form and an instant; repeated and
    late deliveries count once.
    """
    nested = unnest_events(app_events).select("user_id", canonical_name("name").alias("event_name"), "timestamp_micros",
                                              F.lit(True).alias("app"), F.lit(False).alias("flat"))
    flat = user_events.select("user_id", canonical_name("event_name").alias("event_name"), "timestamp_micros",
                              F.lit(False).alias("app"), F.lit(True).alias("flat"))
    events = (nested.unionByName(flat).where("user_id is not null and timestamp_micros is not null")
              .groupBy("user_id", "event_name", "timestamp_micros").agg(F.max("app").alias("app"), F.max("flat").alias("flat")))
    counts = events.groupBy(local_date("timestamp_micros").alias("day"), "event_name").agg(
        _count(F.col("app") & F.col("flat")).alias("in_both"), _count(~F.col("flat")).alias("only_app_events"),
        _count(~F.col("app")).alias("only_user_events"), F.count(F.lit(1)).alias("n"))
    return counts.withColumn("matched_share", F.col("in_both") / F.col("n")).drop("n")
