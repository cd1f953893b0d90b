"""What users are like: weekly features for models, and groups of users with like tastes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.clock import MICROS_PER_HOUR, SEOUL_OFFSET_HOURS, date_literal, local_date, monday_of, naive_micros
from pathlens.plans.shopping import ORDER_EVENT
from pathlens.session import reliable_checkpoint
from pathlens.sources.scan import deal_out

LATEST_ATTRIBUTES = ("membership_level", "push_opt_in")
WEEKS_BACK = 4


def _known_week(us: Column) -> Column:
    """The first week by whose end a row had both happened and been delivered."""
    return monday_of(F.greatest(local_date(us), F.to_date("shard", "yyyyMMdd")))


def _weeks(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week")


def _recent(facts: DataFrame, last_week: Column) -> DataFrame:
    """Repeats each fact for the weeks in which it is both known and in the last four weeks."""
    until = F.least(F.date_add(monday_of("day"), 7 * (WEEKS_BACK - 1)), last_week)
    return facts.where(F.col("known") <= until).select("*", _weeks(F.col("known"), until))


def user_week_features(user_events: DataFrame, style_views: DataFrame, new_users: DataFrame, profile_changes: DataFrame, last_week) -> DataFrame:
    """One row per user and week up to ``last_week`` (a Monday) with what was known of the user at the week's end.

    A row of any table is known from the week in which it had happened and been
    delivered; later deliveries therefore never alter an earlier week, and
    models can be trained on past weeks without seeing their future.  Users
    appear from the first week with a known event on.  Events, orders and
    styles are counted over four weeks, each fact going to the four weeks at
    most that count it, so no window spans a user's events.
    """
    last_week = date_literal(last_week)
    at = F.col("timestamp_micros")
    events = user_events.where("user_id is not null and timestamp_micros is not null").withColumn("known", _known_week(at))
    days = deal_out(events.withColumn("day", local_date(at)), "user_id", "day").groupBy("user_id", "day").agg(F.min("known").alias("known"))
    orders = (events.where(F.col("event_name") == ORDER_EVENT).groupBy("user_id", at).agg(F.min("known").alias("known"))
              .withColumn("day", local_date(at)))
    views = style_views.where("user_id is not null and timestamp_micros is not null").withColumn("day", local_date(at))
    styles = deal_out(views, "user_id", "style_id", "day").groupBy("user_id", "style_id", "day").agg(F.min(_known_week(at)).alias("known"))

    counted = ("active_days", "orders", "styles")
    ones = lambda rows, name: rows.select("user_id", "week", *(F.lit(int(c == name)).cast("long").alias(c) for c in counted))
    seen = deal_out(_recent(styles, last_week).select("user_id", "week", "style_id"), "user_id", "week", "style_id").distinct()
    facts = (ones(_recent(days, last_week), "active_days").unionByName(ones(_recent(orders, last_week), "orders"))
             .unionByName(ones(seen, "styles")))
    counts = deal_out(facts, "user_id", "week").groupBy("user_id", "week").agg(*(F.sum(c).alias(c) for c in counted))

    signed = F.unix_micros("created_at")
    signups = new_users.select(F.col("id").cast("string").alias("user_id"), _known_week(signed).alias("known"), local_date(signed).alias("signup"))
    changed = F.unix_micros("valid_from")
    changes = profile_changes.where(F.col("key").isin(list(LATEST_ATTRIBUTES)) & F.col("valid_from").isNotNull()).select(
        "user_id", _known_week(changed).alias("known"),
        *(F.when(F.col("key") == name, F.struct(changed.alias("us"), "string_value")).alias(name) for name in LATEST_ATTRIBUTES))
    news = (days.groupBy("user_id", "known").agg(F.max("day").alias("last_day")).unionByName(signups, True).unionByName(changes, True)
            .where(F.col("known") <= last_week).groupBy("user_id", "known")
            .agg(F.max("last_day").alias("last_day"), F.min("signup").alias("signup"), *(F.max(name).alias(name) for name in LATEST_ATTRIBUTES)))
    in_order = Window.partitionBy("user_id").orderBy("known")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = news.select("user_id", "known", F.coalesce(F.date_sub(F.lead("known").over(in_order), 7), last_week).alias("until"),
                       F.max("last_day").over(so_far).alias("last_day"), F.min("signup").over(so_far).alias("signup"),
                       *(F.max(name).over(so_far)["string_value"].alias(name) for name in LATEST_ATTRIBUTES))
    held = held.where("last_day is not null").select("*", _weeks(F.col("known"), F.col("until")))
    sunday = F.date_add("week", 6)
    return held.join(counts, ["user_id", "week"], "left").select(
        "week", "user_id", F.datediff(sunday, "last_day").alias("days_since_last"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counted),
        F.datediff(sunday, "signup").alias("days_since_signup"), *LATEST_ATTRIBUTES)


def _nearest(taste: Column, centres: list[np.ndarray]) -> Column:
    """The number, from 1, of the nearest centre."""
    def distance(centre: np.ndarray) -> Column:
        squares = F.zip_with(taste, F.array(*(F.lit(float(x)) for x in centre)), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

    return F.array_min(F.array(*(F.struct(distance(c).alias("far"), F.lit(i).alias("segment")) for i, c in enumerate(centres, 1))))["segment"]


def taste_segments(style_views: DataFrame, week, k: int = 8, least_share: float = 0.01, prior: float = 2.0) -> DataFrame:
    """Up to ``k`` groups of users who look at the same topics, from the views before ``week`` (a Monday).

    A user's taste is the share of each topic among their views, drawn towards
    the average as if they had ``prior`` more views of an average user.  Tastes
    are grouped by k-means.  A group with under ``least_share`` of the users is
    given up and its users join the nearest other one.  The names of the topics,
    a short fixed list, go to the driver, and so do the groups' centres.
    """
    if not 1 <= k <= 1 / least_share:
        raise ValueError("k groups cannot all hold the least share of users")
    start = naive_micros(week) - SEOUL_OFFSET_HOURS * MICROS_PER_HOUR
    views = style_views.where(F.col("user_id").isNotNull() & F.col("topic").isNotNull() & (F.col("timestamp_micros") < start))
    looks = reliable_checkpoint(views.select("user_id", "style_id", "topic", "timestamp_micros").distinct()
                                .groupBy("user_id", "topic").agg(F.count(F.lit(1)).alias("n")))
    totals = looks.groupBy("topic").agg(F.sum("n").alias("n")).orderBy("topic").collect()
    if not totals:
        return looks.select("user_id", F.lit(1).alias("segment"))
    everything = sum(r["n"] for r in totals)
    seen = F.map_from_entries(F.collect_list(F.struct("topic", "n")))
    share = lambda r: (F.coalesce(F.try_element_at("seen", F.lit(r["topic"])), F.lit(0)) + prior * r["n"] / everything) / (F.col("total") + prior)
    tastes = reliable_checkpoint(looks.groupBy("user_id").agg(seen.alias("seen"), F.sum("n").alias("total"))
                                 .select("user_id", F.array(*map(share, totals)).alias("taste")))
    centres = KMeans(k=k, seed=1, maxIter=30).fit(tastes.select(array_to_vector("taste").alias("features"))).clusterCenters() if k > 1 else [np.zeros(len(totals))]
    sizes = dict(map(tuple, tastes.groupBy(_nearest(F.col("taste"), centres)).count().collect()))
    centres = [c for i, c in enumerate(centres, 1) if sizes.get(i, 0) >= least_share * sum(sizes.values())]
    return tastes.select("user_id", _nearest(F.col("taste"), centres).alias("segment"))
