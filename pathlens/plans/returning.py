"""Who comes back, who buys first when, and whom to call back."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, SEOUL_OFFSET_HOURS, local_date, monday_of, naive_micros, parse_date
from pathlens.functions.lists import ACTIVITY_EVENTS
from pathlens.operators.segments import age_groups_wau
from pathlens.plans.shopping import ORDER_EVENT

PUSH_EVENT = "open_marketing_push"
CONSENT_KEY = "push_opt_in"


def _seoul_midnight(day) -> int:
    """Epoch microseconds of a date's 00:00 in Seoul."""
    return naive_micros(day) - SEOUL_OFFSET_HOURS * MICROS_PER_HOUR


def _visits(user_events: DataFrame, names: Sequence[str]) -> DataFrame:
    return user_events.where(F.col("event_name").isin(list(names)) & F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull())


def time_to_first_order(new_users: DataFrame, user_events: DataFrame, profiles: DataFrame, first_day, last_day, as_of) -> DataFrame:
    """Per age group and day since signup: who had not ordered before, who ordered then, and the share still without an order.

    Covers signups from ``first_day`` to ``last_day`` (Seoul dates).  A user
    without an order by the end of ``last_day`` counts as at risk for the whole
    days seen and then leaves without having ordered, so that recent signups do
    not pull the curve down (the Kaplan-Meier estimate).  Days without an order
    have rows too.
    """
    start, end = _seoul_midnight(first_day), _seoul_midnight(parse_date(last_day) + _dt.timedelta(days=1))
    signups = (new_users.groupBy(F.col("id").cast("string").alias("user_id")).agg(F.unix_micros(F.min("created_at")).alias("signup"))
               .where((F.col("signup") >= start) & (F.col("signup") < end)))
    orders = _visits(user_events, [ORDER_EVENT]).where(F.col("timestamp_micros") < end).select(F.col("user_id").alias("buyer"), F.col("timestamp_micros").alias("us"))
    found = signups.join(orders, (F.col("user_id") == F.col("buyer")) & (F.col("us") >= F.col("signup")), "left").groupBy("user_id", "signup").agg(F.min("us").alias("us"))
    span = F.floor((F.coalesce("us", F.lit(end)) - F.col("signup")) / MICROS_PER_DAY).cast("int")
    groups = age_groups_wau(profiles, as_of).select("user_id", "age_group").distinct()
    spans = (found.select("user_id", span.alias("day"), F.col("us").isNotNull().alias("bought")).join(groups, "user_id")
             .groupBy("age_group", "day").agg(F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("ordered")))
    days = spans.groupBy("age_group").agg(F.max("day").alias("last")).select("age_group", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    in_order = Window.partitionBy("age_group").orderBy("day")
    curve = days.join(spans, ["age_group", "day"], "left").select(
        "age_group", "day", F.sum("users").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce("ordered", F.lit(0)).cast("long").alias("ordered"))
    kept = F.product(1 - F.col("ordered") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return curve.withColumn("not_ordered", kept)


def push_return_effect(user_events: DataFrame, last_day, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Whether visitors who open a marketing push return the next week more often than like visitors who open none.

    Visitors are alike when they came on equally many days of the week and of
    the week before.  Openers without anyone alike are counted but not
    compared.  Covers the weeks whose next week ended by ``last_day``.  A
    user's week is first reduced to a set of weekdays, so that a busy account
    weighs no more than others in the shuffle.
    """
    day = local_date("timestamp_micros")
    weekday = F.call_function("shiftleft", F.lit(1), F.weekday(day))
    weeks = _visits(user_events, names).groupBy("user_id", monday_of(day).alias("week")).agg(
        F.bit_count(F.bit_or(weekday)).alias("days"), F.bool_or(F.col("event_name") == PUSH_EVENT).alias("opener"))
    own = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag(F.struct("week", "days")).over(own), F.lead("week").over(own)
    weeks = weeks.select("week", "days", "opener", F.when(before["week"] == F.date_sub("week", 7), before["days"]).otherwise(0).alias("days_before"),
                         F.coalesce(after == F.date_add("week", 7), F.lit(False)).alias("back"))
    opener, back = F.col("opener"), F.col("back")
    alike = weeks.where(F.date_add("week", 13) <= F.lit(parse_date(last_day))).groupBy("week", "days", "days_before").agg(
        F.count_if(opener).alias("openers"), F.count_if(~opener).alias("rest"),
        F.count_if(opener & back).alias("openers_back"), F.count_if(~opener & back).alias("rest_back"))
    compared = F.when(F.col("rest") > 0, F.col("openers")).otherwise(0)
    expected = F.when(F.col("rest") > 0, F.col("openers") * F.col("rest_back") / F.col("rest"))
    sums = alike.groupBy("week").agg(F.sum("openers").alias("openers"), F.sum(compared).alias("matched"),
                                     F.sum(F.when(F.col("rest") > 0, F.col("openers_back"))).alias("returned"), F.sum(expected).alias("expected"))
    return sums.select("week", "openers", "matched", F.try_divide("returned", "matched").alias("return_rate"),
                       F.try_divide("expected", "matched").alias("expected_rate"))


def _most(counts: DataFrame, value: str) -> DataFrame:
    """Each user's value with the greatest ``n``; of equal ones the smallest."""
    best = F.min_by(value, F.struct(-F.col("n"), F.col(value)))
    return counts.groupBy("user_id").agg(best.alias(value))


def winback_push_list(user_events: DataFrame, profile_changes: DataFrame, style_views: DataFrame, week,
                      names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Users to call back in ``week`` (a Monday): here two weeks ago, not last week, and willing to get pushes.

    Each comes with the Seoul hour of most of their visits and the topic they
    looked at most.  Consent is the latest choice; where several were made at
    one instant, all must be a yes.  Only what happened before the week counts.
    """
    start = _seoul_midnight(week)
    past = F.col("timestamp_micros") < start
    visits = _visits(user_events, names).where(past)
    last = F.max("timestamp_micros")
    dormant = visits.groupBy("user_id").agg(last.alias("last")).where(
        (F.col("last") >= start - 14 * MICROS_PER_DAY) & (F.col("last") < start - 7 * MICROS_PER_DAY)).select("user_id")
    refused = F.when(F.col("string_value").eqNullSafe("true"), 0).otherwise(1)
    choices = profile_changes.where((F.col("key") == CONSENT_KEY) & (F.unix_micros("valid_from") < start))
    willing = (choices.groupBy("user_id").agg(F.max(F.struct("valid_from", refused.alias("refused"))).alias("latest"))
               .where("latest.refused = 0").select("user_id"))
    chosen = dormant.join(willing, "user_id", "left_semi")

    hour = F.floor(F.pmod(F.col("timestamp_micros") + SEOUL_OFFSET_HOURS * MICROS_PER_HOUR, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")
    hours = (visits.join(chosen, "user_id", "left_semi").select("user_id", "event_name", "timestamp_micros").distinct()
             .groupBy("user_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    views = style_views.where(past & F.col("topic").isNotNull() & F.col("style_id").isNotNull()).select("user_id", "style_id", "topic", "timestamp_micros")
    topics = views.join(chosen, "user_id", "left_semi").distinct().groupBy("user_id", "topic").agg(F.count(F.lit(1)).alias("n"))
    return _most(hours, "hour").join(_most(topics, "topic"), "user_id", "left")
