"""Models over the clickstream: Markov chains of navigation and engagement,
next-week churn, next-action prediction and age-group imputation.

Counting and feature building are Spark aggregates over all rows.  The two
Markov analyses then solve a system whose size is the number of event names
in their list (at most a few dozen states), which is collected and solved
with numpy; nothing proportional to the data reaches the driver.  The churn
and age models are trained with ``pyspark.ml``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.clock import local_date, parse_date, time_bucket, utc_wall, week_start
from pathlens.functions.lists import ACTIVITY_EVENTS, ENGAGEMENT_EVENTS
from pathlens.operators.events import session_events_us
from pathlens.operators.paths import SESSION_KEYS, collapse_repeats
from pathlens.operators.segments import age_groups_wau
from pathlens.operators.sequence import attach_next
from pathlens.sources.scan import deal_out

DAMPING = 0.85
ORDER_EVENT = "visit_order_complete"
END = "__end__"


def _bounded_collect(df: DataFrame, limit: int) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows, found more")
    return rows


def _transition_counts(app_events: DataFrame, names: Sequence[str], lo=None, hi=None) -> list:
    """Moves between consecutive collapsed session events, and to ``END`` after the last.

    One pass over the events; the result has at most ``(len(names) + 1) ** 2`` rows.
    """
    ev = session_events_us(app_events, names, lo, hi).where(F.col("user_id").isNotNull())
    nxt = attach_next(collapse_repeats(ev), SESSION_KEYS, ["us", "event_name"], ["event_name"], F.col("hour"),
                      names=["to_event"])
    moves = nxt.select(F.col("event_name").alias("from_event"), F.coalesce("to_event", F.lit(END)).alias("to_event"))
    return _bounded_collect(moves.groupBy("from_event", "to_event").count(), (len(names) + 1) ** 2)


def feed_markov_stationary(app_events: DataFrame, names: Sequence[str], lo=None, hi=None,
                           damping: float = DAMPING, tol: float = 1e-12) -> DataFrame:
    """Long-run share of feed visits under observed feed-to-feed moves, with restarts.

    pi(b) = (1 - damping) / n + damping * sum_a pi(a) P(a, b); states without
    outgoing moves leave uniformly.
    """
    names = list(dict.fromkeys(names))
    spark = app_events.sparkSession
    counts = _transition_counts(app_events, names, lo, hi)
    # Every collapsed event leaves to a next event or to the session's end, so
    # the sources of the counts are exactly the states.
    states = sorted({r["from_event"] for r in counts})
    if not states:
        return spark.createDataFrame([], "event_name string, probability double")
    counts = [r for r in counts if r["to_event"] != END]
    n = len(states)
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((n, n))
    for r in counts:
        m[idx[r["from_event"]], idx[r["to_event"]]] += r["count"]
    out = m.sum(axis=1, keepdims=True)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    pi = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = (1 - damping) / n + damping * pi @ p
        if np.abs(nxt - pi).sum() < tol:
            pi = nxt
            break
        pi = nxt
    pi = pi / pi.sum()
    return spark.createDataFrame([(s, float(pi[idx[s]])) for s in states], "event_name string, probability double")


def order_reach_probability(app_events: DataFrame, names: Sequence[str] = ENGAGEMENT_EVENTS,
                            target: str = ORDER_EVENT) -> DataFrame:
    """Probability that a session at each engagement step reaches ``target`` before it ends."""
    names = list(dict.fromkeys(names))
    counts = _transition_counts(app_events, names)
    spark = app_events.sparkSession
    states = sorted({r["from_event"] for r in counts} | {r["to_event"] for r in counts} - {END})
    if not states:
        return spark.createDataFrame([], "event_name string, reach_probability double")
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    m = np.zeros((n, n + 1))
    for r in counts:
        j = n if r["to_event"] == END else idx[r["to_event"]]
        m[idx[r["from_event"]], j] += r["count"]
    # Unknowns are r(a) for a != target; r(target) = 1 and r(END) = 0.
    free = [s for s in states if s != target]
    fidx = {s: i for i, s in enumerate(free)}
    a = np.eye(len(free))
    b = np.zeros(len(free))
    for s in free:
        row = m[idx[s]]
        total = row.sum()
        if total == 0:
            continue
        for t in states:
            prob = row[idx[t]] / total
            if t == target:
                b[fidx[s]] += prob
            else:
                a[fidx[s], fidx[t]] -= prob
    r = np.linalg.solve(a, b) if free else np.zeros(0)
    values = {s: float(min(1.0, max(0.0, r[fidx[s]]))) for s in free}
    if target in idx:
        values[target] = 1.0
    return spark.createDataFrame(sorted(values.items()), "event_name string, reach_probability double")


# --- next-week churn --------------------------------------------------------------------------

def _user_week_features(user_events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per identified user and active Seoul week: features known at the end of that week.

    Activity (the listed names) decides which user-weeks exist; events of any
    name count towards how many days the user was seen.  Events are reduced
    to one row per user and week before any window, so the per-user windows
    see at most one row per calendar week however busy the account.
    """
    timed = (user_events.where(F.col("user_id").isNotNull() & F.col("timestamp_micros").isNotNull())
             .select("user_id", "event_name", week_start("timestamp_micros").alias("week"),
                     local_date("timestamp_micros").alias("day")))
    listed = F.col("event_name").isin(list(names))
    weekly = timed.groupBy("user_id", "week").agg(
        F.sum(listed.cast("int")).alias("visits"), F.count_distinct("day").alias("all_days")
    ).where(F.col("visits") > 0)
    w = Window.partitionBy("user_id").orderBy("week")
    past4 = Window.partitionBy("user_id").orderBy(F.datediff("week", F.lit("1970-01-05").cast("date"))).rangeBetween(-21, 0)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        "user_id", "week",
        F.sum("all_days").over(past4).alias("all_days_4"),
        F.count(F.lit(1)).over(upto).alias("weeks_active_all"),
        F.lead("week").over(w).alias("next_week"))


# Days seen in the last four weeks and weeks active so far: on held-out weeks
# these two rank next-week churn as well as a dozen busier features, and
# generalise better when few users are active.
FEATURES = ["all_days_4", "weeks_active_all"]


def churn_next_week_model(user_events: DataFrame, last_week, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Chance that each user active in week ``last_week`` is inactive the week after.

    Trained by logistic regression on user-weeks up to ``last_week - 7`` days,
    whose label (inactive the following week) is known from rows up to
    ``last_week``; rows after ``last_week`` are never read.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    last = parse_date(last_week)
    visible = user_events.where(week_start("timestamp_micros") <= F.lit(last))
    feats = _user_week_features(visible, names)
    train = (feats.where(F.col("week") <= F.lit(last - _dt.timedelta(days=7)))
             .withColumn("label", F.coalesce(F.col("next_week") != F.date_add("week", 7), F.lit(True))
                         .cast("double")))
    score = feats.where(F.col("week") == F.lit(last))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    scored = model.transform(score)
    return scored.select("user_id", "week", vector_to_array("probability")[1].cast("double").alias("churn_probability"))


# --- next action ------------------------------------------------------------------------------

def next_action_model(app_events: DataFrame, test_week=None) -> DataFrame:
    """Predict each session event's successor from the two events before it.

    A second-order Markov model learned on training sessions, backing off to
    the first-order model, then to the most frequent successor overall.  The
    test sessions are those starting in ``test_week`` (its Monday), by default
    the last Seoul week that the delivered shards cover up to its Sunday, so
    events dated later by wrong clocks don't move it; all others train the model.
    """
    ev = session_events_us(app_events).where(F.col("user_id").isNotNull())
    keys, order = list(SESSION_KEYS), ["us", "event_name"]
    seq = attach_next(ev, keys, order, ["event_name", "us"], F.col("hour"), names=["nxt", "nxt_us"])
    seq = attach_next(deal_out(seq, *keys, "hour"), keys, order, ["nxt"], F.col("hour"), names=["nxt2"])
    newest = app_events.agg(F.to_date(F.max("shard"), "yyyyMMdd")).scalar()
    last_week = F.lit(parse_date(test_week)) if test_week else F.trunc(F.date_sub(newest, 6), "week")
    start = F.min("us").over(Window.partitionBy(*keys))
    seq = deal_out(seq, *keys).withColumn("is_test", F.coalesce(week_start(start) == last_week, F.lit(False)))
    train = seq.where(~F.col("is_test"))
    test = seq.where(F.col("is_test"))

    def best(df: DataFrame, ctx: list[str], target: str, alias: str) -> DataFrame:
        counts = df.where(F.col(target).isNotNull()).groupBy(*ctx, target).count()
        rank = F.row_number().over(Window.partitionBy(*ctx).orderBy(F.desc("count"), F.asc(target)))
        return counts.withColumn("r", rank).where(F.col("r") == 1).select(*ctx, F.col(target).alias(alias))

    order1 = best(train, ["event_name"], "nxt", "p1")
    order2 = best(train.where(F.col("nxt").isNotNull()), ["event_name", "nxt"], "nxt2", "p2") \
        .withColumnRenamed("event_name", "prev").withColumnRenamed("nxt", "cur")
    top = (train.where(F.col("nxt").isNotNull()).groupBy("nxt").count()
           .orderBy(F.desc("count"), "nxt").limit(1).select("nxt").scalar())
    # Every test event that has a successor, with the event before it (NULL for a session's first).
    shifted = test.where(F.col("nxt2").isNotNull()).select(
        *keys, F.col("event_name").alias("prev"), F.col("nxt").alias("cur"), F.col("nxt_us").alias("us"))
    firsts = (test.groupBy(*keys).agg(F.min(F.struct("us", "event_name", "nxt")).alias("f"))
              .where(F.col("f.nxt").isNotNull())
              .select(*keys, F.lit(None).cast("string").alias("prev"), F.col("f.event_name").alias("cur"),
                      F.col("f.us").alias("us")))
    rows = shifted.unionByName(firsts)
    pred = (rows.join(order2, ["prev", "cur"], "left")
            .join(order1.withColumnRenamed("event_name", "cur"), "cur", "left"))
    return pred.select(*keys, utc_wall("us").alias("event_time"), F.col("cur").alias("event_name"),
                       F.coalesce("p2", "p1", top).alias("predicted_next"))


# --- age-group imputation ---------------------------------------------------------------------

def age_group_imputation(user_events: DataFrame, profiles: DataFrame, as_of, style_views: DataFrame | None = None,
                         buckets: int = 64, reg_param: float = 0.02) -> DataFrame:
    """Age group for users without a recorded birth year, inferred from what they do.

    Each user is described by the share of each topic among the styles they
    looked at (or of each event name, where no views are given), hashed into
    ``buckets`` features; a multinomial logistic regression is trained on
    users with exactly one age group and applied to users who have none.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from pathlens.plans.quality import canonical_name

    seen = user_events.where(F.col("user_id").isNotNull())
    rows = (seen.select("user_id", canonical_name(F.col("event_name")).alias("name")) if style_views is None else
            style_views.where(F.col("user_id").isNotNull()).select("user_id", F.coalesce("topic", F.lit("")).alias("name")))
    users = seen.select("user_id").distinct()
    bucket = F.pmod(F.xxhash64("name"), F.lit(buckets)).cast("int")
    per = rows.groupBy("user_id", bucket.alias("bucket")).count().groupBy("user_id").pivot("bucket", list(range(buckets))).sum("count")
    per = users.join(per, "user_id", "left").na.fill(0)
    total = sum(F.col(f"`{i}`") for i in range(buckets))
    shares = per.select("user_id", *[(F.col(f"`{i}`") / F.greatest(total, F.lit(1))).alias(f"f{i}") for i in range(buckets)],
                        F.log1p(total).alias("f_total"))
    groups = age_groups_wau(profiles, as_of).groupBy("user_id").agg(
        F.min("age_group").alias("age_group"), F.count_distinct("age_group").alias("n"))
    known = shares.join(groups.where(F.col("n") == 1), "user_id")
    has_year = profiles.where((F.col("key") == "birthyear") & F.col("string_value").isNotNull()).select("user_id")
    unknown = shares.join(has_year, "user_id", "left_anti")
    cols = [f"f{i}" for i in range(buckets)] + ["f_total"]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    indexer = StringIndexer(inputCol="age_group", outputCol="label").fit(known)
    model = LogisticRegression(maxIter=100, regParam=reg_param, family="multinomial").fit(
        indexer.transform(assembler.transform(known)))
    labels = indexer.labels
    scored = model.transform(assembler.transform(unknown))
    label_expr = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select("user_id", label_expr.alias("age_group"),
                         F.array_max(vector_to_array("probability")).alias("confidence"))
