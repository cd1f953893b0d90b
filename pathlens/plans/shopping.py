"""Articles, orders and styles: what brings buyers in, what is wanted together, what to show next."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pathlens.functions.clock import MICROS_PER_HOUR, SEOUL_OFFSET_HOURS, local_date, naive_micros, week_start
from pathlens.functions.lists import SESSION_KEY
from pathlens.operators.as_of import attach_as_of
from pathlens.operators.events import unnest_events
from pathlens.session import reliable_checkpoint

ORDER_EVENT = "visit_order_complete"
TOUCH_EVENTS = ("open_marketing_push", "open_deep_link", "open_with_app_link")
SEARCH_EVENT = "search_keyword"
# Who took which step with an article, from looking to buying.
SHOPPING_STEPS = {
    "viewers": "see_goods_detail",
    "savers": "click_add_wishlist",
    "carters": "click_goods_detail_add_cart",
    "buyers": ORDER_EVENT,
}


def first_param(key: str, field: str) -> Column:
    """The value of an event's first parameter with exactly this key."""
    return F.get(F.filter("params", lambda p: p["key"] == F.lit(key)), F.lit(0))["value"][field]


def _article_events(app_events: DataFrame, names: Sequence[str] | None) -> DataFrame:
    rows = unnest_events(app_events, names).where("user_id is not null and timestamp_micros is not null")
    return rows.select("user_id", "name", F.col("timestamp_micros").alias("us"), first_param("goods_no", "int_value").alias("goods_no"),
                       first_param("price", "double_value").alias("price"))


def order_attribution(app_events: DataFrame, hours: int = 168, touches: Sequence[str] = TOUCH_EVENTS) -> DataFrame:
    """Weekly orders, buyers and revenue by the touch that last brought the buyer in.

    An order belongs to the buyer's latest touch at or before it, in any
    session, if that is less than ``hours`` hours old, and to ``direct``
    otherwise.  Of touches at one instant the smallest name counts.  Orders and
    their lines count once however often they were delivered.
    """
    events = _article_events(app_events, [ORDER_EVENT, *touches])
    orders = (events.where(F.col("name") == ORDER_EVENT).select("user_id", "us", "goods_no", "price").distinct()
              .groupBy("user_id", "us").agg(F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue")))
    arrivals = (events.where(F.col("name").isin(list(touches))).groupBy("user_id", "us").agg(F.min("name").alias("name"))
                .select("user_id", "us", F.struct("us", "name").alias("touch")))
    found = attach_as_of(orders, arrivals, "user_id", "us", ["touch"], MICROS_PER_HOUR)
    recent = F.col("us") - F.col("touch.us") < hours * MICROS_PER_HOUR
    channel = F.when(recent, F.col("touch.name")).otherwise("direct")
    return found.groupBy(week_start("us").alias("week"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"), F.sum("revenue").alias("revenue"))


def goods_performance(app_events: DataFrame) -> DataFrame:
    """Weekly viewers, savers, carters, buyers and revenue of every article.

    An article has a row for each week in which somebody viewed, saved, carted
    or bought it.  ``conversion`` is the share of the week's viewers who also
    bought the article that week.  Events are dealt out by week, article and
    user for dropping copies and for finding what each user did; only one row
    for each of these goes on to the article's totals.
    """
    lines = _article_events(app_events, list(SHOPPING_STEPS.values())).where("goods_no is not null")
    bought = F.col("name") == ORDER_EVENT
    lines = lines.select(week_start("us").alias("week"), "goods_no", "user_id", "name", F.when(bought, F.col("us")).alias("us"),
                         F.when(bought, F.col("price")).alias("price"))
    lines = lines.repartition("week", "goods_no", "user_id").distinct()
    did = lines.groupBy("week", "goods_no", "user_id").agg(
        *(F.bool_or(F.col("name") == event).alias(who) for who, event in SHOPPING_STEPS.items()), F.sum("price").alias("spent"))
    totals = did.groupBy("week", "goods_no").agg(
        *(F.count_if(F.col(who)).alias(who) for who in SHOPPING_STEPS), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("viewers") & F.col("buyers")).alias("both"))
    return totals.select("week", "goods_no", *SHOPPING_STEPS, "revenue", F.try_divide("both", "viewers").alias("conversion"))


@F.pandas_udf(StringType())
def plain_term(terms: pd.Series) -> pd.Series:
    """Search terms in composed letters and lower case, with single blanks; NULL where nothing is left."""
    return terms.map(lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split()) or None, na_action="ignore")


def search_outcomes(app_events: DataFrame) -> DataFrame:
    """Per search term: searches, searchers, and the searches that led to an article, a cart or an order.

    A search leads to what happens in its session after it, until and including
    the moment of the session's next search.  Several terms searched at one
    instant share what follows.
    """
    outcomes = {"viewed": SHOPPING_STEPS["viewers"], "carted": SHOPPING_STEPS["carters"], "ordered": ORDER_EVENT}
    rows = unnest_events(app_events, [SEARCH_EVENT, *outcomes.values()]).where("user_id is not null and timestamp_micros is not null")
    sessions = F.filter("params", lambda p: (p["key"] == F.lit(SESSION_KEY)) & p["value"]["int_value"].isNotNull())
    rows = rows.select("user_id", "name", F.col("timestamp_micros").alias("us"), F.when(F.col("name") == SEARCH_EVENT, first_param("search_term", "string_value")).alias("term"),
                       F.explode(sessions).alias("p")).select(F.struct("user_id", F.col("p.value.int_value").alias("id")).alias("session"), "name", "us", "term")
    searches = reliable_checkpoint(rows.where(F.col("name") == SEARCH_EVENT).select("session", "us", plain_term("term").alias("term"))
                                   .where("term is not null").distinct())
    # A search holds from the next microsecond on, so what happens at its own instant belongs to the one before.
    moments = searches.select("session", "us").distinct().select("session", (F.col("us") + 1).alias("us"), F.col("us").alias("searched"))
    later = attach_as_of(rows.where(F.col("name") != SEARCH_EVENT).select("session", "us", "name"), moments, "session", "us", ["searched"], MICROS_PER_HOUR)
    led = later.where("searched is not null").groupBy("session", F.col("searched").alias("us")).agg(
        *(F.bool_or(F.col("name") == event).alias(what) for what, event in outcomes.items()))
    by_user = searches.join(led, ["session", "us"], "left").groupBy("term", "session.user_id").agg(
        F.count(F.lit(1)).alias("searches"), *(F.count_if(F.col(what)).alias(what) for what in outcomes))
    return by_user.groupBy("term").agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("searchers"),
                                       *(F.sum(what).alias(what) for what in outcomes))


def session_baskets(app_events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, session, goods)``: every article that an event of a labelled session names."""
    numbers = lambda key: F.array_distinct(F.filter(F.transform(F.filter("params", lambda p: p["key"] == F.lit(key)), lambda p: p["value"]["int_value"]),
                                                    lambda x: x.isNotNull()))
    rows = unnest_events(app_events).where("user_id is not null").select("user_id", numbers(SESSION_KEY).alias("sessions"), numbers("goods_no").alias("goods"))
    rows = rows.where((F.size("sessions") > 0) & (F.size("goods") > 0))
    return rows.select("user_id", "goods", F.explode("sessions").alias("session")).select("user_id", "session", F.explode("goods").alias("goods")).distinct()


def goods_affinity(app_events: DataFrame, part: int = 256) -> DataFrame:
    """Pairs of articles that share sessions, with confidence both ways and lift.

    The pairs of one basket are counted in parts of at most about ``part``
    articles on one side, so that a session that touched thousands of articles
    is worked on by many tasks.  Baskets with one article make no pairs and are
    not joined.
    """
    baskets = reliable_checkpoint(session_baskets(app_events))
    sizes = baskets.groupBy("user_id", "session").agg(F.count(F.lit(1)).alias("size"))
    totals = sizes.agg(F.count(F.lit(1)).alias("n"))
    counts = baskets.groupBy("goods").agg(F.count(F.lit(1)).alias("n"))

    parts = F.ceil(F.col("size") / part)
    shared = baskets.join(sizes.where("size > 1"), ["user_id", "session"])
    left = shared.select("user_id", "session", F.col("goods").alias("goods_a"), F.pmod(F.xxhash64("goods"), parts).alias("part"))
    right = shared.select("user_id", "session", F.col("goods").alias("goods_b"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    pairs = (left.join(right, ["user_id", "session", "part"]).where("goods_a < goods_b")
             .groupBy("goods_a", "goods_b").agg(F.count(F.lit(1)).alias("sessions")))
    named = lambda x: counts.select(F.col("goods").alias(f"goods_{x}"), F.col("n").alias(f"n_{x}"))
    pairs = pairs.join(named("a"), "goods_a").join(named("b"), "goods_b").crossJoin(F.broadcast(totals))
    return pairs.select("goods_a", "goods_b", "sessions", (F.col("sessions") / F.col("n_a")).alias("confidence_ab"),
                        (F.col("sessions") / F.col("n_b")).alias("confidence_ba"),
                        (F.col("sessions") * F.col("n") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def style_recommendations(style_views: DataFrame, week, n: int = 10, topics: int = 4, prior: float = 5.0) -> DataFrame:
    """``n`` styles for every user that they have not seen but others have, the best first.

    Learns from views before ``week`` (a Monday, 00:00 in Seoul).  A style is
    as good as its topic is to the user, times its share of the topic's
    viewers.  A topic's weight is the number of its styles that the user saw
    plus ``prior`` times its share among all users, so that new users get what
    most people like.  Candidates are the first unseen styles of the user's
    ``topics`` best topics and of all styles together.
    """
    start = naive_micros(week) - SEOUL_OFFSET_HOURS * MICROS_PER_HOUR
    seen = reliable_checkpoint(style_views.where(F.col("user_id").isNotNull() & (F.col("timestamp_micros") < start))
                               .groupBy("user_id", "style_id").agg(F.max("topic").alias("topic")))
    styles = seen.groupBy("style_id").agg(F.max("topic").alias("topic"), F.count(F.lit(1)).alias("viewers"))
    shares = (styles.where("topic is not null").groupBy("topic").agg(F.sum("viewers").alias("topic_viewers"))
              .crossJoin(F.broadcast(styles.agg(F.sum("viewers").alias("all_viewers")))))
    scored = styles.join(F.broadcast(shares), "topic", "left")
    # Every style stands in its topic's list and, under a list without a name, among all styles.
    lists = reliable_checkpoint(scored.select(
        "style_id", "topic", "viewers", (F.col("viewers") / F.col("topic_viewers")).alias("share"),
        (prior * F.col("topic_viewers") / F.col("all_viewers")).alias("base"), F.explode(F.array_distinct(F.array(F.lit(""), F.coalesce("topic", F.lit(""))))).alias("list")))
    ranked = reliable_checkpoint(_ranks(lists))

    users = seen.select("user_id").distinct()
    tastes = seen.where("topic is not null").groupBy("user_id", "topic").agg(F.count(F.lit(1)).alias("looks"))
    best = Window.partitionBy("user_id").orderBy(F.desc("looks"), "topic")
    wanted = (tastes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= topics).select("user_id", F.col("topic").alias("list"))
              .unionByName(users.select("user_id", F.lit("").alias("list"))))

    # A seen style pushes the list's end back only while fewer than n unseen ones stand before it.
    own = seen.select("user_id", "style_id").join(ranked.select("style_id", "list", "rank"), "style_id")
    in_list = Window.partitionBy("user_id", "list").orderBy("rank")
    passed = (own.withColumn("before", F.row_number().over(in_list)).where(F.col("rank") - F.col("before") < n)
              .groupBy("user_id", "list").agg(F.collect_list("rank").alias("passed")))
    ranks = F.array_except(F.sequence(F.lit(1), F.lit(n) + F.size("passed")), F.col("passed"))
    places = (wanted.join(passed, ["user_id", "list"], "left").withColumn("passed", F.coalesce("passed", F.array().cast("array<int>")))
              .select("user_id", "list", F.explode(ranks).alias("rank")))
    found = _at_ranks(places, ranked).select("user_id", "style_id", "topic", "share", "base", "viewers").distinct()
    found = found.join(tastes, ["user_id", "topic"], "left")
    score = F.coalesce((F.coalesce("looks", F.lit(0)) + F.col("base")) * F.col("share"), F.lit(0.0))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("viewers"), "style_id")
    return found.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user_id", "rank", "style_id")


def _ranks(lists: DataFrame, parts: int = 1024) -> DataFrame:
    """Adds each style's place in its list, most viewers first, ties in a fixed order.

    Styles with equally many viewers are dealt into ``parts``; the parts are
    counted first and only their own styles sorted, so no task sorts a list.
    """
    lists = lists.withColumn("part", F.pmod(F.xxhash64("style_id"), F.lit(parts)))
    sizes = lists.groupBy("list", "viewers", "part").agg(F.count(F.lit(1)).alias("n"))
    more = Window.partitionBy("list").orderBy(F.desc("viewers"), "part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("list", "viewers", "part", F.coalesce(F.sum("n").over(more), F.lit(0)).alias("ahead"))
    alike = Window.partitionBy("list", "viewers", "part").orderBy("style_id")
    return (lists.join(sizes, ["list", "viewers", "part"])
            .withColumn("rank", (F.col("ahead") + F.row_number().over(alike)).cast("int")).drop("ahead", "part"))


def _at_ranks(places: DataFrame, ranked: DataFrame, head: int = 100) -> DataFrame:
    """The styles at the wanted places. Nearly all users want the same few heads of lists, which are broadcast."""
    top = F.col("rank") <= head
    return (places.where(top).join(F.broadcast(ranked.where(top)), ["list", "rank"])
            .unionByName(places.where(~top).join(ranked.where(~top), ["list", "rank"])))
