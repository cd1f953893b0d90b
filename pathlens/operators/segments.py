"""User segments from profile snapshots: birth years, Korean age and age groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.functions.age import korean_age, parse_birth_year

BIRTHYEAR_KEY = "birthyear"
MIN_AGE = 10

# Age bands of the feed-navigation report: (lowest age, highest age, label).
FEED_AGE_BANDS = (
    (10, 19, "10~19"),
    (20, 21, "20~21"),
    (22, 23, "22~23"),
    (24, 26, "24~26"),
    (27, 29, "27~29"),
    (30, None, "30+"),
)

# Age bands of the weekly-active-users report; ages above the last band are
# labelled OTHER_AGE_LABEL ("other").
WAU_AGE_BANDS = (
    (10, 19, "10~19"),
    (20, 21, "20~21"),
    (22, 23, "22~23"),
    (24, 26, "24~26"),
    (27, 40, "27~40"),
    (41, 60, "41~60"),
)
OTHER_AGE_LABEL = "기타"


def profile_attribute(profiles: DataFrame, key: str = BIRTHYEAR_KEY, alias: str = "birthyear") -> DataFrame:
    """Distinct ``(user_id, value)`` of one attribute key (exact match), all shards."""
    return (profiles.where(F.col("key") == F.lit(key))
            .select("user_id", F.col("string_value").alias(alias)).distinct())


def birthyear_values(profiles: DataFrame, as_of, strict: bool = True) -> DataFrame:
    """Distinct recorded birth years per user, with Korean age as of ``as_of``."""
    years = profile_attribute(profiles)
    return years.select("user_id", "birthyear",
                        korean_age(parse_birth_year("birthyear", strict), as_of).alias("kr_age"))


def age_band_label(age, bands, other: str | None = None):
    """Chain of ``CASE WHEN`` over ``bands``; ``other`` labels ages past the last band."""
    expr = None
    for lo, hi, label in bands:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def age_groups(profiles: DataFrame, as_of, bands=WAU_AGE_BANDS, other: str | None = OTHER_AGE_LABEL,
               min_age: int = MIN_AGE, strict: bool = True) -> DataFrame:
    """One row per distinct ``(user_id, birthyear)`` with age at least ``min_age``.

    Columns: ``user_id``, ``birthyear``, ``kr_age``, ``age_group``.  A user with
    two birth years has two rows, possibly in the same group.
    """
    ages = birthyear_values(profiles, as_of, strict).where(F.col("kr_age") >= min_age)
    return ages.withColumn("age_group", age_band_label(F.col("kr_age"), bands, other))


def age_groups_feed(profiles: DataFrame, as_of) -> DataFrame:
    return age_groups(profiles, as_of, FEED_AGE_BANDS, None)


def age_groups_wau(profiles: DataFrame, as_of) -> DataFrame:
    return age_groups(profiles, as_of, WAU_AGE_BANDS, OTHER_AGE_LABEL)


def latest_birth_year(profiles: DataFrame, strict: bool = True) -> DataFrame:
    """Each user's birth year from the newest snapshot holding one.

    NULL values are ignored; several values in that shard give the numerically
    largest year.  Columns: ``user_id``, ``birthyear`` (text), ``year`` (bigint).
    """
    rows = (profiles.where((F.col("key") == F.lit(BIRTHYEAR_KEY)) & F.col("string_value").isNotNull())
            .select("user_id", "shard", F.col("string_value").alias("birthyear"),
                    parse_birth_year("string_value", strict).alias("year")))
    best = F.max(F.struct("shard", "year", "birthyear")).alias("best")
    return rows.groupBy("user_id").agg(best).select(
        "user_id", F.col("best.birthyear").alias("birthyear"), F.col("best.year").alias("year"))


def latest_age_groups(profiles: DataFrame, as_of, bands=FEED_AGE_BANDS, other: str | None = None,
                      min_age: int = MIN_AGE) -> DataFrame:
    """One age group per user, from :func:`latest_birth_year`."""
    latest = latest_birth_year(profiles)
    ages = latest.select("user_id", "birthyear", korean_age(F.col("year"), as_of).alias("kr_age"))
    return (ages.where(F.col("kr_age") >= min_age)
            .withColumn("age_group", age_band_label(F.col("kr_age"), bands, other)))


def user_group_summary(groups: DataFrame) -> DataFrame:
    """Per user: the smallest group label and the number of group rows."""
    return groups.groupBy("user_id").agg(F.min("age_group").alias("age_group"),
                                         F.count(F.lit(1)).alias("group_rows"))


