"""Column expressions: clocks, calendar weeks, hour bands, ages and event lists."""

from pathlens.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    SEOUL_OFFSET_HOURS,
    hours_crossed,
    local_date,
    local_wall,
    monday_of,
    parse_date,
    parse_datetime,
    shard_label,
    time_bucket,
    utc_wall,
    wall_micros,
    week_start,
)
from pathlens.functions.age import korean_age, parse_birth_year
from pathlens.functions.lists import (
    ACTIVITY_EVENTS,
    ENGAGEMENT_EVENTS,
    NAVIGATION_EVENTS,
    RETURN_EVENT,
    SESSION_KEY,
    split_names,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "SEOUL_OFFSET_HOURS",
    "hours_crossed",
    "local_date",
    "local_wall",
    "monday_of",
    "parse_date",
    "parse_datetime",
    "shard_label",
    "time_bucket",
    "utc_wall",
    "wall_micros",
    "week_start",
    "korean_age",
    "parse_birth_year",
    "ACTIVITY_EVENTS",
    "ENGAGEMENT_EVENTS",
    "NAVIGATION_EVENTS",
    "RETURN_EVENT",
    "SESSION_KEY",
    "split_names",
]
