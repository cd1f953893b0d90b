"""Table schemas, scans and shard-range filters for the four event tables."""

from pathlens.sources.schemas import (
    APP_EVENTS_SCHEMA,
    NEW_USERS_SCHEMA,
    USER_EVENTS_SCHEMA,
    USER_PROFILES_SCHEMA,
    app_events_schema,
)
from pathlens.sources.scan import (
    Tables,
    scan_app_events,
    scan_new_users,
    scan_user_events,
    scan_user_profiles,
    shard_lookahead,
    shard_lookback,
    shard_range,
    table_path,
)

__all__ = [
    "APP_EVENTS_SCHEMA",
    "NEW_USERS_SCHEMA",
    "USER_EVENTS_SCHEMA",
    "USER_PROFILES_SCHEMA",
    "app_events_schema",
    "Tables",
    "scan_app_events",
    "scan_new_users",
    "scan_user_events",
    "scan_user_profiles",
    "shard_lookahead",
    "shard_lookback",
    "shard_range",
    "table_path",
]
