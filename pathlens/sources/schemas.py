"""Declared schemas of the delivered tables.

Reading with a declared schema keeps ``shard`` a string (it is never inferred as
an integer), and the narrow variants of the nested schema let the Parquet reader
skip parameter fields a job does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

_VALUE_FIELDS = {
    "string_value": T.StringType(),
    "int_value": T.LongType(),
    "double_value": T.DoubleType(),
}


def app_events_schema(value_fields=("string_value", "int_value", "double_value"),
                      with_params: bool = True, with_platform: bool = True) -> T.StructType:
    """Schema of the nested bundles, optionally narrowed to the fields a job reads."""
    user_fields = [T.StructField("user_id", T.StringType())]
    if with_platform:
        user_fields.append(T.StructField("platform", T.StringType()))
    event_fields = [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp_micros", T.LongType()),
    ]
    if with_params:
        value = T.StructType([T.StructField(f, _VALUE_FIELDS[f]) for f in value_fields])
        param = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", value)])
        event_fields.append(T.StructField("params", T.ArrayType(param)))
    return T.StructType([
        T.StructField("user_dim", T.StructType(user_fields)),
        T.StructField("event_dim", T.ArrayType(T.StructType(event_fields))),
        T.StructField("shard", T.StringType()),
    ])


APP_EVENTS_SCHEMA = app_events_schema()
SESSION_EVENTS_SCHEMA = app_events_schema(("int_value",))
ARTICLE_EVENTS_SCHEMA = app_events_schema(("int_value", "double_value"))
SEARCH_EVENTS_SCHEMA = app_events_schema(("string_value", "int_value"))

USER_EVENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("timestamp_micros", T.LongType()),
    T.StructField("shard", T.StringType()),
])

NEW_USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("shard", T.StringType()),
])

USER_PROFILES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("string_value", T.StringType()),
    T.StructField("shard", T.StringType()),
])

PROFILE_CHANGES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("string_value", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("shard", T.StringType()),
])

STYLE_VIEWS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("style_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("dwell_msec", T.LongType()),
    T.StructField("timestamp_micros", T.LongType()),
    T.StructField("shard", T.StringType()),
])

SCHEMAS = {
    "app_events": APP_EVENTS_SCHEMA,
    "user_events": USER_EVENTS_SCHEMA,
    "new_users": NEW_USERS_SCHEMA,
    "user_profiles": USER_PROFILES_SCHEMA,
    "profile_changes": PROFILE_CHANGES_SCHEMA,
    "style_views": STYLE_VIEWS_SCHEMA,
}
