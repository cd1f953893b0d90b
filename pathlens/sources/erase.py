"""Erasure requests: removing users from every stored table.

Only shards that hold a listed user are rewritten.  A run that was stopped can
simply be started again: the shards it finished hold no listed user any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.session import stored_checkpoint
from pathlens.sources.load import clear_shards, set_aside_schema, write_shards
from pathlens.sources.merge import read_if_present
from pathlens.sources.schemas import SCHEMAS, USER_EVENTS_SCHEMA

OWNERS = {"app_events": "user_dim.user_id", "new_users": "cast(id as string)"}
"""Where a table names the user, if not in ``user_id``."""


def _erase(spark: SparkSession, path: str, schema, owner: str, users: DataFrame) -> list[tuple[str, int, int]]:
    """Remove the users from one stored table; return (shard, rows, removed rows) for each of its shards."""
    rows = read_if_present(spark, path, schema)
    if rows is None:
        return []
    rows = rows.withColumn("__owner", F.expr(owner))
    found = rows.select("shard", "__owner").join(users, F.col("__owner") == users["user_id"], "left")
    counts = [tuple(r) for r in found.groupBy("shard").agg(F.count(F.lit(1)), F.count("user_id")).collect()]
    losing = [shard for shard, _, gone in counts if gone]
    if losing:
        touched = rows.where(F.col("shard").isin(losing))
        # Spark replaces the shards only after all their new files are written, so they can be read until then.
        write_shards(touched.join(users, F.col("__owner") == users["user_id"], "left_anti").drop("__owner"), path)
        clear_shards(spark, path, [shard for shard, n, gone in counts if n == gone], schema)
    return counts


def erase_users(spark: SparkSession, root: str, users: DataFrame) -> DataFrame:
    """Remove the rows of ``users`` (``user_id`` as text) from all tables stored under ``root``.

    Ids are compared exactly; repeated, unknown and NULL ones have no effect,
    and anonymous rows stay.  Flat events are counted with those set aside at
    loading.  Returns one row per table: ``table_name``, ``rows_before``,
    ``rows_removed``, ``rows_after`` and ``shards_changed``.
    """
    # Read from files, the list has a known size, and Spark spares the tables a shuffle where it is short.
    users = stored_checkpoint(users.select(F.col("user_id").cast("string").alias("user_id")).where("user_id is not null").distinct())
    out = []
    for name, schema in SCHEMAS.items():
        path, owner = f"{root.rstrip('/')}/{name}", OWNERS.get(name, "user_id")
        counts = _erase(spark, path, schema, owner, users)
        if name == "user_events":
            counts += _erase(spark, f"{path}_quarantine", set_aside_schema(USER_EVENTS_SCHEMA), owner, users)
        before, gone = sum(c[1] for c in counts), sum(c[2] for c in counts)
        out.append((name, before, gone, before - gone, len({c[0] for c in counts if c[2]})))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint, shards_changed bigint")
