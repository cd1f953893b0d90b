"""Idempotent merges into partitioned Parquet tables.

A merge reads only the stored partitions that the new rows touch, combines
them with the new rows by a commutative, idempotent reduction (a minimum, a
maximum, a distinct), cuts the lineage with a reliable ``checkpoint()`` and
writes the result back with dynamic partition overwrite.  Other partitions are
not read or rewritten.  Because the reduction is idempotent, merging the same
input twice, or in another order, gives the same table, and a run stopped at
any point can simply be run again.

A small log table records which deliveries have been merged, each as its shard
and a fingerprint of its rows; it is appended only after the data write has
committed. A resumed run skips exactly what is already in the table, and a shard
that was delivered again with other rows is merged again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pathlens.session import reliable_checkpoint
from pathlens.sources.load import write_shards

LOG_SCHEMA = T.StructType([T.StructField("shard", T.StringType()),
                           T.StructField("delivery", T.StringType()),
                           T.StructField("merged_at", T.TimestampType())])


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return None


def partition_values(df: DataFrame, partition: str) -> list:
    """Distinct values of a partition column (as many as there are partitions)."""
    return [r[0] for r in df.select(partition).distinct().collect()]


def merge_partitions(spark: SparkSession, target: str, updates: DataFrame, partition: str,
                     reduce: Callable[[DataFrame], DataFrame], schema: T.StructType) -> None:
    """Fold ``updates`` into the stored partitions they touch."""
    touched = partition_values(updates, partition)
    if not touched:
        return
    current = read_if_present(spark, target, schema)
    rows = updates.select(*schema.fieldNames())
    if current is not None:
        present = [v for v in touched if v is not None]
        cond = F.col(partition).isin(present) if present else F.lit(False)
        if any(v is None for v in touched):
            cond = cond | F.col(partition).isNull()
        rows = current.where(cond).unionByName(rows)
    merged = reliable_checkpoint(reduce(rows).select(*schema.fieldNames()))
    write_shards(merged, target, partition)


def deliveries(source: DataFrame) -> dict[str, str]:
    """A fingerprint of each shard's rows, whatever their order."""
    digest = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)")))
    return {r["shard"]: r["delivery"] for r in source.groupBy("shard").agg(digest.alias("delivery")).collect()}


def merged_deliveries(spark: SparkSession, log_path: str) -> set[tuple[str, str]]:
    log = read_if_present(spark, log_path, LOG_SCHEMA)
    return set() if log is None else {(r[0], r[1]) for r in log.select("shard", "delivery").distinct().collect()}


def record_deliveries(spark: SparkSession, log_path: str, rows: list[tuple[str, str]]) -> None:
    if rows:
        (spark.createDataFrame(rows, "shard string, delivery string").withColumn("merged_at", F.current_timestamp())
         .write.mode("append").parquet(log_path))


def merge_by_shard(spark: SparkSession, source: DataFrame, target: str, log_path: str, partition: str,
                   prepare: Callable[[DataFrame], DataFrame], reduce: Callable[[DataFrame], DataFrame],
                   schema: T.StructType, shards: Iterable[str] | None = None, batch: int = 16) -> list[str]:
    """Merge ``shards`` of ``source``, by default those with rows not merged yet; return the shards merged now.

    ``prepare`` turns delivered rows into update rows of ``schema``; ``reduce``
    combines update rows with stored rows.
    """
    found = deliveries(source if shards is None else source.where(F.col("shard").isin(shards := list(shards))))
    done = merged_deliveries(spark, log_path) if shards is None else set()
    pending = sorted(s for s, delivery in found.items() if (s, delivery) not in done)
    for i in range(0, len(pending), batch):
        part = pending[i:i + batch]
        updates = prepare(source.where(F.col("shard").isin(part)))
        merge_partitions(spark, target, updates, partition, reduce, schema)
        record_deliveries(spark, log_path, [(s, found[s]) for s in part])
    return pending
