"""Intermediate tables in the folder that every executor shares, and joins with sides of a checked size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`; a local session without one gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Writes the rows to the shared folder and reads them back, so that lost executors cost no recomputation."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one computation, which removes each as soon as nothing reads it any more."""

    def __init__(self) -> None:
        self._held: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame) -> DataFrame:
        """Like `stored`, for rows that are needed for a while only."""
        path = shared_folder(df.sparkSession)
        df.write.parquet(path)
        self._held.append((df.sparkSession.read.schema(df.schema).parquet(path), path))
        return self._held[-1][0]

    def remove(self, table: DataFrame) -> None:
        """Deletes a table that this object has stored; others are left alone."""
        for df, path in [x for x in self._held if x[0] is table]:
            folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
        self._held = [x for x in self._held if x[0] is not table]

    def clear(self) -> None:
        for df, _ in list(self._held):
            self.remove(df)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000, size: int = 32 << 20) -> DataFrame:
    """The slim side of a join, stored, and broadcast when it is small; Spark decides otherwise.

    Small is at most `rows` rows whose values, written out as text, take at most `size` bytes.
    """
    df = stored(df)
    if df.count() > rows:
        return df
    taken = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if taken <= size else df
