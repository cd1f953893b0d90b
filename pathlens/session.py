"""Where jobs keep what they write when the caller names no location.

Stored tables, merge state and stream checkpoints go under the shared folder
the cluster names in ``spark.checkpoint.dir``, never a machine-local
temporary folder.  Each input folder gets its own sub-folder, so jobs run over
different inputs never mix their state.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output location")
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the cluster's shared checkpoint folder.

    When the folder is named only in the session's ``spark.checkpoint.dir``
    setting, it is handed to the SparkContext first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the shared checkpoint folder and read back.

    Unlike the rows of ``df.checkpoint()``, those of large tables are stored
    compressed, by column.
    """
    path = f"{checkpoint_root(df.sparkSession)}/pathlens/checkpoints/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_key(folder: str) -> str:
    """A short stable name for an input folder."""
    norm = folder if "://" in folder else os.path.abspath(folder)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, folder: str, *parts: str) -> str:
    """``<checkpoint root>/pathlens/<input key>/<parts...>``."""
    return "/".join([checkpoint_root(spark), "pathlens", input_key(folder), *parts])
