"""Ordered-sequence primitives that stay balanced when one key is huge.

A plain ``Window.partitionBy(user)`` sends every row of a user to one task, and
one in-house account can hold a large share of all events.  The functions here
split each key's sequence into time buckets (an hour by default) and partition
by ``(key, bucket)`` instead.  Only the first and last row of each bucket go on
to a window over the whole key.  No join of the large side is needed and no
group is ever collected whole.

The bucket column must never decrease along the sort order of the sequence;
:func:`pathlens.functions.time_bucket` of the leading time column satisfies this,
NULL times included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.sources.scan import deal_out

_B = "__bucket"


def _ordering(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def attach_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                bucket: Column, names: Sequence[str] | None = None,
                has_next: str | None = None) -> DataFrame:
    """Add, to every row, the ``carry`` values of the next row of its key.

    Rows are ordered by ``order`` (ascending, NULLs first) within ``keys``
    (NULL keys form a group).  ``names`` are the new columns, ``next_<col>`` by
    default; they are NULL for the last row of a key.  ``has_next`` optionally
    names a boolean column telling whether a next row exists at all.

    One window over ``(keys, bucket)`` finds the next row inside the bucket.
    Only the first and last row of each bucket go on to a second window over
    ``keys``, where each bucket's last row meets the first row of the next
    non-empty bucket.  Both windows read the same shuffle of the rows, so the
    input is scanned and shuffled once.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    names = list(names) if names else [f"next_{c}" for c in carry]
    carry_struct = F.struct(*[F.col(c).alias(f"c{j}") for j, c in enumerate(carry)])

    rows = df.withColumn(_B, bucket).withColumn("__carry", carry_struct)
    in_bucket = Window.partitionBy(*keys, _B).orderBy(*_ordering(order))
    win = rows.select("*", F.lead("__carry").over(in_bucket).alias("__next"),
                      F.lag(F.lit(True)).over(in_bucket).isNull().alias("__first"))
    inside = win.where(F.col("__next").isNotNull())
    # Per bucket: its first row, then its last (one row when they coincide).
    edges = (win.where(F.col("__next").isNull() | F.col("__first"))
             .withColumn("__last", F.col("__next").isNull()))
    edges = deal_out(edges, *keys)
    across_buckets = Window.partitionBy(*keys).orderBy(F.col(_B).asc_nulls_first(), F.col("__last").asc())
    across = (edges.withColumn("__next", F.lead("__carry").over(across_buckets))
              .where(F.col("__last")).drop("__last"))
    out = inside.unionByName(across)
    extra = [F.col(f"__next.c{j}").alias(n) for j, n in enumerate(names)]
    if has_next:
        extra.append(F.col("__next").isNotNull().alias(has_next))
    return out.select(*df.columns, *extra)
