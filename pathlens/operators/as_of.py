"""What held at a moment: values that change over time, attached to events.

Users are joined by time slots, so that one account with a large share of all
events is spread over as many tasks as it has slots.  A slot holds the state at
its start and the changes within it; an event therefore meets one or a few
states, never the whole history of its user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlens.functions.clock import MICROS_PER_DAY, time_bucket


def attach_as_of(rows: DataFrame, changes: DataFrame, key: str, time: str, values: Sequence[str],
                 slot_us: int = MICROS_PER_DAY) -> DataFrame:
    """Add to every row the latest of each of ``values`` that was set not after the row's time.

    Both inputs have ``key`` and ``time`` (epoch microseconds); ``changes`` has
    one row per key and time, with NULL in the columns that did not change then.
    (Wrap a value in a struct to tell "set to NULL" from "not changed".)  Every
    row stays exactly once; rows with a NULL key or time get NULLs.
    """
    values = list(values)
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    used = rows.where(known).select(key, time_bucket(time, slot_us).alias("__slot")).distinct()
    starts = used.select(F.col(key).alias("__key"), "__slot", (F.col("__slot") * slot_us).alias("__from"), F.lit(False).alias("__set"),
                         *(F.lit(None).cast(changes.schema[v].dataType).alias(v) for v in values))
    sets = changes.where(known).select(F.col(key).alias("__key"), time_bucket(time, slot_us).alias("__slot"), F.col(time).alias("__from"),
                                       F.lit(True).alias("__set"), *values)
    in_order = Window.partitionBy("__key").orderBy("__from", "__set")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = starts.unionByName(sets).select(
        "__key", F.col("__slot").alias("__state_slot"), "__from", F.lead("__from").over(in_order).alias("__until"),
        *(F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values))
    slotted = rows.withColumn("__slot", time_bucket(time, slot_us))
    t = F.col(time)
    held = (F.col(key) == F.col("__key")) & (F.col("__slot") == F.col("__state_slot")) & (t >= F.col("__from")) & (
        F.col("__until").isNull() | (t < F.col("__until")))
    return slotted.join(states, held, "left").select(*rows.columns, *values)
