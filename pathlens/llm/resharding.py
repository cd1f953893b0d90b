"""Deals a table's documents anew into shards of given capacity while moving as few bytes as possible.

The sizes of the old shards and the capacities of the new ones make a flow network in which bytes that
stay where they are cost nothing. Its cheapest flow says how many bytes each old shard keeps and where
the others go. Every old shard is laid out as a line of documents in random order and cut accordingly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlens.llm.running import running_total, shuffled
from pathlens.llm.storage import broadcast_if_small, shared_folder, stored


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """Sends all supply to places with capacity at the least total cost, along successive shortest paths.

    flow[i][j] is what goes from i to j. The capacities must hold the supply.
    """
    flow = [[0] * len(capacity) for _ in supply]
    left, room = list(supply), list(capacity)
    while any(left):
        far: list[float] = [0 if x else float("inf") for x in left] + [float("inf")] * len(room)
        came = [-1] * len(far)
        changed = True
        while changed:
            changed = False
            for i in range(len(left)):
                for j in range(len(room)):
                    to = len(left) + j
                    if far[i] + cost[i][j] < far[to]:
                        far[to], came[to], changed = far[i] + cost[i][j], i, True
                    if flow[i][j] and far[to] - cost[i][j] < far[i]:
                        far[i], came[i], changed = far[to] - cost[i][j], to, True
        end = min((k for k in range(len(room)) if room[k]), key=lambda k: far[len(left) + k])
        path = [len(left) + end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(left[path[-1]], room[end], *(flow[b][a - len(left)] for a, b in steps if a >= len(left)))
        for a, b in steps:
            if a < len(left):
                flow[a][b - len(left)] += amount
            else:
                flow[b][a - len(left)] -= amount
        left[path[-1]] -= amount
        room[end] -= amount
    return flow


def plan_shards(docs: DataFrame, old_shard: Column, shares: Sequence[float]) -> DataFrame:
    """Where each document goes: doc_id, text_key, size, old_shard, shard and slot (from 0 without gaps).

    A document's size is its text's UTF-8 bytes plus 1 (null: 1). Shard k gets `shares[k]` of all bytes,
    to within about a document. The largest old shards become the new ones, larger for larger; all others
    are emptied. A null old shard is one more old shard. Rows with equal doc_id and text stay apart.
    """
    slim = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key"),
                              (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).cast("long").alias("size"),
                              F.coalesce(old_shard.cast("string"), F.lit("")).alias("old_shard")))
    sizes = slim.groupBy("old_shard").agg(F.sum("size").alias("size"))
    homes = sizes.orderBy(F.desc("size"), "old_shard").limit(len(shares)).collect()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ends = [round(total * sum(shares[:k]) / sum(shares)) for k in range(len(shares) + 1)]
    capacity = [b - a for a, b in zip(ends, ends[1:])]
    of = sorted(range(len(shares)), key=lambda k: -capacity[k])
    supply = [r["size"] for r in homes] + [total - sum(r["size"] for r in homes)]
    flow = cheapest_flow(supply, capacity, [[int(i >= len(homes) or of[i] != j) for j in range(len(shares))] for i in range(len(supply))])

    lines = F.create_map(*(x for i, r in enumerate(homes) for x in (F.lit(r["old_shard"]), F.lit(i)))) if homes else F.create_map(F.lit(""), F.lit(0))
    slim = (slim.withColumn("line", F.coalesce(F.try_element_at(lines, F.col("old_shard")), F.lit(len(homes))))
            .withColumn("place", shuffled("doc_id", "text_key")))
    cuts, targets = [], []
    for row in flow:
        to = [j for j, x in enumerate(row) if x] or [0]
        cuts.append(F.array(*(F.lit(sum(row[:j + 1])).cast("long") for j in to[:-1])).cast("array<bigint>"))
        targets.append(F.array(*map(F.lit, to)))
    of_line = lambda x: F.get(F.array(*x), F.col("line"))
    middle = F.col("before") + F.col("size") / 2
    placed = stored(running_total(slim, "line", "place", "size")
                    .withColumn("shard", F.get(of_line(targets), F.size(F.filter(of_line(cuts), lambda cut: cut <= middle)))).drop("before", "line"))
    return (running_total(placed.withColumn("one", F.lit(1)), "shard", "place", "one")
            .select("doc_id", "text_key", "size", "old_shard", "shard", F.col("before").cast("long").alias("slot")))


def rewrite_shards(docs: DataFrame, plan: DataFrame, folder: str | None = None, rows_a_file: int = 20_000) -> DataFrame:
    """Writes the documents of a plan as folders shard=0, shard=1, ... and returns them with shard and slot.

    All columns of docs are kept, but for columns named shard or slot, which the plan's replace. Files hold up
    to `rows_a_file` rows in slot order. Without a folder they go to a new one that all executors share.
    """
    folder = folder or shared_folder(docs.sparkSession)
    # Rows with equal doc_id and text are interchangeable: each takes one of the slots planned for them.
    plan = broadcast_if_small(plan.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("_slots"))
                              .select(F.struct("doc_id", "text_key").alias("_key"), "_slots"))
    rows = docs.drop("shard", "slot").withColumn("_key", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key")))
    single, several = (rows.join(plan.where(c), "_key") for c in ("size(_slots) = 1", "size(_slots) > 1"))
    several = several.dropDuplicates(["_key"])
    rows = single.unionByName(several).select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")), F.inline("_slots"))
    schema = rows.schema
    (rows.repartition("shard", F.floor(F.col("slot") / rows_a_file)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
    return docs.sparkSession.read.schema(schema).parquet(folder)
