"""Mixes documents to target weights of domains, their languages and the sources within.

A token budget is handed down the tree: every node's share is divided among its children by weight. A
child cannot take more than its own tokens times the number of epochs allowed; what it leaves goes to
its siblings, by weight again, and only what none of them can take has lessened the node's own share
beforehand, to the good of that node's siblings. A leaf then runs through its documents as often as its
budget lasts, each epoch in a new seeded order, and ends inside the last one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.running import running_total, shuffled
from pathlens.llm.storage import broadcast_if_small, stored


def token_count(text: Column) -> Column:
    """Words of a text and one end token; 1 for null and blank texts."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda x: x != "")).cast("long") + 1


def share_out(nodes: DataFrame, parent: str) -> DataFrame:
    """Divides each parent's `budget` among its children by `weight`, none above its `capacity`.

    Adds `given`, whole numbers that sum to the budget or to all capacities if these are less.
    """
    order = Window.partitionBy(parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    earlier = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.col("budget") - earlier) / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy(parent)))
    nodes = nodes.withColumn("exact", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("level")))
    so_far = F.sum("exact").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nodes = nodes.withColumn("so_far", F.round(so_far).cast("long"))
    return nodes.withColumn("given", F.col("so_far") - F.coalesce(F.lag("so_far").over(order), F.lit(0))).drop("level", "exact", "so_far")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], epochs: int, temper: float, tokens: int | None) -> DataFrame:
    """The levels of each leaf, `leaf`, its tokens `size` and its budget `given`."""
    table = F.create_map(*(F.lit(x) for path, w in {(): 1.0, **weights}.items() for x in ("\x1f".join(path), float(w))))
    path = lambda depth: F.concat_ws("\x1f", *levels[:depth]) if depth else F.lit("")
    leaves = stored(leaves.withColumn("leaf", path(len(levels))))
    above = leaves.groupBy(F.lit("").alias("above")).agg((F.sum("size") if tokens is None else F.lit(tokens)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(path(depth - 1).alias("above"), path(depth).alias("node")).agg(F.sum("size").alias("size"))
        weight = F.greatest(F.coalesce(F.try_element_at(table, F.col("node")), F.pow("size", F.lit(temper))), F.lit(1e-9))
        nodes = nodes.withColumn("capacity", F.col("size") * epochs).withColumn("weight", weight).join(above, "above")
        above = share_out(nodes, "above").select(F.col("node").alias("above"), F.col("given").alias("budget"))
    return leaves.join(above.withColumnsRenamed({"above": "leaf", "budget": "given"}), "leaf")


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], epochs: int = 4,
                temper: float = 0.7, tokens: int | None = None, seed: int = 11) -> DataFrame:
    """How often each document is taken: doc_id, text_key, the levels, n_tokens and copies (0: left out).

    levels names the tree's levels from the top, with an expression over docs for each; null is a value
    of its own, the empty string. weights gives paths from the top their weight among their siblings;
    other nodes weigh their tokens to the power `temper`. The budget is `tokens`, or as many as the input has.
    A leaf's last epoch stops at the document boundary nearest to its budget. Rows with equal doc_id and
    text are taken equally often and returned once, with n_tokens for all of them.
    """
    taken = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(), token_count(F.col("text").cast("string")).alias("n_tokens"),
                               *(F.coalesce(x.cast("string"), F.lit("")).alias(k) for k, x in levels.items()))
                   .groupBy("doc_id", "text_key", *levels).agg(F.sum("n_tokens").alias("n_tokens")))
    leaves = leaf_budgets(taken.groupBy(*levels).agg(F.sum("n_tokens").alias("size")), list(levels), weights, epochs, temper, tokens)
    whole = F.floor(F.col("given") / F.col("size"))
    rows = stored(taken.join(leaves, list(levels)).select(*taken.columns, "leaf", whole.alias("whole"), (F.col("given") - whole * F.col("size")).alias("rest"))
                  .withColumn("place", shuffled(F.lit(seed), "whole", "doc_id", "text_key")))
    rows = running_total(rows, "leaf", "place", "n_tokens")
    last = (F.col("before") + F.col("n_tokens") / 2 <= F.col("rest")).cast("int")
    return rows.select("doc_id", "text_key", *levels, "n_tokens", (F.col("whole") + last).cast("int").alias("copies"))


def text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def take_copies(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, as often as `taken` says."""
    taken = broadcast_if_small(taken.where("copies > 0").select(F.struct("doc_id", "text_key").alias("_key"), F.col("copies").alias("_copies")))
    rows = docs.withColumn("_key", F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key())).join(taken, "_key")
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")
