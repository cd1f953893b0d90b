"""A Merkle manifest of a dataset: one root that fixes every row, and for each row the proof that ties it to the root.

Rows are the leaves, in order within their group. Every run of 16 nodes is hashed to their parent until each
group has one node left; these, in order of the groups, are joined to one root the same way.

A group is cut into aligned partitions of 256 leaves, which hash their own subtrees. The levels above come
from a butterfly exchange: in each round the 16 partitions whose subtrees have the same parent, and which hold
the same place in them, swap the digests of these subtrees, and each computes the parent for itself. After as
many rounds as there are levels every partition knows the root and all siblings on the way to it. No digest
has to be passed down again, and nobody ever talks to more than 16 others, however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.storage import broadcast_if_small, stored

FANOUT = 16
STEPS = "array<struct<before: string, after: string>>"


def parent(nodes: Column) -> Column:
    """The digest (lower-case hexadecimal SHA-256) of an array of digests."""
    return F.sha2(F.array_join(nodes, ""), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: of each value its UTF-8 byte count, a colon and the value as text; `-` where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; it is the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _step(nodes: Column, place: Column) -> Column:
    """The siblings before and after one of up to 16 nodes."""
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), place), "").alias("before"),
                    F.array_join(F.slice(nodes, place + 2, F.lit(FANOUT)), "").alias("after"))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds `number`, a row's place in its group from 0, and `members`, the group's size.

    Rows are sorted over all tasks by ranges, so that a group of any size is spread over many. `order` must tell
    all rows apart that differ.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy(group, part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = broadcast_if_small(parts.select(group, "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("members")))
    return rows.withColumn("part", part).join(parts, [group, "part"]).withColumn("number", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def exchange(parts: DataFrame, group: str) -> DataFrame:
    """Gives every partition of a group the group's root, as `node`, and its proof from its own subtree up.

    `parts` has `group`, `number` (from 0 without gaps), `members` and the partition's own `node`. Where the last
    subtree of a round has fewer partitions than its neighbours, empty ones fill up, at most as many as there are
    partitions; they only listen.
    """
    most = parts.agg(F.max("members")).first()[0] or 0
    top, span = F.lit(1), 1
    while span < most:
        top, span = F.when(F.col("members") > span, F.lit(span)).otherwise(top), span * FANOUT
    filled = F.ceil(F.col("members") / top) * top
    parts = parts.withColumn("proof", F.array().cast(STEPS))
    spare = parts.where(F.col("number") + F.col("members") < filled).select(
        group, (F.col("number") + F.col("members")).alias("number"), "members", F.lit(None).cast("string").alias("node"), "proof")
    rows = parts.select(spare.columns).unionByName(spare)
    span = 1
    while span < most:
        above = span * FANOUT
        partners = Window.partitionBy(group, F.floor(F.col("number") / above), F.col("number") % span)
        digit = (F.floor(F.col("number") / span) % FANOUT).cast("int")
        met = F.transform(F.sort_array(F.collect_list(F.when(F.col("node").isNotNull(), F.struct(digit.alias("digit"), "node"))).over(partners)), lambda x: x["node"])
        goes_on = F.col("members") > span
        rows = (rows.withColumn("met", met)
                .withColumn("proof", F.when(goes_on, F.concat("proof", F.array(_step(F.col("met"), digit)))).otherwise(F.col("proof")))
                .withColumn("node", F.when(~goes_on, F.col("node")).when(F.size("met") > 0, parent(F.col("met")))).drop("met"))
        span = above
    return stored(rows.where(F.col("number") < F.col("members")).select(group, "number", "node", "proof"))


def manifest(rows: DataFrame, group: Column, place: Column, leaf: Column, keep: dict[str, Column]) -> DataFrame:
    """One row per row of `rows`: the columns of `keep` (one at least), then leaf, subroot, root and proof.

    `leaf` is the row's digest, `place` (ascending, nulls first) orders the leaves of a `group`; groups are ordered
    by their text's UTF-8 bytes, null first. Equal places are ordered by the digest, so rows may repeat. A group
    with one leaf has the leaf as its subroot, and a single subroot is the root. An empty table gives no rows.
    """
    name = group.cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), place.alias("place"), leaf.alias("leaf"),
                         F.struct(*(c.alias(k) for k, c in keep.items())).alias("kept"))
    leaves = numbered(stored(leaves), "tree", ["place", "leaf"])
    width = FANOUT * FANOUT
    parts = stored(leaves.groupBy("tree", F.floor(F.col("number") / width).alias("number"), "members").agg(
        F.sort_array(F.collect_list(F.struct((F.col("number") % width).cast("int").alias("at"), "leaf", "kept"))).alias("leaves")))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("leaves") - 1) / FANOUT).cast("int")),
                       lambda k: F.slice("leaves", k * FANOUT + 1, F.lit(FANOUT)))
    nodes = F.transform("runs", lambda run: F.when(F.col("members") > 1, parent(run["leaf"])).otherwise(run["leaf"][0]))
    parts = parts.select("tree", "number", "members", runs.alias("runs")).withColumn("nodes", nodes)
    own = F.when(F.col("members") > FANOUT, parent(F.col("nodes"))).otherwise(F.col("nodes")[0])

    upper = exchange(parts.select("tree", "number", F.ceil(F.col("members") / width).alias("members"), own.alias("node")), "tree")
    trees = upper.where("number = 0").select(F.lit(0).alias("all"), "tree", F.col("node").alias("subroot"))
    trees = stored(numbered(trees, "all", ["tree"]))
    roots = exchange(trees.select("all", "number", "members", F.col("subroot").alias("node")), "all")
    roots = trees.join(roots.select("number", F.col("node").alias("root"), F.col("proof").alias("last")), "number").select("tree", "subroot", "root", "last")
    upper = stored(upper.join(broadcast_if_small(roots), "tree").select("tree", "number", "subroot", "root", F.concat("proof", "last").alias("upper")))

    found = (parts.join(upper, ["tree", "number"]).select("members", "nodes", "subroot", "root", "upper", F.posexplode("runs").alias("k", "run"))
             .withColumn("above", F.when(F.col("members") > FANOUT, F.array(_step(F.col("nodes"), F.col("k")))).otherwise(F.array().cast(STEPS)))
             .select("members", "subroot", "root", F.concat("above", "upper").alias("upper"), F.col("run.leaf").alias("run"), F.posexplode("run").alias("k", "row")))
    first = F.when(F.col("members") > 1, F.array(_step(F.col("run"), F.col("k")))).otherwise(F.array().cast(STEPS))
    return found.select("row.kept.*", "row.leaf", "subroot", "root", F.concat(first, "upper").alias("proof"))
