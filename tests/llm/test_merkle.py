"""The manifest against a tree built level by level in plain Python."""

import hashlib

from pyspark.sql import functions as F

from pathlens.llm import merkle

SCHEMA = "doc_id long, source string, text string, leaf string, number string, tree string, proof string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over `nodes`, and each one's proof as a list of (before, after)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 16 * 16:k // 16 * 16 + 16]
            proofs[i].append(("".join(run[:k % 16]), "".join(run[k % 16 + 1:])))
        at = [k // 16 for k in at]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_partitions_of_groups_of_all_sizes_learn_their_proofs(spark):
    sizes = {"a": 1, "b": 2, "c": 16, "d": 17, "e": 255, "f": 257, "g": 300, "h": 4097}
    rows = [(group, i, n, digest(group, str(i))) for group, n in sizes.items() for i in range(n)]
    found = merkle.exchange(spark.createDataFrame(rows, "tree string, number long, members long, node string"), "tree").collect()
    got = {(r["tree"], r["number"]): (r["node"], [tuple(x) for x in r["proof"]]) for r in found}
    want = {}
    for group, n in sizes.items():
        root, proofs = climb([digest(group, str(i)) for i in range(n)])
        want |= {(group, i): (root, proof) for i, proof in enumerate(proofs)}
    assert len(found) == len(rows) and got == want


def test_manifest_of_odd_rows_finds_the_changed_one(spark):
    texts = [None, "", "é😀", "x" * 100_000, "same"]
    rows = [(k, "large", texts[k % 5]) for k in range(700)] + [(k, None, "a") for k in range(3)] + [(7, "one", "b"), (None, "two", None), (5, "two", "b"), (5, "two", "b")]
    docs = spark.createDataFrame([(*r, None, "n", "t", "p") for r in rows], SCHEMA)
    encoded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for doc_id, source, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        leaves.setdefault(source, []).append(digest(*map(encoded, (doc_id, source, text))))
    groups = sorted(leaves, key=lambda g: (g is not None, g or ""))
    trees = {g: climb(leaves[g]) for g in groups}
    root, last = climb([trees[g][0] for g in groups])
    want = sorted((leaf, trees[g][0], root, tuple(proof + upper)) for g, upper in zip(groups, last) for leaf, proof in zip(leaves[g], trees[g][1]))

    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    found = merkle.manifest(docs, F.col("source"), F.col("doc_id"), merkle.row_digest(columns), {"number": F.col("doc_id")})
    got = found.withColumn("folded", merkle.folded(F.when(F.col("number") == 699, digest("other")).otherwise(F.col("leaf")), F.col("proof"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(tuple(x) for x in r["proof"])) for r in got) == want
    assert [r["number"] for r in got if r["folded"] != root] == [699]
    assert merkle.manifest(docs.limit(0), F.col("source"), F.col("doc_id"), F.col("text"), {"number": F.col("doc_id")}).count() == 0
