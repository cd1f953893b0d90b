"""Near-duplicate documents: an exact Jaccard join of word shingles through parity sketches.

Every document is the set of its distinct word shingles. The set is dealt by hash into blocks, and
the shingles of a block are XOR-ed together, so that a shingle which two documents share cancels out
of any comparison and each differing one can change one block only. Sets alike enough to link differ
in at most d shingles, so of any d + 1 blocks that both put first at least one is equal (pigeonhole);
joining on these blocks therefore loses no link.

Documents are banded by size, up to each power of two, and all of a band have equally many blocks. One
that may link with a document of the next band is listed there as well. Which blocks come first is the
same for all documents: those with most shingles that are not common. A passage that many documents
share thus fills the last blocks, which hardly any document has to list, and does not bring them together.

Candidates are first held against whole bit sketches, whose Hamming distance is never more than the
number of differing shingles, and then against the sets themselves. Blocks that bring the same documents
together count as one group. Within a group each document is compared with one pivot; those that this
leaves in different components are compared pairwise, by size, by sketches of fixed size and by whole
sketches within the join, so that only pairs near the threshold become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.components import components
from pathlens.llm.storage import broadcast_if_small, stored
from pathlens.llm.words import blocks, mix, shingles, words

BRIEF = 8
SKETCHED = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch array<long>, brief array<long>"


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of a text's words; a text with fewer words is one shingle."""
    return np.unique(shingles(hashes, max(1, min(size, len(hashes)))))


def _is_common(found: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    """Which shingles are marked as common in a bitmap of their last bits; others may share a mark by chance."""
    if common is None:
        return np.zeros(len(found), bool)
    bit = found & np.uint64(8 * len(common) - 1)
    return (common[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _first_blocks(found: np.ndarray, rare: np.ndarray, count: int, n: int) -> np.ndarray:
    """Keys of the first n blocks with shingles. Should all lie in fewer, each shingle is a block of its own as well."""
    block = (found >> np.uint64(24)).astype(np.int64) & (count - 1)
    order = np.argsort(block, kind="stable")
    starts = np.flatnonzero(np.diff(block[order], prepend=-1))
    keys = mix(np.bitwise_xor.reduceat(mix(found[order]), starts) ^ mix((block[order][starts] + (count << 32)).astype(np.uint64)))
    keys = keys[np.lexsort((keys, -np.add.reduceat(rare[order].astype(np.int64), starts)))][:n]
    if len(keys) == n:
        return keys
    return np.concatenate([keys, mix(found[np.lexsort((found, ~rare))][:n])])


def block_keys(found: np.ndarray, alike: int, common: np.ndarray | None = None) -> np.ndarray:
    """64-bit keys of the listed blocks of a set; none for a set so small that only equal ones link with it."""
    n = len(found)
    most, fewest = n * 100 // alike, -(-n * alike // 100)
    if most == fewest:
        return found[:0]
    rare, band = ~_is_common(found, common), 1 << (n - 1).bit_length()
    listed = lambda other: (n + other) * (100 - alike) // (100 + alike) + 1
    keys = [_first_blocks(found, rare, max(1, band // 2), listed(min(most, band)))]
    if most > band:
        keys.append(_first_blocks(found, rare, band, listed(most)))
    return np.concatenate(keys)


def bit_sketch(found: np.ndarray, size: int = 0) -> np.ndarray:
    """A bit for each hash value modulo the size: is it there an odd number of times?

    The size is a power of two, by default the first from twice the set on.
    """
    size = size or max(64, 1 << (2 * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def list_array(parts: list[np.ndarray]) -> pa.Array:
    """A column of lists of 64-bit integers."""
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _repeated(size: int, at_once: int = 1 << 21) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles that several of some thousand neighbouring documents have, with the number of these."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate([*sets, np.zeros(0, np.uint64)])
        every.sort()
        found, n = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n + 1)], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for _, data, at in blocks(batch["text"]):
                hashes, rows = words(data, at)
                sets += [shingle_set(hashes[a:b], size) for a, b in zip(rows, rows[1:]) if b > a]
                held += len(hashes)
                if held > at_once:
                    yield counted(sets)
                    sets, held = [], 0
        yield counted(sets)
    return run


def common_shingles(docs: DataFrame, size: int, least: int = 16, bits: int = 26) -> np.ndarray:
    """A bitmap of 2**bits marks for the shingles that at least about `least` documents have.

    It only orders blocks: whatever is marked, no link is lost.
    """
    place = F.col("shingle").bitwiseAND((1 << bits) - 1)
    often = docs.mapInArrow(_repeated(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    pages = often.groupBy(F.shiftright(place, 15).alias("page")).agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("marks"))
    out = np.zeros((1 << bits - 15, 4096), np.uint8)
    for page, marks in pages.collect():
        out[page] = np.frombuffer(marks, np.uint8)
    return out.ravel()


def _sketches(size: int, alike: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in blocks(batch["text"]):
                hashes, rows = words(data, at)
                out: list[list] = [[], [], [], [], [], []]
                for a, b in zip(rows, rows[1:]):
                    found = shingle_set(hashes[a:b], size) if b > a else hashes[:0]
                    for to, value in zip(out, (
                            len(found), np.bitwise_xor.reduce(found).view(np.int64), mix(found).sum(dtype=np.uint64).view(np.int64),
                            block_keys(found, alike, common) if b > a else found, bit_sketch(found) if b > a else found.view(np.int64),
                            bit_sketch(found, 64 * BRIEF))):
                        to.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(at) - 1), *(pa.array(x, pa.int64()) for x in out[:3]), *map(list_array, out[3:])],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch", "brief"])
    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in blocks(batch["text"]):
                hashes, rows = words(data, at)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(at) - 1),
                     list_array([shingle_set(hashes[a:b], size) for a, b in zip(rows, rows[1:])])], ["id", "found"])
    return run


def _hamming(a: Column, b: Column) -> Column:
    """Distance of two bit sketches; the longer one is folded by XOR of its halves to the other's length."""
    def folded(x: Column, n: Column) -> Column:
        halves = F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) == n, x).otherwise(halves)

    n = F.least(F.size(a), F.size(b))
    return F.aggregate(F.zip_with(folded(a, n), folded(b, n), lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                       F.lit(0), lambda s, x: s + x)


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, alike: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are alike enough."""
    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    total = F.col("n_a") + F.col("n_b")
    near = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .where((100 * F.least("n_a", "n_b") >= alike * F.greatest("n_a", "n_b"))
                         & (F.size("sketch_a") <= 2 * F.size("sketch_b")) & (F.size("sketch_b") <= 2 * F.size("sketch_a")))
                  .where(_hamming(F.col("sketch_a"), F.col("sketch_b")) * (100 + alike) <= total * (100 - alike))
                  .select("a", "b", "n_a", "n_b"))
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi")
                  .mapInArrow(_sets(size), "id long, found array<long>"))
    both = (near.join(sets.select(F.col("id").alias("a"), F.col("found").alias("found_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("found").alias("found_b")), "b"))
    shared = F.size(F.array_intersect("found_a", "found_b"))
    return both.where(100 * shared >= alike * (total - shared)).select("a", "b")


def _groups(listed: DataFrame) -> DataFrame:
    """The documents of each key that several have, with the smallest as pivot; keys of the same documents become one."""
    every = Window.partitionBy("key")
    shared = listed.select("doc_id", F.min("doc_id").over(every).alias("pivot"), F.max("doc_id").over(every).alias("last"),
                           F.bit_xor(F.xxhash64("doc_id")).over(every).alias("all")).where("pivot < last")
    return shared.select(F.xxhash64("pivot", "last", "all").alias("key"), "doc_id", "pivot").distinct()


def _apart(members: DataFrame, heads: DataFrame, alike: int) -> DataFrame:
    """Pairs (a, b) within a group but in different components that may link by their sizes and sketches."""
    sides = members.join(heads.select("doc_id", "n_shingles", "sketch", *(F.get("brief", F.lit(k)).alias(f"bits{k}") for k in range(BRIEF))), "doc_id")
    sides = stored(sides)
    left, right = (sides.select("key", "pivot", *(F.col(c).alias(f"{c}_{x}") for c in sides.columns if c not in ("key", "pivot"))) for x in "ab")
    differing = sum(F.bit_count(F.col(f"bits{k}_a").bitwiseXOR(F.col(f"bits{k}_b"))) for k in range(BRIEF))
    most = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - alike)
    return (left.join(right.drop("pivot"), "key")
            .where("doc_id_a < doc_id_b and component_a != component_b and doc_id_a != pivot")
            .where(100 * F.least("n_shingles_a", "n_shingles_b") >= alike * F.greatest("n_shingles_a", "n_shingles_b"))
            .where(differing * (100 + alike) <= most)
            .where(_hamming(F.col("sketch_a"), F.col("sketch_b")) * (100 + alike) <= most)
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")))


def near_duplicates(docs: DataFrame, size: int = 5, alike: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    docs has doc_id (long) and text; other columns are ignored. Two documents link when their sets of
    distinct `size`-word shingles have at least `alike` percent of their union in common. A text with
    fewer words is one shingle; null or blank texts have none and link with nothing. Rows that repeat a
    doc_id are documents of their own under the same id.
    """
    if not 60 <= alike <= 100:
        raise ValueError("alike is a percentage from 60 to 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    every = stored(docs.mapInArrow(_sketches(size, alike, common_shingles(docs.select("text"), size)), SKETCHED))
    same = every.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    heads = every.where("n_shingles > 0").join(
        same.select("set_a", "set_b", F.col("class_id").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")

    members = stored(_groups(heads.select(F.explode("keys").alias("key"), "doc_id")))
    first = _linked(members.where("doc_id > pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct(),
                    heads, docs, size, alike)
    first = stored(first)
    found = stored(components(first))

    labelled = members.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", "pivot", F.coalesce("component", "doc_id").alias("component"))
    apart = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = _apart(labelled.join(apart.select("key"), "key", "left_semi"), heads, alike).distinct()
    links = first.unionByName(_linked(rest, heads, docs, size, alike))
    copies = every.join(same, ["set_a", "set_b", "n_shingles"]).select(F.col("class_id").alias("a"), F.col("doc_id").alias("b")).where("a != b")
    found = components(links.unionByName(copies))
    return every.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
