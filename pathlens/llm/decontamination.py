"""Finds documents that contain benchmark items, also where their passages were moved around.

A document is compared with an item by greedy string tiling: the longest run of words that both have
and that is not yet marked in either is marked, again and again, down to runs of `shortest` words. The
share of the item's words that end up marked is its coverage; the order of the runs plays no part.

Only pairs that share runs of `shortest` words are compared. They come from a join on the hashes of
those runs; a bit table of fixed size made from the benchmark keeps other documents out of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.llm.near_duplicates import list_array
from pathlens.llm.storage import stored
from pathlens.llm.words import blocks, shingles, words

TABLE_BITS = 23


def _seeds(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in blocks(batch["text"]):
                hashes, rows = words(data, at)
                own = [hashes[a:b] for a, b in zip(rows, rows[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].slice(first, len(own)), list_array(own), list_array([shingles(x, size) for x in own])],
                    ["item_id", "item_words", "seeds"])
    return run


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """Two bits set for each seed, in a table whose size doesn't depend on the benchmark's."""
    mask = (1 << TABLE_BITS) - 1
    places = F.explode(F.array(*(F.shiftrightunsigned("seed", n).bitwiseAND(F.lit(mask)) for n in (0, TABLE_BITS))))
    found = (seeds.select(places.alias("place")).groupBy(F.shiftright("place", 5).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 31 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little")


def _holders(size: int, table: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents with word runs that may be in the benchmark: their words and those runs."""
    packed, mask = np.packbits(table), np.uint64((1 << TABLE_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for first, data, at in blocks(batch["text"]):
                hashes, rows = words(data, at)
                runs = shingles(hashes, size)
                hits = np.flatnonzero(bits[(runs & mask).astype(np.int64)])
                hits = hits[bits[((runs[hits] >> np.uint64(TABLE_BITS)) & mask).astype(np.int64)]]
                row = np.searchsorted(rows, hits, "right") - 1
                inside = hits + size <= rows[row + 1]
                hits, row = hits[inside], row[inside]
                holders = np.unique(row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(holders + first)), list_array([hashes[rows[r]:rows[r + 1]] for r in holders]),
                     list_array([np.unique(runs[hits[row == r]]) for r in holders])], ["doc_id", "doc_words", "seeds"])
    return run


def tiled_words(item: np.ndarray, text: np.ndarray, shortest: int) -> int:
    """The number of the item's words covered by greedy tiles of at least `shortest` words."""
    own, other = shingles(item, shortest), shingles(text, shortest)
    order = np.argsort(own, kind="stable")
    low, high = np.searchsorted(own[order], other, "left"), np.searchsorted(own[order], other, "right")
    count = high - low
    j = np.repeat(np.arange(len(other)), count)
    i = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(j))]
    by_diagonal = np.lexsort((i, j - i))
    i, j = i[by_diagonal], j[by_diagonal]
    new = np.ones(len(i), bool)
    new[1:] = (i[1:] != i[:-1] + 1) | (j[1:] != j[:-1] + 1)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(i))) + shortest - 1
    runs = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, i[starts], j[starts])]
    heapify(runs)
    marked, used = np.zeros(len(item), bool), np.zeros(len(text), bool)
    while runs:
        n, a, b = heappop(runs)
        taken = marked[a:a - n] | used[b:b - n]
        if not taken.any():
            marked[a:a - n] = used[b:b - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= shortest:
                heappush(runs, (int(start - end), a + int(start), b + int(start)))
    return int(marked.sum())


def _tile(shortest: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in frames:
            covered = [tiled_words(np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64), shortest)
                       for a, b in zip(pairs["item_words"], pairs["doc_words"])]
            yield pd.DataFrame({"doc_id": pairs["doc_id"], "item_id": pairs["item_id"],
                                "n_words": pairs["item_words"].map(len).astype("int64"), "n_covered": np.array(covered, "int64")})
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 4, coverage: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, n_words, n_covered and coverage, a row for each pair.

    docs has doc_id and text, benchmark has item_id and text; other columns are ignored. A pair is
    returned when at least `coverage` of the item's words are tiled. Items with fewer than `shortest`
    words match nothing, nor do null or empty texts. Repeated rows count once, by their fullest match.
    """
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .distinct().mapInArrow(_seeds(shortest), "item_id long, item_words array<long>, seeds array<long>")
                   .withColumn("item", F.xxhash64("item_id", "item_words")))
    seeds = items.select("item", F.size("item_words").alias("n_words"), F.explode("seeds").alias("seed"))
    seeds = seeds.groupBy("item", "n_words", "seed").agg(F.count("*").alias("places"))
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    holders = stored(slim.mapInArrow(_holders(shortest, _bit_table(seeds)), "doc_id long, doc_words array<long>, seeds array<long>")
                     .withColumn("holder", F.xxhash64("doc_id", "doc_words")))
    # Tiles of at least `shortest` words hold a seed for every 2 * shortest - 1 words at least.
    pairs = (holders.select("holder", F.explode("seeds").alias("seed")).distinct().join(seeds, "seed")
             .groupBy("holder", "item", "n_words").agg(F.sum("places").alias("places"))
             .where(F.col("places") * (2 * shortest - 1) >= coverage * F.col("n_words")).select("holder", "item"))
    return (pairs.join(holders.select("holder", "doc_id", "doc_words").dropDuplicates(["holder"]), "holder")
            .join(items.select("item", "item_id", "item_words"), "item")
            .select("doc_id", "item_id", "item_words", "doc_words")
            .mapInPandas(_tile(shortest), "doc_id long, item_id long, n_words long, n_covered long")
            .where((F.col("n_words") > 0) & (F.col("n_covered") >= coverage * F.col("n_words")))
            .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_words", "n_covered"), F.col("n_covered") / F.col("n_words")).alias("best"))
            .select("doc_id", "item_id", "best.*", (F.col("best.n_covered") / F.col("best.n_words")).alias("coverage")))
