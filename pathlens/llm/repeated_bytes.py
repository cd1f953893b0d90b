"""Removes byte strings that occur more than once in a corpus, found by suffix arrays of related places.

Every string of `length` bytes is tied to one 32-byte gram inside it, the one with the least hash; equal
strings are tied at the same distance to equal grams. So only places around equal grams need comparing:
the context of a gram is all the text that its strings cover. Contexts that occur again as a whole are
repeated throughout. The others of a gram are cut into cells at fixed distances from the gram, and a
suffix array over the cells brings equal runs of cells side by side. A repeated string holds a run of
whole cells that occurs elsewhere; the strings around such runs are then compared byte for byte, by
64-bit hashes. A gram with more contexts than one task should hold has its strings counted by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.llm.storage import broadcast_if_small, stored
from pathlens.llm.suffix_order import suffix_array
from pathlens.llm.words import blocks, mix, powers, running_hash

GRAM = 32
CELL = 64
PIECE = 1 << 22
CONTEXTS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1000
_PLACE = np.uint64((1 << 23) - 1)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ties every string of `length` bytes to the gram in it with the least hash, the first of equals.

    Returns for each such gram its hash, its place, and the first and last start of the strings tied to it.
    """
    h, back = running_hash(data), powers(len(data) + 1)[1]
    n, width = len(data) - GRAM + 1, length - GRAM + 1
    full = mix((h[GRAM:] - h[:n]) * back[:n])
    value = (full & ~_PLACE) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = value
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = (least[first] & _PLACE).astype(np.int64)
    return full[place], place, first, np.append(first[1:], len(least)) - 1


def _find_anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for row, data, at in blocks(batch["text"]):
                out: list[list[np.ndarray]] = [[], [], [], [], [], []]
                for number, (a, b) in enumerate(zip(at, at[1:])):
                    for start in range(a, b - length + 1, PIECE):
                        own = data[start:min(b, start + PIECE + length - 1)]
                        gram, place, first, last = anchors(own, length)
                        h, back = running_hash(own), powers(len(own) + 1)[1]
                        context = mix((h[last + length] - h[first]) * back[first]) + mix((place - first).astype(np.uint64) * np.uint64(length) + (last - first).astype(np.uint64))
                        for to, x in zip(out, (np.full(len(gram), ids[row + number]), gram.view(np.int64), context.view(np.int64),
                                               place + start - a, first + start - a, last + start - a)):
                            to.append(x)
                if out[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["id", "gram", "context", "place", "first", "last"])
    return run


def _cut_contexts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch["text"], batch["found"]):
                data = text.as_buffer()
                of = found.values.flatten()
                first, last, place = (of[k].to_pylist() for k in (2, 3, 4))
                parts = [data[a:b + length].to_pybytes() for a, b in zip(first, last)]
                yield pa.RecordBatch.from_arrays(
                    [of[0], of[1], of[5], pa.array([p - a for p, a in zip(place, first)], pa.int64()), pa.array(parts, pa.binary())],
                    ["gram", "context", "crowded", "offset", "bytes"])
    return run


def _strings(grams: np.ndarray, offsets: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each string of each context: its hash with gram and distance to it, its context and start; and the running hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts])
    begin, count = np.cumsum(sizes) - sizes, sizes - length + 1
    h, back = running_hash(data), powers(len(data) + 1)[1]
    context = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[context] + start
    own = mix((h[at + length] - h[at]) * back[at]) ^ mix(grams[context] + (offsets[context] - start).astype(np.uint64))
    return own, context, start, h


def repeated_parts(grams: np.ndarray, offsets: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which contexts hold strings that another context of the same gram has, and their first and last start."""
    own, context, start, h = _strings(grams, offsets, texts, length)
    back = powers(len(h))[1]
    sizes = np.array([len(x) for x in texts])
    begin, lead = np.cumsum(sizes) - sizes, offsets % CELL
    cells = (sizes - lead) // CELL
    of = np.repeat(np.arange(len(texts)), cells)
    number = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
    at = (begin + lead)[of] + number * CELL
    symbol = mix((h[at + CELL] - h[at]) * back[at]) ^ mix(grams[of] + (number - (offsets // CELL)[of]).astype(np.uint64))
    order = suffix_array(symbol)
    run = (length - CELL + 1) // CELL
    a, b = order[:-1], order[1:]
    same = (number[a] + run <= cells[of[a]]) & (number[b] + run <= cells[of[b]])
    a, b = a[same], b[same]
    same = np.logical_and.reduce([symbol[a + k] == symbol[b + k] for k in range(run)])
    shared = np.zeros(len(of) + 1, bool)
    shared[a[same]] = shared[b[same]] = True
    cell = np.maximum(-(-(start - lead[context]) // CELL), 0)
    near = np.flatnonzero(shared[np.minimum((np.cumsum(cells) - cells)[context] + cell, len(of))])
    _, which, times = np.unique(own[near], return_inverse=True, return_counts=True)
    near = near[times[which] > 1]
    edge = np.flatnonzero(np.concatenate([[True], context[near][1:] != context[near][:-1]])) if len(near) else near
    return context[near][edge], start[near][edge], start[near][np.append(edge[1:], len(near)) - 1] if len(near) else near


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, as comparing a context takes many times its size in memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads contexts sorted by gram and compares those of as many grams as fit at once."""
    def out(held: pa.Table) -> pa.RecordBatch:
        grams, ids = held["gram"].to_numpy(), held["context"].to_numpy()
        which, first, last = repeated_parts(grams.view(np.uint64), held["offset"].to_numpy(), held["bytes"].to_pylist(), length)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (grams[which], ids[which], first, last)], ["gram", "context", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _parts(batches):
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if held.nbytes > CONTEXTS_AT_ONCE:
                grams = held["gram"].to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))
                if whole:
                    yield out(held.slice(0, whole))
                    held = held.slice(whole).combine_chunks()
        if held is not None:
            yield out(held)
    return run


def _list_strings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            own, context, start, _ = _strings(batch["gram"].to_numpy().view(np.uint64), batch["offset"].to_numpy(), batch["bytes"].to_pylist(), length)
            yield pa.RecordBatch.from_arrays([batch["gram"].take(pa.array(context)), batch["context"].take(pa.array(context)), pa.array(start), pa.array(own.view(np.int64))],
                                             ["gram", "context", "start", "string"])
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each text's removed parts and returns what is left of it."""
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for text, parts in zip(batch["text"], batch["parts"]):
            data = text.as_buffer()
            spans: list[list[int]] = []
            for a, b in sorted((x["start"], x["end"]) for x in parts.as_py() or ()):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            edges = [0, *(x for span in spans for x in span), data.size]
            kept = b"".join(data[a:b].to_pybytes() for a, b in zip(edges[::2], edges[1::2]))
            for to, x in zip(columns, (data.size, data.size - len(kept), len(spans), kept, hashlib.sha256(kept).hexdigest())):
                to.append(x)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def repeated_spans(docs: DataFrame, length: int = 400, crowd: int = 50_000) -> DataFrame:
    """The parts of each text covered by strings of `length` bytes that occur more than once: id, start, end.

    docs has id (long) and text (binary, not null). Parts may overlap. Grams with more than `crowd`
    different contexts have their strings counted by an aggregate instead of one task.
    """
    if length < GRAM + 3 * CELL:
        raise ValueError(f"strings must have at least {GRAM + 3 * CELL} bytes")
    found = stored(docs.mapInArrow(_find_anchors(length), "id long, gram long, context long, place long, first long, last long"))
    contexts = found.groupBy("gram", "context").agg(F.count("*").alias("times"), F.min(F.struct("id", "first", "last", "place")).alias("at"))
    groups = contexts.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("times").alias("of_gram")).where("of_gram > 1")
    contexts = stored(contexts.join(groups, "gram"))
    rival = (contexts.where("kinds > 1").select("gram", "context", "at.*", (F.col("kinds") > crowd).alias("crowded"))
             .groupBy("id").agg(F.collect_list(F.struct("gram", "context", "first", "last", "place", "crowded")).alias("found")))
    cut = stored(docs.join(broadcast_if_small(rival.select("id")), "id", "left_semi").join(rival, "id").select("text", "found")
                 .mapInArrow(_cut_contexts(length), "gram long, context long, crowded boolean, offset long, bytes binary"))
    compared = (cut.where("not crowded").drop("crowded").repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_compare(length), "gram long, context long, low long, high long"))
    strings = cut.where("crowded").mapInArrow(_list_strings(length), "gram long, context long, start long, string long")
    again = strings.groupBy("gram", "string").agg(F.count("*").alias("n")).where("n > 1")
    counted = (strings.join(again, ["gram", "string"]).groupBy("gram", "context")
               .agg(F.min("start").alias("low"), F.max("start").alias("high")))
    whole = contexts.where("times > 1").select("gram", "context", F.lit(0).cast("long").alias("low"), (F.col("at.last") - F.col("at.first")).alias("high"))
    parts = whole.unionByName(compared).unionByName(counted).groupBy("gram", "context").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return found.join(parts, ["gram", "context"]).select(
        "id", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))


def remove_repeated(docs: DataFrame, length: int = 400, crowd: int = 50_000) -> DataFrame:
    """Cuts every byte out of the texts that is covered by a string of `length` bytes found anywhere else too.

    One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (what is left, as
    UTF-8 bytes that a cut may have split) and kept_sha256. All occurrences go, those in one text as
    well; strings are judged on the input and never reach across texts. Null texts are empty. Repeated
    rows are texts of their own, so they remove each other.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.encode(F.col("text").cast("string"), "utf-8"), F.lit(b"")).alias("text"))
    slim = slim.withColumn("id", F.xxhash64("doc_id", "text"))
    spans = stored(repeated_spans(slim.select("id", "text"), length, crowd).distinct())
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("parts"))
    return (slim.join(spans, "id", "left").select("doc_id", "text", "parts")
            .mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
