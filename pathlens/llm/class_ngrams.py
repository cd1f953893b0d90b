"""A class-based bigram language model of whole texts, learned from all training documents.

A text is its words and one end token. Exchange clustering moves words between classes as long as the
classes predict each other's order better; a token's probability is then the chance of its class after
the previous token's class, times its share of the class. Transitions are smoothed by falling back to
the frequency of the class (Witten-Bell), emissions by adding one to every count and keeping a count of
one in each class for words never seen in training. With a single class this is the add-one unigram
model, which is reported beside it.

Every word is counted and clustered on its own, however rare. The most frequent words' contexts are summed
up in tables of fixed size that travel through the driver; all others keep lists of their neighbours in
Spark tables, and tasks choose their classes. The classes of some more frequent words are known to every
task, so that only neighbours rarer than these have to be joined. Where the lines between them fall changes
no result. A word never seen takes the class of most words that end like it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.llm.storage import Scratch, stored
from pathlens.llm.words import blocks, mix, powers, running_hash, word_bounds

SUMMED_UP = 1 << 15
LOOKED_UP = 1 << 19
ENDINGS = 1 << 14
END = np.uint64(1)
OTHER_SYMBOL, END_SYMBOL = 0, 1
TOKENS_AT_ONCE = 1 << 21


@dataclass
class Vocabulary:
    """The most frequent words by hash, in order, with a number for each."""
    words: np.ndarray
    values: np.ndarray

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        """The tokens' numbers; 0 for those that are not listed."""
        if not len(self.words):
            return np.zeros(len(tokens), self.values.dtype)
        distinct, number = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.values[at], 0)[number].astype(self.values.dtype)


@dataclass
class ClassModel:
    known: Vocabulary
    """The most frequent words' counts, times 256, plus their classes."""
    others: DataFrame
    """word, n, class: the count and class of every word whose neighbours are listed."""
    endings: np.ndarray
    """The class of unseen words by their ending."""
    moves: np.ndarray
    """log10 of the chance of a class after a class."""
    sizes: np.ndarray
    """Smoothed tokens of each class, among them one for unseen words."""
    total: int
    distinct: int


def _tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's tokens, the group of each one's ending, and each row's first token."""
    starts, ends, rows = word_bounds(data, at)
    h, back = running_hash(data, fold=True), powers(len(data) + 1)[1]
    tail = np.maximum(ends - 3, starts)
    rows = rows + np.arange(len(rows))
    place = np.ones(rows[-1], bool)
    place[rows[1:] - 1] = False
    tokens, endings = np.full(rows[-1], END), np.zeros(rows[-1], np.uint16)
    tokens[place] = mix((h[ends] - h[starts]) * back[starts]) | np.uint64(2)
    endings[place] = mix((h[ends] - h[tail]) * back[tail]) % np.uint64(ENDINGS)
    return tokens, endings, rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def out() -> pa.RecordBatch:
        tokens, endings = map(np.concatenate, zip(*held))
        word, where, n = np.unique(tokens, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[where].astype(np.int32)), pa.array(n)],
                                          ["word", "ending", "n"])

    for batch in batches:
        for _, data, at in blocks(batch["text"]):
            held.append(_tokens(data, at)[:2])
            size += len(held[-1][0])
            if size > TOKENS_AT_ONCE:
                yield out()
                held, size = [], 0
    if held:
        yield out()


def _read_order(known: Vocabulary, summed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts as runs of 16-bit symbols (numbers below `summed`), and what stands around each token without one.

    Each text follows the end of another. A neighbour with a number is named by its slot: 2 * number if it
    stands before the word, one more if after. One without is a row of its own, with its hash and side.
    """
    kinds = {"symbols": pa.binary(), "word": pa.int64(), "slots": pa.list_(pa.int32()), "side": pa.int32(), "other": pa.int64()}

    def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in kinds.items()], list(kinds))

    def listed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, slots = map(np.concatenate, zip(*held))
        order = np.argsort(words)
        words, slots = words[order], slots[order]
        first = np.flatnonzero(np.diff(words, prepend=np.uint64(0)))
        to = pa.array(np.append(first, len(words)).astype(np.int32))
        return rows(len(first), word=pa.array(words[first].view(np.int64)), slots=pa.ListArray.from_arrays(to, pa.array(slots)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, at in blocks(batch["text"]):
                tokens = np.concatenate([[END], _tokens(data, at)[0]])
                numbers = known.look_up(tokens)
                symbols = np.where(numbers < summed, numbers, OTHER_SYMBOL).astype(np.uint16)
                yield rows(1, symbols=pa.array([symbols[1:].tobytes()], pa.binary()))
                place = np.flatnonzero(symbols == OTHER_SYMBOL)
                near, side = np.concatenate([place - 1, place + 1]), np.repeat(np.array([0, 1], np.int32), len(place))
                place = np.concatenate([place, place])
                has = numbers[near] != OTHER_SYMBOL
                held.append((tokens[place[has]], 2 * numbers[near[has]] + side[has]))
                size += len(held[-1][0])
                yield rows(int((~has).sum()), word=pa.array(tokens[place[~has]].view(np.int64)), side=pa.array(side[~has]),
                           other=pa.array(tokens[near[~has]].view(np.int64)))
                if size > TOKENS_AT_ONCE:
                    yield listed(held)
                    held, size = [], 0
        if size:
            yield listed(held)
    return run


def _surroundings(classes: np.ndarray, summed: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each class surrounds a word, from its lists of neighbours (slots) and of their classes (more).

    A row holds some thousand words with what belongs to them, as arrays of numbers. Rows with a class are sums
    over the task's words: what they add to the contexts of a symbol, and from `summed` on the contexts of all
    words of a class.
    """
    names = ["words", "listed", "classes", "around", "class", "sums"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((summed + k, 2 * k), np.int64)
        given = sums[:summed].reshape(-1)
        for batch in batches:
            own, n = batch["class"].to_numpy(), batch.num_rows
            row = lambda x: np.repeat(np.arange(n), batch[x].value_lengths().to_numpy())
            slots, at = batch["slots"].flatten().to_numpy(), row("slots")
            around = np.bincount(at * 2 * k + (slots & 1) * k + classes[slots >> 1], minlength=n * 2 * k)
            around += np.bincount(row("more") * 2 * k + batch["more"].flatten().to_numpy(), minlength=n * 2 * k)
            around = around.reshape(n, 2 * k)
            for c in np.unique(own):
                sums[summed + c] += around[own == c].sum(0)
            to = slots >> 1 < summed
            np.add.at(given, (slots[to] >> 1) * 2 * k + (1 - (slots[to] & 1)) * k + own[at[to]], 1)
            packed = (batch["word"].to_numpy(), batch["listed"].to_numpy(zero_copy_only=False), own, around.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(pa.array([x.tobytes()], pa.binary()) for x in packed), pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int64()))], names)
        seen = np.flatnonzero(sums.any(1))
        to = pa.array(np.arange(0, len(seen) * 2 * k + 1, 2 * k, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*(pa.nulls(len(seen), pa.binary()) for _ in range(4)), pa.array(seen.astype(np.int32)),
                                          pa.ListArray.from_arrays(to, pa.array(sums[seen].ravel()))], names)
    return run


def _choose(moves: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[x] for x in ("words", "listed", "classes", "around"))):
                words, listed, own, around = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row, (np.int64, bool, np.int32, np.int32)))
                best = exchange(around.reshape(-1, 2 * len(moves)), moves, own)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(listed), pa.array(best.astype(np.int32))], ["word", "listed", "class"])
    return run


def _contexts(classes: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each symbol of a task's texts, how often each class of symbols comes before it and after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(classes) * k
        before, after = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for text in batch["symbols"]:
                s = np.frombuffer(text.as_buffer(), np.uint16)
                s = np.concatenate([[END_SYMBOL], s]).astype(np.int32)
                c = classes[s].astype(np.int32)
                both = np.flatnonzero((s[1:] != OTHER_SYMBOL) & (s[:-1] != OTHER_SYMBOL))
                before += np.bincount(s[both + 1] * k + c[both], minlength=size)
                after += np.bincount(s[both] * k + c[both + 1], minlength=size)
        counts = np.hstack([before.reshape(-1, k), after.reshape(-1, k)])
        seen = np.flatnonzero(counts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(x) for x in counts[seen].T)],
                                         ["symbol", *(f"c{i}" for i in range(2 * k))])
    return run


def _class_contexts(texts: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    names = [f"c{i}" for i in range(2 * k)]
    found = (texts.mapInArrow(_contexts(classes, k), ", ".join(["symbol int", *(f"{x} long" for x in names)]))
             .groupBy("symbol").agg(*(F.sum(x).alias(x) for x in names)).toArrow())
    out = np.zeros((len(classes), 2 * k))
    out[found["symbol"].to_numpy()] = np.stack([found[x].to_numpy() for x in names], 1)
    return out


def fitness(moves: np.ndarray) -> float:
    """What the classes say about their order: the sum of n(c, d) log n(c, d) / (n(c) n(d))."""
    return float((moves * np.log(np.maximum(moves, 1) / np.maximum(np.outer(moves.sum(1), moves.sum(0)), 1))).sum())


def exchange(contexts: np.ndarray, moves: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The best class for each symbol, given the classes that surround it; class 0 is the end token's."""
    k = len(moves)
    near = np.log((moves + 0.1) / np.outer(moves.sum(1) + 0.1 * k, moves.sum(0) + 0.1 * k))
    gain = contexts[:, :k] @ near + contexts[:, k:] @ near.T
    gain[:, 0] = -np.inf
    best = np.where(contexts.any(1), gain.argmax(1), classes)
    return best.astype(np.uint8)


def train_class_model(docs: DataFrame, classes: int = 16, sweeps: int = 6) -> ClassModel:
    """Learns from the texts of all given rows (null: empty). Without rows every token is unseen."""
    if not 2 <= classes <= 200:
        raise ValueError("from 2 to 200 classes")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")))
    level = F.floor(F.log2("n") * 16)
    total, distinct = 0, 0
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    limits = {SUMMED_UP: 1e9, LOOKED_UP: 1e9}
    for x in levels:
        total, distinct = total + x["n"], distinct + x["words"]
        limits = {size: x["level"] if distinct <= size else least for size, least in limits.items()}
    listed, is_word = level >= limits[LOOKED_UP], F.col("word") != int(END)
    top = counts.where(listed & is_word).select("word", "ending", "n", (level >= limits[SUMMED_UP]).alias("summed")).toArrow()
    order = np.argsort(~top["summed"].to_numpy(), kind="stable")
    words, n, ending = top["word"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order], top["ending"].to_numpy()[order]
    symbols = np.arange(len(words)) + END_SYMBOL + 1
    summed = int(top["summed"].to_numpy().sum()) + END_SYMBOL + 1
    order = np.argsort(words)
    known = Vocabulary(np.concatenate([[END], words[order]]), np.concatenate([[END_SYMBOL], symbols[order]]).astype(np.int32))

    scratch = Scratch()
    others = counts.where((level < limits[SUMMED_UP]) & is_word)
    read = scratch.stored(texts.mapInArrow(_read_order(known, summed), "symbols binary, word long, slots array<int>, side int, other long"))
    runs = read.where("symbols is not null").select("symbols")
    lists = scratch.stored(read.where("slots is not null").groupBy("word").agg(F.flatten(F.collect_list("slots")).alias("slots")))
    unlisted = read.where("other is not null").select("word", "side", "other")
    none = F.array().cast("array<int>")

    frequent = counts.where(is_word).orderBy(F.desc("n"), "word").limit(classes - 2).select("word").collect()
    first = {x["word"]: i + 1 for i, x in enumerate(frequent)}
    current = np.full(len(words) + END_SYMBOL + 1, classes - 1, np.uint8)
    current[END_SYMBOL] = 0
    start = F.lit(classes - 1)
    for word, own in first.items():
        current[symbols[words == np.int64(word).view(np.uint64)]] = own
        start = F.when(F.col("word") == word, own).otherwise(start)
    placed = scratch.stored(others.select("word", listed.alias("listed"), start.cast("int").alias("class")))
    best = None
    for sweep in range(sweeps + 1):
        more = (unlisted.join(placed.where("not listed").select(F.col("word").alias("other"), "class"), "other")
                .groupBy("word").agg(F.collect_list(F.col("side") * classes + F.col("class")).alias("more")))
        around = scratch.stored(placed.join(lists, "word", "left").join(more, "word", "left")
                                .select("word", "listed", "class", F.coalesce("slots", none).alias("slots"), F.coalesce("more", none).alias("more"))
                                .mapInArrow(_surroundings(current, summed, classes), "words binary, listed binary, classes binary, around binary, class int, sums array<long>"))
        sums = (around.where("class is not null").groupBy("class")
                .agg(*(F.sum(F.get("sums", F.lit(i))).alias(f"c{i}") for i in range(2 * classes))).toArrow())
        added = np.zeros((summed + classes, 2 * classes))
        added[sums["class"].to_numpy()] = np.stack([sums[f"c{i}"].to_numpy() for i in range(2 * classes)], 1)
        contexts = _class_contexts(runs, current[:summed], classes) + added[:summed]
        moves = added[summed:, classes:].copy()
        np.add.at(moves, current[:summed], contexts[:, classes:])
        if best is None or fitness(moves) > fitness(best[1]):
            if best:
                scratch.remove(best[2])
            best = current, moves, placed
        if sweep < sweeps:
            before, current = placed, np.concatenate([exchange(contexts, moves, current[:summed]), current[summed:]])
            current[END_SYMBOL] = 0
            placed = scratch.stored(around.where("words is not null").select("words", "listed", "classes", "around").mapInArrow(_choose(moves), "word long, listed boolean, class int"))
            if before is not best[2]:
                scratch.remove(before)
            found = placed.where("listed").select("word", "class").toArrow()
            current[known.look_up(found["word"].to_numpy().view(np.uint64))] = found["class"].to_numpy()
        scratch.remove(around)
    current, moves, placed = best

    others = stored(others.join(placed.drop("listed"), "word"))
    scratch.clear()
    kinds_of = others.groupBy("ending", "class").count().toArrow()
    by_ending = np.zeros((ENDINGS, classes), np.int64)
    np.add.at(by_ending, (kinds_of["ending"].to_numpy(), kinds_of["class"].to_numpy()), kinds_of["count"].to_numpy())
    np.add.at(by_ending, (ending[:summed - END_SYMBOL - 1], current[END_SYMBOL + 1:summed]), 1)
    distinct_in = by_ending.sum(0)
    endings = np.where(by_ending.any(1), by_ending.argmax(1), max(1, distinct_in.argmax())).astype(np.uint8)
    distinct_in[0] += total > 0
    ends = counts.where(F.col("word") == int(END)).agg(F.sum("n")).first()[0] or 0
    values = np.concatenate([[ends * 256], n[order] * 256 + current[symbols[order]]])
    known = Vocabulary(known.words, values.astype(np.int64))
    sizes = moves.sum(0) + distinct_in + 1
    kinds = (moves > 0).sum(1)[:, None]
    chance = (moves + (kinds + 1) * (sizes / sizes.sum())) / (moves.sum(1)[:, None] + kinds + 1)
    return ClassModel(known, others, endings, np.log10(chance), sizes, total, distinct)


def _score(known: Vocabulary, endings: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's classes as bytes, what its frequent words count, and its other words with their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, at in blocks(batch["text"]):
                tokens, ending, rows = _tokens(data, at)
                values = known.look_up(tokens)
                counts = values >> 8
                rare = np.flatnonzero((counts == 0) & (tokens != END))
                classes = np.where(counts > 0, values & 255, endings[ending]).astype(np.uint8)
                classes[tokens == END] = 0
                n = len(at) - 1
                of = lambda x: pa.array(np.add.reduceat(x, rows[:-1]))
                to = pa.array(np.searchsorted(rare, rows).astype(np.int32))
                places = rare - rows[np.searchsorted(rows, rare, "right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + n)), batch["doc_id"].slice(first, n), pa.array(np.diff(rows)),
                     of((counts > 0).astype(np.int64)), of(np.log10(counts + 1)),
                     pa.array([classes[a:b].tobytes() for a, b in zip(rows, rows[1:])], pa.binary()),
                     pa.ListArray.from_arrays(to, pa.array(tokens[rare].view(np.int64))), pa.ListArray.from_arrays(to, pa.array(places.astype(np.int32)))],
                    ["row", "doc_id", "n_tokens", "n_known", "counts", "classes", "rare", "places"])
                number += n
    return run


def _add_order(moves: np.ndarray, sizes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the classes found for a text's rare words in their places and adds up the chances of its order."""
    sizes = np.log10(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = []
            for text, found in zip(batch["classes"], batch["found"]):
                c = np.frombuffer(text.as_buffer(), np.uint8).copy()
                if found.is_valid:
                    x = found.values.to_numpy()
                    c[x >> 8] = x & 255
                order.append(float((moves[np.concatenate([[0], c[:-1]]), c] - sizes[c]).sum()))
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in ("doc_id", "n_tokens", "n_known", "counts")), pa.array(order, pa.float64())],
                                             ["doc_id", "n_tokens", "n_known", "counts", "order"])
    return run


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score and score (log10 probabilities of the text).

    n_known counts the tokens seen in training; base_score is the add-one unigram model's. A null or
    empty text is its end token alone. Rows that repeat a doc_id are scored one by one.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(slim.mapInArrow(_score(model.known, model.endings), "row long, doc_id long, n_tokens long, n_known long, counts double, "
                                   "classes binary, rare array<long>, places array<int>"))
    rare = (found.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("places").alias("place")))).join(model.others, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counts"),
                                F.collect_list(F.col("place").cast("long") * 256 + F.col("class")).alias("found")))
    whole = found.drop("rare", "places").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("counts") + F.coalesce("more_counts", F.lit(0.0))).alias("counts"), "classes", "found")
    return (whole.mapInArrow(_add_order(model.moves, model.sizes), "doc_id long, n_tokens long, n_known long, counts double, order double")
            .select("doc_id", "n_tokens", "n_known",
                    (F.col("counts") - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
                    (F.col("counts") + F.col("order")).alias("score")))
