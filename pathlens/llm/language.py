"""Language identification of whole texts by a linear-chain conditional random field over their words.

Each word gets a score per language from learned weights of its prefixes, suffixes, byte trigrams and
the word itself (its lexicon entry); learned transitions between neighbouring words make a language
last until the words speak against it. Forward-backward gives every word its probabilities, so text
that switches languages is labelled word by word, and a text's language is the one with the largest
share of its words.

The labels name whole documents. For training, runs of words from documents of all languages are
strung together, so that the switches are learned as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.words import blocks, mix, powers, running_hash, word_bounds

BUCKETS = 1 << 16
WORDS_AT_ONCE = 1 << 19
TRAINED_AT_ONCE = 1 << 20
STEPS = 64


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    """BUCKETS x languages: the score that a feature adds to each language."""
    switches: np.ndarray
    """languages x languages: the score of going from one word's language to the next word's."""


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words, one word after the other, and the first feature of each word."""
    h, back = running_hash(data, fold=True), powers(len(data) + 1)[1]
    size = ends - starts
    piece = lambda i, j: (h[j] - h[i]) * back[i]
    fixed = [mix(piece(starts, ends) + np.uint64(1))]
    for k in (1, 2, 3, 4):
        fixed += [mix(piece(starts, np.minimum(starts + k, ends)) + np.uint64(10 + k)),
                  mix(piece(np.maximum(ends - k, starts), ends) + np.uint64(20 + k))]
    grams = np.maximum(size - 2, 0)
    first = np.cumsum(grams + len(fixed)) - (grams + len(fixed))
    out = np.empty(int((grams + len(fixed)).sum()), np.uint64)
    for k, values in enumerate(fixed):
        out[first + k] = values
    number = np.arange(int(grams.sum())) - np.repeat(np.cumsum(grams) - grams, grams)
    at = np.repeat(starts, grams) + number
    out[np.repeat(first + len(fixed), grams) + number] = mix(piece(at, at + 3) + np.uint64(30))
    return (out % np.uint64(BUCKETS)).astype(np.int32), first


def _distinct_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of a block's distinct words, their hashes, each word's number among them, and the rows' first words."""
    starts, ends, rows = word_bounds(data, at)
    h = running_hash(data, fold=True)
    own = (h[ends] - h[starts]) * powers(len(data) + 1)[1][starts]
    hashes, where, number = np.unique(own, return_index=True, return_inverse=True)
    features, first = _features(data, starts[where], ends[where])
    return features, first, hashes, number, rows


def _scores(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[features], first, axis=0) if len(first) else np.zeros((0, weights.shape[1]), weights.dtype)


def _likely(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def _train(texts: pa.Array, labels: np.ndarray, languages: list[str], rounds: int, seed: int) -> LanguageModel:
    """Maximises the regularised likelihood of the labels by gradient steps over all training words."""
    parts, firsts, hashes, numbers, owners, n_features, n_words = [], [], [], [], [], 0, 0
    for row, data, at in blocks(texts, TRAINED_AT_ONCE):
        features, first, own, number, rows = _distinct_words(data, at)
        parts.append(features)
        firsts.append(first + n_features)
        numbers.append(number + n_words)
        owners.append(np.repeat(labels[row:row + len(at) - 1], np.diff(rows)))
        n_features, n_words = n_features + len(features), n_words + len(first)
    features, first = np.concatenate(parts), np.concatenate(firsts)
    number, gold = np.concatenate(numbers), np.concatenate(owners)
    rng = np.random.default_rng(seed)
    cuts = np.flatnonzero(rng.random(len(gold)) < 2 / STEPS)
    runs = np.split(np.arange(len(gold)), cuts)
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    order = np.resize(order, -(-len(order) // STEPS) * STEPS).reshape(-1, STEPS).T
    n_lang, n_seq = len(languages), order.shape[1]
    word, truth = number[order], gold[order]
    hot = np.eye(n_lang, dtype=np.float32)[truth]
    seen = np.einsum("tsi,tsj->ij", hot[:-1], hot[1:])
    weights, switches = np.zeros((BUCKETS, n_lang)), np.zeros((n_lang, n_lang))
    moments = [np.zeros_like(weights), np.zeros_like(switches)], [np.zeros_like(weights), np.zeros_like(switches)]
    for k in range(1, rounds + 1):
        e, move = _likely(_scores(weights, features, first)).astype(np.float32)[word], np.exp(switches).astype(np.float32)
        ahead, behind = np.empty_like(e), np.ones_like(e)
        ahead[0] = e[0] / e[0].sum(1, keepdims=True)
        for t in range(1, STEPS):
            x = (ahead[t - 1] @ move) * e[t]
            ahead[t] = x / x.sum(1, keepdims=True)
        for t in range(STEPS - 2, -1, -1):
            x = (e[t + 1] * behind[t + 1]) @ move.T
            behind[t] = x / x.sum(1, keepdims=True)
        share = ahead * behind
        share /= share.sum(2, keepdims=True)
        before, after = ahead[:-1].reshape(-1, n_lang), (e[1:] * behind[1:]).reshape(-1, n_lang)
        expected = ((before / ((before @ move) * after).sum(1, keepdims=True)).T @ after) * move
        by_word = np.stack([np.bincount(word.ravel(), (hot - share)[..., j].ravel(), len(first)) for j in range(n_lang)], 1)
        by_feature = np.repeat(by_word, np.diff(np.append(first, len(features))), axis=0)
        slopes = [np.stack([np.bincount(features, by_feature[:, j], BUCKETS) for j in range(n_lang)], 1) / n_seq - 1e-4 * weights,
                  (seen - expected) / n_seq - 1e-4 * switches]
        for value, slope, mean, square in zip((weights, switches), slopes, *moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value += 0.2 * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-6)
    return LanguageModel(languages, weights.astype(np.float32), switches.astype(np.float32))


def train_language_model(labelled: DataFrame, per_language: int = 200, rounds: int = 30, seed: int = 7) -> LanguageModel | None:
    """Learns from rows with doc_id, text and lang; null texts and labels are left out.

    The fit uses at most `per_language` whole documents of each language, picked by a hash of doc_id;
    these and the model are all that reaches the driver. Without any labelled text there is no model.
    """
    picked = (labelled.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")))
              .where(F.col("rank") <= per_language).select("doc_id").distinct())
    rows = labelled.where("lang is not null and text is not null").join(F.broadcast(picked), "doc_id", "left_semi").select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    if not rows.num_rows or not any(x.strip() for x in rows["text"].to_pylist()):
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    labels = np.searchsorted(np.array(languages), np.array(rows["lang"].to_pylist()))
    return _train(rows["text"].combine_chunks(), labels, languages, rounds, seed)


def word_shares(e: np.ndarray, rows: np.ndarray, switches: np.ndarray) -> np.ndarray:
    """Each word's language probabilities by forward-backward, all documents a step at a time.

    e holds the languages' likelihoods of all words, rows the first word of each document and the end.
    """
    move, length = np.exp(switches), np.diff(rows)
    order = np.argsort(-length, kind="stable")
    start, length = rows[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right") if len(length) else []
    ahead, behind = np.empty_like(e), np.ones_like(e)
    for t, n in enumerate(active):
        at = start[:n] + t
        x = (last[:n] @ move) * e[at] if t else e[at]
        last = x / x.sum(1, keepdims=True)
        ahead[at] = last
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        x = (e[at] * behind[at]) @ move.T
        behind[at - 1] = x / x.sum(1, keepdims=True)
    ahead *= behind
    ahead /= ahead.sum(1, keepdims=True)
    return ahead


def _labeller(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batch: pa.RecordBatch, first: int, e: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        shares = word_shares(np.concatenate(e), rows, model.switches)
        total = np.zeros((len(shares) + 1, shares.shape[1]))
        np.cumsum(shares, axis=0, dtype=np.float64, out=total[1:])
        mean = (total[rows[1:]] - total[rows[:-1]]) / np.maximum(np.diff(rows), 1)[:, None]
        best = mean.argmax(1)
        known = (np.diff(rows) > 0) & batch["has_letter"].slice(first, len(best)).to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].slice(first, len(best)), pa.array(np.where(known, np.array(model.languages, object)[best], "und"), pa.string()),
             pa.array(np.where(known, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, e, counts = 0, 0, [], []
            for row, data, at in blocks(batch["text"]):
                features, starts, _, number, rows = _distinct_words(data, at)
                e.append(_likely(_scores(model.weights, features, starts))[number])
                counts.append(np.diff(rows))
                size += len(number)
                if size > WORDS_AT_ONCE:
                    yield label(batch, first, e, counts)
                    first, size, e, counts = row + len(at) - 1, 0, [], []
            if counts:
                yield label(batch, first, e, counts)
    return run


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the mean probability of that language over all words.

    docs has doc_id and text; nothing else is read. A text that is null or has no letter gets `und` and
    score 0, as does every text where there is no model. Repeated rows get a result each.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return slim.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return slim.mapInArrow(_labeller(model), "doc_id long, lang_pred string, score double")


def fold(parts: int, key: str = "doc_id") -> Column:
    """Deals documents into parts by the checksum of their id, to hold some out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
