"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A text is the set of its pairs of neighbouring words, weighted by how often each occurs. Every pair
draws its sampling key from two gamma variables and a uniform one, picked by its hash, and the least key
in each of 128 cells leaves its mark. A mark also names the step of the weight at which it was
drawn, so two texts agree on a cell as often as their weights overlap: the share of equal marks
estimates the generalised Jaccard similarity, the sum of the smaller weights over that of the larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.storage import stored

CELLS = 128
DRAWS = 4096
KEY_STEPS = 1 << 23
def _once(x: Column, f: Callable[[Column], Column]) -> Column:
    """f(x), with x bound as the element of a one-element array so that it is computed once only."""
    return F.get(F.transform(F.array(x), f), 0)


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words in lower case; a text of one word has that word, an empty one nothing."""
    hashes = F.transform(F.split(F.replace(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" ")), " "), lambda x: F.xxhash64(x))
    pairs = lambda h: F.when(F.size(h) > 1, F.transform(F.slice(h, 2, F.size(h)), lambda x, i: F.xxhash64(F.get(h, i), x))).otherwise(h)
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), _once(hashes, pairs)).otherwise(F.array().cast("array<bigint>"))


def _table(values: list[float] | list[int], kind: str) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def _draws() -> tuple[Column, Column, Column, Column]:
    """For each of DRAWS numbers of a term: two gamma variables (the second's logarithm), a uniform one, and the key at weight 1."""
    rng = Random(5)
    rows = [(rng.gammavariate(2, 1), math.log(rng.gammavariate(2, 1)), rng.random()) for _ in range(DRAWS)]
    single = [int((other - scale * (1 - shift) + 128) * KEY_STEPS) << 16 for scale, other, shift in rows]
    return (*(_table([r[k] for r in rows], "double") for k in range(3)), _table(single, "bigint"))


def _marker() -> Callable[[Column, Column], Column]:
    """Gives a term of some weight one number that sorts by its cell (7 bits), sampling key (32 bits) and mark (16 bits)."""
    scales, others, shifts, single = _draws()
    cell_and_mark = F.lit((CELLS - 1) << 48 | 0xFFFF)

    def heavy(term: Column, draw: Column, weight: Column) -> Column:
        scale, shift = F.get(scales, draw), F.get(shifts, draw)
        step = F.floor(F.log(weight) / scale + shift)
        key = ((F.get(others, draw) - scale * (step - shift + 1) + 128) * KEY_STEPS).cast("bigint")
        return (term.bitwiseAND(F.lit((CELLS - 1) << 48)) + F.shiftleft(F.greatest(key, F.lit(0)), 16)
                + (term.bitwiseAND(F.lit(0xFFFF)) + step * 40503).bitwiseAND(F.lit(0xFFFF)))

    def mark(term: Column, weight: Column) -> Column:
        draw = F.shiftrightunsigned(term, 20).bitwiseAND(F.lit(DRAWS - 1)).cast("int")
        return F.when(weight == 1, term.bitwiseAND(cell_and_mark).bitwiseOR(F.get(single, draw))).otherwise(heavy(term, draw, weight))

    return mark


def fingerprint(pairs: Column) -> Column:
    """The cells that have a mark, in order, as cell * 65536 + mark."""
    terms, mark = F.sort_array(pairs), _marker()
    counted = lambda terms: F.filter(F.transform(terms, lambda x, i: F.when((i == 0) | (x != F.get(terms, i - 1)), i)), lambda i: i.isNotNull())
    marks = lambda terms, starts: F.sort_array(F.transform(starts, lambda i, k: mark(F.get(terms, i), F.coalesce(F.get(starts, k + 1), F.size(terms)) - i)))
    first = lambda x: F.transform(F.filter(x, lambda m, i: (i == 0) | (F.shiftright(m, 48) != F.shiftright(F.get(x, i - 1), 48))),
                                  lambda m: (F.shiftleft(F.shiftright(m, 48), 16) + m.bitwiseAND(F.lit(0xFFFF))).cast("int"))
    return _once(terms, lambda t: _once(counted(t), lambda s: _once(marks(t, s), first)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal marks among the cells that either fingerprint fills; 1 for two empty ones."""
    cells = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16))))
    return F.when(cells == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / cells)


def as_text(marks: Column) -> Column:
    """Six hexadecimal digits for each filled cell."""
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def next_ids(ids: DataFrame) -> DataFrame:
    """Each distinct doc_id with the next greater one, the last with the first; other columns are kept."""
    dealt = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    edges = dealt.groupBy("part").agg(F.min("doc_id").alias("first"))
    edges = edges.select("part", F.lead("first").over(Window.orderBy("part")).alias("after"))
    start = dealt.agg(F.min("doc_id").alias("start"))
    follows = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (dealt.withColumn("next_id", follows).join(F.broadcast(edges), "part").join(F.broadcast(start))
            .withColumn("next_id", F.coalesce("next_id", "after", "start")).drop("part", "after", "start"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and marks, the fingerprint of its text (null: empty)."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       fingerprint(word_pairs(F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("marks"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints see a change to the last quarter of each text.

    The last quarter of a text's characters is replaced by as many from the start of the document with
    the next doc_id (fewer if it is shorter). Returns doc_id, n_chars, edited_sha256 (of the new text),
    marks, edited_marks, near_edited and near_next: the likeness of the text to its edited form and to
    the next document. Rows that repeat a doc_id are each compared with the next id's first text in
    order; a table of one document follows itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = stored(next_ids(texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))))
    needs = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), F.floor(F.col("n") / 4).cast("int").alias("quarter"))
    heads = (texts.join(needs, "doc_id").select(F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.struct("text", "quarter").alias("next"))
             .select("doc_id", "next_id", F.substring("next.text", F.lit(1), F.col("next.quarter")).alias("head")))
    heads = heads.groupBy("doc_id").agg(F.min("next_id").alias("next_id"), F.min("head").alias("head"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("head", F.lit(1), quarter))
    marked = stored(texts.join(heads, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited")).select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(word_pairs(F.col("text"))).alias("marks"), fingerprint(word_pairs(F.col("edited"))).alias("edited_marks")))
    following = marked.select(F.col("doc_id").alias("next_id"), "marks").groupBy("next_id").agg(F.min("marks").alias("next_marks"))
    return marked.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "marks", "edited_marks", likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
