"""Hard negatives for training embeddings: rows of another label that score almost as high as an anchor's positives.

All anchors are held against all rows, block by block. Within a block the vectors lie in columns, one for each
dimension, and an anchor reads these from its own largest component (by magnitude) to its smallest. After each few
of them, the least and greatest values of the columns still unread bound what they can add to a row's score. Rows
that cannot reach the best ones any more leave the anchor's bitmap, so that few are left when the small components
come, whose columns hardly matter. What is left at the end has its exact score.

Two passes are made: the first finds each anchor's positives, the second the rows whose scores lie in the window
under each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlens.llm.storage import stored

ANCHORS_AT_ONCE = 4096
READ_AT_ONCE = 8
POSITIVES = "anchor_id long, positive_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a null vector and for one with null or non-finite components."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists of a column as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Block:
    """The vectors of a block in columns, with each column's least and greatest value."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        order = np.argsort(_numbers(rows["id"]), kind="stable")
        self.ids, self.labels = _numbers(rows["id"])[order], _numbers(rows["label"])[order]
        self.columns = np.ascontiguousarray(_matrix(rows["vector"], width)[order].T)
        self.least, self.greatest = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, useful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay useful until all columns are read, and their scores.

        `useful` says from the least and greatest possible score of each row which ones may still be wanted.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.greatest], axis=0)[:, order]
        # What all columns from k on can add at least and at most.
        low, high = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
        scores = np.zeros(len(rows), np.int64)
        for k in range(0, len(order), READ_AT_ONCE):
            read = order[k:k + READ_AT_ONCE]
            columns = self.columns[read] if len(rows) == len(self.ids) else self.columns[np.ix_(read, rows)]
            scores = scores + anchor[read] @ columns
            after = min(k + READ_AT_ONCE, len(order))
            stays = useful(scores + low[after], scores + high[after])
            if not stays.all():
                rows, scores = rows[stays], scores[stays]
            if not len(rows):
                break
        return rows, scores


def _nth(values: np.ndarray, n: int) -> int:
    """The n-th greatest value, or less than any if there are fewer."""
    return np.partition(values, -n)[-n] if len(values) >= n else np.iinfo(np.int64).min


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:n]


def _width(*tables: pa.Table) -> int:
    return max(1, *(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), default=0) for t in tables))


def _positives(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width, found = _width(anchors, rows), [np.zeros((0, 3), np.int64)]
        block = Block(rows, width) if len(rows) else None
        for own, label, anchor in zip(_numbers(anchors["id"]), _numbers(anchors["label"]), _matrix(anchors["vector"], width)) if block else ():
            near, scores = block.scan(anchor, np.flatnonzero((block.labels == label) & (block.ids != own)), lambda low, high: high >= _nth(low, n))
            best = _first(block.ids[near], scores, n)
            found.append(np.stack([np.full(len(best), own), block.ids[near[best]], scores[best]], axis=1))
        return pa.table(list(np.concatenate(found).T), ["anchor_id", "positive_id", "score"])
    return find


def _negatives(n: int, share: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width, found = _width(anchors, rows), [np.zeros((0, 5), np.int64)]
        block = Block(rows, width) if len(rows) else None
        for own, label, anchor, positives in zip(_numbers(anchors["id"]), _numbers(anchors["label"]), _matrix(anchors["vector"], width),
                                                 anchors["positives"].to_pylist()) if block else ():
            windows = [(-(-share * p["score"] // 100), p["score"], p["positive_id"]) for p in positives if p["score"] >= 0]

            def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                wanted = np.zeros(len(low), bool)
                for least, most, _ in windows:
                    sure = low[(low >= least) & (high <= most)]
                    wanted |= (high >= max(least, _nth(sure, n))) & (low <= most)
                return wanted

            near, scores = block.scan(anchor, np.flatnonzero(block.labels != label), useful)
            for least, most, positive in windows:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[_first(block.ids[near[inside]], scores[inside], n)]
                found.append(np.stack([np.full(len(best), own), np.full(len(best), positive), np.full(len(best), most), block.ids[near[best]], scores[best]], axis=1))
        return pa.table(list(np.concatenate(found).T), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _each_block(anchors: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs `find` on every block of anchors with every block of rows. Blocks of rows grow with the root of the table."""
    n, n_anchors = rows.count(), anchors.count()
    blocks, sets = n // max(2048, int(8 * n ** 0.5)) + 1, n_anchors // ANCHORS_AT_ONCE + 1
    dealt = lambda df, own, k, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(k))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    left = dealt(anchors, "part", sets, "block", blocks).groupBy(F.col("part").cast("long"), F.col("block").cast("long"))
    right = dealt(rows, "block", blocks, "part", sets).groupBy(F.col("part").cast("long"), F.col("block").cast("long"))
    return left.cogroup(right).applyInArrow(find, schema)


def _ranked(rows: DataFrame, group: list[str], score: str, other: str, n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and each of its positives: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    `rows` has id (long), label (long) and vector (array of long); `anchor`, a condition on id, says which rows are
    anchors. Scores are inner products in 64-bit integers, the shorter vector taken as ending in zeros; higher ones
    come first, ties by smaller id. An anchor's positives are its first other rows of the same label, and their hard
    negatives the first rows of other labels with at least `share` percent of the positive's score and no more than it;
    a positive with a negative score has none. Rows with a null id, label or vector take no part. Of rows that repeat
    an id only the one with the smallest label, then vector, counts.
    """
    rows = rows.where("id is not null and label is not null and vector is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = stored(rows.select("id", F.col("row.label").cast("long").alias("label"), "row.vector"))
    anchors = rows.where(anchor)
    near = stored(_ranked(_each_block(anchors, rows, _positives(positives), POSITIVES), ["anchor_id"], "score", "positive_id", positives))
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    found = _each_block(stored(anchors.join(near, "id")), rows, _negatives(negatives, share), NEGATIVES)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
