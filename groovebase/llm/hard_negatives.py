"""Hard negatives for contrastive training: near vectors of another label, but not as near as the positives.

Anchors are searched against all rows with threshold joins. Rows are kept in
lists by dimension, from which the last dimensions of a row are left out when
their norm can't lift any score to the threshold. Scores are accumulated
dimension by dimension, and a pair goes once the norms of what remains can't lift
it either. Thresholds start high and are lowered for anchors whose windows
aren't full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovebase.llm.tables import written
from groovebase.llm.vector_codes import usable_vectors

ANCHORS_AT_ONCE = 16_384
"""Anchors sent to all tasks together; more anchors take further passes over the rows."""

_GROUP = 8
_QUERIES, _ROWS, _PAIRS = 512, 4096, 1 << 16
_LOWER = 0.8


def pairs_above(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and inner product of all pairs that reach the query's threshold.

    Components are whole numbers, so the products are exact.
    """
    order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
    queries, rows = queries[:, order], rows[:, order]
    borders = [*range(0, rows.shape[1], _GROUP), rows.shape[1]]
    # Norms of what remains from each border on, a little enlarged against rounding.
    of_queries, of_rows = (
        np.stack([np.sqrt((vectors[:, at:] ** 2).sum(axis=1)) for at in borders], axis=1) * (1 + 1e-9) for vectors in (queries, rows)
    )
    # A row stands in the lists up to the border behind which no query's threshold can still be reached.
    listed = (of_rows * of_queries.max(axis=0) >= least.min()).sum(axis=1).clip(max=len(borders) - 1)
    by_length = np.argsort(-listed, kind="stable")
    rows, of_rows, listed = rows[by_length], of_rows[by_length], listed[by_length]
    scores = np.zeros((len(queries), len(rows)))
    for group, (start, end) in enumerate(zip(borders, borders[1:], strict=False)):
        length = np.searchsorted(-listed, -group)
        scores[:, :length] += queries[:, start:end] @ rows[:length, start:end].T
        if group % 2 or end == borders[-1]:
            behind = np.minimum(listed, group + 1)
            rest = of_queries[:, behind] * of_rows[np.arange(len(rows)), behind]
            query, row = np.nonzero(scores + rest >= least[:, None])
            if len(query) * 20 < scores.size:
                break
    exact = np.concatenate([
        np.einsum("ij,ij->i", queries[query[at : at + _PAIRS]], rows[row[at : at + _PAIRS]]) for at in range(0, len(query) + 1, _PAIRS)
    ])
    reached = exact >= least[query]
    return query[reached], by_length[row[reached]], exact[reached]


class Windows:
    """For each anchor some ranges of scores, and the best rows found in each of them."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores = np.full((*low.shape, size), -np.inf)
        self.ids = np.zeros((*low.shape, size), dtype=np.int64)

    def levels(self, anchors: np.ndarray) -> np.ndarray:
        """Score from which a further row matters to each window."""
        return np.maximum(self.scores[anchors, :, -1], self.low[anchors])

    def add(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        """Take in further rows; a repeated one counts once."""
        for k in range(self.low.shape[1]):
            inside = (score >= self.low[anchor, k]) & (score <= self.high[anchor, k])
            changed = np.unique(anchor[inside])
            if not len(changed):
                continue
            owner = np.concatenate([anchor[inside], np.repeat(changed, self.size)])
            scores = np.concatenate([score[inside], self.scores[changed, k].ravel()])
            ids = np.concatenate([row_id[inside], self.ids[changed, k].ravel()])
            order = np.lexsort((ids, -scores, owner))
            owner, scores, ids = owner[order], scores[order], ids[order]
            new = np.append(True, (np.diff(owner) != 0) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1]))
            owner, scores, ids = owner[new], scores[new], ids[new]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            place = np.arange(len(owner)) - np.repeat(starts, np.diff(starts, append=len(owner)))
            top = place < self.size
            self.scores[changed, k], self.ids[changed, k] = -np.inf, 0
            self.scores[owner[top], k, place[top]], self.ids[owner[top], k, place[top]] = scores[top], ids[top]

    def search(self, anchors: np.ndarray, vectors: np.ndarray, anchor_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, allowed=None) -> None:
        """Fill the windows of ``anchors`` from some rows; ``allowed`` tells which pairs count."""
        longest = np.sqrt((rows**2).sum(axis=1).max(initial=0))
        reach = np.sqrt((vectors[anchors] ** 2).sum(axis=1)) * longest
        closed = self.low > self.high
        trial = np.minimum(np.where(closed[anchors], np.inf, self.high[anchors]).min(axis=1), reach / 2)
        while len(anchors):
            levels = self.levels(anchors)
            full = (closed[anchors] | np.isfinite(self.scores[anchors, :, -1])).all(axis=1)
            least = np.where(full, levels.min(axis=1), np.maximum(trial, self.low[anchors].min(axis=1)))
            at, row, score = pairs_above(vectors[anchors], rows, least)
            good = row_ids[row] != anchor_ids[anchors[at]]
            if allowed is not None:
                good &= allowed(anchors[at], row)
            at, row, score = at[good], row[good], score[good]
            inside = (score[:, None] <= self.high[anchors[at]]) & (score[:, None] >= self.low[anchors[at]])
            found = np.zeros(levels.shape, dtype=np.int64)
            np.add.at(found, at, inside)
            done = ((least[:, None] <= levels) | (found >= self.size)).all(axis=1)
            self.add(anchors[at[done[at]]], score[done[at]], row_ids[row[done[at]]])
            trial = np.where(trial < reach / 16, -np.inf, trial * _LOWER)
            anchors, trial, reach = anchors[~done], trial[~done], reach[~done]


def _search(rows: DataFrame, shared, windows: Windows, same_label: bool) -> DataFrame:
    """Best rows of each anchor's windows: ``anchor_id, window, score, vec_id, rank``."""
    low, high, size = windows.low, windows.high, windows.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = shared.value
        best = Windows(low, high, size)
        # Windows that no score can fall into need no search.
        searched = np.flatnonzero((low <= high).any(axis=1))
        for batch in batches:
            for part in (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS)):
                row_ids, row_labels = (part.column(k).to_numpy() for k in (0, 1))
                matrix = _whole_numbers(part.column(2), vectors.shape[1])
                for few in (searched[at : at + _QUERIES] for at in range(0, len(searched), _QUERIES)):
                    if not same_label:
                        best.search(few, vectors, ids, matrix, row_ids, lambda a, r, own=row_labels: labels[a] != own[r])
                        continue
                    for label in np.intersect1d(labels[few], row_labels):
                        own = row_labels == label
                        best.search(few[labels[few] == label], vectors, ids, matrix[own], row_ids[own])
        anchor, window, place = np.nonzero(np.isfinite(best.scores))
        found = ids[anchor], window, best.scores[anchor, window, place].astype(np.int64), best.ids[anchor, window, place]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["anchor_id", "window", "score", "vec_id"])

    found = rows.mapInArrow(run, "anchor_id long, window long, score long, vec_id long")
    # A repeated row has the same place as the first.
    place = F.dense_rank().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size).distinct()


def _whole_numbers(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, label, embedding``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. For each anchor and each of its best
    ``positives`` rows of the same label, the best ``negatives`` rows of other
    labels are returned whose score lies between ``low`` and ``high`` percent of the
    positive's; equal scores go by the smaller id. Rows without an id, a label or
    a complete, finite vector take no part, nor do vectors of another length than
    that of the smallest id. Repeated rows count once.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL"), 1)
    about = usable.agg(F.min(F.struct("vec_id", F.size("embedding").alias("n"))).alias("first"), F.count_if(is_anchor).alias("anchors")).first()
    passes = -(-about.anchors // ANCHORS_AT_ONCE)
    if not passes:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = usable.where(F.size("embedding") == about.first.n).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("embedding"), is_anchor.alias("is_anchor")
    )
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a")).select("vec_id", "a.label", "a.embedding")
    searched = rows.select("vec_id", "label", "embedding")
    results = []
    for at in range(passes):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == at).orderBy("vec_id").toArrow()
        ids, labels = (some.column(k).to_numpy() for k in (0, 1))
        shared = spark.sparkContext.broadcast((ids, labels, _whole_numbers(some.column(2).combine_chunks(), about.first.n)))
        # A positive with a negative score has no range for its negatives, so positives are searched from 0 on.
        open_end = Windows(np.zeros((len(ids), 1)), np.full((len(ids), 1), np.inf), positives)
        near = written(_search(searched, shared, open_end, same_label=True), "positives")
        pairs = near.select("anchor_id", "rank", "score").toPandas()
        lows, highs = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        place = np.searchsorted(ids, pairs["anchor_id"]), pairs["rank"] - 1
        lows[place], highs[place] = -(-low * pairs["score"] // 100), high * pairs["score"] // 100
        found = _search(searched, shared, Windows(lows, highs, negatives), same_label=False)
        known = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = found.join(known, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        results.append(written(pairs, "hard-negatives"))
        shared.destroy()
    return reduce(DataFrame.unionAll, results)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector against all others.

    Every seventh vector takes the next of ten labels first, so that labels don't follow from the vectors alone.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
