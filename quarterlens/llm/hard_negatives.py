"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products of whole-number vectors. Rows lie in blocks stored by dimension. For one
anchor, a block is read one group of dimensions after another, those first in which the anchor's
vector is largest. After each step the lowest and highest contribution that the unread dimensions
can still make bound every score; rows that can no longer reach the answer leave the candidate
bitmap, and later dimensions are read for the others only. What is left at the end has exact scores.

That scan runs twice: for each anchor's best rows of the same label (its positives), and for the best
rows of other labels whose score lies in a window below each positive's. Anchors and rows are both dealt
into blocks of bounded size, and every pair of blocks is a small job of its own, wherever it runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarterlens.llm.tables import stored

ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 1024
#: Dimensions read between two looks at the bounds.
STEP = 16
#: Vector components are clipped here after scaling, so that scores stay exact whole numbers up to 512 dimensions.
LARGEST = 1 << 22


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """Rows that can take part: id, label, and floor(scale * component) of each component as `vector`.

    Left out are rows with a null id, label or vector, and those with a null, infinite or undefined
    component. Of rows with the same id only the lowest stays.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = table.where("id is not null and label is not null and vector is not null").where(F.coalesce(whole, F.lit(False)))
    fixed = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return known.select("id", "label", fixed.alias("vector")).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as columns of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((width, len(column)))
    flat = column.flatten().to_numpy()
    row = np.repeat(np.arange(len(column)), size)
    out[np.arange(len(flat)) - (np.cumsum(size) - size)[row], row] = flat
    return out


def scan(block: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, alive: np.ndarray,
         wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the rows in `alive` that `wanted` keeps to the end.

    `block` holds a row per dimension, `low` and `high` its extremes. `wanted` gets the bounds of all
    candidates' scores and says which candidates may still count.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * low, anchor * high])[:, order]
    left = np.concatenate([np.cumsum([ends.min(axis=0)[::-1], ends.max(axis=0)[::-1]], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    score, whole = np.zeros(len(alive)), len(alive) == block.shape[1]
    for at in range(0, len(order), STEP):
        dims = order[at : at + STEP]
        score = score + anchor[dims] @ (block[dims] if whole else block[np.ix_(dims, alive)])
        keep = wanted(score + left[0, min(at + STEP, len(order))], score + left[1, min(at + STEP, len(order))])
        if not keep.all():
            alive, score, whole = alive[keep], score[keep], False
        if not len(alive):
            break
    return alive, score


def _best(k: int, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Rows that may be among the k highest."""
    if len(lower) <= k:
        return np.ones(len(lower), bool)
    return upper >= np.partition(lower, len(lower) - k)[len(lower) - k]


def _first(k: int, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _in_blocks(anchors: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply `work` to every pair of an anchor block and a row block."""
    blocks = [max(1, ceil(frame.count() / size)) for frame, size in ((anchors, ANCHORS_PER_BLOCK), (rows, ROWS_PER_BLOCK))]
    own = lambda i: F.pmod(F.xxhash64("id"), F.lit(blocks[i])).cast("int")
    every = lambda i: F.explode(F.sequence(F.lit(0), F.lit(blocks[i] - 1)))
    left = anchors.withColumn("anchor_block", own(0)).withColumn("row_block", every(1))
    right = rows.withColumn("row_block", own(1)).withColumn("anchor_block", every(0))
    keys = ["anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, schema)


def _first_of(frame: DataFrame, k: int, keys: list[str], score: str, row: str) -> DataFrame:
    """The k rows of highest score for each key, numbered from 1; equal scores in order of `row`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return frame.withColumn("rank", rank).where(F.col("rank") <= k)


def _sides(anchors: pa.Table, rows: pa.Table) -> Iterator[np.ndarray]:
    both = [t.column("vector").combine_chunks() for t in (anchors, rows)]
    width = max([0, *(int(np.diff(c.offsets.to_numpy()).max(initial=0)) for c in both)])
    return (_matrix(c, width) for c in both)


def positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each anchor's k best other rows of its label: anchor_id, positive_id, positive_score, rank."""
    def work(some: pa.Table, block: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if some.num_rows and block.num_rows:
            heads, body = _sides(some, block)
            low, high = body.min(axis=1), body.max(axis=1)
            ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
            for anchor, own, label in zip(heads.T, some.column("id").to_numpy(), some.column("label").to_numpy()):
                at, score = scan(body, low, high, anchor, np.flatnonzero((labels == label) & (ids != own)), lambda a, b: _best(k, a, b))
                first = _first(k, ids[at], score)
                out.append((np.full(len(first), own), ids[at][first], score[first]))
        own, found, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"anchor_id": own, "positive_id": found, "positive_score": score.astype(np.int64)})

    found = _in_blocks(anchors, rows, work, "anchor_id long, positive_id long, positive_score long")
    return _first_of(found, k, ["anchor_id"], "positive_score", "positive_id")


def mine(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
         window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    `rows` come from `scaled_vectors`, and `is_anchor` says which of them are anchors. Positives are the
    `n_positives` other rows of the anchor's label with the highest scores. For each, the result has the
    `n_negatives` highest-scoring rows of other labels whose score is between the two percentages in
    `window` of the positive's. Of equal scores the lower id comes first. Fewer rows that qualify give
    fewer results; an anchor without any gives none. Vectors of different lengths are compared as if the
    shorter one ended in zeros.
    """
    rows = stored(rows, "scaled_vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    best = stored(positives(anchors, rows, n_positives), "positives")
    scores = best.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positive_scores"))
    open_anchors = anchors.join(scores.withColumnRenamed("anchor_id", "id"), "id")

    def work(some: pa.Table, block: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if some.num_rows and block.num_rows:
            heads, body = _sides(some, block)
            low, high = body.min(axis=1), body.max(axis=1)
            ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
            goals = some.column("positive_scores").to_pylist()
            for anchor, own, label, goal in zip(heads.T, some.column("id").to_numpy(), some.column("label").to_numpy(), goals):
                spans = [(s, -(-window[0] * s // 100), window[1] * s // 100) for s in goal]

                def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
                    keep = np.zeros(len(lower), bool)
                    for _, least, most in spans:
                        sure = lower[(lower >= least) & (upper <= most)]
                        floor = np.partition(sure, len(sure) - n_negatives)[len(sure) - n_negatives] if len(sure) >= n_negatives else least
                        keep |= (upper >= floor) & (lower <= most)
                    return keep

                at, score = scan(body, low, high, anchor, np.flatnonzero(labels != label), wanted)
                for s, least, most in spans:
                    inside = np.flatnonzero((score >= least) & (score <= most))
                    first = inside[_first(n_negatives, ids[at][inside], score[inside])]
                    out.append((np.full(len(first), own), np.full(len(first), s), ids[at][first], score[first]))
        own, goal, found, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"anchor_id": own, "positive_score": goal, "negative_id": found, "negative_score": score.astype(np.int64)})

    found = _in_blocks(open_anchors, rows, work, "anchor_id long, positive_score long, negative_id long, negative_score long")
    first = _first_of(found, n_negatives, ["anchor_id", "positive_score"], "negative_score", "negative_id")
    return first.join(best.drop("rank"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
