"""Hard negatives: rows of other labels that score just below an anchor's positives.

Every search is a join with a threshold per anchor, in the manner of L2AP (Anastasiu
and Karypis, 2014). Dimensions are taken a few at a time, the ones with most weight
first. The lists of a dimension leave out rows whose remaining components are too
short to reach any threshold on their own, and partial scores are dropped once the
norms of what remains cannot lift them over it. Scores of the few pairs left are
computed exactly. Thresholds start high and are lowered for anchors whose windows
are not yet full.

Anchors and rows meet in bounded blocks, one task per pair of blocks. Each task
returns at most the best few rows of every window, and Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored
from panelcast.llm.vectors import matrix, usable, whole

ROWS_PER_BLOCK = 32_768
ANCHORS_AT_ONCE = 128
PAIRS_AT_ONCE = 1 << 17
DIMS_PER_LIST = 8
# Parts of the way down from the greatest possible score at which thresholds are tried.
STEPS = (0.15, 0.3, 0.45, 0.6, 0.75)
LOWEST, HIGHEST = -(1 << 62), 1 << 62
# Far above the relative error of floating-point sums of a few hundred products.
SLACK = 1e-10

FOUND = "anchor_id long, window long, row_id long, score long"


def _prefix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of the first 0, 8, 16, ... components of every vector."""
    squares = np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(vectors * vectors, axis=1)], axis=1)
    stops = np.minimum(np.arange(0, vectors.shape[1] + DIMS_PER_LIST, DIMS_PER_LIST), vectors.shape[1])
    return np.sqrt(squares[:, stops])


class ThresholdIndex:
    """A block of integer vectors that finds all rows scoring at least a threshold with an anchor."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort((rows.astype(float) ** 2).sum(axis=0))  # the heaviest dimensions come last
        self.values = rows[:, self.order].astype(float)
        self.norms = _prefix_norms(self.values)

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (anchor, row, score) with score >= least[anchor]."""
        x = anchors[:, self.order].astype(float)
        norms = _prefix_norms(x)
        margin = SLACK * norms[:, -1].max(initial=0.0) * self.norms[:, -1].max(initial=0.0)
        least_of_all = least.min(initial=HIGHEST) - margin
        # A row's lists begin where its first components could reach the lowest threshold.
        reach = self.norms[:, 1:] * norms[:, 1:].max(axis=0, initial=0.0) >= least_of_all
        listed = np.flatnonzero(reach.any(axis=1))
        begin = reach[listed].argmax(axis=1)
        by_length = np.argsort(begin, kind="stable")
        listed, begin = listed[by_length], begin[by_length]
        scores = np.zeros((len(x), len(listed)))
        alive = np.ones(scores.shape, bool)
        for part in range(reach.shape[1] - 1, -1, -1):
            dims, some = slice(part * DIMS_PER_LIST, (part + 1) * DIMS_PER_LIST), np.searchsorted(begin, part, "right")
            scores[:, :some] += x[:, dims] @ self.values[listed[:some], dims].T
            rest = np.maximum(begin, part)
            alive = scores + norms[:, rest] * self.norms[listed, rest] >= least[:, None] - margin
            if np.count_nonzero(alive) * 32 < alive.size:
                break
        anchor, row = np.nonzero(alive)
        row = listed[row]
        score = np.concatenate([np.einsum("ij,ij->i", anchors[anchor[a:a + PAIRS_AT_ONCE]], self.rows[row[a:a + PAIRS_AT_ONCE]])
                                for a in range(0, max(len(row), 1), PAIRS_AT_ONCE)])
        enough = score >= least[anchor]
        return anchor[enough], row[enough], score[enough]


def _first_in_windows(anchor: np.ndarray, score: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """Places of the first ``k`` scores inside each window, for pairs sorted by anchor and falling score."""
    for window in range(low.shape[1]):
        inside = np.flatnonzero((score >= low[anchor, window]) & (score <= high[anchor, window]))
        owners = anchor[inside]
        rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
        yield window, inside[rank < k]


def fill_windows(anchors: np.ndarray, anchor_ids: np.ndarray, low: np.ndarray, high: np.ndarray, index: ThresholdIndex,
                 row_ids: np.ndarray, allowed, k: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """For each anchor and window, the ``k`` best rows with low <= score <= high (ties: smaller id).

    Yields (anchors, window, rows, scores). ``allowed(anchor, row)`` says which pairs count.
    """
    top = np.minimum(_prefix_norms(anchors.astype(float))[:, -1] * index.norms[:, -1].max(initial=0.0) + 1,
                     high.max(axis=1)).astype(np.int64)
    floor = np.minimum(low.min(axis=1), top)
    # Thresholds fall from the highest window's top; scores below the negative of it don't exist.
    bottom = np.maximum(floor, -np.abs(top) - 1)
    waiting = np.flatnonzero((low <= high).any(axis=1))
    for step in (*STEPS, 1.0):
        least = top[waiting] - np.ceil((top - bottom)[waiting] * step).astype(np.int64)
        if step == 1.0:
            least = floor[waiting]
        anchor, row, score = index.above(anchors[waiting], least)
        fits = allowed(waiting[anchor], row)
        anchor, row, score = anchor[fits], row[fits], score[fits]
        order = np.lexsort((row_ids[row], -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        found = list(_first_in_windows(anchor, score, low[waiting], high[waiting], k))
        full = np.ones(len(waiting), bool)
        for window, places in found:
            counts = np.bincount(anchor[places], minlength=len(waiting))
            full &= (counts >= k) | (least <= low[waiting, window]) | (low[waiting, window] > high[waiting, window])
        for window, places in found:
            places = places[full[anchor[places]]]
            yield waiting[anchor[places]], window, row[places], score[places]
        waiting = waiting[~full]
        if not len(waiting):
            return


def _search(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every window of every anchor: anchor_id, window, row_id, score.

    ``anchors`` has anchor_id, label, v and windows, a list of (id, low, high).
    """

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        ids, labels = (left.column(c).to_numpy() for c in ("anchor_id", "label"))
        row_ids, row_labels = (right.column(c).to_numpy() for c in ("row_id", "row_label"))
        if len(ids) and len(row_ids):
            x, y = matrix(left.column("v")), matrix(right.column("row_v"))
            dims = min(x.shape[1], y.shape[1])
            x, y = x[:, :dims], y[:, :dims]
            windows = left.column("windows").to_pylist()
            width = max(map(len, windows))
            ends = np.full((3, len(ids), width), (0,), np.int64)
            ends[1] = 1  # an empty window: low 1, high 0
            for at, found in enumerate(windows):
                for n, window in enumerate(found):
                    ends[:, at, n] = window["id"], window["low"], window["high"]
            # Rows of one label are searched on their own if only they count.
            for label in np.unique(labels) if same_label else [None]:
                mine = np.flatnonzero(labels == label) if same_label else np.arange(len(ids))
                theirs = np.flatnonzero(row_labels == label) if same_label else np.arange(len(row_ids))
                index = ThresholdIndex(y[theirs])
                for a in range(0, len(mine), ANCHORS_AT_ONCE):
                    some = mine[a:a + ANCHORS_AT_ONCE]
                    allowed = lambda i, j: (ids[some[i]] != row_ids[theirs[j]]) & (
                        same_label | (labels[some[i]] != row_labels[theirs[j]]))
                    for i, window, j, score in fill_windows(x[some], ids[some], ends[1, some], ends[2, some], index,
                                                            row_ids[theirs], allowed, k):
                        out.append(np.stack([ids[some[i]], ends[0, some[i], window], row_ids[theirs[j]], score]))
        return pa.table(list(np.concatenate(out, axis=1)), ["anchor_id", "window", "row_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int")).withColumn(
        "row_block", every(row_blocks))
    right = rows.withColumn("row_block", F.pmod(F.xxhash64("row_id"), F.lit(row_blocks)).cast("int")).withColumn(
        "anchor_block", every(anchor_blocks))
    keys = ["anchor_block", "row_block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the hardest negatives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on these. Components become floor(scale * x), and a score is the inner product
    (components that only one of two vectors has count as 0). An anchor's positives
    are its ``positives`` best other rows of the same label. Negatives have another
    label and at least ``percent`` percent of the positive's score, but no more
    than all of it; the ``negatives`` best are returned. Ties go to the smaller id.

    Rows without an id, a label or a vector, and vectors with missing or non-finite
    components, take no part. An id that several rows share counts once, with the
    smallest label and vector.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    spark = vectors.sparkSession
    usable_rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("row_id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.struct(F.col("label").cast("long").alias("label"), whole("embedding", scale).alias("v")).alias("value"))
    rows = stored(usable_rows.groupBy("row_id").agg(F.min("value").alias("value"), F.max("is_anchor").alias("is_anchor"))
                  .select("row_id", "is_anchor", F.col("value.label").alias("row_label"), F.col("value.v").alias("row_v")),
                  "negatives-rows")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks = (1 + n_anchors // ROWS_PER_BLOCK, max(1 + n_rows // ROWS_PER_BLOCK, 2 * spark.sparkContext.defaultParallelism))
    anchors = rows.filter("is_anchor").select(F.col("row_id").alias("anchor_id"), F.col("row_label").alias("label"),
                                              F.col("row_v").alias("v"))
    rows = rows.drop("is_anchor")
    window = lambda name, low, high: F.struct(name.cast("long").alias("id"), low.cast("long").alias("low"),
                                              high.cast("long").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    best = stored(_search(anchors.withColumn("windows", everything), rows, *blocks, True, positives)
                  .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "negatives-positives")
    # The least whole number that is at least ``percent`` percent of the score.
    least = -F.floor(-F.col("positive_score") * F.lit(percent) / F.lit(100))
    near = best.groupBy(F.col("anchor_id").alias("owner")).agg(
        F.collect_list(window(F.col("positive_id"), least, F.col("positive_score"))).alias("windows"))
    found = _search(anchors.join(near, F.col("anchor_id") == F.col("owner")).drop("owner"), rows, *blocks, False, negatives)
    found = found.select(F.col("anchor_id").alias("owner"), F.col("window").alias("of"), "rank",
                         F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(found, (F.col("anchor_id") == F.col("owner")) & (F.col("positive_id") == F.col("of"))).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
