"""Hard negatives: rows of another label that score somewhat below an anchor's positives.

Both the positives and the negatives of an anchor come from threshold joins over an
inverted index of the vectors' dimensions. For a threshold t, the last dimensions of a row
are left out of the index as long as their norm alone is below t: a row that only these
connect with an anchor can't reach t. Anchors add up partial scores over the first lists
and drop a row whose partial score and the norms of what remains of both vectors stay
below t. Rows left for any of the anchors that look up the index together get their exact
scores in one product, and only pairs that reach t are sorted. The threshold starts high and
is lowered until every score window of the anchor is filled.

Anchors are compared with all rows in blocks: each block of rows holds one index, and
every anchor visits every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block, and anchors that visit it at once.
BLOCK = 8192
# Anchors that look up the index together.
TOGETHER = 64
# Each threshold as a share of the one before; the last of LEVELS takes all rows.
LOWERED = 0.75
LEVELS = 10


class ThresholdIndex:
    """An inverted index over the rows of a matrix of whole numbers, for one threshold at a time."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        # Dimensions with large values first, so that short lists of them decide most rows.
        self.dims = np.argsort(-(rows.astype(float) ** 2).sum(0), kind="stable")
        self.values = rows[:, self.dims].astype(float)
        squares = np.cumsum((self.values ** 2)[:, ::-1], axis=1)[:, ::-1]
        self.rest = np.sqrt(np.column_stack([squares, np.zeros(len(rows))]))  # norms from each dimension on
        self.first = -(-rows.shape[1] * 3 // 4)
        self.longest = float(self.rest[:, 0].max(initial=0))

    def lower(self, threshold: float) -> None:
        """Index as many dimensions of each row as scores of ``threshold`` for anchors of length 1 need."""
        self.threshold = threshold
        needed = (self.rest[:, :-1] >= threshold).sum(1)
        self.order = np.flatnonzero(needed) if threshold > 0 else np.arange(len(self.rows))
        needed = needed[self.order]
        dims = np.arange(self.first)
        self.lists = np.where(dims < needed[:, None], self.values[self.order, :self.first], 0).T
        # Where the entries in the first lists end, and the norm of what a row has from there on.
        self.ends = np.minimum(needed, self.first)
        self.left = self.rest[self.order, self.ends]

    def reaching(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of an anchor and a row whose score reaches the threshold times the anchor's length.

        Returns both positions and the scores. Pairs that miss the threshold by a rounding error may be among them.
        """
        values = anchors[:, self.dims].astype(float)
        rest = np.sqrt(np.column_stack([np.cumsum((values ** 2)[:, ::-1], axis=1)[:, ::-1], np.zeros(len(values))]))
        length = rest[:, 0]
        least = self.threshold * length - 1e-6 * (1 + self.longest * length) if self.threshold > -np.inf else length - np.inf
        bound = values[:, :self.first] @ self.lists
        bound += rest[:, self.ends] * self.left
        left = self.order[(bound >= least[:, None]).any(0)]
        # Sums of whole numbers are exact as floats up to 2 ** 53, and no partial sum exceeds the product of the lengths.
        if self.longest * length.max(initial=0) < 2 ** 52:
            scores = values @ self.values[left].T
        else:
            scores = anchors @ self.rows[left].T
        anchor, row = np.nonzero(scores >= least[:, None])
        return anchor, left[row], scores[anchor, row].astype(np.int64)


def _one_per_key(table: pa.Table) -> pa.Table:
    """The rows in order of their ids; of rows that share an id, the smallest by label and vector."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    if (ids[1:] == ids[:-1]).any():
        rows = zip(ids.tolist(), table["label"].to_pylist(), table["v"].to_pylist(), range(len(ids)))
        first: dict[int, int] = {}
        for key, _, _, at in sorted(rows):
            first.setdefault(key, at)
        table = table.take(list(first.values()))
    return table


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def first_in_windows(anchors: pa.Table, rows: pa.Table, alike: bool, count: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and score window, the ``count`` best rows in it: (anchor, window, ids, scores).

    ``anchors`` has columns id, label, v and windows, a list of (low, high) with NULL for
    no limit. Rows count if their label is the anchor's (``alike``) or another one.
    """
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    index = ThresholdIndex(_matrix(rows["v"]))
    points, own, names = _matrix(anchors["v"]), anchors["label"].to_numpy(), anchors["id"].to_numpy()
    lengths = np.sqrt((points.astype(float) ** 2).sum(1))
    lengths[lengths == 0] = np.inf  # all scores of such an anchor are zero, so only the last level has them all
    waiting = {i: [(w, -np.inf if x["low"] is None else x["low"], np.inf if x["high"] is None else x["high"])
                   for w, x in enumerate(windows)] for i, windows in enumerate(anchors["windows"].to_pylist())}
    for level in range(1, LEVELS + 1):
        index.lower(index.longest * LOWERED ** level if level < LEVELS else -np.inf)
        # Scores that reach the threshold are all above the windows of the other anchors.
        asking = np.array([i for i, windows in waiting.items() if any(high >= index.threshold * lengths[i] for _, _, high in windows)], np.int64)
        for start in range(0, len(asking), TOGETHER):
            group = asking[start:start + TOGETHER]
            anchor, row, scores = index.reaching(points[group])
            fits = ((labels[row] == own[group][anchor]) == alike) & (ids[row] != names[group][anchor])
            anchor, row, scores = anchor[fits], row[fits], scores[fits]
            order = np.lexsort((ids[row], -scores, anchor))
            row, scores = ids[row[order]], scores[order]
            edges = np.searchsorted(anchor[order], np.arange(len(group) + 1))
            for i, a, b in zip(group.tolist(), edges, edges[1:]):
                falling, least, unfilled = -scores[a:b], index.threshold * lengths[i] if level < LEVELS else -np.inf, []
                for window, low, high in waiting.pop(i):
                    top, end = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -max(low, least), "right")
                    if end - top < count and least > low:
                        unfilled.append((window, low, high))
                    else:
                        best = slice(a + top, a + min(top + count, max(end, top)))
                        yield i, window, row[best], scores[best]
                if unfilled:
                    waiting[i] = unfilled


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition that picks the anchors among the vectors. Scores are inner
    products of the components times ``scale``, rounded down. An anchor's positives are the
    best other rows of its label. For each positive, the negatives are the best rows of
    other labels with ``low`` to ``high`` percent of the positive's score. Ties go to the
    smaller key; where there are fewer rows, all are returned.

    Rows without a key, label or vector, or with a missing or non-finite component, take no
    part. Vectors are compared with those of the same length only. Of rows that share a
    key, the smallest by label and vector counts. Without rows there is no result.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
            .select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), anchors.alias("asks"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.size(vector).alias("width")))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = 1 + count // BLOCK, 1 + asking // BLOCK
    held = rows.select("id", "label", "v", "width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = (rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v", "width")).alias("row")).select(F.col("id").alias("id"), "row.*")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))

    def search(asks: DataFrame, alike: bool, wanted: int) -> DataFrame:
        def visit(asks: pa.Table, rows: pa.Table) -> pa.Table:
            found = list(first_in_windows(asks, _one_per_key(rows), alike, wanted)) if asks.num_rows and rows.num_rows else []
            sizes = [len(ids) for _, _, ids, _ in found]
            columns = [np.repeat([f[0] for f in found], sizes).astype(np.int64), np.repeat([f[1] for f in found], sizes).astype(np.int32),
                       *(np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in (2, 3))]
            columns[0] = asks["id"].to_numpy()[columns[0]]
            return pa.table(columns, ["anchor_id", "window", "id", "score"])

        visits = asks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
        near = (visits.groupBy("width", "block", "part").cogroup(held.groupBy("width", "block", "part"))
                .applyInArrow(visit, "anchor_id bigint, window int, id bigint, score bigint"))
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    anywhere = F.array(F.struct(F.lit(None).cast("bigint").alias("low"), F.lit(None).cast("bigint").alias("high")))
    best = search(asked.withColumn("windows", anywhere), True, positives)
    # Without a positive score no other score lies in the window, but for zero and zero.
    scored = (best.where("score >= 0").groupBy("anchor_id")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                                        F.expr(f"(score * {low} + 99) div 100").alias("low"),
                                                        F.expr(f"score * {high} div 100").alias("high")))).alias("windows"))
              .checkpoint())
    asks = asked.join(scored.withColumnRenamed("anchor_id", "id"), "id")
    found = search(asks, False, negatives)
    return (found.join(scored, "anchor_id").withColumn("positive", F.get("windows", F.col("window")))
            .select("anchor_id", "positive.positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive.positive_score", F.col("score").alias("negative_score")))
