"""Hard negatives for contrastive training, by a vertical scan of the vectors.

A hard negative has another label than its anchor but scores close below one
of the anchor's positives.  Vectors lie in blocks with one array per
dimension.  An anchor reads the dimensions in which it is largest first.
After every few of them, the least and the most that the unread ones can
still add bound each row's score, and rows that can no longer be in the result
leave the bitmap of candidates.  Rows left at the end have exact scores.

Rows and anchors are dealt into a grid of blocks of bounded size, and each
cell of the grid is one task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

#: Components beyond this count as this, so that scores of up to 2,048 dimensions fit into 64 bits.
LARGEST = 1 << 26

#: Dimensions read between two looks at the bounds.
STEP = 16

#: Rows of a block: a 64th of the table within these limits.
LEAST_ROWS, MOST_ROWS = 4096, 65536

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantised(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` with components ``floor(scale * x)``, one row per id."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    # The comparison is null or false for null, infinite and undefined components.
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    rows = usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.transform(vector_col, whole).alias("vector")
    )
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One array per dimension; vectors shorter than ``width`` end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((width, len(sizes)), np.int64)
    out[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = lists.flatten().to_numpy()
    return out


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, reach: tuple[np.ndarray, np.ndarray], keep: Keep):
    """Those of ``rows`` that ``keep`` leaves to the end, and their scores.

    ``reach`` has the least and greatest value of each dimension; ``keep``
    gets the least and greatest possible score of each candidate.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * np.stack(reach)[:, order]
    rest = lambda by_dimension: np.r_[by_dimension[::-1].cumsum()[::-1], 0]  # what the dimensions from here on add
    least, most = rest(ends.min(axis=0)), rest(ends.max(axis=0))
    scores = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        scores += anchor[read] @ columns[np.ix_(read, rows)]
        then = min(at + STEP, len(order))
        candidates = keep(scores + least[then], scores + most[then])
        if not candidates.all():
            rows, scores = rows[candidates], scores[candidates]
    return rows, scores


def kth_largest(values: np.ndarray, k: int):
    """None where there are fewer than ``k``."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


def highest(k: int) -> Keep:
    """Keep what may be among the ``k`` highest scores, ties included."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        bar = kth_largest(least, k)
        return np.ones(len(most), bool) if bar is None else most >= bar

    return keep


def highest_within(windows: set[tuple[int, int]], k: int) -> Keep:
    """Keep what may be among the ``k`` highest scores within any of the windows, ties included."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(most), bool)
        for low, high in windows:
            bar = kth_largest(least[(least >= low) & (most <= high)], k)
            wanted |= (most >= (low if bar is None else bar)) & (least <= high)
        return wanted

    return keep


class Block:
    """The vectors and anchors of one cell of the grid."""

    def __init__(self, vectors: pa.Table, anchors: pa.Table):
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (vectors, anchors))
        self.columns, self.anchors = matrix(vectors["vector"], width), matrix(anchors["vector"], width).T
        largest = [int(np.abs(m).max(initial=0)) for m in (self.columns, self.anchors)]
        if width * largest[0] * largest[1] < 1 << 53:  # then floating point, which is faster, is exact as well
            self.columns, self.anchors = self.columns.astype(float), self.anchors.astype(float)
        self.ids, self.labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()

    def best(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that ``keep`` leaves of ``rows``, in order of rank."""
        if not len(rows):
            return self.ids[:0], np.zeros(0, np.int64)
        reach = self.columns[:, rows].min(axis=1), self.columns[:, rows].max(axis=1)
        rows, scores = vertical_scan(self.columns, anchor, rows, reach, keep)
        order = np.lexsort((self.ids[rows], -scores))
        return self.ids[rows][order], scores[order].astype(np.int64)


def in_cells(vectors: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``find`` yields for each cell of the grid of vectors and anchors, both stored tables."""
    n = vectors.count()
    blocks = -(-n // min(max(n // 64, LEAST_ROWS), MOST_ROWS)) or 1
    parts = -(-anchors.count() // MOST_ROWS) or 1
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64()) for name in names])

    def cell(own: pa.Table, theirs: pa.Table) -> pa.Table:
        found = list(zip(*find(own, theirs))) or [[]] * len(names)
        return pa.table([np.concatenate(c) if len(c) else np.zeros(0, np.int64) for c in found], schema=kinds)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int):
        copies = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        spread = df.withColumn(own, (F.monotonically_increasing_id() % n_own).cast("int")).withColumn(other, copies)
        return spread.repartition(blocks * parts, "block", "part").groupBy("block", "part")

    return dealt(vectors, "block", blocks, "part", parts).cogroup(dealt(anchors, "part", parts, "block", blocks)).applyInArrow(cell, schema)


def first(df: DataFrame, n: int, by: list[str], score: str, id_col: str) -> DataFrame:
    """The ``n`` highest scores of each group with their ``rank`` from 1, ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), id_col)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors with components
    ``floor(scale * x)``; higher ones come first, ties by smaller id.  The
    anchors are the rows for which ``is_anchor``, a condition on the column
    ``id``, holds.  An anchor's positives are its first rows of the same
    label.  Each gets the first rows of other labels whose score is within
    ``percent`` of the positive's own.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Of rows with the same id, the one with the
    smallest label, then vector, does.  A shorter vector ends in zeros.  An
    empty table, or one without anchors, gives no rows; other columns are
    ignored.
    """
    low, high = percent
    rows = stored(quantised(vectors, id_col, vector_col, label_col, scale), "vectors")
    chosen = stored(rows.where(is_anchor), "anchors")

    def find_positives(own: pa.Table, theirs: pa.Table) -> Iterator[tuple]:
        block = Block(own, theirs)
        for anchor, me, label in zip(block.anchors, theirs["id"].to_pylist(), theirs["label"].to_pylist()):
            same = np.flatnonzero((block.labels == label) & (block.ids != me))
            ids, scores = (a[:positives] for a in block.best(anchor, same, highest(positives)))
            yield np.full(len(ids), me), ids, scores

    found = in_cells(rows, chosen, find_positives, "anchor_id long, positive_id long, positive_score long")
    best = first(found, positives, ["anchor_id"], "positive_score", "positive_id")
    pairs = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stored(chosen.join(pairs, chosen["id"] == pairs["anchor_id"]).drop("anchor_id"), "anchors-with-positives")

    def find_negatives(own: pa.Table, theirs: pa.Table) -> Iterator[tuple]:
        block = Block(own, theirs)
        for anchor, me, label, wanted in zip(block.anchors, *(theirs[c].to_pylist() for c in ("id", "label", "positives"))):
            window = lambda score: (-(-low * score // 100), high * score // 100)
            windows = {w for p in wanted if (w := window(p["positive_score"]))[0] <= w[1]}
            ids, scores = block.best(anchor, np.flatnonzero(block.labels != label), highest_within(windows, negatives))
            for p in wanted:
                least, most = window(p["positive_score"])
                hits = np.flatnonzero((scores >= least) & (scores <= most))[:negatives]
                same = lambda value: np.full(len(hits), value)
                yield same(me), same(p["positive_id"]), ids[hits], same(p["positive_score"]), scores[hits]

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = first(in_cells(rows, paired, find_negatives, schema), negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
