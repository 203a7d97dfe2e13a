"""Hard negatives for contrastive training: other labels' vectors that score just below a positive.

Vectors are dealt over ``parts`` groups and every anchor visits each of them.  A
group keeps its vectors in cover trees: each node covers its vectors within a
radius, and radii halve from level to level.  One more coordinate gives all
vectors the same norm, so a node's radius bounds the inner products in it from
both sides.  An anchor descends level by level, passes over nodes that cannot
hold a score it wants, and compares the rest exactly, best bound first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.shared import finished, written
from sparkmill.operators.relational import top_k_per_group

#: Vectors of one tree.  Building it takes time in proportion to their square.
TREE_ROWS = 8192
#: Nodes with fewer vectors are not divided.
LEAF_ROWS = 16
#: Anchors that meet a tree together.
ANCHORS = 128
#: Vectors compared exactly before the next look at the bounds.
VERIFIED = 32
#: Groups that vectors are dealt over.  One group must fit a task's memory.
PARTS = 16


def _products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    if len(rows) and np.abs(rows).max(initial=0) * np.abs(vector).max(initial=0) * max(1, len(vector)) >= 1 << 53:
        return np.array([sum(int(a) * int(b) for a, b in zip(row, vector, strict=True)) for row in rows], dtype=np.int64)
    return (rows @ vector).astype(np.int64)


def _centres(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point, the place of a centre within ``radius``; centres lie further apart than that."""
    owner, left = np.full(len(points), -1), np.arange(len(points))
    square = (points**2).sum(axis=1)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return square[a][:, None] + square[b] - 2 * (points[a] @ points[b].T)

    while len(left):
        first, new = left[:64], []
        close = near(first, first) <= radius**2
        for i in range(len(first)):
            if not close[i, new].any():
                new.append(i)
        centres = first[new]
        distance = near(left, centres)
        best = distance.argmin(axis=1)
        owner[left] = np.where(distance[np.arange(len(left)), best] <= radius**2, centres[best], -1)
        owner[centres] = centres
        left = left[owner[left] < 0]
    return owner


class CoverTree:
    """Whole-number vectors with ids and labels, for searches by inner product.

    Of equal vectors with one label only the ``most`` smallest ids are held;
    others can never be among the first ``most`` answers.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, most: int):
        order = np.lexsort([ids, labels, *rows.T])
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1) | (labels[order[1:]] != labels[order[:-1]])
        first = np.flatnonzero(new)
        order = order[np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids)))) < most]
        ids, labels, rows = ids[order], labels[order], rows[order]

        square = (rows**2).sum(axis=1)
        self.norm = square.max()
        points = np.column_stack([rows, np.sqrt(self.norm - square)])
        place = np.arange(len(ids))
        #: Levels from the root down: centre, radius and parent of each node, and its first and last row if it is a leaf.
        self.levels: list[tuple[np.ndarray, ...]] = []
        nodes = [(0, 0, len(ids), 0)]
        while nodes:
            level, below = [], []
            for centre, a, b, parent in nodes:
                inside = place[a:b].copy()
                radius = float(np.sqrt(((points[inside] - points[centre]) ** 2).sum(axis=1).max()))
                leaf = b - a <= LEAF_ROWS or radius == 0
                level.append((centre, radius, parent, a, b if leaf else a))
                if not leaf:
                    owner = _centres(points[inside], radius / 2)
                    by_owner = np.argsort(owner, kind="stable")
                    place[a:b] = inside[by_owner]
                    cuts = np.flatnonzero(np.diff(owner[by_owner], prepend=-1, append=len(ids)))
                    below += [(inside[owner[by_owner[i]]], a + i, a + j, len(level) - 1) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            self.levels.append(tuple(map(np.array, zip(*level, strict=True))))
            nodes = below
        self.centres = [rows[level[0]] for level in self.levels]
        self.ids, self.labels, self.rows = ids[place], labels[place], rows[place]

    def bounds(self, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
        """For every vector and leaf, the range of inner products; leaves that ``least`` and ``most`` rule out have none."""
        square = (vectors**2).sum(axis=1)[:, None] + self.norm
        slack = 1e-9 * square + 1e-6
        alive, found = np.ones((len(vectors), 1), dtype=bool), []
        for (_, radius, parent, a, b), centres in zip(self.levels, self.centres, strict=True):
            distance = np.sqrt(np.maximum(0, square - 2 * (vectors @ centres.T)))
            high = (square - np.maximum(0, distance - radius) ** 2) / 2 + slack
            low = (square - (distance + radius) ** 2) / 2 - slack
            alive = alive[:, parent] & (high >= least[:, None]) & (low <= most[:, None])
            leaf = b > a
            found.append((np.where(alive, high, -np.inf)[:, leaf], low[:, leaf], a[leaf], b[leaf]))
        return tuple(np.concatenate(x, axis=-1) for x in zip(*found, strict=True))

    def best(self, vector: np.ndarray, high: np.ndarray, low: np.ndarray, a: np.ndarray, b: np.ndarray, least: float, most: float, wanted: Callable[[np.ndarray], np.ndarray], k: int) -> list[tuple[int, int]]:
        """The first ``k`` pairs of negated score and id with a score from ``least`` to ``most``."""
        open_ = np.flatnonzero((high >= least) & (low <= most) & (high > -np.inf))
        open_ = open_[np.argsort(-high[open_])]
        ends = np.cumsum(b[open_] - a[open_])
        found: list[tuple[int, int]] = []
        i, size = 0, VERIFIED
        while i < len(open_) and (len(found) < k or high[open_[i]] >= -found[-1][0]):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size)))
            size_of = b[open_[i:j]] - a[open_[i:j]]
            rows = np.repeat(b[open_[i:j]] - np.cumsum(size_of), size_of) + np.arange(size_of.sum())
            rows = rows[wanted(rows)]
            score = _products(self.rows[rows], vector)
            fits = (score >= least) & (score <= most)
            found = sorted(found + list(zip((-score[fits]).tolist(), self.ids[rows[fits]].tolist(), strict=True)))[:k]
            i, size = j, 2 * size
        return found


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as rows of doubles, shorter ones padded with zeros and longer ones cut at ``width``."""
    length = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(int(length.max(initial=0)), width or 1)))
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(np.arange(len(vectors)), length), at] = vectors.flatten().to_numpy()
    return out[:, :width]


def _forest(batches: list[pa.RecordBatch], most: int) -> list[CoverTree]:
    table = pa.Table.from_batches(batches).combine_chunks()
    rows = _matrix(table["vector"].combine_chunks())
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    return [CoverTree(ids[i : i + TREE_ROWS], labels[i : i + TREE_ROWS], rows[i : i + TREE_ROWS], most) for i in range(0, len(ids), TREE_ROWS)]


def _visits(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[CoverTree, pa.RecordBatch]]:
    """Every tree with the anchors that visit it.  A part's vectors come first, then its anchors."""
    held: list[pa.RecordBatch] = []
    trees, part = [], None
    for batch in batches:
        kind = 2 * batch.column("part").to_numpy().astype(np.int64) + batch.column("is_anchor").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if kind[a] // 2 != part:
                held, trees, part = [], [], kind[a] // 2
            if kind[a] % 2 == 0:
                held.append(batch.slice(a, b - a))
                continue
            if held:
                trees, held = _forest(held, most), []
            for i in range(a, b, ANCHORS):
                for tree in trees:
                    yield tree, batch.slice(i, min(ANCHORS, b - i))


def _visit(vectors: DataFrame, anchors: DataFrame, parts: int) -> DataFrame:
    """Vectors dealt over parts, each part followed by all anchors."""
    own = vectors.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "is_anchor": F.lit(False)})
    every = anchors.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "is_anchor": F.lit(True)})
    return own.unionByName(every, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("part", "is_anchor", "id")


@finished
def hard_negatives(
    vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256, parts: int = PARTS,
) -> DataFrame:
    """For the rows that ``anchors`` picks, the best rows of the same label and hard negatives below each.

    Scores are inner products of the components' whole parts after multiplying
    by ``scale``.  An anchor's positives are its ``positives`` best other rows of
    its label; a positive's negatives are the best ``negatives`` rows of other
    labels that score between the two percentages of its score, ends included.
    Equal scores are ordered by key.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; a positive without negatives
    has no row.

    Rows with a null key, label, vector or component, or one that is not finite,
    take no part.  Of rows that share a key, the one with the smallest label and
    vector counts.  Shorter vectors are continued with zeros.  The answer is
    exact whatever the vectors; trees save work where vectors lie in clusters.
    Each anchor is sent to each part, so raise ``parts`` no further than memory
    and the number of cores ask for.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).filter(finite)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    row = F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"), anchors.alias("chosen"))
    rows = good.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    rows = written(rows, "hard-negatives")
    asked, rows = rows.filter("chosen").drop("chosen"), rows.drop("chosen")

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, batch in _visits(batches, positives + 1):
            found = []
            asking = _matrix(batch.column("vector"), tree.rows.shape[1])
            all_scores = np.full(len(asking), np.inf)
            high, low, a, b = tree.bounds(asking, -all_scores, all_scores)
            for i, (own, kind) in enumerate(zip(batch.column("id").to_pylist(), batch.column("label").to_pylist(), strict=True)):
                wanted = lambda r, own=own, kind=kind, tree=tree: (tree.labels[r] == kind) & (tree.ids[r] != own)
                found += [(own, other, -score) for score, other in tree.best(asking[i], high[i], low[i], a, b, -np.inf, np.inf, wanted, positives)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, names=["anchor_id", "positive_id", "positive_score"])

    best = _visit(rows, asked, parts).mapInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
    best = top_k_per_group(best, ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id")], positives)
    best = written(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("above")), "hard-negatives")

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, batch in _visits(batches, negatives):
            found = []
            asking = _matrix(batch.column("vector"), tree.rows.shape[1])
            above = [[(p["positive_id"], p["positive_score"]) for p in x] for x in batch.column("above").to_pylist()]
            # The ends of the range, rounded inwards to whole scores.
            ranges = [[(-(-percent[0] * s // 100), percent[1] * s // 100) for _, s in x] for x in above]
            high, low, a, b = tree.bounds(asking, *(np.array([f(r[end] for r in x) for x in ranges], dtype=float) for end, f in enumerate((min, max))))
            for i, (own, kind) in enumerate(zip(batch.column("id").to_pylist(), batch.column("label").to_pylist(), strict=True)):
                wanted = lambda r, kind=kind, tree=tree: tree.labels[r] != kind
                for (positive, score), (least, most) in zip(above[i], ranges[i], strict=True):
                    if least <= most:
                        found += [(own, positive, score, n, -s) for s, n in tree.best(asking[i], high[i], low[i], a, b, least, most, wanted, negatives)]
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 5, names=names)

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    below = _visit(rows, asked.join(best, "id"), parts).mapInArrow(other_labels, schema)
    below = top_k_per_group(below, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id")], negatives)
    return below.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
