"""Hard negatives from an R-tree over all vectors.

Vectors are packed by sort-tile-recursive order: sorted along one coordinate, cut into slices, each slice
sorted along the next one, down to leaves of LEAF vectors.  Spark makes the first cuts, so every task
holds a tree of bounded size, and each task packs the rest of its own tree.  The bounding box of a node
gives an interval for every coordinate's share of an inner product, and so bounds on the score of anything
inside.  Queries go down a tree in blocks, so that a node is compared with many of them at once.  A query
skips nodes outside its score window or below the worst of the scores it keeps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.tables import written

#: Vectors of a leaf, and nodes under an inner node.
LEAF, FANOUT = 128, 16
#: Queries that go down a tree together, and the most components that they may have.
BLOCK, BLOCK_COMPONENTS = 256, 1 << 18
#: Components of the vectors in one task's tree (8 bytes each), and the fewest vectors worth a tree of their own.
TREE_COMPONENTS, LEAST_ROWS = 1 << 22, 4096

FOUND = "vec_id bigint, low double, high double, other bigint, score bigint"


def _leaves(vectors: np.ndarray, rows: np.ndarray, axes: list[int]) -> Iterator[np.ndarray]:
    """Rows in packed order: each run of LEAF of them is a leaf."""
    pages = math.ceil(len(rows) / LEAF)
    if pages <= 1 or not axes:
        yield rows
        return
    slices = math.ceil(pages ** (1 / len(axes)))
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    step = LEAF * math.ceil(pages / slices)
    for start in range(0, len(rows), step):
        yield from _leaves(vectors, rows[start: start + step], axes[1:])


class _Tree:
    """An R-tree over vectors of one length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        axes = np.argsort(-vectors.var(axis=0), kind="stable").tolist()
        order = np.concatenate(list(_leaves(vectors, np.arange(len(ids)), axes)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        #: Lowest and highest corners of the boxes, from the leaves up to the root.
        self.levels = [self._boxes(self.vectors, self.vectors, LEAF)]
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self._boxes(*self.levels[-1], FANOUT))

    @staticmethod
    def _boxes(low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(low), size)
        return np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)

    def _leaves_for(self, vectors: np.ndarray, least: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that some query needs, and the highest possible score of each query in them (-inf: not needed)."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        nodes = np.zeros(1, np.int64)
        for level in reversed(range(len(self.levels))):
            lows, highs = (corner[nodes] for corner in self.levels[level])
            most, fewest = up @ highs.T + down @ lows.T, up @ lows.T + down @ highs.T
            most[(most < least[:, None]) | (fewest > high[:, None])] = -math.inf
            needed = np.isfinite(most).any(axis=0)
            nodes, most = nodes[needed], most[:, needed]
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][0])]
        return nodes, most

    def best(self, own: np.ndarray, vectors: np.ndarray, labels: np.ndarray, same_label: bool, least: np.ndarray, high: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, score and id of the k best others of each query that score from least to high, ties by id."""
        leaves, most = self._leaves_for(vectors, least, high)
        query, score, other = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        # The score and id that another vector has to beat.
        worst, last = least.copy(), np.full(len(own), np.iinfo(np.int64).max)

        def visit(place: int, among: np.ndarray) -> None:
            nonlocal query, score, other
            asking = among[np.isfinite(most[among, place]) & (most[among, place] >= worst[among])]
            if not len(asking):
                return
            most[asking, place] = -math.inf
            rows = slice(leaves[place] * LEAF, (leaves[place] + 1) * LEAF)
            ids, scores = self.ids[rows], vectors[asking] @ self.vectors[rows].T
            of = asking[:, None]
            better = (scores > worst[of]) | ((scores == worst[of]) & (ids <= last[of]))
            asks, row = np.nonzero(better & (scores <= high[of]) & ((self.labels[rows] == labels[of]) == same_label) & (ids != own[of]))
            if not len(asks):
                return
            query, score, other = np.append(query, asking[asks]), np.append(score, scores[asks, row]), np.append(other, ids[row])
            order = np.lexsort((other, -score, query))
            query, score, other = query[order], score[order], other[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            kept, kth = rank < k, rank == k - 1
            worst[query[kth]], last[query[kth]] = score[kth], other[kth]
            query, score, other = query[kept], score[kept], other[kept]

        if len(leaves):
            # A query's most promising leaf comes first: where boxes are tight, its scores rule out most other leaves.
            first = most.argmax(axis=1)
            for place in np.unique(first).tolist():
                visit(place, np.flatnonzero(first == place))
            for place in np.argsort(-most.max(axis=0), kind="stable").tolist():
                visit(place, np.arange(len(own)))
        return query, score, other


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _forest(held: list[pa.RecordBatch]) -> dict[int, _Tree]:
    """A tree for each vector length."""
    table = pa.Table.from_batches(held).combine_chunks()
    sizes, trees = table.column("size").to_numpy(), {}
    for size in np.unique(sizes).tolist():
        part = table.filter(pa.array(sizes == size)).combine_chunks()
        trees[size] = _Tree(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector").combine_chunks(), size))
    return trees


def _in_trees(vectors: DataFrame) -> DataFrame:
    """The vectors with the number of their tree: tiles of the first two coordinates, of nearly equal size."""
    session = vectors.sparkSession
    total = vectors.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("components")).first()
    parallel = min(int(session.conf.get("spark.sql.shuffle.partitions")), total["rows"] // LEAST_ROWS)
    trees = max(1, parallel, -(-total["components"] // TREE_COMPONENTS))
    first, second = F.get("vector", F.lit(0)), F.get("vector", F.lit(1))
    slices = math.ceil(math.sqrt(trees))
    cuts = vectors.agg(F.percentile_approx(first, F.array(*(F.lit(i / slices) for i in range(1, slices + 1))))).first()[0] or []
    slice_no = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < first))
    tiled = vectors.repartitionByRange(trees, "size", slice_no, second, "vec_id")
    return written(tiled.withColumn("tree", F.spark_partition_id()), "vector-trees")


def _searched(vectors: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best others of each query (vec_id, label, size, vector, tree, low, high) among all vectors, with their rank.

    A query's own tree comes first.  The k-th score found there is the least that other trees need to offer,
    so they return few rows.
    """
    query = ["vec_id", "low", "high"]
    trees = (vectors.agg(F.max("tree")).first()[0] or 0) + 1
    own = written(_found(vectors, queries.withColumn("least", F.col("low")), trees, same_label, k), "own-tree")
    full = own.groupBy(*query).agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") == k).drop("n")
    others = (queries.join(full, query, "left").withColumn("least", F.coalesce(F.col("kth").cast("double"), "low")).drop("kth")
              .withColumn("tree", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(trees - 1)), F.col("tree")))))
    rank = F.row_number().over(Window.partitionBy(*query).orderBy(F.col("score").desc(), "other"))
    return own.union(_found(vectors, others, trees, same_label, k)).withColumn("rank", rank).where(F.col("rank") <= k)


def _found(vectors: DataFrame, queries: DataFrame, trees: int, same_label: bool, k: int) -> DataFrame:
    """The k best others of each query within the given tree that score from least to high."""
    both = (vectors.withColumns({c: F.lit(None).cast("double") for c in ("low", "high", "least")} | {"asks": F.lit(False)})
            .unionByName(queries.withColumn("asks", F.lit(True))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trees, tree = [], {}, None
        for batch in batches:
            numbers, asks = batch.column("tree").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if numbers[start] != tree:
                    held, trees, tree = [], {}, numbers[start]
                if not asks[start]:
                    held.append(part)
                    continue
                if held:
                    held, trees = [], _forest(held)
                sizes = part.column("size").to_numpy()
                for size in trees.keys() & set(sizes.tolist()):
                    asked = part.filter(pa.array(sizes == size))
                    step = max(1, min(BLOCK, BLOCK_COMPONENTS // size))
                    for first in range(0, asked.num_rows, step):
                        block = asked.slice(first, step)
                        own, label, low, high, least = (block.column(c).to_numpy() for c in ("vec_id", "label", "low", "high", "least"))
                        query, score, other = trees[size].best(own, _matrix(block.column("vector"), size), label, same_label, least, high, k)
                        yield pa.RecordBatch.from_arrays([*map(pa.array, (own[query], low[query], high[query], other)), pa.array(score).cast("int64")],
                                                         ["vec_id", "low", "high", "other", "score"])

    # A task reads the vectors of a tree, then the queries block by block.  Every tree has its own task: hashed
    # numbers would put several trees into some tasks, and small ones would be merged although searches are long.
    return both.repartitionById(trees, "tree").sortWithinPartitions("tree", "asks").mapInArrow(search, FOUND)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels that score a little less.

    vectors needs a unique, non-null integer vec_id, an integer label and an embedding; other columns are
    ignored.  Rows for which anchor holds are searched for.  Components count as floor(scale * x), which
    makes scores whole numbers that don't depend on the order of additions (below 2**53).  Higher scores
    come first, equal ones by vec_id.

    * The positives of an anchor are the first other rows of its label.
    * The negatives of a positive are the first rows of other labels whose score lies between the two
      percentages of the positive's score, bounds included.  A positive with a negative score has none.

    Rows with a null label, and vectors that are null, empty or hold a null or non-finite component, take no
    part; vectors of different lengths are not compared.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.
    """
    low_percent, high_percent = percent
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = _in_trees(vectors.where(usable).select("vec_id", F.col("label").cast("bigint").alias("label"), F.size("embedding").alias("size"),
                                                  vector.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    everything = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    near = _searched(rows, anchors.withColumns(everything), True, positives)
    # Scores times low_percent / 100 rounded up, and times high_percent / 100 rounded down.
    least, most = F.col("score") * low_percent + 99, F.col("score") * high_percent
    near = written(near.select("vec_id", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"),
                               *(((x - F.pmod(x, F.lit(100))) / 100).cast("double").alias(name) for x, name in ((least, "low"), (most, "high")))), "positives")
    windows = near.where("low <= high").select("vec_id", "low", "high").distinct()
    hard = _searched(rows, windows.join(anchors, "vec_id"), False, negatives)
    return near.join(hard, ["vec_id", "low", "high"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
