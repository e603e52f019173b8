"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least c lie within epsilon = sqrt(2 - 2c) of each other, and so do their
projections on any orthonormal directions.  Vectors are sorted by the cells, epsilon wide, of a grid on
their leading principal directions, and the sorted sequence is cut into intervals.  Intervals are joined
with each other recursively: two whose boxes lie more than epsilon apart in one direction are skipped,
others are halved until they are small enough to compare all their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.components import components
from estatelens.llm.tables import written

#: Vectors per interval that travels as one row, and vectors that are compared all with all.
INTERVAL, SMALL = 1024, 128
#: Principal directions of the grid, and vectors they are learned from.  Results don't depend on them.
DIRECTIONS, SAMPLE = 4, 4096

VECTOR = "vec_id bigint, weight bigint, label string, size int, embedding array<double>"
INTERVALS = "label string, size int, interval bigint, low array<double>, high array<double>, ids array<bigint>, weights array<bigint>, vectors array<double>"
FOUND = "a bigint, b bigint, n_links bigint"


def _directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions for each vector length, from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("size", "embedding").toArrow().to_pydict()
    found = {}
    for size in set(sample["size"]):
        rows = np.array([v for n, v in zip(sample["size"], sample["embedding"]) if n == size])
        found[size] = np.linalg.eigh(np.cov(rows, rowvar=False, bias=True).reshape(size, size))[1][:, ::-1][:, :DIRECTIONS]
    return found


class _Interval:
    """A run of vectors in grid order with the box around their projections."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids, self.weights, self.vectors, self.directions = ids, weights, vectors, directions
        places = vectors @ directions
        self.low, self.high = places.min(axis=0), places.max(axis=0)

    def halves(self) -> list["_Interval"]:
        if len(self.ids) <= SMALL:
            return [self]
        middle = len(self.ids) // 2
        return [_Interval(self.ids[part], self.weights[part], self.vectors[part], self.directions) for part in (slice(middle), slice(middle, None))]


def _joined(a: _Interval, b: _Interval, cosine: float, epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, smallest id that links reach from each, numbers of links) of either side."""
    if np.any(a.low - b.high > epsilon) or np.any(b.low - a.high > epsilon):
        return
    if len(a.ids) > SMALL or len(b.ids) > SMALL:
        left = a.halves()
        right = left if a is b else b.halves()
        for i, x in enumerate(left):
            for y in right[i if a is b else 0:]:
                yield from _joined(x, y, cosine, epsilon)
        return
    close = a.vectors @ b.vectors.T >= cosine
    if a is b:
        np.fill_diagonal(close, False)
    if not close.any():
        return
    # Every vector takes the smallest id that links reach within these two runs.
    ids_a, ids_b, far = a.ids.copy(), b.ids.copy(), np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(ids_a, np.where(close, ids_b, far).min(axis=1))
        new_b = np.minimum(ids_b, np.where(close, new_a[:, None], far).min(axis=0))
        if a is b:
            new_a = new_b = np.minimum(new_a, new_b)
        if np.array_equal(new_a, ids_a) and np.array_equal(new_b, ids_b):
            break
        ids_a, ids_b = new_a, new_b
    yield a.ids, ids_a, close @ b.weights
    if a is not b:
        yield b.ids, ids_b, a.weights @ close


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least the given one.

    vectors needs a unique, non-null integer vec_id, a label and an embedding; other columns are ignored.
    A vector links with nothing if its label is null, or if it is null, empty, zero or holds a null or a
    non-finite component; vectors of different lengths don't link.  Returns one row per vector: vec_id,
    n_links, component_id (the smallest vec_id that links reach, itself included) and kept (vec_id equals
    component_id).

    Equal vectors are joined once, with their number as weight, and a group of near copies gives one link
    per vector and interval, so the output of the join grows with the vectors, not with their pairs.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    wide = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("embedding") > 0) & (norm > 0) & (norm < F.lit(float("inf"))), F.lit(False))
    keyed = written(vectors.select("vec_id", F.when(usable, F.xxhash64(F.lit(1), "label", "embedding")).alias("key"),
                                   F.when(usable, F.xxhash64(F.lit(2), "embedding", "label")).alias("key2")), "vector-keys")
    classes = written(keyed.where("key IS NOT NULL").groupBy("key", "key2").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")), "vector-classes")
    units = written(vectors.join(classes, F.col("vec_id") == F.col("first"))
                    .select("vec_id", "weight", F.col("label").cast("string").alias("label"), F.size("embedding").alias("size"), wide.alias("embedding"), norm.alias("norm"))
                    .withColumn("embedding", F.transform("embedding", lambda x: x / F.col("norm"))).drop("norm"), "unit-vectors")
    directions = _directions(units)

    def with_cells(batches):
        for batch in batches:
            cells = [(np.array(v) @ directions.get(n, np.eye(n)[:, :DIRECTIONS]) // epsilon).astype(int).tolist()
                     for n, v in zip(batch.column("size").to_pylist(), batch.column("embedding").to_pylist())]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    def intervals(batches):
        held = pa.table({})
        for batch in (*batches, None):
            held = held if batch is None else pa.concat_tables([held, pa.Table.from_batches([batch])]) if held.num_rows else pa.Table.from_batches([batch])
            while held.num_rows and (batch is None or held.num_rows > INTERVAL):
                labels, sizes = held.column("label").slice(0, INTERVAL).to_pylist(), held.column("size").slice(0, INTERVAL).to_pylist()
                same = next((i for i, x in enumerate(zip(labels, sizes)) if x != (labels[0], sizes[0])), len(labels))
                part, held = held.slice(0, same).combine_chunks(), held.slice(same)
                values = part.column("embedding").combine_chunks().flatten().to_numpy()
                places = values.reshape(same, sizes[0]) @ directions.get(sizes[0], np.eye(sizes[0])[:, :DIRECTIONS])
                ids = part.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array([labels[0]]), pa.array([sizes[0]], pa.int32()), pa.array([ids[0]]), pa.array([places.min(axis=0)]), pa.array([places.max(axis=0)]),
                    pa.array([ids]), pa.array([part.column("weight").to_numpy()]), pa.array([values])], [field.split(" ")[0] for field in INTERVALS.split(", ")])

    ordered = units.mapInArrow(with_cells, VECTOR + ", cells array<bigint>").repartitionByRange("label", "size", "cells", "vec_id").sortWithinPartitions("label", "size", "cells", "vec_id")
    runs = written(ordered.mapInArrow(intervals, INTERVALS), "intervals")

    # An interval spans few cells of the first direction; those of another at most one cell away can be near.
    first_cell, last_cell = F.floor(F.element_at("low", 1) / epsilon), F.floor(F.element_at("high", 1) / epsilon)
    boxes = runs.select("label", "size", "interval", "low", "high")
    one = boxes.withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
    two = boxes.withColumn("cell", F.explode(F.sequence(first_cell - 1, last_cell + 1))).toDF("label", "size", "interval2", "low2", "high2", "cell")
    near = F.forall(F.arrays_zip("low", "high", "low2", "high2"), lambda x: (x["low"] - x["high2"] <= epsilon) & (x["low2"] - x["high"] <= epsilon))
    pairs = one.join(two, ["label", "size", "cell"]).where((F.col("interval") <= F.col("interval2")) & near).select("interval", "interval2").distinct()
    content = ["size", "ids", "weights", "vectors"]
    pairs = (pairs.join(runs.select("interval", *content), "interval")
             .join(runs.select(F.col("interval").alias("interval2"), *(F.col(c).alias(f"{c}2") for c in content[1:])), "interval2"))

    def links(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                size, same = batch.column("size")[row].as_py(), batch.column("interval")[row] == batch.column("interval2")[row]
                sides = [_Interval(*(batch.column(f"{name}{side}")[row].values.to_numpy() for name in ("ids", "weights")),
                                   batch.column(f"vectors{side}")[row].values.to_numpy().reshape(-1, size), directions.get(size, np.eye(size)[:, :DIRECTIONS]))
                         for side in ([""] if same else ["", "2"])]
                for ids, reached, counts in _joined(sides[0], sides[-1], cosine, epsilon):
                    linked = counts > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(reached[linked]), pa.array(counts[linked])], ["a", "b", "n_links"])

    found = written(pairs.mapInArrow(links, FOUND), "vector-links")
    linked = components(found.select("a", "b")).select(F.col("id").alias("first"), "component")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("others"))
    classes = (classes.join(linked, "first", "left").join(counts, "first", "left")
               .select("key", "key2", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return (keyed.join(classes, ["key", "key2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def similar_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label, at a cosine of 0.98 or more."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.98)
