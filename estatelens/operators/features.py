"""Feature preparation: keyed split, category vocabularies, one-hot layout and assembly.

* The train/test split and the cross-validation folds are functions of the
  listing key alone, so they never depend on partitioning, on other rows or
  on the process, and copies of a listing always land on the same side.
* Vocabularies are counted with a distributed aggregate and ordered by
  descending frequency, ties by value in code-point order; they become a
  ``StringIndexerModel`` with ``handleInvalid='keep'``, so NULL and unseen
  values take index k.  ``OneHotEncoder`` drops that last index, so k values
  give k slots and unknown values leave their block all zero.
* ``VectorAssembler`` concatenates the numeric attributes and the blocks into
  one sparse vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators import sequences

# Numeric attributes that lead the feature vector, then the categorical blocks.
NUMERIC_FEATURES = ["bed", "bath", "house_size", "zip_code"]
CATEGORICAL_FEATURES = ["status", "city", "state"]

TEST_BUCKETS = (0, 1)     # listing_id mod 10 in these buckets is held out (about 20%)
NUM_FOLDS = 5


def split_column(key: str = "listing_id") -> Column:
    """'test' when the non-negative remainder of the key by 10 is 0 or 1, else 'train'."""
    return F.when(F.pmod(F.col(key), F.lit(10)).isin(*TEST_BUCKETS), "test").otherwise("train")


def fold_column(key: str = "listing_id", folds: int = NUM_FOLDS) -> Column:
    """floor(key / 10) mod folds, non-negative, in exact integer arithmetic; NULL for test rows."""
    k = F.col(key)
    floor_div = F.expr(f"`{key}` div 10") - F.when(F.pmod(k, F.lit(10)) != (k % 10), 1).otherwise(0)
    return F.when(split_column(key) == "train", F.pmod(floor_div, F.lit(folds)).cast("int"))


def assign_split(df: DataFrame, key: str = "listing_id") -> DataFrame:
    return df.withColumn("split", split_column(key)).withColumn("fold", fold_column(key))


def vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, n_rows, index`` for the non-NULL values of each column.

    One aggregate counts (column, value) pairs for all columns together; a
    range-partitioned sort numbers them, so no task holds a whole column's values.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    placed = sequences.global_positions(counts, [F.col("column_name"), F.col("n_rows").desc(), F.col("value")])
    firsts = placed.groupBy("column_name").agg(F.min("_idx").alias("_first"))   # one row per column
    return placed.join(F.broadcast(firsts), "column_name").select(
        "column_name", "value", "n_rows", (F.col("_idx") - F.col("_first")).cast("int").alias("index"))


def block_sizes(vocab: DataFrame) -> dict[str, int]:
    """The number of known values of each categorical column."""
    sizes = dict(vocab.groupBy("column_name").agg(F.count(F.lit(1))).collect())
    return {c: sizes.get(c, 0) for c in CATEGORICAL_FEATURES}


def block_offsets(sizes: dict[str, int]) -> dict[str, int]:
    """The first slot of each categorical column's block in the feature vector."""
    ends = list(accumulate(sizes.values(), initial=len(NUMERIC_FEATURES)))
    return dict(zip(sizes, ends))


def with_category_indices(df: DataFrame, vocab: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """``df`` plus ``<column>_index`` for each category, joined from the vocabulary table.

    NULL and unknown values take index k, as in the indexer models.
    """
    for c in CATEGORICAL_FEATURES:
        known = vocab.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("index").alias("_known"))
        df = (df.join(known, c, "left")
              .withColumn(f"{c}_index", F.coalesce("_known", F.lit(sizes[c])).cast("double")).drop("_known"))
    return df


def labels_by_column(vocab: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The vocabulary as ordered label lists (what an indexer model must hold)."""
    rows = vocab.select("column_name", "value", "index").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["index"])):
        out[r["column_name"]].append(r["value"])
    return out


def indexer_models(labels: dict[str, list[str]], columns: list[str]) -> list[StringIndexerModel]:
    """One indexer per column (label lists of different lengths must not share one model)."""
    return [StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}_index", handleInvalid="keep")
            for c in columns]


def slot_layout(vocab: DataFrame) -> DataFrame:
    """``slot, source_column, value``: the meaning of every position of the feature vector."""
    numeric = vocab.sparkSession.createDataFrame([(i, c, None) for i, c in enumerate(NUMERIC_FEATURES)],
                                                 "slot int, source_column string, value string")
    offset = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(first))
                          for c, first in block_offsets(block_sizes(vocab)).items()])
    return numeric.union(vocab.select((offset + F.col("index")).cast("int"), "column_name", "value"))


@dataclass
class FeaturePlan:
    """A fitted feature pipeline plus the vocabulary it encodes."""

    labels: dict[str, list[str]]
    pipeline: PipelineModel

    def transform(self, df: DataFrame, label: str | None = "price") -> DataFrame:
        out = self.pipeline.transform(df)
        return out.withColumn("label", F.col(label).cast("double")) if label else out

    @property
    def block_sizes(self) -> dict[str, int]:
        return {c: len(self.labels[c]) for c in CATEGORICAL_FEATURES}


def fit_feature_plan(imputed: DataFrame) -> FeaturePlan:
    """Learn the vocabularies from ``imputed`` and build indexer -> one-hot -> assembler."""
    labels = labels_by_column(vocabulary(imputed, CATEGORICAL_FEATURES), CATEGORICAL_FEATURES)
    indexers = indexer_models(labels, CATEGORICAL_FEATURES)
    index_cols = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    vec_cols = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=vec_cols, dropLast=True).fit(
        PipelineModel(indexers).transform(imputed.limit(0)))
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + vec_cols, outputCol="features")
    return FeaturePlan(labels, PipelineModel([*indexers, encoder, assembler]))


def sparse_slots(indexed: DataFrame, sizes: dict[str, int], key: str = "listing_id",
                 label: str = "price") -> DataFrame:
    """``key, slot, value, label`` for every non-zero slot, straight from the indexed columns.

    Equivalent to the non-zero entries of the assembled vector, without
    materialising a dense array per row.
    """
    entries = [F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
               for i, c in enumerate(NUMERIC_FEATURES)]
    for c, offset in block_offsets(sizes).items():
        idx = F.col(f"{c}_index")
        entries.append(F.when(idx < sizes[c], F.struct((F.lit(offset) + idx.cast("int")).alias("slot"),
                                                       F.lit(1.0).alias("value"))))
    return (indexed.select(key, F.col(label).cast("double").alias("label"),
                           F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull() & (F.col("e.value") != 0) & F.col("e.value").isNotNull())
            .select(key, F.col("e.slot").cast("int").alias("slot"), F.col("e.value").alias("value"), "label"))
