"""Global row positions, and neighbouring rows within ordered groups, without one task for everything.

A window partitioned by a key puts all rows of that key in one task; a key
holding a large share of the rows then becomes one straggling task.
:func:`with_neighbor` instead sorts globally with range partitioning (a hot
key's rows are split across many ranges), writes the sorted rows once with
their partition and position, numbers them consecutively from a per-partition
offset table (one row per partition, so it is broadcast safely), and pairs
every row with the row at index - 1 (or + 1) by an equi-join on that unique
index - a join with no hot keys.  The written table also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import run_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_positions(df: DataFrame, order: list[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` and materialised, with ``_idx``: each row's 0-based position.

    The sort is range-partitioned (no single task sees all rows); positions
    are the row's place within its partition plus the sizes of all earlier
    partitions, taken from a table with one row per partition.  Unless given,
    the number of ranges follows the session's shuffle partitions.
    """
    rows = _ordered_rows(df, order, partitions)
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return (rows.join(F.broadcast(offsets), "_pid").withColumn("_idx", F.col("_offset") + position)
            .drop("_pid", "_mid", "_offset"))


def _ordered_rows(df: DataFrame, order: list[Column | str], partitions: int | None) -> DataFrame:
    """``df`` sorted by ``order`` and materialised, with each row's range ``_pid`` and its place there, ``_mid``."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    path = f"{run_dir(spark, 'ordered-rows')}/table"
    tagged.write.parquet(path)
    return spark.read.parquet(path)


def running_sum(df: DataFrame, order: list[Column | str], value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over all rows up to and including this one in ``order``.

    Sums run within the ranges of a range-partitioned sort and start from the total of all earlier ranges
    (one row per range), so no task adds up all rows.
    """
    rows = _ordered_rows(df.withColumn("_value", value), order, partitions)
    totals = rows.groupBy("_pid").agg(F.sum("_value").alias("_total"))
    offsets = totals.select("_pid", (F.sum("_total").over(Window.orderBy("_pid")) - F.col("_total")).alias("_offset"))
    so_far = F.sum("_value").over(Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_so_far", so_far).join(F.broadcast(offsets), "_pid")
            .select(*[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_so_far")).alias(name)))


def number_rows(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Number the rows 1.. in ``order`` (ties in ``order`` get distinct, arbitrary numbers)."""
    numbered = global_positions(df, order)
    return numbered.select(*[F.col(c) for c in df.columns], (F.col("_idx") + 1).cast("int").alias(name))


def with_neighbor(df: DataFrame, key: str, order: list[str], carry: list[str], *, previous: bool = True,
                  prefix: str | None = None, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``<prefix><c>`` for each ``c`` in ``carry``: the value on the neighbouring row.

    The neighbour is the previous row (or the next, with ``previous=False``) of
    the same ``key`` in ``order``; NULL for the first (last) row of a key.
    Also adds ``has_<prefix>`` (whether a neighbour exists).
    """
    prefix = prefix if prefix is not None else ("prev_" if previous else "next_")
    indexed = global_positions(df, [key, *order], partitions)
    step = 1 if previous else -1
    other = indexed.select((F.col("_idx") + step).alias("_idx"), F.col(key).alias("_nkey"),
                           *[F.col(c).alias(f"_n_{c}") for c in carry])
    paired = indexed.join(other, "_idx", "left")
    same = F.col("_nkey").isNotNull() & (F.col("_nkey") == F.col(key))
    out_cols: list[Column] = [F.col(c) for c in df.columns]
    out_cols += [F.when(same, F.col(f"_n_{c}")).alias(f"{prefix}{c}") for c in carry]
    out_cols.append(same.alias(f"has_{prefix.rstrip('_')}"))
    return paired.select(*out_cols)
