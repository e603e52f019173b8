"""Learning and applying fill values for missing listing attributes.

:class:`ListingImputer` is an ``pyspark.ml`` Estimator whose fitted
:class:`ListingImputerModel` fills gaps with per-column constants, so it can
sit in a ``Pipeline`` ahead of the encoders.  Three strategies are supported:

* ``median`` - the lower median, the smallest present value with at least
  half of the present values at or below it (an observed value);
* ``rounded_mean`` - the mean rounded half away from zero to ``scale`` digits;
* ``mode`` - the most frequent present value, ties to the smallest.

NULL and NaN both count as missing when learning and when filling; values
that are present are never changed.  Learning touches the data with a few
aggregate passes and brings back only the fill constants.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.missing import is_floating, is_present
from estatelens.operators import quantiles

# Fill strategy of each listing column that the price models need complete.
LISTING_FILL_STRATEGIES = {
    "bed": "median",
    "bath": "median",
    "acre_lot": "rounded_mean",
    "house_size": "rounded_mean",
    "price": "rounded_mean",
    "city": "mode",
    "zip_code": "mode",
}


def rounded_means(df: DataFrame, columns: list[str], scale: int = 0) -> DataFrame:
    """Per column: present-value count, mean and mean rounded half away from zero. One pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(is_present(c), F.col(c))
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_values"), F.col(f"_m{i}").alias("mean"),
                 F.round(F.col(f"_m{i}"), scale).alias("rounded_mean"))
        for i, c in enumerate(columns)])).alias("r")).select("r.*")


def learn_fill_values(df: DataFrame, strategies: dict[str, str], scale: int = 0) -> dict[str, object]:
    """Fill constant per column (``None`` when a column has no present value), in three Spark jobs.

    One aggregate computes every rounded mean together with the counts and
    sketches of the median columns; one pass ranks all median brackets; one
    grouped count picks every mode.
    """
    for c, s in strategies.items():
        if s not in ("median", "rounded_mean", "mode"):
            raise ValueError(f"unknown fill strategy {s!r} for {c}")
    means = [c for c, s in strategies.items() if s == "rounded_mean"]
    medians = [c for c, s in strategies.items() if s == "median"]
    modes = [c for c, s in strategies.items() if s == "mode"]
    mean_aggs = [F.round(F.avg(F.when(is_present(c), F.col(c))), scale).alias(f"_mean_{i}")
                 for i, c in enumerate(means)]
    fills: dict[str, object] = {}
    if medians:
        found, row = quantiles.lower_quantiles_of_columns(df, medians, 0.5, extra_aggs=mean_aggs)
        fills.update(found)
    elif mean_aggs:
        row = df.agg(*mean_aggs).first()
    for i, c in enumerate(means):
        fills[c] = row[f"_mean_{i}"]
    fills.update(modes_of_columns(df, modes))
    return fills


def modes_of_columns(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent present value of each column (ties to the smallest), in one grouped count."""
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = {c for c in columns if isinstance(types[c], T.NumericType)}
    # Numbers and text travel in separate fields so each keeps its own order for tie-breaks.
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("g"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
                 (F.lit(None).cast("string") if c in numeric else F.col(c).cast("string")).alias("text"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")
    present = (F.col("num").isNotNull() & ~F.isnan("num")) | F.col("text").isNotNull()
    counts = stacked.where(present).groupBy("g", "num", "text").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("num", "text"), F.struct((-F.col("n")).alias("neg_n"), F.col("num"), F.col("text")))
    top = {r["g"]: r["b"] for r in counts.groupBy("g").agg(best.alias("b")).collect()}
    out = {}
    for i, c in enumerate(columns):
        b = top.get(i)
        out[c] = None if b is None else (b["num"] if c in numeric else b["text"])
    return out


def apply_fill_values(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with each column's fill; other values pass."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        value = fills.get(f.name)
        if value is None:
            out.append(c)
            continue
        missing = (c.isNull() | F.isnan(c)) if is_floating(f.dataType) else c.isNull()
        filled = F.lit(value).cast(f.dataType if not isinstance(f.dataType, T.IntegralType) else T.DoubleType())
        if isinstance(f.dataType, T.IntegralType) and not float(value).is_integer():
            # Widen an integer column rather than silently truncating a fractional fill.
            out.append(F.when(missing, filled).otherwise(c.cast("double")).alias(f.name))
        else:
            out.append(F.when(missing, filled.cast(f.dataType)).otherwise(c).alias(f.name))
    return df.select(*out)


class ListingImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fills gaps with learned constants (see :func:`apply_fill_values`); saved with the pipeline it is part of."""

    fillValues = Param(Params._dummy(), "fillValues", "fill value of each column")
    droppedColumns = Param(Params._dummy(), "droppedColumns", "columns to drop after filling")

    def __init__(self, fills: dict[str, object] | None = None, drop: list[str] | None = None):
        super().__init__()
        self._set(fillValues=dict(fills or {}), droppedColumns=list(drop or []))

    @property
    def fills(self) -> dict[str, object]:
        return self.getOrDefault(self.fillValues)

    @property
    def drop(self) -> list[str]:
        return self.getOrDefault(self.droppedColumns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_fill_values(dataset, self.fills).drop(*self.drop)


class ListingImputer(Estimator):
    """Learns per-column fill values with the median, rounded-mean or mode strategy."""

    def __init__(self, strategies: dict[str, str] | None = None, scale: int = 0, drop: list[str] | None = None):
        super().__init__()
        self.strategies = dict(strategies or LISTING_FILL_STRATEGIES)
        self.scale = scale
        self.drop = list(drop or [])

    def _fit(self, dataset: DataFrame) -> ListingImputerModel:
        return ListingImputerModel(learn_fill_values(dataset, self.strategies, self.scale), self.drop)
