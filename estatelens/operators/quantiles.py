"""Quantiles and the price trim.

Two flavours are offered:

* :func:`approx_quantiles` - Spark's Greenwald-Khanna sketch
  (``percentile_approx``): one pass, a few kilobytes of state per group, and a
  rank error bounded by ``relative_error * n``.
* :func:`exact_quantiles` - the lower ("discrete") quantile, i.e. the smallest
  observed value with at least ``p * n`` values at or below it.  It is computed
  without ever gathering the values of a column into one task: a sketch
  brackets the answer, and one pass ranks the distinct values inside the
  (narrow) bracket and checks that it holds the answer.

Both return plain Python numbers, which re-enter later plans as literals so
that a filter such as ``price < cutoff`` is pushed into the Parquet scan.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.missing import is_present

# Default sketch accuracy for brackets: rank error of 1/10,000 of the rows.
BRACKET_ACCURACY = 10_000


def rank_target(p: float, n: int) -> int:
    """1-based rank of the lower p-quantile among n values: ceil(p * n), at least 1.

    Computed in exact rational arithmetic so that e.g. 0.9 * 10 is 9, not 9.000000000000002.
    """
    return max(1, math.ceil(Fraction(str(p)) * n))


def present_values(df: DataFrame, column: str) -> DataFrame:
    """One-column frame ``v`` of the values that are neither NULL nor NaN."""
    return df.select(F.col(column).alias("v")).where(is_present("v"))


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     relative_error: float = 0.001) -> list[float | None]:
    """Sketch quantiles of the present values of ``column`` (NaN and NULL skipped)."""
    accuracy = max(1, math.ceil(1.0 / relative_error))
    row = present_values(df, column).agg(
        F.percentile_approx("v", F.array(*[F.lit(float(p)) for p in probabilities]), accuracy).alias("q")
    ).first()
    if row is None or row["q"] is None:
        return [None] * len(probabilities)
    return [float(x) for x in row["q"]]


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float],
                    accuracy: int = BRACKET_ACCURACY) -> list[float | None]:
    """Exact lower quantiles of the present values of ``column``.

    For each probability p the result is the smallest observed value v with
    ``count(x <= v) >= ceil(p * n)``; ``None`` for every p when n is 0.
    """
    values = present_values(df, column)
    eps = 1.0 / accuracy
    edges = []
    for p in probabilities:
        edges += [max(0.0, p - 2 * eps), min(1.0, p + 2 * eps)]
    # One pass: the count and a sketch bracket around every target.
    row = values.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("v", F.array(*[F.lit(e) for e in edges]), accuracy).alias("q")).first()
    n = int(row["n"])
    if n == 0:
        return [None] * len(probabilities)
    qs = [float(x) for x in row["q"]]
    brackets = [(qs[2 * i], qs[2 * i + 1]) for i in range(len(probabilities))]
    targets = [rank_target(p, n) for p in probabilities]
    return values_at_ranks(values, n, targets, accuracy, brackets)


def lower_quantiles_of_columns(df: DataFrame, columns: list[str], p: float,
                               accuracy: int = BRACKET_ACCURACY,
                               extra_aggs: list | None = None) -> tuple[dict[str, float | None], object]:
    """The exact lower p-quantile of each of several columns, with two passes in total.

    Pass one counts each column's present values and sketches a bracket
    around its target (``extra_aggs`` ride along in the same aggregate, and
    their row is returned); pass two ranks every column's bracket at once over
    the values stacked as ``(g, v)``.
    """
    eps = 1.0 / accuracy
    edges = F.array(F.lit(max(0.0, p - 2 * eps)), F.lit(min(1.0, p + 2 * eps)))
    aggs = list(extra_aggs or [])
    for i, c in enumerate(columns):
        v = F.when(is_present(c), F.col(c))
        aggs += [F.count(v).alias(f"_n{i}"), F.percentile_approx(v, edges, accuracy).alias(f"_q{i}")]
    row = df.agg(*aggs).first()
    result: dict[str, float | None] = {c: None for c in columns}
    live = [i for i in range(len(columns)) if row[f"_n{i}"]]
    if live:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("g"), F.col(columns[i]).cast("double").alias("v")) for i in live])).alias("s")) \
            .select("s.*").where(is_present("v"))
        targets = [rank_target(p, int(row[f"_n{i}"])) for i in live]
        brackets = [(float(row[f"_q{i}"][0]), float(row[f"_q{i}"][1])) for i in live]
        biggest = max(int(row[f"_n{i}"]) for i in live)
        found = values_at_ranks(stacked, biggest, targets, accuracy, brackets=brackets, groups=live)
        for i, value in zip(live, found):
            result[columns[i]] = value
    return result, row


def interpolated_quantiles(df: DataFrame, column: str, probabilities: list[float],
                           accuracy: int = BRACKET_ACCURACY) -> tuple[int, list[float | None]]:
    """Linear-interpolation quantiles (position ``(n - 1) p`` of the sorted values), and n."""
    values = present_values(df, column)
    eps = 1.0 / accuracy
    edges = []
    for p in probabilities:
        edges += [max(0.0, p - 2 * eps), min(1.0, p + 2 * eps)]
    # One pass: the count and a sketch bracket around each position.
    row = values.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("v", F.array(*[F.lit(e) for e in edges]), accuracy).alias("q")).first()
    n = int(row["n"])
    if n == 0:
        return 0, [None] * len(probabilities)
    qs = [float(x) for x in row["q"]]
    positions = [Fraction(str(p)) * (n - 1) for p in probabilities]
    # Both neighbours of a position share its probability's bracket.
    ranks, brackets = [], []
    for i, x in enumerate(positions):
        for r in {math.floor(x) + 1, math.ceil(x) + 1}:
            ranks.append(r)
            brackets.append((qs[2 * i], qs[2 * i + 1]))
    found = dict(zip(ranks, values_at_ranks(values, n, ranks, accuracy, brackets=brackets)))
    out = []
    for x in positions:
        lo, hi = found[math.floor(x) + 1], found[math.ceil(x) + 1]
        frac = float(x - math.floor(x))
        out.append(lo if frac == 0 else lo + frac * (hi - lo))
    return n, out


def values_at_ranks(values: DataFrame, n: int, targets: list[int], accuracy: int = BRACKET_ACCURACY,
                    brackets: list[tuple[float | None, float | None]] | None = None,
                    groups: list[int] | None = None) -> list[float]:
    """The values at 1-based ``targets`` of the sorted column ``v`` of ``values`` (n rows).

    ``brackets`` are sketch values around each target; they are computed when
    not given.  With ``groups``, ``values`` also has an integer column ``g``
    and target i ranks only the rows of group ``groups[i]`` (whose size is
    then ``n``'s role per target; pass ``brackets``).  One ranking pass settles every target and checks
    itself; a bracket that missed its target is opened and ranked again.
    """
    eps = 1.0 / accuracy
    if brackets is None:
        edges = []
        for k in targets:
            r = (k - 0.5) / n
            edges += [max(0.0, r - 2 * eps), min(1.0, r + 2 * eps)]
        qs = [float(x) for x in values.agg(
            F.percentile_approx("v", F.array(*[F.lit(e) for e in edges]), accuracy)).first()[0]]
        brackets = [(qs[2 * i], qs[2 * i + 1]) for i in range(len(targets))]
    for _ in range(3):
        found, missed = _rank_in_brackets(values, targets, brackets, groups)
        if not missed:
            return [found[i] for i in range(len(targets))]
        # The sketch missed a target: open that bracket on the side it missed.
        brackets = [((None if side == "low" else lo), (None if side == "high" else hi)) if i in missed else (lo, hi)
                    for i, ((lo, hi), side) in enumerate(zip(brackets, [missed.get(i) for i in range(len(targets))]))]
    found, missed = _rank_in_brackets(values, targets, [(None, None)] * len(targets), groups)
    return [found[i] for i in range(len(targets))]


def _member(i: int, groups: list[int] | None):
    return F.lit(True) if groups is None else (F.col("g") == F.lit(groups[i]))


def _rank_in_brackets(values: DataFrame, targets: list[int], brackets,
                      groups: list[int] | None = None) -> tuple[dict[int, float], dict[int, str]]:
    """One pass: rank the values inside each bracket, counting the values below it as one group.

    Values below a bracket collapse into a single NULL-valued group whose count
    is the bracket's offset, so a running sum ordered with NULL first gives
    every in-bracket value its global rank.  Returns the found values and, for
    brackets that did not hold their target, which side was missed.
    """
    tags = []
    for i, (lo, hi) in enumerate(brackets):
        below = F.lit(False) if lo is None else (F.col("v") < F.lit(lo))
        below = below & _member(i, groups)
        inside = _in_band(lo, hi) & _member(i, groups)
        tags.append(F.when(below, F.struct(F.lit(i).alias("b"), F.lit(None).cast("double").alias("w")))
                    .when(inside, F.struct(F.lit(i).alias("b"), F.col("v").alias("w"))))
    tagged = values.select(F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
    per_value = tagged.groupBy(F.col("t.b").alias("b"), F.col("t.w").alias("w")).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("b").orderBy(F.col("w").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    k_of = F.element_at(F.array(*[F.lit(k) for k in targets]), F.col("b") + 1)
    summary = (per_value
               .withColumn("cum", F.sum("c").over(running))
               .groupBy("b").agg(
                   F.min(F.when(F.col("w").isNotNull() & (F.col("cum") >= k_of), F.col("w"))).alias("value"),
                   F.sum(F.when(F.col("w").isNull(), F.col("c")).otherwise(0)).alias("below"),
                   F.max("cum").alias("upto"))
               .collect())
    found, missed = {}, {}
    by_bracket = {int(r["b"]): r for r in summary}
    for i, k in enumerate(targets):
        r = by_bracket.get(i)
        below = int(r["below"]) if r is not None else 0
        upto = int(r["upto"]) if r is not None else 0
        if below >= k:
            missed[i] = "low"
        elif upto < k or r is None or r["value"] is None:
            missed[i] = "high"
        else:
            found[i] = float(r["value"])
    return found, missed


def _in_band(lo: float | None, hi: float | None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("v") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("v") <= F.lit(hi))
    return cond


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    return exact_quantiles(df, column, [p])[0]


def priced(listings: DataFrame, price: str = "price") -> DataFrame:
    """Rows whose target price is neither NULL nor NaN."""
    return listings.where(is_present(price))


def price_cutoff(listings: DataFrame, p: float = 0.9, exact: bool = True,
                 relative_error: float = 0.001, price: str = "price") -> float | None:
    """The trim cutoff: exact lower p-quantile, or a sketch within ``relative_error``."""
    if exact:
        return exact_quantile(listings, price, p)
    return approx_quantiles(listings, price, [p], relative_error)[0]


def trim_below(listings: DataFrame, cutoff: float | None, price: str = "price") -> DataFrame:
    """Priced rows strictly below ``cutoff``; no rows when there is no cutoff.

    The cutoff is a literal, so the comparison reaches the Parquet scan as a
    pushed filter and row groups above it are skipped.
    """
    if cutoff is None:
        return listings.where(F.lit(False))
    return listings.where(is_present(price) & (F.col(price) < F.lit(float(cutoff))))


def trimmed_listings(listings: DataFrame, p: float = 0.9, exact: bool = True) -> DataFrame:
    """Listings with a present price strictly below the p-quantile of priced prices."""
    return trim_below(listings, price_cutoff(listings, p, exact=exact))
