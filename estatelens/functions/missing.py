"""Missing-value predicates.

The listing data has both SQL NULLs and floating NaNs.  The raw null profile
counts the two apart; statistics, fills and trimming treat both as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnOrName, floating: bool = True) -> Column:
    """NULL, or NaN for a floating column."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def is_present(c: ColumnOrName, floating: bool = True) -> Column:
    """Neither NULL nor (for a floating column) NaN."""
    col = _col(c)
    return (col.isNotNull() & ~F.isnan(col)) if floating else col.isNotNull()


def present_or_null(c: ColumnOrName) -> Column:
    """The value with NaN turned into NULL, so aggregates skip it."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))
