"""Missing-value masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, data_type: T.DataType) -> Column:
    """NULL, a floating NaN, or an empty text."""
    c = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def valid_number(c: Column) -> Column:
    """True for a non-null, non-NaN number."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)
