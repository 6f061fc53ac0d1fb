"""Column expressions over passenger names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_name(name: Column | str) -> Column:
    """The text before the first comma, untrimmed and case kept; the whole name without one."""
    n = F.col(name) if isinstance(name, str) else name
    return F.substring_index(n, ",", 1)


def filled(value: Column | str, fill: float) -> Column:
    """``value`` with null (and NaN) replaced by ``fill``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull() | F.isnan(v), F.lit(fill).cast("double")).otherwise(v)


def imputed_mean(value: Column | str, fill: float = 23.0) -> Column:
    """Aggregate: the mean of ``value`` with missing values counted as ``fill``, as a 32-bit float."""
    return F.avg(filled(value, fill)).cast("float")
