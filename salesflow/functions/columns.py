"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Memoizes functions that build columns from plain Python values. Each Column operation is a JVM call
# that a stream would otherwise repeat every micro-batch. Columns are immutable, so sharing is safe.
cached_expression = lru_cache(maxsize=256)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the array elements that satisfy the predicate."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )
