"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(func: Callable[[Column], Column], expr: Column) -> Column:
    """Apply `func` to `expr`, evaluating `expr` only once even if `func` references it multiple times."""
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it multiple times.

    Predicate pushdown inlines a projected expression into every pushed filter, but Spark cannot push a
    predicate through a generator. Use this at most once per `select` or `withColumn`.
    """
    return F.explode(F.array(expr))
