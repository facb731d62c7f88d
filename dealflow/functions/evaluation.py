"""Helpers that prevent Spark from re-evaluating an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters do not recompute it. The value is unchanged.

    Spark pushes a filter below a projection by inlining the projected expression at every reference to
    it. It does not push a filter below a generator that the filter depends on.
    """
    return F.explode(F.array(expr))
