"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once, however often it is referenced downstream.

    The optimizer inlines a projected column's expression into every downstream filter, so a parser
    would run once per reference. Generator output is not inlined.
    """
    return explode_outer(array(expr))
