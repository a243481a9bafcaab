"""Helpers to prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. The optimizer would otherwise inline it into downstream filters."""
    return explode(array(expr))
