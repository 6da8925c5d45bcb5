"""Helpers for column expressions that process a full text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy the predicate."""
    return F.size(F.filter(values, predicate))
