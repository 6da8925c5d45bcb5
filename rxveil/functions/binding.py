"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates expressions inside a lambda for every array element. Splitting a string
    there, for example, would take time quadratic in its length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
