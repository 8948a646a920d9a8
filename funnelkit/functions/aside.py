"""Readings of odd texts, kept out of the way of the plain ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_aside(col: Column, reading: Callable[[Column], Column]) -> Column:
    """``reading(col)``, for a branch that few rows take.

    Spark compiles the expressions of a projection into one loop over the
    rows. Long readings of rare texts make that loop so large that the JVM no
    longer optimizes it, which slows down every row. As the body of a
    higher-order function over one value, a reading stays outside.
    """
    return F.element_at(F.transform(F.array(col), reading), 1)
