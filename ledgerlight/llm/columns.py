"""Column expressions for arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often an inner function reads it."""
    return F.get(F.transform(F.array(value), use), 0)
