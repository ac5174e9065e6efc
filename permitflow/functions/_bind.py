"""Evaluate a column expression once and use it several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` where ``v`` is ``value`` bound to a lambda variable.

    Referring to a sub-expression several times copies it into the plan each
    time; binding it keeps the expression tree linear in size.
    """
    return F.get(F.transform(F.array(value), body), 0)
