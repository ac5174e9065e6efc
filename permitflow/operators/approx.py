"""Distinct-count estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, groups: Sequence[str], value: str, name: str, precision: int = 16) -> DataFrame:
    """Estimated distinct ``value`` per group; nulls are not counted.

    Every group, small or large, is counted by one HyperLogLog sketch of
    ``2 ** precision`` registers, merged from partial sketches of each
    partition. At 16 the standard error is about 0.4 %; groups of up to a few
    thousand values come out exact but for hash collisions.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*groups)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)).cast("double").alias(name)))
