"""Deterministic one-row-per-key reduction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_non_null_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                           values: Sequence[str]) -> DataFrame:
    """One row per key; every value column takes its first non-null value
    with the key's rows sorted ascending by ``order``.

    Columns are chosen independently, so a result may mix values of several
    input rows. Equal order values are assumed to mark copies of one line.
    This is a single aggregation with partial (map-side) aggregation, so a hot
    key is reduced on every partition before the shuffle.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)])
    aggs = [F.min_by(F.col(v), F.when(F.col(v).isNotNull(), ordering)).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)


def representative_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the key's row with the smallest ``order``.

    Rows equal in ``order`` are told apart by the values themselves, nulls
    last, so the pick never depends on how rows are spread over tasks.
    """
    ties = [c for v in values for c in (F.col(v).isNull(), F.col(v))]
    ordering = F.struct(*[c.alias(f"o{i}") for i, c in enumerate([*order, *ties])])
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_rep")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_rep.{v}").alias(v) for v in values])


def representative_order(geocode: str = "geocode", address: str = "address",
                         dwellings: str = "dwellings", dwellings_nulls_last: bool = False) -> list[Column]:
    """Order choosing a permit's representative row: geocode with nulls last,
    then address, then dwellings."""
    g = F.col(geocode)
    d = F.col(dwellings)
    order = [g.isNull(), g, F.col(address)]
    if dwellings_nulls_last:
        order += [d.isNull(), d]
    else:
        order.append(d)
    return order
