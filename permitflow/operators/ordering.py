"""Dense row positions within groups without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitflow.session import materialize


def dense_position(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                   partitions: int | None = None, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``.

    The rows are range-partitioned and sorted on (groups, order) once, so one
    large group is spread over many partitions, and every row gets its place
    there. That result is checkpointed: the bounds come from a sample, and
    computing them twice could place a row in two partitions or none. A small
    table (partitions x groups rows) then gives each stretch its offset.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    placed = materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumns({"_pid": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    stretches = placed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = stretches.select(F.col("_pid").alias("_spid"), *[F.col(g).alias(f"_s_{g}") for g in groups],
                              (before + 1 - F.col("_first")).alias("_shift"))
    cond = F.col("_pid") == F.col("_spid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    return (placed.join(shifts, cond).withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_pid", "_at", "_spid", "_shift", *[f"_s_{g}" for g in groups]))
