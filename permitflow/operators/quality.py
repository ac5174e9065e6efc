"""Locating audits: what manual corrections change, and why rows stay
unlocated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.address import street_key
from permitflow.operators.layers import parcel_interior_points
from permitflow.operators.overrides import normalize_overrides


def _per_permit(located: DataFrame, suffix: str) -> DataFrame:
    pt = F.when(F.col("x").isNotNull(), F.struct(F.col("x").alias("x"), F.col("y").alias("y")))
    return (located.groupBy("permit_number")
            .agg(F.count(F.lit(1)).alias(f"rows_{suffix}"),
                 F.count("x").alias(f"located_{suffix}"),
                 F.array_sort(F.collect_set("notes")).alias(f"tiers_{suffix}"),
                 F.array_sort(F.collect_set(pt)).alias(f"_pts_{suffix}")))


def override_effects(before: DataFrame, after: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per listed permit: rows and located rows before and after the
    corrections, the tiers used, whether its points moved and whether it was
    removed. A permit's sets are bounded by its own rows."""
    listed = normalize_overrides(overrides).select("permit_number").distinct()
    b = _per_permit(before.join(listed, "permit_number", "left_semi"), "before")
    a = _per_permit(after.join(listed, "permit_number", "left_semi"), "after")
    df = b.join(a, "permit_number", "left")
    return df.select(
        "permit_number", "rows_before", F.coalesce(F.col("rows_after"), F.lit(0)).alias("rows_after"),
        "located_before", F.coalesce(F.col("located_after"), F.lit(0)).alias("located_after"),
        "tiers_before", "tiers_after",
        (F.col("rows_after").isNotNull() & ~(F.col("_pts_before") == F.col("_pts_after"))).alias("moved"),
        F.col("rows_after").isNull().alias("removed"))


def unlocated_reasons(unlocated: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """For each unlocated row, which precondition of every tier failed."""
    pids = parcel_interior_points(parcels).groupBy(F.col("parcelid").alias("_pid")).agg(
        F.max(F.col("x").isNotNull()).alias("_has_point"))
    addr_pids = addrs.select(F.col("parcelid").alias("_apid")).distinct()
    fulls = addrs.select(F.col("fulladdress").alias("_full")).distinct()
    streets = addrs.select(F.col("addnum").cast("bigint").alias("_n"), F.col("roadname").alias("_s")).distinct()
    g, a = F.col("geocode"), F.col("address")
    df = (unlocated.withColumn("_sk", street_key("address"))
          .join(pids, g == F.col("_pid"), "left")
          .join(addr_pids, g == F.col("_apid"), "left")
          .join(fulls, a == F.col("_full"), "left")
          .join(streets, (F.col("_sk.number") == F.col("_n")) & (F.col("_sk.street") == F.col("_s")), "left"))
    no_geo = g.isNull() | (g == "")
    no_addr = a.isNull() | (a == "")
    return df.select(
        "permit_number", "geocode", "address", "year",
        no_geo.alias("geocode_missing"),
        (~no_geo & F.col("_pid").isNull() & F.col("_apid").isNull()).alias("geocode_unknown"),
        (F.col("_pid").isNotNull() & ~F.coalesce(F.col("_has_point"), F.lit(False))).alias("parcel_without_area"),
        no_addr.alias("address_missing"),
        (~no_addr & F.col("_full").isNull()).alias("address_not_in_layer"),
        (F.col("_sk.number").isNull() | F.col("_sk.street").isNull()).alias("street_unparsed"),
        (F.col("_sk.number").isNotNull() & F.col("_sk.street").isNotNull() & F.col("_n").isNull())
        .alias("street_not_in_layer"))
