"""Parcel and address layer jobs: areas, interior points, address-to-parcel
join and layer quality flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.constants import SQFT_PER_ACRE
from permitflow.functions.geometry import interior_point, polygon_area
from permitflow.operators.spatial import locations_in_polygons


def parcel_acres(parcels: DataFrame) -> DataFrame:
    """Planar area of every parcel feature in acres."""
    return (parcels.select("objectid", "parcelid", "geocode",
                           (polygon_area("geometry") / F.lit(SQFT_PER_ACRE)).alias("acres")))


def parcel_interior_points(parcels: DataFrame) -> DataFrame:
    """A point inside each parcel feature, used to place permits by parcel."""
    p = interior_point("geometry")
    return (parcels.withColumn("_p", p)
            .select("objectid", "parcelid", F.col("_p.x").alias("x"), F.col("_p.y").alias("y")))


def address_in_parcel(addrs: DataFrame, parcels: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every (address point, parcel row) pair where the point lies in the
    parcel, with whether the address records that parcel."""
    pts = addrs.select(F.col("objectid").alias("addr_objectid"), F.col("parcelid").alias("addr_parcelid"),
                       F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))
    polys = parcels.select(F.col("objectid").alias("parcel_objectid"),
                           F.col("parcelid").alias("parcel_parcelid"), "geometry")
    matches = locations_in_polygons(pts, polys, cell_size=cell_size)
    return (pts.join(matches, ["x", "y"])
            .select("addr_objectid", "parcel_objectid", "addr_parcelid", "parcel_parcelid",
                    (F.col("addr_parcelid") == F.col("parcel_parcelid")).alias("same_parcel")))


def parcel_layer_quality(parcels: DataFrame) -> DataFrame:
    """Parcel features with geometry or identifier problems."""
    counts = parcels.groupBy("parcelid").agg(F.count(F.lit(1)).alias("_n"))
    g = F.col("geometry")
    flags = (parcels.join(counts, "parcelid", "left")
             .select("objectid", "parcelid",
                     (polygon_area("geometry") == 0).alias("zero_area"),
                     F.exists(g, lambda part: F.size(part) > 1).alias("has_hole"),
                     (F.size(g) > 1).alias("multipart"),
                     (F.col("_n") > 1).alias("repeated_parcelid"),
                     F.col("geocode").isNull().alias("geocode_null"),
                     (F.col("geocode").isNotNull() & (F.col("geocode") != F.col("parcelid"))).alias("geocode_differs")))
    names = ["zero_area", "has_hole", "multipart", "repeated_parcelid", "geocode_null", "geocode_differs"]
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.coalesce(F.col(n), F.lit(False))
    return flags.where(any_flag)


def address_layer_quality(addrs: DataFrame, parcels: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Address points with missing parts, repeated text, no containing parcel
    or an unknown parcel id."""
    repeated = (addrs.where(F.col("fulladdress").isNotNull()).groupBy("fulladdress")
                .agg(F.count(F.lit(1)).alias("_n")))
    inside = address_in_parcel(addrs, parcels, cell_size).select(F.col("addr_objectid").alias("objectid")).distinct()
    known = parcels.select(F.col("parcelid").alias("_pid")).distinct()
    df = (addrs.join(repeated, "fulladdress", "left")
          .join(inside.withColumn("_in", F.lit(True)), "objectid", "left")
          .join(known.withColumn("_known", F.lit(True)), F.col("parcelid") == F.col("_pid"), "left"))
    flags = df.select(
        "objectid", "fulladdress",
        F.col("addnum").isNull().alias("no_number"),
        F.col("roadname").isNull().alias("no_street"),
        F.col("fulladdress").isNull().alias("no_fulladdress"),
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("repeated_fulladdress"),
        F.col("_in").isNull().alias("outside_parcels"),
        F.col("_known").isNull().alias("unknown_parcel"))
    names = ["no_number", "no_street", "no_fulladdress", "repeated_fulladdress", "outside_parcels", "unknown_parcel"]
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.col(n)
    return flags.where(any_flag)
