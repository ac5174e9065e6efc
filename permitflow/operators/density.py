"""Permit points, dwelling density and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.constants import SQFT_PER_ACRE
from permitflow.functions.geometry import bbox, polygon_area, unproject_polygon
from permitflow.operators.dedupe import representative_order, representative_row
from permitflow.operators.spatial import locations_in_polygons
from permitflow.session import materialize

DENSITY_COLUMNS = ["permit_number", "year", "geocode", "address", "dwellings", "n_parcels", "acres", "duac"]


def collect_permit_points(located: DataFrame) -> DataFrame:
    """One row per permit: its representative row's year, geocode, address
    and dwellings (picked, not summed), its row count, and all its located
    points sorted by x then y (null when none)."""
    rep = representative_row(located, ["permit_number"], representative_order(),
                             ["year", "geocode", "address", "dwellings"])
    pt = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
                F.struct(F.col("x").alias("x"), F.col("y").alias("y")))
    pts = (located.groupBy("permit_number")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list(pt)).alias("points")))
    pts = pts.withColumn("points", F.when(F.size("points") > 0, F.col("points")))
    return rep.join(pts, "permit_number").select("permit_number", "year", "geocode", "address", "dwellings",
                                                 "n_rows", "points")


def floor_density(units, acres):
    """floor(units / acres) as a double; null when acres is 0 or null."""
    return F.when(acres != 0, F.floor(units / acres).cast("double"))


def touched_parcels(located: DataFrame, parcels: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Distinct (permit, parcel row) pairs where a point of the permit lies
    in the parcel, with the parcel's area and geocode."""
    pts = located.select("permit_number", "x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    polys = parcels.select(F.col("objectid").alias("_poid"), F.col("geocode").alias("_pgeo"),
                           polygon_area("geometry").alias("_area"), "geometry")
    matches = locations_in_polygons(pts, polys, cell_size=cell_size)
    return pts.join(matches, ["x", "y"]).select("permit_number", "_poid", "_pgeo", "_area").distinct()


def _touched_land(located: DataFrame, parcels: DataFrame, cell_size: float | None) -> DataFrame:
    """Acres, smallest geocode and number of the parcel rows each permit touches."""
    return (touched_parcels(located, parcels, cell_size).groupBy("permit_number")
            .agg((F.sum("_area") / F.lit(SQFT_PER_ACRE)).alias("acres"),
                 F.min("_pgeo").alias("geocode"),
                 F.count(F.lit(1)).alias("n_parcels")))


def permit_density(located: DataFrame, parcels: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Dwelling units per acre for each located permit.

    ``acres`` is the total area of the parcel rows the permit's points touch,
    each counted once; ``geocode`` the smallest non-null geocode among them;
    ``duac = floor(dwellings / acres)``. Permits touching no parcel are absent.
    """
    agg = _touched_land(located, parcels, cell_size)
    rep = representative_row(located, ["permit_number"], representative_order(),
                             ["year", "address", "dwellings"])
    return (agg.join(rep, "permit_number")
            .withColumn("duac", floor_density(F.col("dwellings"), F.col("acres")))
            .select(*DENSITY_COLUMNS))


def permits_nulls_last(located: DataFrame) -> DataFrame:
    """One row per permit, from its row smallest by geocode, address, dwellings
    and year, nulls last: those columns and ``notes``."""
    order = [c for name in ("geocode", "address", "dwellings", "year") for c in (F.col(name).isNull(), F.col(name))]
    return representative_row(located, ["permit_number"], order, ["year", "geocode", "address", "dwellings", "notes"])


def density_of_all(located: DataFrame, parcels: DataFrame, cell_size: float | None = None) -> DataFrame:
    """As ``permit_density``, but every permit keeps its row, own geocode and
    ``notes``: without a point it touches no parcels and has no acres."""
    land = _touched_land(located, parcels, cell_size).drop("geocode")
    return (permits_nulls_last(located).join(land, "permit_number", "left")
            .withColumns({"n_parcels": F.coalesce("n_parcels", F.lit(0)).cast("bigint"),
                          "duac": floor_density(F.col("dwellings"), F.col("acres"))})
            .select("permit_number", "year", "geocode", "address", "dwellings", "notes", "n_parcels", "acres", "duac"))


def density_by_type_code(located: DataFrame, parcels: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Permits, dwellings and touched acres per year and type code, to compare building forms.

    Permits that touch no parcel are left out. Within a year and code a parcel
    row counts once, however many permits touch it.
    """
    touched = materialize(touched_parcels(located, parcels, cell_size))
    kinds = representative_row(located, ["permit_number"], representative_order(), ["year", "address", "dwellings", "permit_type"])
    permits = kinds.join(touched.select("permit_number").distinct(), "permit_number").groupBy("year", "permit_type").agg(
        F.count(F.lit(1)).alias("n_permits"), F.coalesce(F.sum("dwellings"), F.lit(0)).cast("bigint").alias("dwellings"))
    land = (touched.join(kinds, "permit_number").select("year", "permit_type", "_poid", "_area").distinct()
            .groupBy(F.col("year").alias("_year"), F.col("permit_type").alias("_type"))
            .agg(F.count(F.lit(1)).alias("n_parcels"), (F.sum("_area") / F.lit(SQFT_PER_ACRE)).alias("acres")))
    return (permits.join(land, F.col("year").eqNullSafe(F.col("_year")) & F.col("permit_type").eqNullSafe(F.col("_type")))
            .withColumn("units_per_acre", F.when(F.col("acres") != 0, F.col("dwellings") / F.col("acres"))).drop("_year", "_type"))


def clamp_density(density: DataFrame, col: str = "duac") -> DataFrame:
    """Raise a floored density of 0 to 1; null stays null."""
    c = F.col(col)
    return density.withColumn(col, F.when(c == 0, F.lit(1.0)).otherwise(c))


def units_per_parcel(density: DataFrame, parcels: DataFrame) -> DataFrame:
    """New units and density per parcel geocode, over all years."""
    per = (density.where(F.col("geocode").isNotNull()).groupBy("geocode")
           .agg(F.count(F.lit(1)).alias("n_permits"),
                F.coalesce(F.sum("dwellings"), F.lit(0)).cast("bigint").alias("new_units"),
                F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    area = (parcels.where(F.col("geocode").isNotNull()).groupBy("geocode")
            .agg((F.sum(polygon_area("geometry")) / F.lit(SQFT_PER_ACRE)).alias("acres")))
    return (per.join(area, "geocode", "left")
            .withColumn("duac", floor_density(F.col("new_units"), F.col("acres")))
            .select("geocode", "n_permits", "new_units", "first_year", "last_year", "acres", "duac"))


def top_density_permits(density: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` densest permits of each year, ties by permit number.

    Two-stage top-k: each year is split into ``spread`` hash buckets whose
    local top k are ranked first, so no task ever sorts a whole year.
    """
    df = density.where(F.col("duac").isNotNull() & F.col("year").isNotNull())
    order = [F.col("duac").desc(), F.col("permit_number").asc()]
    bucket = F.pmod(F.xxhash64("permit_number"), F.lit(spread))
    local = (df.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("year", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "permit_number", "duac", "dwellings", "acres")


def approx_duac_quantiles(density: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of density per year."""
    q = F.percentile_approx("duac", [0.5, 0.9, 0.99], accuracy)
    return (density.where(F.col("duac").isNotNull() & F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("year", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def export_features(density: DataFrame, points: DataFrame) -> DataFrame:
    """One GeoJSON feature line per density row, with the permit's points as
    a MultiPoint in collected order."""
    df = density.join(points.select("permit_number", "points"), "permit_number", "left")
    coords = F.transform(F.coalesce(F.col("points"), F.array()), lambda p: F.array(p["x"], p["y"]))
    props = F.struct("permit_number", "year", "geocode", "address", "dwellings", "acres", "duac")
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit("MultiPoint").alias("type"), coords.alias("coordinates")).alias("geometry"),
                       props.alias("properties"))
    return df.select("permit_number", F.to_json(feature, {"ignoreNullFields": "false"}).alias("line"))


def export_new_units(units: DataFrame, parcels: DataFrame) -> DataFrame:
    """One GeoJSON polygon feature per row of ``units_per_parcel``, in longitude
    and latitude, with the extent of its vertices."""
    own = parcels.join(units.select("geocode"), "geocode", "left_semi")
    shapes = (own.select("geocode", unproject_polygon("geometry").alias("g")).groupBy("geocode")
              .agg(F.flatten(F.collect_list("g")).alias("g")).withColumn("box", bbox("g")))
    pairs = F.transform("g", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))))
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit("MultiPolygon").alias("type"), pairs.alias("coordinates")).alias("geometry"),
                       F.struct(*units.columns).alias("properties"))
    return (units.join(shapes, "geocode")
            .select("geocode", F.col("box.minx").alias("west"), F.col("box.miny").alias("south"), F.col("box.maxx").alias("east"),
                    F.col("box.maxy").alias("north"), F.to_json(feature, {"ignoreNullFields": "false"}).alias("line")))
