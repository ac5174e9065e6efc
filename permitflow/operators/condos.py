"""Condominium and townhome projects: dissolved features, permit tagging,
project density and clusters of touching pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.constants import SQFT_PER_ACRE
from permitflow.functions.geometry import polygon_area
from permitflow.operators.density import floor_density
from permitflow.operators.graph import connected_components
from permitflow.operators.regions import permit_regions
from permitflow.operators.spatial import intersecting_pairs


def dissolve_condos(condos: DataFrame) -> DataFrame:
    """One row per project name: its distinct pieces and their total acres
    (pieces are assumed not to overlap)."""
    pieces = (condos.where(F.col("name").isNotNull()).select("name", "geometry").distinct()
              .withColumn("_area", polygon_area("geometry")))
    return (pieces.groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_pieces"),
                 (F.sum("_area") / F.lit(SQFT_PER_ACRE)).alias("acres")))


def tag_condo_project(density: DataFrame, points: DataFrame, condos: DataFrame,
                      cell_size: float | None = None) -> DataFrame:
    """Each density row with the smallest project name its points fall in."""
    pairs = permit_regions(points, condos, "name", cell_size=cell_size)
    tags = (pairs.where(F.col("region_name").isNotNull()).groupBy("permit_number")
            .agg(F.min("region_name").alias("condo_project")))
    return (density.join(tags, "permit_number", "left")
            .select("permit_number", "year", "dwellings", "duac", "condo_project"))


def project_density(tagged: DataFrame, dissolved: DataFrame) -> DataFrame:
    """Units, project acres and floored units per acre per project and year."""
    units = (tagged.where(F.col("condo_project").isNotNull() & F.col("year").isNotNull())
             .groupBy("year", F.col("condo_project").alias("name"))
             .agg(F.coalesce(F.sum("dwellings"), F.lit(0)).cast("bigint").alias("sum_dwellings")))
    return (units.join(dissolved.select("name", "acres"), "name", "left")
            .withColumn("proj_duac", floor_density(F.col("sum_dwellings"), F.col("acres")))
            .select("year", "name", "sum_dwellings", "acres", "proj_duac"))


def apply_project_density(tagged: DataFrame, projects: DataFrame) -> DataFrame:
    """Replace a condominium permit's parcel density by its project's."""
    proj = projects.select(F.col("name").alias("condo_project"), "year", "proj_duac")
    df = tagged.join(proj, ["condo_project", "year"], "left")
    return df.select("permit_number", "year", "condo_project", F.col("duac").alias("parcel_duac"),
                     F.when(F.col("condo_project").isNotNull(), F.col("proj_duac")).otherwise(F.col("duac")).alias("duac"))


def condo_clusters(condos: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Connected clusters of condominium pieces that share at least one point.

    Identical pieces are first collapsed onto their smallest objectid, and
    each copy is linked to that one representative, so repeated pieces add
    one edge each instead of a pair for every two copies. Intersection tests
    then run only between distinct shapes.
    """
    reps = condos.groupBy("geometry").agg(F.min("objectid").alias("rep"))
    members = condos.join(reps, "geometry").select("objectid", "rep")
    copies = members.where(F.col("objectid") != F.col("rep")).select(F.col("rep").alias("a"), F.col("objectid").alias("b"))
    distinct_shapes = reps.select(F.col("rep").alias("objectid"), "geometry")
    edges = intersecting_pairs(distinct_shapes, "objectid", cell_size=cell_size).unionByName(copies)
    comps = connected_components(condos.select(F.col("objectid").alias("id")), edges)
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (condos.select("objectid", "name")
            .join(comps.withColumnRenamed("id", "objectid"), "objectid")
            .join(sizes, "label")
            .select("objectid", "name", F.col("label").alias("cluster_id"), "cluster_size"))
