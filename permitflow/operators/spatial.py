"""Distributed point-in-polygon join.

Spark plans a join on a geometric predicate as a nested loop. Here both sides
get grid-cell keys instead: a point gets the one cell containing it and a
polygon every cell its bounding box touches, so the join becomes an equi-join
that hash-partitions on the cell. Candidates then pass a bounding-box test and
the exact test of ``polygon_covers``.

Points are deduplicated before the join: many permits share one location (a
master-subdivision parcel can carry a large share of them), and each distinct
location is tested once. Matches are joined back on the coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.geometry import bbox, covers_by_edges, polygon_edge_rings, polygons_intersect

GRID_FACTOR = 8
CELLS_PER_SIDE = 8


def _extent(geometry: str):
    b = bbox(geometry)
    return F.greatest(b["maxx"] - b["minx"], b["maxy"] - b["miny"])


def grid_spec(polygons: DataFrame, geometry: str = "geometry", quantile: float = 0.5) -> tuple[float, int]:
    """Cell size and number of grid levels for a polygon layer.

    One small aggregate job: the base cell is near the typical bounding-box
    extent, so a typical polygon touches a few cells; the largest extent
    decides how many coarser levels (each ``GRID_FACTOR`` times larger) are
    needed so that no polygon spans more than about ``CELLS_PER_SIDE``
    cells per side.
    """
    row = polygons.select(F.percentile_approx(_extent(geometry), quantile, 1000).alias("s"),
                          F.max(_extent(geometry)).alias("m")).first()
    size = row["s"] if row is not None else None
    size = float(size) if size is not None and size > 0 else 1.0
    largest = float(row["m"]) if row is not None and row["m"] is not None else 0.0
    levels = 1
    while largest / (size * GRID_FACTOR ** (levels - 1)) > CELLS_PER_SIDE:
        levels += 1
    return size, levels


def choose_cell_size(polygons: DataFrame, geometry: str = "geometry", quantile: float = 0.5) -> float:
    """Base grid cell size of a layer (see ``grid_spec``)."""
    return grid_spec(polygons, geometry, quantile)[0]


def _levels_for(polygons: DataFrame, cell_size: float, geometry: str) -> int:
    row = polygons.select(F.max(_extent(geometry)).alias("m")).first()
    largest = float(row["m"]) if row is not None and row["m"] is not None else 0.0
    levels = 1
    while largest / (cell_size * GRID_FACTOR ** (levels - 1)) > CELLS_PER_SIDE:
        levels += 1
    return levels


def home_level(cell_size: float, levels: int | None = None):
    """The finest grid level on which the box ``_bb`` covers at most about ``CELLS_PER_SIDE`` cells per side."""
    extent = F.greatest(F.col("_bb.maxx") - F.col("_bb.minx"), F.col("_bb.maxy") - F.col("_bb.miny"))
    ratio = extent / F.lit(float(cell_size) * CELLS_PER_SIDE)
    level = F.when(ratio > 1, F.ceil(F.log(float(GRID_FACTOR), ratio))).otherwise(F.lit(0)).cast("int")
    return level if levels is None else F.least(level, F.lit(levels - 1))


def _explode_cells(boxes: DataFrame, cell_size: float) -> DataFrame:
    """One row per cell of level ``_lv`` that the box ``_bb`` touches, upper edges included."""
    size = F.lit(float(cell_size)) * F.pow(F.lit(float(GRID_FACTOR)), F.col("_lv"))
    return (boxes
            .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("_bb.minx") / size), F.floor(F.col("_bb.maxx") / size))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("_bb.miny") / size), F.floor(F.col("_bb.maxy") / size)))))


def polygon_cells(polygons: DataFrame, cell_size: float, geometry: str = "geometry", levels: int | None = None) -> DataFrame:
    """Explode each polygon into the grid cells of its bounding box ``_bb``.

    Cells are those of the polygon's ``home_level`` ``_lv`` (``cell_size`` times
    ``GRID_FACTOR`` to the level), so an outsized polygon never explodes into
    many rows. ``levels`` caps the level (points must carry keys up to it).
    """
    boxed = polygons.withColumn("_bb", bbox(geometry)).where(F.col("_bb.minx").isNotNull())
    return _explode_cells(boxed.withColumn("_lv", home_level(cell_size, levels)), cell_size)


def point_cells(x: str, y: str, cell_size: float, levels: int) -> F.Column:
    """The grid key of a location on every level: ``array<struct<_lv, _cx, _cy>>``."""
    keys = []
    for lv in range(levels):
        size = F.lit(float(cell_size) * GRID_FACTOR ** lv)
        keys.append(F.struct(F.lit(lv).alias("_lv"), F.floor(F.col(x) / size).alias("_cx"),
                             F.floor(F.col(y) / size).alias("_cy")))
    return F.array(*keys)


def locations_in_polygons(points: DataFrame, polygons: DataFrame, x: str = "x", y: str = "y",
                          geometry: str = "geometry", cell_size: float | None = None) -> DataFrame:
    """Every (distinct location, polygon row) pair where the location lies in
    the polygon, edges and vertices included, holes excluded.

    Returns the columns ``x, y`` plus the polygon columns other than the
    geometry. A location on a shared edge pairs with both polygons.
    """
    if cell_size is None:
        cell_size, levels = grid_spec(polygons, geometry)
    else:
        levels = _levels_for(polygons, cell_size, geometry)
    locs = (points.select(F.col(x).alias("_x"), F.col(y).alias("_y"))
            .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
            .distinct()
            .select("_x", "_y", F.explode(point_cells("_x", "_y", cell_size, levels)).alias("_c"))
            .select("_x", "_y", "_c._lv", "_c._cx", "_c._cy"))
    keep = [c for c in polygons.columns if c != geometry]
    shape = F.xxhash64(geometry)
    boxes = (polygons.select(shape.alias("_shape"), bbox(geometry).alias("_bb")).where(F.col("_bb.minx").isNotNull())
             .distinct().withColumn("_lv", home_level(cell_size, levels)))
    near = (locs.join(_explode_cells(boxes, cell_size), ["_lv", "_cx", "_cy"])
            .where((F.col("_x") >= F.col("_bb.minx")) & (F.col("_x") <= F.col("_bb.maxx"))
                   & (F.col("_y") >= F.col("_bb.miny")) & (F.col("_y") <= F.col("_bb.maxy")))
            .select("_x", "_y", "_shape"))
    edged = polygons.select(*keep, shape.alias("_shape"), polygon_edge_rings(geometry).alias("_edges"))
    pairs = near.join(edged, "_shape").where(covers_by_edges("_edges", F.col("_x"), F.col("_y")))
    return pairs.select(F.col("_x").alias(x), F.col("_y").alias(y), *keep)


def spatial_join(points: DataFrame, polygons: DataFrame, x: str = "x", y: str = "y",
                 geometry: str = "geometry", cell_size: float | None = None) -> DataFrame:
    """Inner join of point rows to the polygon rows containing them.

    Polygon columns other than the geometry must not clash with point columns.
    """
    matches = locations_in_polygons(points, polygons, x, y, geometry, cell_size)
    return points.join(matches, [x, y])


def intersecting_pairs(polygons: DataFrame, key: str, geometry: str = "geometry",
                       cell_size: float | None = None) -> DataFrame:
    """Pairs ``(a, b)`` of row keys, a < b, whose polygons share a point.

    Every polygon has keys on its home level and all coarser ones, where it
    covers few cells, and meets others on the coarser of both home levels. Of
    pairs with overlapping boxes the shapes are fetched and tested once.
    """
    cell_size, levels = (cell_size, _levels_for(polygons, cell_size, geometry)) if cell_size else grid_spec(polygons, geometry)
    homes = (polygons.select(F.col(key).alias("key"), bbox(geometry).alias("_bb")).where(F.col("_bb.minx").isNotNull())
             .withColumn("home", home_level(cell_size, levels)))
    cells = _explode_cells(homes.withColumn("_lv", F.explode(F.sequence("home", F.lit(levels - 1)))), cell_size)
    one = cells.select(F.col("key").alias("k1"), F.col("_bb").alias("b1"), F.col("home").alias("h1"), "_lv", "_cx", "_cy")
    other = cells.where("home = _lv").select(F.col("key").alias("k2"), F.col("_bb").alias("b2"), F.col("home").alias("h2"), "_lv", "_cx", "_cy")
    # A pair counts in the cell with the lower-left corner of the boxes' overlap only.
    size = F.lit(float(cell_size)) * F.pow(F.lit(float(GRID_FACTOR)), F.col("_lv"))
    near = (one.join(other, ["_lv", "_cx", "_cy"])
            .where((F.col("k1") != F.col("k2")) & ((F.col("h1") < F.col("h2")) | (F.col("k1") < F.col("k2"))))
            .where((F.col("b1.minx") <= F.col("b2.maxx")) & (F.col("b2.minx") <= F.col("b1.maxx"))
                   & (F.col("b1.miny") <= F.col("b2.maxy")) & (F.col("b2.miny") <= F.col("b1.maxy"))
                   & (F.col("_cx") == F.floor(F.greatest("b1.minx", "b2.minx") / size))
                   & (F.col("_cy") == F.floor(F.greatest("b1.miny", "b2.miny") / size)))
            .select(F.least("k1", "k2").alias("a"), F.greatest("k1", "k2").alias("b")).distinct())
    shapes = polygons.select(key, geometry)
    return (near.join(shapes.select(F.col(key).alias("a"), F.col(geometry).alias("ga")), "a")
            .join(shapes.select(F.col(key).alias("b"), F.col(geometry).alias("gb")), "b")
            .where(polygons_intersect("ga", "gb")).select("a", "b"))
