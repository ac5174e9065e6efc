"""Planar geometry as Spark column expressions.

Geometries use plain nested arrays so they stay in the JVM and work with
Spark's higher-order functions:

* point: ``struct<x: double, y: double>``
* polygon: ``array<array<array<point>>>`` -- parts, each a list of rings with
  the exterior ring first and holes after it.

Rings are normally closed (first vertex repeated last); every edge list below
also joins the last vertex back to the first, which adds a zero-length edge on
a closed ring and closes an open one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.constants import LCC_PARAMS, SQFT_PER_ACRE
from permitflow.functions._bind import let


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``array<struct<a: point, b: point>>``."""
    n = F.size(ring)
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(F.get(ring, i).alias("a"), F.get(ring, (i + 1) % n).alias("b")),
        ),
    ).otherwise(F.array().cast("array<struct<a:struct<x:double,y:double>,b:struct<x:double,y:double>>>"))


def ring_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring.

    Coordinates are shifted by the first vertex first: state-plane values are
    near 10^6 feet, and the shift keeps the products small and exact enough.
    """
    def shoelace(origin):
        x0, y0 = origin["x"], origin["y"]
        return F.aggregate(
            ring_edges(ring), F.lit(0.0),
            lambda acc, e: acc + ((e["a"]["x"] - x0) * (e["b"]["y"] - y0) - (e["b"]["x"] - x0) * (e["a"]["y"] - y0)),
        )
    return F.when(F.size(ring) > 0, let(F.get(ring, 0), shoelace)).otherwise(F.lit(0.0))


def part_area(part: Column) -> Column:
    """Area of one part: its exterior ring less its holes."""
    areas = F.transform(part, lambda r, i: F.when(i == 0, F.abs(ring_area2(r))).otherwise(-F.abs(ring_area2(r))))
    return F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a) / 2.0


def polygon_area(geometry: str | Column) -> Column:
    """Planar area of a polygon in square units, holes subtracted."""
    g = _col(geometry)
    return F.aggregate(g, F.lit(0.0), lambda acc, p: acc + part_area(p))


def polygon_acres(geometry: str | Column) -> Column:
    return polygon_area(geometry) / F.lit(SQFT_PER_ACRE)


def vertices(geometry: str | Column) -> Column:
    """All vertices of a polygon as one flat array of points."""
    return F.flatten(F.flatten(_col(geometry)))


def bbox(geometry: str | Column) -> Column:
    """Bounding box ``struct<minx, miny, maxx, maxy>`` of a polygon."""
    def box(v):
        xs = F.transform(v, lambda p: p["x"])
        ys = F.transform(v, lambda p: p["y"])
        return F.struct(
            F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
            F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"),
        )
    return let(vertices(geometry), box)


def _on_segment(px: Column, py: Column, e: Column) -> Column:
    a, b = e["a"], e["b"]
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return (
        (cross == 0.0)
        & (px >= F.least(a["x"], b["x"])) & (px <= F.greatest(a["x"], b["x"]))
        & (py >= F.least(a["y"], b["y"])) & (py <= F.greatest(a["y"], b["y"]))
    )


def on_ring(ring: Column, px: Column, py: Column) -> Column:
    """True when the point lies on an edge or vertex of the ring."""
    return F.exists(ring_edges(ring), lambda e: _on_segment(px, py, e))


def ring_encloses(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test; exact for points that are not on the ring."""
    def crosses(e):
        a, b = e["a"], e["b"]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
    count = F.aggregate(ring_edges(ring), F.lit(0), lambda acc, e: acc + crosses(e))
    return (count % 2) == 1


def part_covers(part: Column, px: Column, py: Column) -> Column:
    """Point inside the part's exterior ring and not strictly inside a hole;
    every edge and vertex (hole edges too) counts as inside."""
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    on_edge = F.exists(part, lambda r: on_ring(r, px, py))
    inside = ring_encloses(F.get(part, 0), px, py) & ~F.exists(holes, lambda h: ring_encloses(h, px, py))
    return F.when(F.size(part) > 0, on_edge | inside).otherwise(F.lit(False))


def polygon_covers(geometry: str | Column, px: Column, py: Column) -> Column:
    """True when the point intersects the polygon (boundary included)."""
    g = _col(geometry)
    return F.when(px.isNull() | py.isNull(), F.lit(False)).otherwise(
        F.exists(g, lambda part: part_covers(part, px, py)))


def polygon_edge_rings(geometry: str | Column) -> Column:
    """Edges of every ring, nested as parts -> rings -> edges. Computing
    them once per polygon saves rebuilding them for every point tested."""
    g = _col(geometry)
    return F.transform(g, lambda part: F.transform(part, ring_edges))


def _edges_on(edges: Column, px: Column, py: Column) -> Column:
    return F.exists(edges, lambda e: _on_segment(px, py, e))


def _edges_enclose(edges: Column, px: Column, py: Column) -> Column:
    def crosses(e):
        a, b = e["a"], e["b"]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
    return (F.aggregate(edges, F.lit(0), lambda acc, e: acc + crosses(e)) % 2) == 1


def covers_by_edges(edge_rings: str | Column, px: Column, py: Column) -> Column:
    """``polygon_covers`` on edges from ``polygon_edge_rings``."""
    er = _col(edge_rings)

    def part_has(part):
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        on_edge = F.exists(part, lambda edges: _edges_on(edges, px, py))
        inside = (_edges_enclose(F.get(part, 0), px, py)
                  & ~F.exists(holes, lambda edges: _edges_enclose(edges, px, py)))
        return F.when(F.size(part) > 0, on_edge | inside).otherwise(F.lit(False))
    return F.when(px.isNull() | py.isNull(), F.lit(False)).otherwise(F.exists(er, part_has))


def _part_interior_candidate(part: Column, idx: Column) -> Column:
    """Widest scan-line span of one part, as a sortable struct or null.

    The scan line runs midway between the smallest vertex height above the
    middle of the part's vertical extent and the largest at or below it, so
    it passes through no vertex. Its crossings with the ring edges are sorted
    and paired; the widest pair wins, the leftmost on ties.
    """
    def from_heights(ys):
        mid = (F.array_min(ys) + F.array_max(ys)) / 2.0
        return let(F.struct(F.array_min(F.filter(ys, lambda y: y > mid)).alias("above"),
                            F.array_max(F.filter(ys, lambda y: y <= mid)).alias("below")),
                   from_bounds)

    def from_bounds(v):
        line = (v["above"] + v["below"]) / 2.0
        return F.when(v["above"].isNotNull() & v["below"].isNotNull(), let(line, from_line))

    def from_line(line):
        edges = F.flatten(F.transform(part, ring_edges))
        crossing = F.filter(edges, lambda e: (e["a"]["y"] > line) != (e["b"]["y"] > line))
        xs = F.array_sort(F.transform(
            crossing,
            lambda e: e["a"]["x"] + (line - e["a"]["y"]) * (e["b"]["x"] - e["a"]["x"]) / (e["b"]["y"] - e["a"]["y"]),
        ))
        return let(xs, lambda xs_: from_crossings(xs_, line))

    def from_crossings(xs, line):
        n_pairs = (F.size(xs) / 2).cast("int")
        spans = F.transform(
            F.sequence(F.lit(0), F.greatest(n_pairs - 1, F.lit(0))),
            lambda k: F.struct(
                (F.get(xs, 2 * k + 1) - F.get(xs, 2 * k)).alias("width"),
                (-F.get(xs, 2 * k)).alias("neg_left"),
                (-idx).alias("neg_part"),
                ((F.get(xs, 2 * k) + F.get(xs, 2 * k + 1)) / 2.0).alias("x"),
                line.alias("y"),
            ),
        )
        return F.when(n_pairs > 0, F.array_max(spans))

    ys = F.transform(F.flatten(part), lambda p: p["y"])
    return F.when(part_area(part) > 0, let(ys, from_heights))


def interior_point(geometry: str | Column) -> Column:
    """A point guaranteed inside the polygon (null when it has no area).

    Each part proposes the midpoint of its widest scan-line span; the widest
    proposal wins, then the leftmost, then the earlier part. Unlike the
    centroid, the point never falls in a hole or outside a concave shape.
    """
    g = _col(geometry)
    candidates = F.filter(F.transform(g, lambda part, i: _part_interior_candidate(part, i)),
                          lambda c: c.isNotNull())

    def pick(cands):
        best = F.array_max(cands)
        return F.when(F.size(cands) > 0, F.struct(best["x"].alias("x"), best["y"].alias("y")))
    return let(candidates, pick)


def _segments_intersect(e: Column, f: Column) -> Column:
    """Closed segments e and f share at least one point."""
    def orient(p, q, r):
        return (q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"])

    def between(p, q, r):
        return ((r["x"] >= F.least(p["x"], q["x"])) & (r["x"] <= F.greatest(p["x"], q["x"]))
                & (r["y"] >= F.least(p["y"], q["y"])) & (r["y"] <= F.greatest(p["y"], q["y"])))

    a, b, c, d = e["a"], e["b"], f["a"], f["b"]
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    proper = (F.signum(o1) * F.signum(o2) < 0) & (F.signum(o3) * F.signum(o4) < 0)
    touch = (((o1 == 0) & between(a, b, c)) | ((o2 == 0) & between(a, b, d))
             | ((o3 == 0) & between(c, d, a)) | ((o4 == 0) & between(c, d, b)))
    return proper | touch


def polygon_edges(geometry: str | Column) -> Column:
    g = _col(geometry)
    return F.flatten(F.transform(F.flatten(g), ring_edges))


def polygons_intersect(g1: str | Column, g2: str | Column) -> Column:
    """True when two polygons share at least one point: their boundaries meet,
    or a vertex of one lies in the other."""
    a, b = _col(g1), _col(g2)
    edges_meet = F.exists(polygon_edges(a), lambda e: F.exists(polygon_edges(b), lambda f: _segments_intersect(e, f)))
    a_in_b = F.exists(vertices(a), lambda p: polygon_covers(b, p["x"], p["y"]))
    b_in_a = F.exists(vertices(b), lambda p: polygon_covers(a, p["x"], p["y"]))
    return edges_meet | a_in_b | b_in_a


# --- Lambert conformal conic projection (two standard parallels) -----------
# Forward formulas from Snyder (1987), Map Projections: A Working Manual,
# equations 15-1, 15-2, 15-7 to 15-10 and 14-15, on the GRS 80 ellipsoid.

def _lcc_constants(params: dict) -> dict:
    a = params["a"]
    f = 1.0 / params["inv_f"]
    e2 = 2 * f - f * f
    e = math.sqrt(e2)
    rad = math.radians

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = rad(params["lat1"]), rad(params["lat2"]), rad(params["lat0"])
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = a * big_f * t(p0) ** n
    return {"a": a, "e": e, "n": n, "F": big_f, "rho0": rho0, "lon0": rad(params["lon0"]),
            "fe": params["false_easting_ft"], "fn": params["false_northing_ft"], "ft": params["ft_in_m"]}


def project_lcc(lon: Column, lat: Column, params: dict | None = None) -> Column:
    """Longitude/latitude degrees to projected feet, as a point struct."""
    c = _lcc_constants(params or LCC_PARAMS)
    phi = F.radians(lat)
    esin = F.lit(c["e"]) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - esin) / (F.lit(1.0) + esin), F.lit(c["e"] / 2))
    rho = F.lit(c["a"] * c["F"]) * F.pow(t, F.lit(c["n"]))
    theta = F.lit(c["n"]) * (F.radians(lon) - F.lit(c["lon0"]))

    def place(v):
        x = F.lit(c["fe"]) + v["rho"] * F.sin(v["theta"]) / F.lit(c["ft"])
        y = F.lit(c["fn"]) + (F.lit(c["rho0"]) - v["rho"] * F.cos(v["theta"])) / F.lit(c["ft"])
        return F.struct(x.alias("x"), y.alias("y"))
    return let(F.struct(rho.alias("rho"), theta.alias("theta")), place)


def unproject_lcc(x: Column, y: Column, params: dict | None = None) -> Column:
    """Projected feet to longitude/latitude degrees, as a point struct: the inverse of ``project_lcc``.

    Latitude comes from the conformal latitude by the series of equation 3-5,
    which leaves out terms below a billionth of a degree.
    """
    c = _lcc_constants(params or LCC_PARAMS)
    e2, sign = c["e"] ** 2, math.copysign(1.0, c["n"])
    terms = [e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360, 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
             7 * e2**3 / 120 + 81 * e2**4 / 1120, 4279 * e2**4 / 161280]
    east = F.lit(sign * c["ft"]) * (x - F.lit(c["fe"]))
    north = F.lit(sign * c["rho0"]) - F.lit(sign * c["ft"]) * (y - F.lit(c["fn"]))
    t = F.pow(F.hypot(east, north) / F.lit(c["a"] * abs(c["F"])), F.lit(1 / c["n"]))
    conformal = F.lit(math.pi / 2) - 2 * F.atan(t)

    def place(v):
        lat = v["chi"]
        for k, term in enumerate(terms, 1):
            lat = lat + F.lit(term) * F.sin(2 * k * v["chi"])
        return F.struct(F.degrees(v["theta"] / F.lit(c["n"]) + F.lit(c["lon0"])).alias("x"), F.degrees(lat).alias("y"))
    return let(F.struct(conformal.alias("chi"), F.atan2(east, north).alias("theta")), place)


def _each_vertex(geometry: str | Column, move) -> Column:
    return F.transform(_col(geometry), lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: move(p["x"], p["y"]))))


def unproject_polygon(geometry: str | Column, params: dict | None = None) -> Column:
    """Every vertex of a polygon in degrees, keeping parts, rings and order."""
    return _each_vertex(geometry, lambda x, y: unproject_lcc(x, y, params))


def project_polygon(geometry: str | Column, params: dict | None = None) -> Column:
    """Project every vertex of a polygon, keeping parts, rings and order."""
    return _each_vertex(geometry, lambda x, y: project_lcc(x, y, params))
