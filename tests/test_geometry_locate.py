"""Geometry, locating, density and region assignment checked against the
plain-Python rules in ``tests/brute.py`` on the sf0.01 tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from permitflow.functions import geometry as G
from permitflow.operators import density as dens
from permitflow.operators import locate, spatial
from permitflow.plans import cleaning, locating
from permitflow.sources.tables import read_table
from tests import brute

POLY = "array<array<array<struct<x:double,y:double>>>>"


def _p(*rings):
    return [[[{"x": float(a), "y": float(b)} for a, b in r] for r in rings]]


def rect(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


U_SHAPE = [(0, 0), (300, 0), (300, 300), (200, 300), (200, 100), (100, 100), (100, 300), (0, 300), (0, 0)]


def test_hand_polygons(spark):
    rows = [(1, _p(rect(0, 0, 220, 198))), (2, _p(rect(0, 0, 200, 160), rect(40, 40, 160, 120))), (3, _p(U_SHAPE))]
    df = spark.createDataFrame(rows, f"id int, g {POLY}")
    got = {r.id: (r.area, (r.ip.x, r.ip.y)) for r in
           df.select("id", G.polygon_area("g").alias("area"), G.interior_point("g").alias("ip")).collect()}
    assert got == {1: (43560.0, (110.0, 99.0)), 2: (22400.0, (20.0, 80.0)), 3: (70000.0, (50.0, 200.0))}


def test_point_rules(spark):
    df = spark.createDataFrame([(_p(rect(0, 0, 200, 160), rect(40, 40, 160, 120)),)], f"g {POLY}")
    cases = {"edge": (0.0, 50.0), "vertex": (200.0, 160.0), "hole": (100.0, 80.0), "hole_edge": (40.0, 60.0),
             "outside": (250.0, 50.0)}
    cols = [G.polygon_covers("g", F.lit(x), F.lit(y)).alias(k) for k, (x, y) in cases.items()]
    cols.append(G.polygon_covers("g", F.lit(None).cast("double"), F.lit(1.0)).alias("null"))
    r = df.select(*cols).first()
    assert (r.edge, r.vertex, r.hole, r.hole_edge, r.outside, r.null) == (True, True, False, True, False, False)


def test_projection_origin_and_check_point(spark):
    r = spark.range(1).select(G.project_lcc(F.lit(-109.5), F.lit(44.25)).alias("o"),
                              G.project_lcc(F.lit(-114.0), F.lit(46.87)).alias("p")).first()
    assert math.isclose(r.o.x, 1968503.937, abs_tol=1e-6) and abs(r.o.y) < 1e-6
    assert math.isclose(r.p.x, 844208.219, abs_tol=1e-3) and math.isclose(r.p.y, 987469.981, abs_tol=1e-3)


@pytest.fixture(scope="module")
def layers(spark, sf01):
    parcels = read_table(spark, sf01, "parcels")
    addrs = read_table(spark, sf01, "addrs")
    return parcels, addrs, [r.asDict(True) for r in parcels.collect()], [r.asDict(True) for r in addrs.collect()]


def test_parcel_areas_and_points_match_brute_force(spark, sf01, layers):
    _, _, plist, _ = layers
    acres = {r.objectid: r.acres for r in locating.parcel_acres(spark, sf01).collect()}
    points = {r.objectid: (r.x, r.y) for r in locating.parcel_interior_points(spark, sf01).collect()}
    for p in plist:
        assert math.isclose(acres[p["objectid"]], brute.polygon_area(p["geometry"]) / 43560.0, rel_tol=1e-12, abs_tol=1e-12)
        want = brute.interior_point(p["geometry"])
        got = points[p["objectid"]]
        assert (None if got[0] is None else got) == want
        if want:
            assert brute.covers(p["geometry"], *want)


def test_address_in_parcel_matches_brute_force(spark, sf01, layers):
    _, _, plist, alist = layers
    polys = [(brute.bbox(p["geometry"]), p["geometry"]) for p in plist]
    want = set()
    for a in alist:
        g = a["geometry"]
        for i in brute.containing(polys, g["x"], g["y"]):
            want.add((a["objectid"], plist[i]["objectid"]))
    got = {(r.addr_objectid, r.parcel_objectid) for r in locating.address_in_parcel(spark, sf01).collect()}
    assert got == want


def test_join_does_not_depend_on_cell_size(spark, layers):
    parcels, addrs, _, _ = layers
    from permitflow.operators.layers import address_in_parcel
    a = {tuple(r) for r in address_in_parcel(addrs, parcels, cell_size=50.0).select("addr_objectid", "parcel_objectid").collect()}
    b = {tuple(r) for r in address_in_parcel(addrs, parcels, cell_size=5000.0).select("addr_objectid", "parcel_objectid").collect()}
    assert a == b


def test_plan_has_no_nested_loop_join(spark, layers):
    parcels, addrs, _, _ = layers
    from permitflow.operators.layers import address_in_parcel
    plan = address_in_parcel(addrs, parcels, cell_size=500.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.fixture(scope="module")
def located(spark, sf01):
    return locating.located_table(spark, sf01)


def test_locate_matches_brute_force(spark, sf01, layers, located):
    _, _, plist, alist = layers
    permits = [r.asDict() for r in cleaning.clean_city_report(spark, sf01).collect()]
    want = brute.locate(permits, plist, alist)
    want_map = {(p["permit_number"], p["geocode"]): w for p, w in zip(permits, want)}
    got = {(r.permit_number, r.geocode): (None if r.x is None else (r.notes, (r.x, r.y))) for r in located.collect()}
    assert len(got) == len(permits) == located.count()
    assert got == want_map
    tiers = {w[0] for w in want if w}
    assert tiers == {"geocode", "fulladdr", "a.parcelid", "TH/C"}


def test_density_matches_brute_force(spark, sf01, layers, located):
    _, _, plist, _ = layers
    polys = [(brute.bbox(p["geometry"]), p["geometry"]) for p in plist]
    pts = defaultdict(list)
    for r in located.collect():
        if r.x is not None:
            pts[r.permit_number].append((r.x, r.y))
    want = {}
    for permit, points in pts.items():
        hit = {i for x, y in points for i in brute.containing(polys, x, y)}
        if not hit:
            continue
        area = sum(brute.polygon_area(plist[i]["geometry"]) for i in hit)
        geos = [plist[i]["geocode"] for i in hit if plist[i]["geocode"] is not None]
        want[permit] = (len(hit), round(area / 43560.0, 9), min(geos) if geos else None)
    got = {r.permit_number: (r.n_parcels, round(r.acres, 9), r.geocode)
           for r in dens.permit_density(located, read_table(spark, sf01, "parcels")).collect()}
    assert got == want


def test_locate_keeps_row_count_and_tier_order(spark):
    permits = spark.createDataFrame(
        [("P1", "G1", "1 A ST"), ("P2", None, "TBD"), ("P3", "G9", "7 SOUTH HILLS DR UNIT 2"),
         ("P4", "G9", "TBD")], "permit_number string, geocode string, address string")
    parcels = spark.createDataFrame([(1, "G1", "G1", _p(rect(0, 0, 10, 10)))],
                                    f"objectid long, parcelid string, geocode string, geometry {POLY}")
    addrs = spark.createDataFrame(
        [(1, "1 A ST", "X", 1, "A", {"x": 50.0, "y": 50.0}), (2, "7 SOUTH HILLS DR", "X", 7, "SOUTH HILLS", {"x": 70.0, "y": 70.0})],
        "objectid long, fulladdress string, parcelid string, addnum int, roadname string, geometry struct<x:double,y:double>")
    got = {r.permit_number: (r.notes, r.x, r.y) for r in locate.locate(permits, parcels, addrs).collect()}
    assert got == {"P1": ("geocode", 5.0, 5.0), "P2": (None, None, None), "P3": ("TH/C", 70.0, 70.0),
                   "P4": ("TH/C", 70.0, 70.0)}


def test_density_hand_case(spark):
    parcels = spark.createDataFrame([(1, "G", "G", _p(rect(0, 0, 220, 198)))],
                                    f"objectid long, parcelid string, geocode string, geometry {POLY}")
    located = spark.createDataFrame([("P", "G", "A", 4, 2015, 10.0, 10.0), ("P", "G2", "A", 4, 2015, 20.0, 20.0)],
                                    "permit_number string, geocode string, address string, dwellings int, year int, x double, y double")
    (r,) = dens.permit_density(located, parcels).collect()
    assert (r.acres, r.duac, r.n_parcels) == (1.0, 4.0, 1)
    (c,) = dens.clamp_density(spark.createDataFrame([(0.0,)], "duac double")).collect()
    assert c.duac == 1.0


def test_top_density_two_stage_matches_single_window(spark):
    rows = [(f"P{i:03d}", 2015 + i % 2, float(i % 17)) for i in range(400)]
    df = spark.createDataFrame(rows, "permit_number string, year int, duac double").withColumns(
        {"dwellings": F.lit(1), "acres": F.lit(1.0)})
    got = [(r.year, r.rank, r.permit_number) for r in dens.top_density_permits(df, spread=7).orderBy("year", "rank").collect()]
    want = []
    for y in (2015, 2016):
        ys = sorted((r for r in rows if r[1] == y), key=lambda r: (-r[2], r[0]))[:10]
        want += [(y, i + 1, r[0]) for i, r in enumerate(ys)]
    assert got == want


def test_condo_clusters_chain(spark):
    condos = spark.createDataFrame(
        [(1, "A", _p(rect(0, 0, 10, 10))), (2, "B", _p(rect(10, 0, 20, 10))), (3, "C", _p(rect(20, 10, 30, 20))),
         (4, "D", _p(rect(50, 50, 60, 60))), (5, None, _p(rect(50, 50, 60, 60)))],
        f"objectid long, name string, geometry {POLY}")
    from permitflow.operators.condos import condo_clusters
    got = {r.objectid: (r.cluster_id, r.cluster_size) for r in condo_clusters(condos).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


@pytest.mark.parametrize("size", [1, 7, 400, 20_000, 100_000])
def test_distinct_estimate_is_close_at_every_size(spark, size):
    from permitflow.operators.approx import distinct_estimate
    df = spark.range(2 * size).select((F.col("id") % 2).alias("g"), F.col("id").cast("string").alias("v"))
    got = {r.g: r.n for r in distinct_estimate(df.union(df), ["g"], "v", "n").collect()}
    assert len(got) == 2 and all(abs(n - size) <= 0.02 * size for n in got.values())


def test_duac_quantiles_bracket_targets(spark, sf01):
    density = locating.permit_density(spark, sf01)
    values = defaultdict(list)
    for r in density.where("duac IS NOT NULL AND year IS NOT NULL").collect():
        values[r.year].append(r.duac)
    for r in dens.approx_duac_quantiles(density).collect():
        vs = values[r.year]
        n = len(vs)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_outsized_polygon_uses_coarse_grid(spark):
    polys = spark.createDataFrame(
        [(1, _p(rect(0, 0, 10, 10))), (2, _p(rect(0, 0, 100000, 100000))), (3, _p(rect(20, 20, 30, 30)))],
        f"objectid long, geometry {POLY}")
    cells = spatial.polygon_cells(polys, 10.0)
    per = {r.objectid: r.n for r in cells.groupBy("objectid").count().withColumnRenamed("count", "n").collect()}
    assert per[2] <= (spatial.CELLS_PER_SIDE + 2) ** 2
    pts = spark.createDataFrame([(5.0, 5.0), (25.0, 25.0), (99999.0, 1.0), (-1.0, -1.0)], "x double, y double")
    got = {(r.x, r.y, r.objectid) for r in spatial.locations_in_polygons(pts, polys, cell_size=10.0).collect()}
    assert got == {(5.0, 5.0, 1), (5.0, 5.0, 2), (25.0, 25.0, 2), (25.0, 25.0, 3), (99999.0, 1.0, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_condo_clusters_match_brute_force(spark, data_root, folder):
    from permitflow.operators.condos import condo_clusters
    condos = read_table(spark, f"{data_root}/{folder}", "condos")
    rows = [r.asDict(True) for r in condos.collect()]
    edges = [(a["objectid"], b["objectid"]) for i, a in enumerate(rows) for b in rows[i + 1:]
             if brute.polygons_meet(a["geometry"], b["geometry"])]
    comp = brute.components([r["objectid"] for r in rows], edges)
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    want = {i: (c, size[c]) for i, c in comp.items()}
    got = {r.objectid: (r.cluster_id, r.cluster_size) for r in condo_clusters(condos).collect()}
    assert got == want


def test_override_effects_and_unlocated_reasons(spark):
    from permitflow.operators.quality import override_effects, unlocated_reasons
    schema = "permit_number string, geocode string, address string, year int, notes string, x double, y double"
    before = spark.createDataFrame([("P1", "G1", "1 A ST", 2015, "geocode", 1.0, 1.0),
                                    ("P2", "G2", "2 B ST", 2015, None, None, None),
                                    ("P3", "G3", "3 C ST", 2015, "geocode", 3.0, 3.0)], schema)
    after = spark.createDataFrame([("P1", "G9", "1 A ST", 2015, "fulladdr", 5.0, 5.0),
                                   ("P3", "G3", "3 C ST", 2015, "geocode", 3.0, 3.0)], schema)
    # Made-up correction rows in the typed layout (leading tabs).
    ov = spark.createDataFrame([("P1", "\t1 A ST", "\tG9"), ("P2", "\t2 B ST", "\tREMOVE"), ("P3", "\t3 C ST", "\tG3")],
                               "permit_number string, address string, geocode string")
    got = {r.permit_number: (r.moved, r.removed, r.located_after) for r in override_effects(before, after, ov).collect()}
    assert got == {"P1": (True, False, 1), "P2": (False, True, 0), "P3": (False, False, 1)}
    parcels = spark.createDataFrame([(1, "G1", "G1", _p(rect(0, 0, 10, 10))), (2, "G0", "G0", _p([(0, 0), (5, 0), (0, 0)]))],
                                    f"objectid long, parcelid string, geocode string, geometry {POLY}")
    addrs = spark.createDataFrame([(1, "1 A ST", "G1", 1, "A", {"x": 5.0, "y": 5.0})],
                                  "objectid long, fulladdress string, parcelid string, addnum int, roadname string, "
                                  "geometry struct<x:double,y:double>")
    unloc = spark.createDataFrame([("Q1", None, "TBD", 2015), ("Q2", "G0", "9 A ST", 2015), ("Q3", "GX", "", 2015)],
                                  "permit_number string, geocode string, address string, year int")
    r = {x.permit_number: x for x in unlocated_reasons(unloc, parcels, addrs).collect()}
    assert (r["Q1"].geocode_missing, r["Q1"].street_unparsed, r["Q1"].address_not_in_layer) == (True, True, True)
    assert (r["Q2"].parcel_without_area, r["Q2"].street_not_in_layer, r["Q2"].geocode_unknown) == (True, True, False)
    assert (r["Q3"].geocode_unknown, r["Q3"].address_missing) == (True, True)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_scan_prunes_columns_and_pushes_filters(spark, sf01):
    plan = cleaning.clean_city_report(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "work_description" not in plan and "contractor" not in plan
    assert "PushedFilters: [IsNotNull(permit_number)]" in plan


def test_shapes_stay_out_of_the_cell_shuffle(spark):
    points = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    polygons = spark.createDataFrame([(1, _p(rect(0, 0, 1, 1)))], f"id int, geometry {POLY}")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(spatial.locations_in_polygons(points, polygons)).split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sent = [after for line, after in zip(lines, lines[1:]) if "Exchange hashpartitioning(_lv" in line]
    assert len(sent) == 2 and not any("_edges" in line or "geometry" in line for line in sent)


def test_outsized_pieces_meet_small_ones(spark):
    pick = random.Random(3)
    corners = [(pick.randrange(200), pick.randrange(200), pick.choice([1, 3, 30])) for _ in range(80)]
    shapes = [(k, _p(rect(x, y, x + width, y + 2))) for k, (x, y, width) in enumerate(corners)]
    shapes += [(100, _p(rect(-500, 50, 1500, 60))), (101, _p(rect(150, -900, 151, 900))), (102, _p(rect(5000, 0, 5001, 1)))]
    frame = spark.createDataFrame(shapes, f"id int, geometry {POLY}")
    want = sorted((a, b) for a, ga in shapes for b, gb in shapes if a < b and brute.polygons_meet(ga, gb))
    for cell_size in (None, 1.0, 2.0, 500.0):
        assert sorted(map(tuple, spatial.intersecting_pairs(frame, "id", cell_size=cell_size).collect())) == want
    assert spatial.polygon_cells(frame.where("id >= 100"), 2.0).count() < 60
