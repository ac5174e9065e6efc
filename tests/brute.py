"""Plain-Python versions of the geometry and locating rules, written
independently of the Spark expressions and used only to check them on small
tables."""

from __future__ import annotations

import math

SUFFIXES = {"ST", "AVE", "DR", "LN", "CT", "WAY", "PL", "LOOP", "RD", "BLVD", "HWY"}


def ring_area(ring):
    if not ring:
        return 0.0
    x0, y0 = ring[0]["x"], ring[0]["y"]
    s = 0.0
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        s += (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)
    return abs(s) / 2.0


def polygon_area(geom):
    total = 0.0
    for part in geom or []:
        if part:
            total += ring_area(part[0]) - sum(ring_area(h) for h in part[1:])
    return total


def _edges(ring):
    n = len(ring)
    return [(ring[i], ring[(i + 1) % n]) for i in range(n)]


def _on_edge(px, py, a, b):
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return (cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"])
            and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]))


def _inside(ring, px, py):
    odd = False
    for a, b in _edges(ring):
        if (a["y"] > py) != (b["y"] > py):
            x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
            if px < x_at:
                odd = not odd
    return odd


def covers(geom, px, py):
    if px is None or py is None:
        return False
    for part in geom or []:
        if not part:
            continue
        if any(_on_edge(px, py, a, b) for r in part for a, b in _edges(r)):
            return True
        if _inside(part[0], px, py) and not any(_inside(h, px, py) for h in part[1:]):
            return True
    return False


def interior_point(geom):
    best = None
    for idx, part in enumerate(geom or []):
        if not part or (ring_area(part[0]) - sum(ring_area(h) for h in part[1:])) <= 0:
            continue
        ys = [p["y"] for r in part for p in r]
        mid = (min(ys) + max(ys)) / 2.0
        above = [y for y in ys if y > mid]
        below = [y for y in ys if y <= mid]
        if not above or not below:
            continue
        line = (min(above) + max(below)) / 2.0
        xs = []
        for r in part:
            for a, b in _edges(r):
                if (a["y"] > line) != (b["y"] > line):
                    xs.append(a["x"] + (line - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]))
        xs.sort()
        for k in range(len(xs) // 2):
            left, right = xs[2 * k], xs[2 * k + 1]
            cand = (right - left, -left, -idx, (left + right) / 2.0, line)
            if best is None or cand > best:
                best = cand
    return (best[3], best[4]) if best else None


def street_key(address):
    if address is None:
        return None, None
    words = [w for w in address.split(" ") if w != ""]
    if not words:
        return None, None
    number = int(words[0]) if words[0].isdigit() and words[0].isascii() else None
    rest = words[1:]
    if rest and rest[0] in ("N", "S", "E", "W"):
        rest = rest[1:]
    for i, w in enumerate(rest):
        if w in ("UNIT", "APT") or w.startswith("#"):
            rest = rest[:i]
            break
    if rest and rest[-1] in SUFFIXES:
        rest = rest[:-1]
    street = " ".join(rest)
    return number, street or None


def min_point(points):
    pts = [p for p in points if p is not None and p[0] is not None and p[1] is not None]
    return min(pts) if pts else None


def locate(permits, parcels, addrs):
    """permits: dicts with geocode and address; returns (notes, point) per row."""
    l1, l2, l3, l4 = {}, {}, {}, {}
    for p in parcels:
        ip = interior_point(p["geometry"])
        if ip and p["parcelid"]:
            l1.setdefault(p["parcelid"], []).append(ip)
    for a in addrs:
        g = a["geometry"]
        pt = (g["x"], g["y"]) if g else None
        if a["fulladdress"]:
            l2.setdefault(a["fulladdress"], []).append(pt)
        if a["parcelid"]:
            l3.setdefault(a["parcelid"], []).append(pt)
        if a["addnum"] is not None and a["roadname"]:
            l4.setdefault((a["addnum"], a["roadname"]), []).append(pt)
    l1, l2, l3, l4 = ({k: min_point(v) for k, v in d.items()} for d in (l1, l2, l3, l4))
    out = []
    for r in permits:
        g, a = r["geocode"], r["address"]
        hit = None
        if g and l1.get(g):
            hit = ("geocode", l1[g])
        elif a and l2.get(a):
            hit = ("fulladdr", l2[a])
        elif g and l3.get(g):
            hit = ("a.parcelid", l3[g])
        else:
            k = street_key(a)
            if k[0] is not None and k[1] and l4.get(k):
                hit = ("TH/C", l4[k])
        out.append(hit)
    shared = {}
    for r, hit in zip(permits, out):
        if hit and hit[0] == "TH/C" and r["geocode"]:
            g = r["geocode"]
            shared[g] = min(shared[g], hit[1]) if g in shared else hit[1]
    return [hit if hit else (("TH/C", shared[r["geocode"]]) if r["geocode"] in shared else None)
            for r, hit in zip(permits, out)]


def bbox(geom):
    xs = [p["x"] for part in geom for r in part for p in r]
    ys = [p["y"] for part in geom for r in part for p in r]
    return (min(xs), min(ys), max(xs), max(ys)) if xs else (math.inf, math.inf, -math.inf, -math.inf)


def containing(polygons, px, py):
    """Indexes of polygons covering the point (brute force with a box test)."""
    found = []
    for i, (box, geom) in enumerate(polygons):
        if box[0] <= px <= box[2] and box[1] <= py <= box[3] and covers(geom, px, py):
            found.append(i)
    return found


def _orient(p, q, r):
    return (q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"])


def _between(p, q, r):
    return min(p["x"], q["x"]) <= r["x"] <= max(p["x"], q["x"]) and min(p["y"], q["y"]) <= r["y"] <= max(p["y"], q["y"])


def segments_meet(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if ((o1 > 0 and o2 < 0) or (o1 < 0 and o2 > 0)) and ((o3 > 0 and o4 < 0) or (o3 < 0 and o4 > 0)):
        return True
    return ((o1 == 0 and _between(a, b, c)) or (o2 == 0 and _between(a, b, d))
            or (o3 == 0 and _between(c, d, a)) or (o4 == 0 and _between(c, d, b)))


def polygons_meet(g1, g2):
    e1 = [e for part in g1 for r in part for e in _edges(r)]
    e2 = [e for part in g2 for r in part for e in _edges(r)]
    if any(segments_meet(a, b, c, d) for a, b in e1 for c, d in e2):
        return True
    v1 = [p for part in g1 for r in part for p in r]
    v2 = [p for part in g2 for r in part for p in r]
    return any(covers(g2, p["x"], p["y"]) for p in v1) or any(covers(g1, p["x"], p["y"]) for p in v2)


def components(ids, edges):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}
