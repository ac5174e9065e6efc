"""Taking in workbooks, against plain Python over the same cells."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from collections import defaultdict
from xml.sax.saxutils import escape

import pytest

from permitflow.plans import cleaning, inbox, locating, sheets
from permitflow.operators import clean
from permitflow.operators.sheets import city_sheet_lines
from permitflow.sources import sinks, xlsx
from permitflow.sources.tables import read_table
from tests import brute
from tests.conftest import rows_of

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
NULLS_LAST = lambda r: tuple((v is None, 0 if v is None else v.encode() if isinstance(v, str) else v) for v in (r["geocode"], r["address"], r["dwellings"], r["year"]))


def workbook(rows):
    """A workbook made up for the test, with every text inline."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    cell = lambda i, r, v: f'<c r="{letters[i]}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
    lines = "".join(f'<row r="{r}">{"".join(cell(i, r, v) for i, v in enumerate(cells) if v is not None)}</row>' for r, cells in rows)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS}><sheets><sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="a" Target="/xl/worksheets/one.xml" Type="ws"/></Relationships>')
        z.writestr("xl/worksheets/one.xml", f"<worksheet {NS}><sheetData>{lines}</sheetData></worksheet>")
    return data.getvalue()


def expected(spark, root):
    """Counts of every file from the cleaned tables, with locating by brute force."""
    grid = read_table(spark, root, "report_cells")
    earlier = [r.asDict() for r in cleaning.clean_city_report(spark, root).collect()]
    taken = [r.asDict() for r in sheets.clean_city_sheets(spark, root).collect()]
    own = {r["permit_number"] for r in taken}
    listed = defaultdict(list)
    for r in read_table(spark, root, "overrides").collect():
        listed[r.permit_number.strip(" \t")].append((r.address.strip(" \t"), r.geocode.strip(" \t") or None))
    rows = []
    for r in taken + [r for r in earlier if r["permit_number"] not in own]:
        if len(listed[r["permit_number"]]) == 1:
            r = r | dict(zip(("address", "geocode"), listed[r["permit_number"]][0]))
        if r["geocode"] != "REMOVE":
            rows.append(r)
    hits = brute.locate(rows, read_table(spark, root, "parcels").collect(), read_table(spark, root, "addrs").collect())
    permits = defaultdict(list)
    for r, hit in zip(rows, hits):
        permits[r["permit_number"]].append((r, hit))
    old, files, kept = {r["permit_number"] for r in earlier}, defaultdict(int), defaultdict(list)
    for r in grid.select("src_file", "src_row").collect():
        files[r.src_file] += r.src_row > 5
    for r in clean.residential_lines(city_sheet_lines(grid)).select("src_file", "permit_number").collect():
        kept[r.src_file].append(r.permit_number)
    want = []
    for name, n in files.items():
        if not name.lower().endswith(".xlsx"):
            want.append((name, False, 0, 0, 0, 0, 0, 0))
            continue
        mine = set(kept[name])
        units = sum(min((r for r, _ in permits[p]), key=NULLS_LAST)["dwellings"] or 0 for p in mine if permits[p])
        want.append((name, True, n, len(kept[name]), len(mine), len(mine - old), sum(any(h for _, h in permits[p]) for p in mine), units))
    return sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_and_workbooks_give_the_same(spark, data_root, folder):
    root, out, box = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="inbox-run-"), tempfile.mkdtemp(prefix="inbox-")
    want = expected(spark, root)
    assert sorted(map(tuple, inbox.process_inbox(spark, root, out, run_time=dt.datetime(2020, 1, 1)).collect())) == want
    assert any(w[6] for w in want) and any(w[5] for w in want)
    tables = lambda: [rows_of(spark.read.parquet(f"{out}/{t}")) for t in ("files", "quarantine", "cleaned", "located", "unlocated", "density")] + [rows_of(sinks.read_versioned(spark, f"{out}/summary"))]
    stored = tables()
    books = defaultdict(list)
    for r in read_table(spark, root, "report_cells").orderBy("src_file", "src_row").collect():
        books[r.src_file].append((r.src_row, r.cells))
    for name, rows in books.items():
        os.makedirs(os.path.dirname(f"{box}/{name}"), exist_ok=True)
        with open(f"{box}/{name}", "wb") as f:
            f.write(workbook(rows) if name.lower().endswith(".xlsx") else b"not a workbook")
    again = inbox.process_inbox(spark, root, out, box, dt.datetime(2021, 1, 1)).collect()
    assert sorted((r.src_file[r.src_file.index(box) + len(box) + 1:], *r[1:]) for r in again) == want
    # Only file names differ: rows come from the same lines.
    assert tables()[2:] == stored[2:]


def test_large_sheets_are_read_in_parts():
    rows = xlsx.first_sheet_rows(workbook([(n, ["x" * 50, None, str(n)]) for n in range(1, 30_001)]))
    assert next(rows) == (1, ["x" * 50, None, "1"])
    assert sum(1 for _ in rows) == 29_999


def test_density_by_type_code(spark, data_root):
    root = f"{data_root}/sf0.01"
    located = defaultdict(list)
    for r in locating.locate_permits(spark, root).collect():
        located[r.permit_number].append(r)
    parcels = [(*brute.bbox(p.geometry), p) for p in read_table(spark, root, "parcels").collect()]
    groups = defaultdict(lambda: [0, 0, {}])
    for own in located.values():
        touched = {p.objectid: brute.polygon_area(p.geometry) for x, y in {(r.x, r.y) for r in own if r.x is not None}
                   for x0, y0, x1, y1, p in parcels if x0 <= x <= x1 and y0 <= y <= y1 and brute.covers(p.geometry, x, y)}
        if touched:
            r = min(own, key=lambda r: (r.geocode is None, r.geocode or "", r.address, r.dwellings))
            g = groups[r.year, r.permit_type]
            g[0], g[1] = g[0] + 1, g[1] + r.dwellings
            g[2].update(touched)
    want = sorted(((y is None, y, code), n, d, len(t), round(sum(t.values()) / 43560, 6)) for (y, code), (n, d, t) in groups.items())
    got = locating.density_by_type_code(spark, root).collect()
    assert sorted(((r.year is None, r.year, r.permit_type), r.n_permits, r.dwellings, r.n_parcels, round(r.acres, 6)) for r in got) == want
    assert all(r.units_per_acre == r.dwellings / r.acres for r in got if r.acres)
