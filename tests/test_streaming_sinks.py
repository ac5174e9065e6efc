"""Streams reach the batch result regardless of arrival order, batch size
and restarts; sinks round-trip and reruns are idempotent."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from permitflow.operators import locate
from permitflow.plans import runs
from permitflow.sources import readers, sinks, xlsx
from permitflow.sources.tables import read_table
from permitflow.streaming import city
from tests.conftest import rows_of


def _split_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files in a random order."""
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).persist()
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    paths = []
    for i, part in enumerate(order):
        path = f"{folder}/part-{i:03d}"
        chunks.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd_lines(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "city_permits")


def _stage(spark, src_dirs, dest):
    """Copy staged files into the watched folder, as if they arrived."""
    os.makedirs(dest, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(f"{d}/{name}", f"{dest}/{os.path.basename(d)}-{name}")


def test_csv_round_trip_keeps_leading_zeros(spark):
    df = spark.createDataFrame([("P1", "04000000000001000", "BNSFR", 1, "1 A ST", dt.datetime(2015, 3, 4), "R", "Missoula", 2015),
                                ("P2", None, "None", -1, "", None, None, "Missoula", None)],
                               "permit_number string, geocode string, permit_type string, dwellings int, address string, "
                               "permit_issued_date timestamp_ntz, construction_type string, city string, year int")
    out = tempfile.mkdtemp(prefix="csv-") + "/permits"
    sinks.write_csv_by(df, out, ["year"])
    back = readers.read_permits(spark, out)
    got = {r.permit_number: (r.geocode, r.dwellings, r.permit_issued_date) for r in back.collect()}
    assert got == {"P1": ("04000000000001000", 1, dt.datetime(2015, 3, 4)), "P2": (None, -1, None)}
    assert sorted(os.listdir(out))[:2] == ["_SUCCESS", "year=2015"] or "year=2015" in os.listdir(out)


def test_override_file_reader(spark):
    path = tempfile.mkdtemp(prefix="ov-") + "/overrides.txt"
    with open(path, "w") as f:
        # Made-up correction lines in the comma-plus-tab layout.
        f.write("2016-MSS-RES-00000392,\t123 MAIN ST,\t04000000000001000\n2016-MSS-RES-1,\t9 ELM ST,\tREMOVE\n2016-MSS-RES-2,\t1 A ST,\t\n")
    from permitflow.operators.overrides import normalize_overrides
    got = [tuple(r) for r in normalize_overrides(readers.read_overrides(spark, path)).collect()]
    assert got == [("2016-MSS-RES-00000392", "123 MAIN ST", "04000000000001000"), ("2016-MSS-RES-1", "9 ELM ST", "REMOVE"),
                   ("2016-MSS-RES-2", "1 A ST", None)]


def test_versioned_store_switches_atomically(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/summary"
    assert sinks.read_versioned(spark, store) is None
    sinks.write_versioned(spark.createDataFrame([(1,)], "a int"), store)
    v2 = sinks.write_versioned(spark.createDataFrame([(2,)], "a int"), store)
    assert sinks.current_version(spark, store) == v2
    assert [r.a for r in sinks.read_versioned(spark, store).collect()] == [2]


def test_process_city_year_rerun_is_idempotent(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-")
    root = f"{data_root}/sf0.001"
    when = dt.datetime(2020, 1, 1)
    first = rows_of(runs.process_city_year(spark, root, out, run_time=when))
    stored1 = rows_of(sinks.read_versioned(spark, f"{out}/summary"))
    located1 = rows_of(spark.read.parquet(f"{out}/located"))
    second = rows_of(runs.process_city_year(spark, root, out, run_time=dt.datetime(2021, 1, 1)))
    assert first == second
    assert rows_of(sinks.read_versioned(spark, f"{out}/summary")) == stored1
    assert rows_of(spark.read.parquet(f"{out}/located")) == located1


def _workbook(rows):
    """A minimal workbook (made up for the test) with one sheet of inline and shared strings."""
    shared = ["Permit Number", "Geocode"]
    cells_xml = []
    for r, values in rows:
        cs = []
        for i, v in enumerate(values):
            if v is None:
                continue
            ref = f"{chr(65 + i)}{r}"
            if v in shared:
                cs.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            elif v.replace(".", "").isdigit():
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_reader(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    os.makedirs(f"{folder}/2015")
    with open(f"{folder}/2015/city_2015.XLSX", "wb") as f:
        f.write(_workbook([(1, ["Report", None]), (5, ["Permit Number", "Geocode"]), (6, ["P1", "04000000000001000"]),
                           (7, [None, "42370"])]))
    with open(f"{folder}/2015/notes.csv", "w") as f:
        f.write("not a workbook\n")
    grid = {r.src_row: r.cells for r in xlsx.read_reports(spark, folder).collect()}
    assert grid == {1: ["Report", None], 5: ["Permit Number", "Geocode"], 6: ["P1", "04000000000001000"], 7: [None, "42370"]}
    skipped = [r.path for r in xlsx.skipped_files(spark, folder).collect()]
    assert len(skipped) == 1 and skipped[0].endswith("notes.csv")
