"""Workbook source: the first sheet of every .xlsx file under a folder, as
rows of cell texts.

Spark has no spreadsheet source. The files are read with ``binaryFile`` and
decoded inside the tasks by ``mapInPandas``, so parallelism is per file and
the driver never touches the contents. A workbook is a zip of XML parts; the
decoder reads the first sheet, shared and inline strings and sparse cells,
and keeps the sheet's own row numbers. It unpacks the sheet as it goes and passes
rows on in small batches, so a huge sheet is never held whole; only the table of
shared strings is.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = "src_file string, src_row int, cells array<string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")

WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Every ``tag`` element of a part, dropped again once it is used."""
    with z.open(part) as stream:
        parents: list[ET.Element] = []
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == f"{{{_NS['m']}}}{tag}":
                yield node
                parents[-1].remove(node)


def _sheet_part(z: zipfile.ZipFile) -> str:
    """The part that holds the first worksheet."""
    sheet = ET.fromstring(z.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid).lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _row_cells(row: ET.Element) -> Iterator[tuple[int, ET.Element]]:
    """The cells of a row with their column, counted on where a cell doesn't name it."""
    column = 0
    for cell in row.findall("m:c", _NS):
        named = _REF.match(cell.get("r", ""))
        column = _column_index(named.group(1)) if named else column + 1
        yield column, cell


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        node = cell.find("m:is", _NS)
        return _text(node) if node is not None else None
    value = cell.find("m:v", _NS)
    if value is None:
        return None
    return shared[int(value.text)] if cell.get("t") == "s" else value.text


def first_sheet_rows(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts) of the first worksheet of a workbook, all as wide as its widest row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = "xl/sharedStrings.xml"
        shared = [_text(item) for item in _elements(z, strings, "si")] if strings in z.namelist() else []
        part, number = _sheet_part(z), 0
        width = max((column for row in _elements(z, part, "row") for column, _ in _row_cells(row)), default=0)
        for row in _elements(z, part, "row"):
            number = int(row.get("r", number + 1))
            cells = dict.fromkeys(range(1, width + 1)) | {column: _cell_text(cell, shared) for column, cell in _row_cells(row)}
            yield number, list(cells.values())


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = first_sheet_rows(bytes(content))
            while part := list(islice(rows, 5000)):
                yield pd.DataFrame([(path, *row) for row in part], columns=["src_file", "src_row", "cells"])


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``(src_file, src_row, cells)`` of every workbook under ``folder``.

    Only files ending in .xlsx (any case) are read; ``skipped_files`` lists
    the others.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", WORKBOOK_GLOB)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_decode, GRID_SCHEMA)


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` that are not workbooks and are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path"))
    return files.where(~F.lower(F.col("path")).endswith(".xlsx"))


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_reports``, with one row without cells for every other file, so none goes unmentioned."""
    others = skipped_files(spark, folder).select(F.col("path").alias("src_file"), F.lit(0).alias("src_row"),
                                                 F.array().cast("array<string>").alias("cells"))
    return read_reports(spark, folder).unionByName(others)
