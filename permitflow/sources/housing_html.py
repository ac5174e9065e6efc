"""Yearly housing reports as web pages, one per year."""

from __future__ import annotations

from html import escape
from itertools import groupby
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.sources.sinks import write_text

PAGE = Template("""<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>New housing in $year</title>
<style>
body { font-family: sans-serif; margin: 2em; }
table { border-collapse: collapse; }
th, td { padding: .2em .8em; text-align: right; border-bottom: 1px solid #ddd; }
th:first-child, td:first-child { text-align: left; }
.single { fill: #4477aa; } .duplex { fill: #ddaa33; } .multi { fill: #aa3377; }
</style>
</head>
<body>
<h1>New housing in $year</h1>
<p>$permits permits for $units dwellings. Blue: single, yellow: duplex, purple: three or more.</p>
<table>
<tr><th>Neighbourhood</th><th>Permits</th><th>Single</th><th>Duplex</th><th>Multi</th><th>Total</th><th>Change</th><th>To date</th><th>Graph</th></tr>
$rows
</table>
</body>
</html>
""")
FIGURES = ["n_permits", "single_units", "duplex_units", "multi_units", "total_units", "change", "units_to_date"]
WIDTH = 300


def _bar(row, most: int) -> str:
    parts, left = [], 0.0
    for kind in ("single", "duplex", "multi"):
        width = WIDTH * row[f"{kind}_units"] / most
        parts.append(f'<rect class="{kind}" x="{left:.1f}" y="0" width="{width:.1f}" height="12"/>')
        left += width
    return f'<svg width="{WIDTH}" height="12" role="img">{"".join(parts)}</svg>'


def report_page(year: int, rows: list) -> str:
    """The page of one year from its rows, one per neighbourhood."""
    most = max(1, *(r["single_units"] + r["duplex_units"] + r["multi_units"] for r in rows))
    lines = []
    for r in rows:
        name = "Elsewhere or not located" if r["name"] is None else r["name"]
        cells = "".join(f"<td>{'' if r[f] is None else r[f]}</td>" for f in FIGURES)
        lines.append(f"<tr><td>{escape(name)}</td>{cells}<td>{_bar(r, most)}</td></tr>")
    return PAGE.substitute(year=year, permits=sum(r["n_permits"] for r in rows), units=sum(r["total_units"] for r in rows), rows="\n".join(lines))


def write_reports(report: DataFrame, folder: str) -> None:
    """``housing-<year>.html`` for every year. Only one row per year and neighbourhood reaches the driver."""
    ordered = report.orderBy("year", F.asc_nulls_last("name")).toLocalIterator()
    for year, rows in groupby(ordered, key=lambda r: r["year"]):
        write_text(report.sparkSession, report_page(year, list(rows)), f"{folder}/housing-{year}.html")
