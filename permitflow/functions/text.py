"""Text, number and date expressions used by the cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.constants import SPREADSHEET_EPOCH, UNIT_KEYWORD_ORDER, UNIT_KEYWORDS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_code(subtype: str | Column) -> Column:
    """Permit type code: the sub-type text before its first space.

    A leading space gives the empty code; a missing sub-type gives the text
    'None', as the city's exports spell an unspecified type.
    """
    s = col(subtype)
    return F.when(s.isNull(), F.lit("None")).otherwise(F.substring_index(s, " ", 1))


# A plain decimal number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: str | Column) -> Column:
    """A cell read as a decimal number; null for anything that is not one.

    Surrounding white space is ignored. NaN and infinities are not numbers.
    """
    t = F.regexp_replace(col(text), r"^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$", "")
    ok = t.rlike(NUMBER_PATTERN)
    return F.when(ok, t.try_cast("double"))


def truncate_int(number: Column) -> Column:
    """Truncate a double toward zero into an int; null when out of range."""
    return number.try_cast("int")


def dwellings_from_text(text: str | Column) -> tuple[Column, Column]:
    """Dwelling count from a report cell.

    Returns ``(dwellings, readable)``: a null cell counts as 0 dwellings, a
    number is truncated toward zero, and anything else is unreadable.
    """
    t = col(text)
    n = truncate_int(parse_number(t))
    readable = t.isNull() | n.isNotNull()
    return F.when(t.isNull(), F.lit(0)).otherwise(n), readable


def file_base(path: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(col(path), "/", -1)


def file_year(path: str | Column) -> Column:
    """Year named in a file's base name: the first four digits of its first
    run of four or more digits; null if there is none."""
    digits = F.regexp_extract(file_base(path), r"(\d{4})\d*", 1)
    return F.when(digits != "", digits.cast("int"))


def file_extension(path: str | Column) -> Column:
    """Lower-cased text after the last '.' of the base name; '' if none."""
    base = file_base(path)
    return F.when(F.instr(base, ".") > 0, F.lower(F.substring_index(base, ".", -1))).otherwise(F.lit(""))


def report_name(path: str | Column) -> Column:
    """Base name without its last '.' and what follows."""
    base = file_base(path)
    return F.regexp_replace(base, r"\.[^.]*$", "")


# Spreadsheet day serial of 9999-12-31.
LAST_SERIAL = 2958465


def spreadsheet_serial_to_timestamp(text: str | Column) -> Column:
    """An integer day count after 1899-12-30, as a timestamp without zone;
    null for days after the year 9999, which no date can name."""
    t = col(text)
    days = F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))
    days = F.when(days <= LAST_SERIAL, days)
    return F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), days).cast("timestamp_ntz")


def parse_clock_time(text: Column, fmt: str) -> Column:
    """The clock time a text shows, as ``timestamp_ntz``; null if ``fmt`` doesn't fit.

    It is read as UTC and rebuilt from its seconds, so hours that daylight
    saving skips or repeats in the session's time zone stay as written.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))
    seconds = F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds


def parse_timestamp(text: str | Column, formats: Iterable[str],
                    serials: bool = True) -> Column:
    """First format that parses the text, as ``timestamp_ntz``; else null.

    ``formats`` are Spark datetime patterns tried in order; when ``serials``
    is true a bare integer is read as a spreadsheet day serial.
    """
    t = col(text)
    parsed = [parse_clock_time(t, fmt) for fmt in formats]
    if serials:
        parsed.append(spreadsheet_serial_to_timestamp(t))
    return F.coalesce(*parsed)


# Date layouts of city worksheets: text timestamps and US month/day/year.
CITY_SHEET_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy"]
# Date layouts of county extracts.
COUNTY_DATE_FORMATS = ["M/d/yyyy", "yyyy-MM-dd", "M/d/yyyy HH:mm"]


def unit_keyword(description: str | Column) -> Column:
    """Lower-cased leftmost unit keyword in the description, or null."""
    pattern = "(" + "|".join(UNIT_KEYWORD_ORDER) + ")"
    k = F.regexp_extract(F.lower(col(description)), pattern, 1)
    return F.when(k != "", k)


def keyword_units(keyword: Column) -> Column:
    """Dwelling count implied by a unit keyword (null for 'multi' or none)."""
    expr = None
    for word, units in UNIT_KEYWORDS.items():
        value = F.lit(units).cast("int") if units is not None else F.lit(None).cast("int")
        expr = F.when(keyword == word, value) if expr is None else expr.when(keyword == word, value)
    return expr.otherwise(F.lit(None).cast("int"))


def normalize_spaces(text: str | Column) -> Column:
    """Upper-case, collapse every run of white space (no-break spaces too)
    to one space, and trim."""
    t = F.regexp_replace(F.upper(col(text)), r"[\s\u00a0\u2007\u202f]+", " ")
    return F.trim(t)
