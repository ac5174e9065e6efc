"""Street-address parsing for the street-name locating tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.constants import STREET_DIRECTIONS, STREET_SUFFIXES, UNIT_WORDS
from permitflow.functions._bind import let


def _in(c: Column, values: list[str]) -> Column:
    return c.isin(*values)


def street_key(address: str | Column) -> Column:
    """``struct<number: bigint, street: string>`` parsed from an address.

    The address is split on runs of ASCII spaces. The first word must be all
    digits and is the house number. From the remaining words a leading
    direction (N, S, E, W) is dropped, then everything from a unit word
    (UNIT, APT, or a word starting with '#'), then a final street suffix; the
    rest, joined by one space, is the street name. Matching is
    case-sensitive. Either part is null when absent.
    """
    a = F.col(address) if isinstance(address, str) else address

    def tail(arr):
        return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))

    def parse(words):
        first = F.get(words, 0)
        number = F.when(first.rlike("^[0-9]+$"), first.try_cast("bigint"))
        return F.struct(number.alias("number"), let(tail(words), drop_direction).alias("street"))

    def drop_direction(rest):
        return let(F.when(_in(F.get(rest, 0), STREET_DIRECTIONS), tail(rest)).otherwise(rest), drop_unit)

    def drop_unit(rest):
        unit_at = F.array_position(
            F.transform(rest, lambda w: _in(w, UNIT_WORDS) | w.startswith("#")), F.lit(True))
        return let(F.struct(rest.alias("r"), unit_at.alias("u")),
                   lambda v: let(F.when(v["u"] > 0, F.slice(v["r"], 1, F.greatest(v["u"] - 1, F.lit(0))))
                                 .otherwise(v["r"]), drop_suffix))

    def drop_suffix(rest):
        kept = F.when((F.size(rest) > 0) & _in(F.element_at(rest, -1), STREET_SUFFIXES),
                      F.slice(rest, 1, F.greatest(F.size(rest) - 1, F.lit(0)))).otherwise(rest)
        return let(F.array_join(kept, " "), lambda st: F.when(st != "", st))

    return let(F.filter(F.split(a, " +"), lambda w: w != ""), parse)
