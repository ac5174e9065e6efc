"""Corrections proposed for permits that no lookup could place.

The address a permit most likely means is a known one with the same house
number that differs by a few typing errors. Comparing every permit with every
address would be quadratic, so the known address is cut into one segment more
than the errors allowed: at least one segment then stands unchanged in the
permit's address, at most that many places away from its own. Number, length and
segment form an equi-join key, and the edit distance is computed for those
candidates only. No match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.functions.text import normalize_spaces
from permitflow.operators.overrides import normalize_overrides


def compared_address(address: str | Column) -> Column:
    """Upper case, single spaces, and nothing from a word UNIT, APT or #... on."""
    return F.trim(F.regexp_replace(normalize_spaces(address), r"(^| )((UNIT|APT)( |$)|#).*$", ""))


def _numbered(df: DataFrame, address: str) -> DataFrame:
    """Rows whose compared address starts with a house number, as ``_number`` and ``_rest``."""
    text = compared_address(address)
    return (df.withColumns({"_number": F.regexp_extract(text, r"^([0-9]+)( |$)", 1), "_rest": F.regexp_replace(text, r"^[0-9]+", "")})
            .where(F.col("_number") != ""))


def _segment_start(length: Column, index: Column, segments: int) -> Column:
    return F.floor(length * index / segments).cast("int")


def similar_addresses(wanted: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``(_number, _rest, known_rest, distance)`` of equal numbers whose
    rests are at most ``max_edits`` insertions, deletions or replacements apart."""
    segments = max_edits + 1
    length, index = F.col("length"), F.col("segment")
    start, end = _segment_start(length, index, segments), _segment_start(length, index + 1, segments)
    around = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    which = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("segment")
    left = (known.select("_number", "_rest").distinct().select("_number", F.col("_rest").alias("known_rest"), F.char_length("_rest").alias("length"), which)
            .select("_number", "known_rest", "length", "segment", F.substring("known_rest", start + 1, end - start).alias("part")))
    right = (wanted.select("_number", "_rest").distinct()
             .select("_number", "_rest", F.explode(F.transform(around, lambda d: F.char_length("_rest") + d)).alias("length"))
             .where("length >= 0").select("*", which).select("*", F.explode(around).alias("shift"))
             .where((start + F.col("shift") >= 0) & (end + F.col("shift") <= F.char_length("_rest")))
             .select("_number", "_rest", "length", "segment", F.substring("_rest", start + 1 + F.col("shift"), end - start).alias("part")).distinct())
    pairs = left.join(right, ["_number", "length", "segment", "part"]).select("_number", "_rest", "known_rest").distinct()
    return (pairs.withColumn("distance", F.levenshtein("_rest", "known_rest", max_edits))
            .where(F.col("distance") >= 0))


def suggest_overrides(located: DataFrame, overrides: DataFrame, addrs: DataFrame, max_edits: int = 2) -> DataFrame:
    """One proposed correction per permit without any located row.

    Permits already in the correction list are left out, since a second entry
    would void both. Of several matches the smallest by distance, known
    address, parcel and reported address is taken; permits without one are absent.
    """
    lost = (located.groupBy("permit_number").agg(F.count("x").alias("_n")).where("_n = 0").select("permit_number")
            .join(normalize_overrides(overrides).select("permit_number"), "permit_number", "left_anti"))
    wanted = _numbered(located.select("permit_number", F.col("address").alias("reported_address")).join(lost, "permit_number", "left_semi"), "reported_address")
    known = _numbered(addrs.select("fulladdress", "parcelid"), "fulladdress")
    first = known.groupBy("_number", F.col("_rest").alias("known_rest")).agg(F.min(F.struct("fulladdress", "parcelid")).alias("known"))
    best = (similar_addresses(wanted, known, max_edits).join(first, ["_number", "known_rest"])
            .groupBy("_number", "_rest").agg(F.min(F.struct("distance", "known")).alias("best")))
    choice = F.min(F.struct("best", "reported_address")).alias("choice")
    return (wanted.join(best, ["_number", "_rest"]).groupBy("permit_number").agg(choice)
            .select("permit_number", F.col("choice.best.known.fulladdress").alias("address"), F.col("choice.best.known.parcelid").alias("geocode"),
                    F.col("choice.best.distance").alias("distance"), F.col("choice.reported_address").alias("reported_address")))
