"""Locating permits: a cascade of parcel and address lookups.

Tiers run in order and each places only rows the earlier ones left:

1. ``geocode``: the permit geocode names a parcel; the parcel's interior point.
2. ``fulladdr``: the address equals an address point's full address.
3. ``a.parcelid``: the geocode equals an address point's parcel id.
4. ``TH/C``: house number and street name equal an address point's; then
   rows still unlocated inherit the smallest street-tier point found for
   another row of the same geocode (townhome and condo permits).

Each lookup is reduced to one point per key first (the smallest x, then y),
so every tier is a left equi-join that never adds rows, and the whole cascade
is one plan of chained joins. Lookups are left to Spark's join selection,
which broadcasts a side only when its measured size is under the threshold
and otherwise shuffles both sides on the key; adaptive execution splits a
skewed key such as a master-subdivision geocode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.constants import TIER_ADDRESS, TIER_ADDRESS_PARCEL, TIER_PARCEL, TIER_STREET
from permitflow.functions.address import street_key
from permitflow.operators.layers import parcel_interior_points
from permitflow.session import materialize as checkpointed

ALL_TIERS = (TIER_PARCEL, TIER_ADDRESS, TIER_ADDRESS_PARCEL, TIER_STREET)
THREE_TIERS = (TIER_PARCEL, TIER_ADDRESS, TIER_ADDRESS_PARCEL)


def _usable(c):
    return c.isNotNull() & (c.cast("string") != "")


def _min_point(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    pt = F.struct(F.col("x").alias("x"), F.col("y").alias("y"))
    return (df.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy(*keys).agg(F.min(pt).alias(name)))


def parcel_lookup(parcels: DataFrame) -> DataFrame:
    """parcelid -> smallest interior point over that id's parcel rows."""
    pts = parcel_interior_points(parcels).where(_usable(F.col("parcelid")))
    return _min_point(pts, ["parcelid"], "_p1").withColumnRenamed("parcelid", "_k1")


def _address_lookup(addrs: DataFrame, keys: dict[str, str], point: str) -> DataFrame:
    """Smallest address point per key; ``keys`` gives the columns their new names."""
    usable = addrs.select(*[F.col(c).alias(k) for c, k in keys.items()], F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))
    for k in keys.values():
        usable = usable.where(_usable(F.col(k)))
    return _min_point(usable, list(keys.values()), point)


def build_lookups(parcels: DataFrame, addrs: DataFrame) -> dict[str, DataFrame]:
    """The four tier lookups, one point per key. Each reads only its own
    columns, so none repeats the work of another. Build once and reuse them
    when the same layers locate many batches of permits."""
    return {TIER_PARCEL: parcel_lookup(parcels),
            TIER_ADDRESS: _address_lookup(addrs, {"fulladdress": "_k2"}, "_p2"),
            TIER_ADDRESS_PARCEL: _address_lookup(addrs, {"parcelid": "_k3"}, "_p3"),
            TIER_STREET: _address_lookup(addrs, {"addnum": "_n4", "roadname": "_s4"}, "_p4")}


def locate(permits: DataFrame, parcels: DataFrame | None = None, addrs: DataFrame | None = None,
           tiers=ALL_TIERS, lookups: dict[str, DataFrame] | None = None, materialize: bool = True) -> DataFrame:
    """Add ``notes`` (the tier that placed the row), ``x`` and ``y``.

    Every input row is returned once; unlocated rows have nulls. Pass either
    the layers or lookups from ``build_lookups``. The street tier's shared-
    geocode step reads the cascade's result twice, so with ``materialize``
    that result is checkpointed once instead of being computed twice.
    """
    lk = lookups or build_lookups(parcels, addrs)
    df = permits
    g, a = F.col("geocode"), F.col("address")
    pick = []
    if TIER_PARCEL in tiers:
        df = df.join(lk[TIER_PARCEL], _usable(g) & (g == F.col("_k1")), "left").drop("_k1")
        pick.append(("_p1", TIER_PARCEL))
    if TIER_ADDRESS in tiers:
        df = df.join(lk[TIER_ADDRESS], _usable(a) & (a == F.col("_k2")), "left").drop("_k2")
        pick.append(("_p2", TIER_ADDRESS))
    if TIER_ADDRESS_PARCEL in tiers:
        df = df.join(lk[TIER_ADDRESS_PARCEL], _usable(g) & (g == F.col("_k3")), "left").drop("_k3")
        pick.append(("_p3", TIER_ADDRESS_PARCEL))
    if TIER_STREET in tiers:
        key = street_key("address")
        df = (df.withColumn("_sk", key)
              .join(lk[TIER_STREET],
                    (F.col("_sk.number") == F.col("_n4")) & (F.col("_sk.street") == F.col("_s4")), "left")
              .drop("_sk", "_n4", "_s4"))
        pick.append(("_p4", TIER_STREET))
    point = F.coalesce(*[F.col(p) for p, _ in pick])
    notes = None
    for p, label in pick:
        notes = F.when(F.col(p).isNotNull(), F.lit(label)) if notes is None else notes.when(F.col(p).isNotNull(), F.lit(label))
    df = df.withColumns({"_pt": point, "notes": notes})
    df = df.drop(*[p for p, _ in pick])
    if TIER_STREET in tiers:
        if materialize:
            df = checkpointed(df)
        shared = (df.where((F.col("notes") == TIER_STREET) & _usable(g))
                  .groupBy(F.col("geocode").alias("_kg")).agg(F.min("_pt").alias("_pg")))
        df = df.join(shared, F.col("_pt").isNull() & _usable(g) & (g == F.col("_kg")), "left")
        df = df.withColumns({
            "notes": F.when(F.col("_pt").isNull() & F.col("_pg").isNotNull(), F.lit(TIER_STREET)).otherwise(F.col("notes")),
            "_pt": F.coalesce(F.col("_pt"), F.col("_pg")),
        }).drop("_kg", "_pg")
    return df.withColumns({"x": F.col("_pt.x"), "y": F.col("_pt.y")}).drop("_pt")


def unlocated(located: DataFrame) -> DataFrame:
    """Rows no tier placed, with the fields a manual correction needs."""
    return (located.where(F.col("x").isNull())
            .select("permit_number", "geocode", "address", "year", "dwellings"))


def tier_hit_report(located: DataFrame) -> DataFrame:
    """Rows, permits and dwellings placed by each tier per year."""
    tier = F.when(F.col("x").isNull(), F.lit("unlocated")).otherwise(F.col("notes"))
    return (located.withColumn("tier", tier).groupBy("year", "tier")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("permit_number").alias("n_permits"),
                 F.coalesce(F.sum("dwellings"), F.lit(0)).cast("bigint").alias("dwellings")))
