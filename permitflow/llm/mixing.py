"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates that
reach it, the ones closest to 1 in relative entropy are exponential in the
document's size, ``rate = exp(tilt * size)``, cut off at the highest allowed
number of copies. The tilt solves a convex dual problem with one unknown per
source; Newton steps over sums that Spark computes find all tilts together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from permitflow.session import materialize

_CELLS = 256
_TASK_ROWS = 100_000  # about how many cells one task rounds together


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3), most: int = 3) -> dict[str | None, float]:
    """Words wanted from each source: shares of all words by repeating weights.

    Sources are taken in code point order, null last. A target stops at
    ``most`` times its source's size; what is cut off is shared among the
    others by weight until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def balance(cells: DataFrame, targets: dict[str | None, float], most: int = 3, tolerance: float = 1e-6) -> dict[str | None, float]:
    """The tilt of every source, from ``cells (source, size, n)``.

    Newton steps on the dual are kept inside a shrinking bracket, so they end
    for any sizes. A tilt multiplies size relative to the source's largest.
    """
    stats = {r["source"]: r for r in cells.where("size > 0").groupBy("source").agg(
        F.min("size").alias("least"), F.max("size").alias("largest"), F.sum(F.col("n") * F.col("size")).alias("total")).collect()}
    tilts, low, high = {}, {}, {}
    done: dict[str | None, float] = {}
    for source, s in stats.items():
        high[source] = math.log(most) * s["largest"] / s["least"]
        low[source] = -745.0 * s["largest"] / s["least"]
        tilts[source] = 0.0
        if targets[source] >= most * s["total"]:
            done[source] = high[source]
    spark = cells.sparkSession
    exact = "decimal(38,9)"  # decimals add up to the same sum in any order, so reruns agree
    while pending := [s for s in stats if s not in done]:
        now = F.broadcast(spark.createDataFrame([(s, tilts[s], stats[s]["largest"]) for s in pending], "of string, tilt double, largest long"))
        x = F.col("size") / F.col("largest")
        rate = F.least(F.exp(F.col("tilt") * x), F.lit(float(most)))
        sums = (cells.join(now, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(
            F.sum((F.col("n") * F.col("size") * rate).cast(exact)).cast("double").alias("taken"),
            F.sum(F.when(rate < most, F.col("n") * F.col("size") * x * rate).otherwise(0.0).cast(exact)).cast("double").alias("slope"))
            .collect())
        for r in sums:
            s, gap = r["of"], targets[r["of"]] - r["taken"]
            if gap > 0:
                low[s] = tilts[s]
            else:
                high[s] = tilts[s]
            if abs(gap) <= tolerance * max(targets[s], 1.0) or high[s] - low[s] <= 1e-12 * max(1.0, abs(high[s])):
                done[s] = tilts[s]
                continue
            step = tilts[s] + gap / r["slope"] if r["slope"] else math.inf
            tilts[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
    return {s: t / stats[s]["largest"] for s, t in done.items()}


def mix(docs: DataFrame, size: str, source_col: str = "source", id_col: str = "doc_id",
        weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row ``(id, size, source, source_size, target, rate, copies)`` per document.

    ``size`` names a column with each document's number of words; nulls count
    as 0 and get no copies. Rates are rounded from the largest documents down,
    each cell making up for what the cells before it took too much or too
    little, so a source's total ends within about half of its smallest document
    of the target. Sources of many cells are rounded in parts, each holding
    documents of all sizes and ending as near to its own share. Which documents of equal size get the extra copy follows a
    hash of their id, so reruns agree; repeated rows each keep their row.

    Sources are named collections: one row per source is held on the driver.
    """
    salt = F.xxhash64(F.col(id_col).cast("string"))
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                                    F.col(source_col).alias("source"), F.pmod(salt, F.lit(_CELLS)).cast("int").alias("cell")))
    spark = docs.sparkSession
    cells = materialize(sized.groupBy("source", "size", "cell").agg(F.count("*").alias("n")))
    totals = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("total"), F.count("*").alias("cells")).collect()
    sizes = {r["source"]: r["total"] for r in totals}
    parts = {r["source"]: min(math.ceil(r["cells"] / _TASK_ROWS), _CELLS) for r in totals}
    targets = source_targets(sizes, weights, most)
    tilts = balance(cells, targets, most)
    facts = F.broadcast(spark.createDataFrame(
        [Row(of=s, source_size=sizes[s], target=targets[s], tilt=tilts.get(s, 0.0), parts=parts[s]) for s in sizes],
        "of string, source_size long, target double, tilt double, parts int"))
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))
    rated = cells.join(facts, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate).withColumn("part", F.col("cell") % F.col("parts"))

    def round_down_the_sizes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "cell"], ascending=[False, True], kind="stable")
        copies, owed = [], 0.0
        for size, n, rate in zip(rows["size"].tolist(), rows["n"].tolist(), rows["rate"].tolist()):
            owed += size * n * rate
            take = min(max(round(owed / size), 0), most * n) if size else 0
            owed -= take * size
            copies.append(take)
        return rows.assign(copies=copies)[["source", "size", "cell", "source_size", "target", "rate", "n", "copies"]]

    rounded = rated.drop("of", "tilt", "parts").groupBy("source", "part").applyInPandas(
        round_down_the_sizes, "source string, size long, cell int, source_size long, target double, rate double, n long, copies long")
    in_cell = Window.partitionBy("source", "size", "cell").orderBy(F.xxhash64(F.col("id").cast("string"), F.lit(1)), "id")
    ranked = sized.withColumn("rank", F.row_number().over(in_cell)).alias("d")
    extra = (F.col("d.rank") <= F.col("c.copies") % F.col("c.n")).cast("long")
    same_cell = (F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size")) & (F.col("d.cell") == F.col("c.cell")))
    return ranked.join(rounded.alias("c"), same_cell).select(
        "d.id", "d.size", "d.source", "c.source_size", "c.target", "c.rate",
        (F.floor(F.col("c.copies") / F.col("c.n")) + extra).alias("copies"))
