"""Learned-estimate jobs over a permit data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators import learn
from permitflow.sources.tables import read_table


def predict_missing_dwellings(spark: SparkSession, root: str) -> DataFrame:
    """Predicted dwelling class and count for city lines with a missing or
    unreadable count. ``holdout_accuracy`` is that of the class on held-out lines;
    ``holdout_count_error`` that of counts from three on, next to the error of
    always guessing their median."""
    out, quality = learn.predict_missing_dwellings(read_table(spark, root, "city_permits"))
    return out.withColumns({f"holdout_{k}": F.lit(v) for k, v in quality.items()})


def classify_county_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Unit class for county descriptions without a unit keyword, with the
    model's accuracy on held-out rows next to that of the commonest class."""
    out, quality = learn.classify_county_descriptions(read_table(spark, root, "county_permits"))
    return out.withColumns({f"holdout_{k}": F.lit(v) for k, v in quality.items()})
