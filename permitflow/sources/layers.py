"""Base layers: reprojection into the working plane system and stored copies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.geometry import project_lcc, project_polygon

# Layers delivered in longitude/latitude degrees; all others are already in feet.
DEGREE_LAYERS = ("annexations",)


def reproject_layer(layer: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Map every vertex from longitude/latitude degrees to state-plane feet,
    keeping part, ring and vertex order and every other column."""
    dtype = layer.schema[geometry].dataType.simpleString()
    if dtype.startswith("struct"):
        g = F.col(geometry)
        projected = project_lcc(g["x"], g["y"])
    else:
        projected = project_polygon(geometry)
    return layer.withColumn(geometry, projected)


def refresh_layers(layers: Mapping[str, DataFrame], dest: str,
                   degree_layers: Iterable[str] = DEGREE_LAYERS) -> dict[str, str]:
    """Replace the stored copy of each layer under ``dest/<name>``.

    Degree layers are reprojected; the others are stored unchanged. Every
    write overwrites, so a refresh never appends. Returns the paths written.
    """
    degree_layers = set(degree_layers)
    written = {}
    for name, df in layers.items():
        out = reproject_layer(df) if name in degree_layers else df
        path = f"{dest.rstrip('/')}/{name}"
        out.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
