"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``a`` and ``b``. In each
    round an edge offers the smaller of its two labels to both ends and to the
    vertex that carries the larger label, and every vertex then adopts its
    label's own label. Labels travel twice as far each round, so the number of
    rounds follows the logarithm of the longest chain. Every round is
    checkpointed to the shared checkpoint folder: lineage stays short and a
    lost executor recomputes at most one round.
    """
    checkpoint_root(vertices.sparkSession)
    links = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label"), F.lit(True).alias("moved")).distinct().checkpoint()
    while not labels.where("moved").isEmpty():
        at = labels.select("id", "label")
        ends = (links.join(at.toDF("a", "label_a"), "a").join(at.toDF("b", "label_b"), "b")
                .where("label_a != label_b")
                .select("a", "b", F.least("label_a", "label_b").alias("low"), F.greatest("label_a", "label_b").alias("high")))
        offers = ends.select(F.explode(F.array("a", "b", "high")).alias("id"), F.col("low").alias("label"))
        offered = (at.withColumn("old", F.col("label"))
                   .unionByName(offers.withColumn("old", F.lit(None).cast(at.schema["label"].dataType)))
                   .groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")))
        parents = offered.select(F.col("id").alias("label"), F.col("label").alias("above"))
        labels = (offered.join(parents, "label")
                  .select("id", F.col("above").alias("label"), (F.col("above") != F.col("old")).alias("moved"))
                  .checkpoint())
    return labels.select("id", "label")
