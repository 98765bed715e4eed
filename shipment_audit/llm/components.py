"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.plans.storage import materialize


def _stars(pairs: DataFrame) -> DataFrame:
    """Point every neighbour in (node, near) to the least node around `node`."""
    least = pairs.groupBy(F.col("node").alias("middle")).agg(F.min("near").alias("root"))
    return pairs.join(least, F.col("node") == F.col("middle")).withColumn("root", F.least("node", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every linked node to the smallest node that it reaches.

    `links` has the columns a and b.  Returns node and root, one row for each
    node that is not a root itself.  Each round connects a node's larger
    neighbours, then its smaller ones, to the least of them, which shortens
    paths to a logarithmic number of rounds.  Every round is written to the
    shared work folder; only a count and a checksum reach the driver.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    forest, seen = materialize(ordered, "links"), None
    while True:
        both = forest.select("node", F.col("root").alias("near")).union(forest.select(F.col("root").alias("node"), F.col("node").alias("near")))
        large = _stars(both).where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near")).distinct()
        small = _stars(large)
        moved = small.select(F.explode(F.array("node", "near")).alias("node"), "root").where("node <> root").distinct()
        forest = materialize(moved, "links")
        state = forest.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return forest
        seen = state
