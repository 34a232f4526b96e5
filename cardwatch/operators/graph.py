"""Connected components of links held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame, left: str, right: str, node: str = "node",
                    out: str = "component") -> DataFrame:
    """(node, component) for every linked node: the smallest node it can reach.

    Every round first ties each node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until each component is a star around its smallest node. Paths shorten
    geometrically, so a chain of n nodes needs about log n rounds. Each round is checkpointed to
    the session's checkpoint folder; only a count and a checksum reach the driver."""
    u, v = F.col("u"), F.col("v")
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v")
    stars = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    before, after = None, _signature(stars)
    while before != after:
        both = stars.unionByName(stars.select(v.alias("u"), u.alias("v")))
        nearest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        larger = both.where("v > u").join(nearest, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(nearest, "u").select(v.alias("u"), F.col("m").alias("v")).where("u <> v")
        stars = smaller.unionByName(nearest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, after = after, _signature(stars)
    centres = stars.select("v").distinct().select(v.alias("u"), "v")
    return stars.unionByName(centres).select(u.alias(node), v.alias(out))


def _signature(links: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def connected_components(edges: DataFrame, left: str, right: str, out: str = "component") -> DataFrame:
    """Label each ``left`` node of a bipartite graph with the smallest ``left`` value it can reach.

    Each right node's neighbours are linked to the smallest of them, so a right node with many
    neighbours adds no more links than it has edges. Rows with a null on either side are left out."""
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    hubs = e.groupBy(right).agg(F.min(left).alias("_hub"))
    linked = link_components(e.join(hubs, right), left, "_hub", left, out)
    return (
        e.select(left).distinct().join(linked, left, "left")
        .select(left, F.coalesce(out, left).alias(out))
    )
