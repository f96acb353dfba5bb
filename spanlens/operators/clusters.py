"""Services grouped by how much they call each other, at several levels of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.session import stored


def service_links(edges: DataFrame) -> DataFrame:
    """Calls between each two different services (a < b), both directions together."""
    return edges.where(F.col("source_service") != F.col("target_service")).groupBy(
        F.least("source_service", "target_service").alias("a"),
        F.greatest("source_service", "target_service").alias("b")).agg(F.sum("call_count").alias("calls"))


def service_clusters(edges: DataFrame) -> DataFrame:
    """Clusters of services at each level of traffic, for a map that shows groups.

    The levels are 1, 2, 4, ... calls.  At each, services are in one cluster when a chain of
    links with at least so many calls joins them.  So clusters split up as the level rises, and
    a service without such a link stands alone.  A cluster is named by its smallest service.

    All levels are worked out together: each service takes the smallest name among its
    neighbours' clusters, then the cluster that this one belongs to, until nothing changes.
    The tables hold a row per level and pair of services, however many calls there were.
    """
    linked = service_links(edges).where(F.col("calls") >= 1)
    level = F.explode(F.sequence(F.lit(0), F.length(F.bin("calls")) - 1))
    links = linked.withColumn("level", level).select("level", "a", "b")
    links = stored(links.union(links.select("level", "b", "a")), "service-links")
    names = edges.select(F.explode(F.array("source_service", "target_service")).alias("name")).where(
        F.col("name").isNotNull()).distinct()
    found = stored(links.select("level").distinct().crossJoin(F.broadcast(names)).withColumn(
        "cluster", F.col("name")), "service-clusters")
    while True:
        near = links.join(found.select("level", F.col("name").alias("b"), "cluster"), ["level", "b"]).groupBy(
            "level", F.col("a").alias("name")).agg(F.min("cluster").alias("near"))
        nearer = found.join(near, ["level", "name"], "left").select(
            "level", "name", F.col("cluster").alias("was"), F.least("cluster", "near").alias("cluster"))
        onward = nearer.select("level", F.col("name").alias("cluster"), F.col("cluster").alias("onward"))
        moved = stored(nearer.join(onward, ["level", "cluster"]).select(
            "level", "name", "was", F.col("onward").alias("cluster")), "service-clusters")
        found = moved.drop("was")
        if moved.where(F.col("was") != F.col("cluster")).isEmpty():
            break
    sizes = found.groupBy("level", "cluster").agg(F.count("*").alias("cluster_size"))
    return found.join(sizes, ["level", "cluster"]).select(
        F.pow(F.lit(2.0), F.col("level")).cast("long").alias("min_calls"),
        F.col("name").alias("service_name"), "cluster", "cluster_size")
