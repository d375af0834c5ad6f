"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import remove_own, stored_at
from tillstream.session import scratch_path


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a smaller one within reach.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and loops do not
    matter, and edges with a null end are ignored.  Returns ``node, component``; a node
    that is missing from the result is the smallest of its component.

    Alternates two steps until nothing changes: link every larger neighbour of a node to
    the node's smallest neighbour, then every smaller neighbour likewise.  The number of
    steps grows with the logarithm of the longest chain.  Each step is stored, and the
    rows of a node with many neighbours are aggregated before they are shuffled.
    """
    spark = edges.sparkSession
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    path = scratch_path(spark, "components")
    links = stored_at(links, path)
    before = _mark(links)
    while before[0]:
        links = _link_to_smallest(_link_larger(links))
        old, path = path, scratch_path(spark, "components")
        links = stored_at(links, path)
        remove_own(spark, old)
        after = _mark(links)
        if after == before:
            break
        before = after
    return links


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """For every node, link its larger neighbours to its smallest neighbour or to itself."""
    both = links.union(links.select("component", "node")).toDF("at", "other")
    smallest = both.groupBy("at").agg(F.min("other").alias("low")).select("at", F.least("at", "low").alias("low"))
    return (links.join(smallest, links["component"] == smallest["at"])
            .select("node", F.col("low").alias("component")).distinct())


def _link_to_smallest(links: DataFrame) -> DataFrame:
    """For every node, link it and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("component").alias("low"))
    others = (links.join(smallest, "node").where(F.col("component") != F.col("low"))
              .select(F.col("component").alias("node"), F.col("low").alias("component")))
    return smallest.select("node", F.col("low").alias("component")).union(others).distinct()
