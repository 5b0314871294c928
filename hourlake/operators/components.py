"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, posexplode, when

from hourlake.operators.groups import with_group_summary
from hourlake.sources.workspace import ScratchDir


def find_component_roots(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each node to its component root, given ``edges`` from ``node`` to a smaller ``parent``.

    A root is the smallest node in its component and has no row of its own. Each iteration is
    checkpointed to ``scratch``, which truncates the lineage and survives executor loss.
    """
    edges = scratch.save(edges.select("node", "parent").distinct())
    while not _has_converged(edges):
        edges = scratch.save(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return node_stats.filter((col("end") == 0) & (col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    symmetric_edges = edges.toDF("other", "centre").unionByName(
        edges.toDF("centre", "other")
    )
    children = with_group_summary(symmetric_edges, ["centre"], "other").filter(
        "other > centre"
    )
    return (
        children.select("other", least("centre", "smallest"))
        .toDF("node", "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    edges_with_min_parent = with_group_summary(edges, ["node"], "parent")
    return (
        edges_with_min_parent.select(child, "smallest")
        .toDF("node", "parent")
        .distinct()
    )
